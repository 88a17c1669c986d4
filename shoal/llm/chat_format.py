"""Chat conversations as training text: typed content parts, a reversible template and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is HEAD, role, HEAD_END, content, TAIL. Inside roles and texts these marks and ESCAPE get an ESCAPE before them.
HEAD, HEAD_END, TAIL = "### ", ": ", " </turn>\n"
ESCAPE = "\\"
TRAINED_ROLE = "assistant"
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_MARKS = re.compile(r"\\|###|: |</turn>|<\|")
_ESCAPED = re.compile(r"\\(\\|###|: |</turn>|<\|)")
_TURN = re.compile(r"### ((?:[^\\:]|\\\\|\\###|\\: |\\</turn>|\\<\||:(?! ))*): ((?:[^\\<]|\\\\|\\###|\\: |\\</turn>|\\<\||<(?!/turn>))*) </turn>\n")


def escape(text: str) -> str:
    """``text`` with every control string of the template marked as text."""
    return _MARKS.sub(lambda m: ESCAPE + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


@dataclass
class Flattened:
    """Content of one turn: its text with placeholders, and what the placeholders stand for."""

    text: str = ""
    attachments: list[dict] = field(default_factory=list)


class PartVisitor:
    """Visits the typed parts of a turn in order and flattens them into one text.

    An attachment becomes a placeholder ``<|type:n|>``, n counting from 1
    within the turn, and is recorded with its reference and the number of
    tokens that it takes once expanded: an image one per patch, audio a fixed
    number per second, a document a fixed number per page. Unknown sizes count
    as one unit. A part of another type, or of none, becomes ``<|unknown:n|>`` and
    one token; its record keeps the type that it had.
    """

    def __init__(self, patch: int = 14, audio_tokens: float = 25.0, page_tokens: int = 512) -> None:
        self.patch, self.audio_tokens, self.page_tokens = patch, audio_tokens, page_tokens

    def flatten(self, parts: list[dict | None]) -> Flattened:
        out = Flattened()
        for part in parts:
            if part is None:
                continue
            getattr(self, f"visit_{part['type']}", self.visit_unknown)(part, out)
        return out

    def visit_text(self, part: dict, out: Flattened) -> None:
        out.text += escape(part.get("text") or "")

    def visit_image(self, part: dict, out: Flattened) -> None:
        side = lambda pixels: ceil((pixels or 1) / self.patch)
        self._attach(part, out, side(part.get("width")) * side(part.get("height")))

    def visit_audio(self, part: dict, out: Flattened) -> None:
        self._attach(part, out, ceil((part.get("seconds") or 1) * self.audio_tokens))

    def visit_document(self, part: dict, out: Flattened) -> None:
        self._attach(part, out, (part.get("pages") or 1) * self.page_tokens)

    def visit_unknown(self, part: dict, out: Flattened) -> None:
        self._attach(part, out, 1, "unknown")

    def _attach(self, part: dict, out: Flattened, tokens: int, mark: str | None = None) -> None:
        out.attachments.append({"type": part["type"], "uri": part.get("uri"), "tokens": tokens})
        out.text += f"<|{mark or part['type']}:{len(out.attachments)}|>"


def format_turn(role: str, content: str) -> str:
    """One turn in the template; ``content`` is escaped already."""
    return f"{HEAD}{escape(role)}{HEAD_END}{content}{TAIL}"


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn of a formatted text; start and end bound the text in it.

    The inverse of the template: roles and texts come back as they were.
    Raises ValueError if ``formatted`` is anything but whole turns.
    """
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)))
        at = m.end()
    return turns


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format every row of ``turns`` (conv_id, turn, role, and parts or text) on its own.

    Adds ``formatted``, ``loss_start`` and ``loss_end`` (the trained part of it in
    code points, empty unless the role is the assistant's) and ``attachments``
    (type, uri, tokens). A conversation's training text is its turns in order,
    joined with nothing. A null text or role is an empty one.
    """
    visitor = visitor or PartVisitor()
    parts = F.col("parts") if "parts" in turns.columns else F.array(
        F.from_json(F.to_json(F.struct(F.lit("text").alias("type"), "text")), PART))
    attachment = pa.struct([("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            roles = [r or "" for r in batch.column(2).to_pylist()]
            flat = [visitor.flatten(p or []) for p in batch.column(3).to_pylist()]
            starts = [len(HEAD) + len(escape(r)) + len(HEAD_END) for r in roles]
            ends = [a + len(f.text) * (r == TRAINED_ROLE) for a, f, r in zip(starts, flat, roles, strict=True)]
            columns = [pa.array([format_turn(r, f.text) for r, f in zip(roles, flat, strict=True)], pa.string()),
                       pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                       pa.array([f.attachments for f in flat], pa.list_(attachment))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", parts.alias("parts")).mapInArrow(
        batches, "conv_id long, turn long, formatted string, loss_start long, loss_end long, "
                 "attachments array<struct<type: string, uri: string, tokens: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted turns: counts and digests of texts and trained text.

    Turns are sorted within partitions and read as a stream, so a conversation
    of any length only takes the memory of one batch. Turns with an equal
    number are taken in the order of their formatted text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "attachment_tokens"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row: list = []

        def closed() -> tuple:
            conv, n, turns, chars, loss, size, tokens = open_row
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), size, tokens

        for batch in source:
            done = []
            for conv, text, start, end, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_row or open_row[0] != conv:
                    if open_row:
                        done.append(closed())
                    open_row[:] = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said, _, _ in read_turns(text):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                trained = unescape(text[start:end])
                open_row[3] += len(trained)
                open_row[4].update(trained.encode("utf-8", "surrogatepass"))
                open_row[5] += len(text)
                open_row[6] += tokens
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if open_row:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in closed()], names)

    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end", tokens.alias("tokens")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.drop("turn").mapInArrow(
        batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, attachment_tokens long")
