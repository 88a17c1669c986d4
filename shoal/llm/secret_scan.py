"""Secrets in texts: patterns, and candidates confirmed by the structure of what they encode."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: a signed token: header, payload and signature, base64url without padding
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
#: text armour around an encoded private key, and what may stand in it before the key
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----")
ARMOUR_HEADER = re.compile(r"[A-Za-z][A-Za-z0-9-]*:\x20.*")
#: how an ASN.1 sequence that opens with a version number starts, in base64 and in hex
ENCODED = re.compile(r"M(?:[A-H][AEIMQUYcgkosw048]CAQ[AEIM]|I[E-T])")
HEX_ENCODED = re.compile(r"30(?:[0-7][0-9a-f]|81[0-9a-f]{2}|82[0-9a-f]{4}|83[0-9a-f]{6}|84[0-9a-f]{8})02010[0-3]", re.I | re.A)
BASE64_DIGITS, HEX_DIGITS = re.compile(r"[A-Za-z0-9+/]+"), re.compile(r"[0-9A-Fa-f]+")
LINE_BREAK, PADDING = re.compile(r"[\x20\t]*\r?\n[\x20\t]*"), re.compile(r"={0,2}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "private_key")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

Span = tuple[int, int, str]


def _length(data: bytes, at: int) -> tuple[int, int]:
    """The ASN.1 length at ``at`` and where the content begins; raises ValueError if it isn't one."""
    first = data[at] if at < len(data) else 255
    if first < 128:
        return first, at + 1
    size = first - 128
    if not 0 < size <= 4 or at + 1 + size > len(data):
        raise ValueError("no length")
    return int.from_bytes(data[at + 1:at + 1 + size], "big"), at + 1 + size


def _elements(data: bytes) -> list[int] | None:
    """Tags of the elements of an ASN.1 sequence that fills ``data``; None unless all nested lengths fit to the end."""
    tags: list[int] = []
    try:
        size, first = _length(data, 1)
        if data[:1] != b"\x30" or first + size != len(data):
            return None
        waiting = [(first, len(data), True)]
        while waiting:
            at, end, top = waiting.pop()
            while at < end:
                tag = data[at]
                size, start = _length(data, at + 1)
                at = start + size
                if top:
                    tags.append(tag)
                if tag & 0x20:  # has elements of its own
                    waiting.append((start, at, False))
            if at != end:
                return None
    except ValueError:
        return None
    return tags


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence that opens with a version number, and whose nested elements all fit.

    This holds for RSA, DSA, EC and PKCS #8 keys, and for none of the
    certificates or public keys, whose first element is not a number.
    """
    tags = _elements(data)
    if not tags or len(tags) < 2 or tags[0] != 2:
        return False
    at = _length(data, 1)[1]
    return data[at + 1] == 1 and data[at + 2] <= 3


def _armoured_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of every private key in text armour.

    Its lines may stand behind the comment mark that the first one has, or be one
    line with its breaks written as ``\\n``. Encrypted keys count: in PKCS #8 by their
    two elements, with a header that says so by whole cipher blocks.
    """
    found, last, unclosed = [], 0, set()
    for m in ARMOUR.finditer(text):
        if m.start() < last or m[1] in unclosed:
            continue
        close = f"-----END {m[1]}PRIVATE KEY-----"
        end = text.find(close, m.end())
        if end < 0:
            unclosed.add(m[1])
        if end < 0 or text.find("-----BEGIN ", m.end(), end) >= 0:
            continue
        mark = text[text.rfind("\n", 0, m.start()) + 1:m.start()].strip()
        lines = [line.strip().removeprefix(mark).strip() for line in re.split(r"\\r|\\n|\n", text[m.end():end])]
        headers = [line for line in lines if ARMOUR_HEADER.fullmatch(line)]
        data = _decoded("".join(line for line in lines if line not in headers))
        if (is_private_key(data) or "OPENSSH" in m[1] and data.startswith(b"openssh-key-v1\0")
                or m[1] == "ENCRYPTED " and _elements(data) == [0x30, 4]
                or any("ENCRYPTED" in h for h in headers) and data and len(data) % 8 == 0):
            last = end + len(close)
            found.append((m.start(), last))
    return found


def is_signed_token(text: str) -> bool:
    """Whether the first two parts of ``text`` are JSON objects in base64url and the first names an algorithm."""
    try:
        header, payload = (json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _decoded(text: str) -> bytes:
    try:
        return base64.b64decode("".join(text.split()), validate=True)
    except (binascii.Error, ValueError):
        return b""


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of every private key in base64 or hex, which may be wrapped over lines.

    The sequence's own length tells how many digits belong to it.
    """
    found = []
    for starts, digits, bits in ((ENCODED, BASE64_DIGITS, 6), (HEX_ENCODED, HEX_DIGITS, 4)):
        last = 0
        for m in starts.finditer(text):
            if m.start() < last:
                continue  # inside a key
            head = text[m.start():m.start() + (8 if bits == 6 else 12)]
            try:
                size, at = _length(base64.b64decode(head, validate=True) if bits == 6 else bytes.fromhex(head), 1)
            except ValueError:
                continue
            missing, end, parts = -(-8 * (at + size) // bits), m.start(), []
            while missing and (run := digits.match(text, end)):
                parts.append(run[0][:missing])
                missing -= len(parts[-1])
                end += len(parts[-1])
                if missing and (gap := LINE_BREAK.match(text, end)):
                    end = gap.end()
            if missing or digits.match(text, end):
                continue
            data = "".join(parts)
            if is_private_key(_decoded(data + "=" * (-len(data) % 4)) if bits == 6 else bytes.fromhex(data)):
                last = PADDING.match(text, end).end() if bits == 6 else end
                found.append((m.start(), last))
    return found


def find_secrets(text: str) -> list[Span]:
    """(start, end, kind) of every secret of ``text``, in code points, by start and then by kind.

    Assignments, access keys and long hex runs count by their pattern alone.
    Encoded candidates count only if their content has the structure of a
    private key or of a signed token's header; a long hex run that holds a
    private key is reported as both.
    """
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "eyJ" in text:
        spans += [(m.start(), m.end(), "signed_token") for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    armoured = _armoured_keys(text) if "PRIVATE KEY-----" in text else []
    spans += [(a, b, "private_key") for a, b in armoured]
    spans += [(a, b, "private_key") for a, b in encoded_keys(text) if not any(x <= a < y for x, y in armoured)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs`` (doc_id, text); secrets holds (kind, start, end), end exclusive.

    Offsets count code points. A null or empty text has no secrets.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in source:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py() or "")]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets become one.

    Documents stay, and so do all other columns but ``n_chars``, which follows
    the new text where the table has it.
    """

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text) if text else []
        if not spans:
            return text
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)],
                                             schema=batch.schema)

    masked = docs.mapInArrow(batches, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return masked


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets of every document, with a digest of those found by pattern alone."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
