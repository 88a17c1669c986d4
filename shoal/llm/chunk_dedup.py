"""Removes passages that repeat across documents, by content-defined chunks and their digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.sources.tables import read_table

LEAST, MOST = 24, 2048  # bytes of a chunk
CUT_BITS = 5  # of the rolling hash that are zero at a cut: one place in 32, after the least size
LEAST_REMOVED = 100  # bytes of repeated chunks in a row; less is a phrase, not a passage
KEY_BITS = 19  # of a text's hash, kept beside its key
START_AT = KEY_BITS + MOST.bit_length()
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after every byte: each step shifts it left by one and adds the byte's number.

    A byte leaves the 32-bit hash after 32 steps, so the hash is a sum over the
    last 32 bytes, made here by doubling the summed width.
    """
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a UTF-8 text end.

    A cut depends on the 32 bytes before it, so text that is put in or taken
    out only changes the chunks around it. Characters stay whole.
    """
    size = len(data)
    if not size:
        return []
    marks = np.flatnonzero(gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    whole = np.append((data & 0xC0) != 0x80, True)  # a character starts here
    ends, last = [], 0
    for mark in [*marks[whole[marks]].tolist(), size]:
        while mark - last > MOST:
            last += MOST
            while not whole[last]:
                last -= 1
            ends.append(last)
        if mark - last >= LEAST or mark == size and mark > last:
            ends.append(mark)
            last = mark
    return ends


def _chunks(texts: DataFrame) -> DataFrame:
    """(doc_key, span, high, low) of every chunk: its place and its 128-bit digest.

    A span is start, length and text_key in one number, so that chunks, by far
    the most rows, take few bytes in a shuffle; it sorts by start.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows, spans, digests = [], [], []
            for row, text in enumerate(batch.column(2)):
                data = text.as_py() or b""
                own = chunk_ends(np.frombuffer(data, dtype=np.uint8))
                begins = [0, *own[:-1]] if own else []
                rows += [row] * len(own)
                key = batch.column(1)[row].as_py()
                spans += [a << START_AT | b - a << KEY_BITS | key for a, b in zip(begins, own, strict=True)]
                digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(begins, own, strict=True)]
            at, halves = pa.array(rows, pa.int64()), np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(spans, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_key", "span", "high", "low"])

    return texts.select("doc_key", "text_key", F.col("text").cast("binary")).mapInArrow(
        batches, "doc_key long, span long, high long, low long")


def _long_runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Adjacent spans joined, without those of under LEAST_REMOVED bytes."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and runs[-1][1] >= start:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs if b - a >= LEAST_REMOVED]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_repeated, n_removed, text) for every row of ``docs`` (doc_id, text).

    Chunks with equal digests are copies. The first of them, by doc_id and
    place, stays; the others go, where they make up LEAST_REMOVED bytes or more
    in a row. ``n_repeated`` counts the bytes of such runs with the first
    copies included, so it also marks the document that keeps the passage.
    Null texts count as empty. Rows that repeat a doc_id and its text are one
    document and get the same result. Texts without a doc_id, and different
    ones that share it, are told apart by all 64 bits of a hash, and come after
    every doc_id below 2**62.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("_hash", F.xxhash64("doc_id", "text"))
    shared = staged(texts.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("_hash").alias("a"), F.max("_hash").alias("b"))
                    .where("a <> b").select("doc_id", F.lit(True).alias("_shared")), "shared-doc-ids")
    # the two bits that the shift drops are part of text_key
    texts = texts.join(shared, "doc_id", "left").withColumns({
        "text_key": F.col("_hash").bitwiseAND(2**KEY_BITS - 1),
        "doc_key": F.when(F.col("doc_id").isNull() | F.col("_shared"), F.shiftrightunsigned("_hash", 2).bitwiseOR(F.lit(2**62)))
        .otherwise(F.col("doc_id"))}).drop("_hash", "_shared")
    chunks = staged(_chunks(texts), "text-chunks")
    place = F.struct("doc_key", "span")
    copies = chunks.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    found = chunks.join(copies, ["high", "low"]).select(
        "doc_key", F.col("span").bitwiseAND(2**KEY_BITS - 1).alias("text_key"), F.struct("span", (place != F.col("first")).alias("later")).alias("span"))
    spans = found.groupBy("doc_key", "text_key").agg(F.collect_set("span").alias("spans"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data = text.as_py()
                places = [(a, a + (s["span"] >> KEY_BITS & 2 * MOST - 1), s["later"]) for s in found or []
                          for a in [s["span"] >> START_AT]]
                repeated = _long_runs([(a, b) for a, b, _ in places])
                removed = _long_runs([(a, b) for a, b, later in places if later])
                kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in removed)], [*(a for a, _ in removed), len(data)],
                                                          strict=True))
                rows.append((len(data), sum(b - a for a, b in repeated), len(data) - len(kept), kept.decode("utf-8", "replace")))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_repeated", "n_removed", "text"])

    same = (texts.doc_key == spans.doc_key) & (texts.text_key == spans.text_key)
    return texts.join(spans, same, "left").select(texts.doc_id, texts.text.cast("binary"), "spans").mapInArrow(
        batches, "doc_id long, n_bytes long, n_repeated long, n_removed long, text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return drop_repeated_passages(read_table(spark, root, "documents"))
