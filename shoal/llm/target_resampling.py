"""Importance resampling: draw the documents whose words are distributed like those of a target."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.operators.common import with_global_ordinal
from shoal.sources.tables import read_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8 bytes, after A-Z became lower case
SLICE = 1_000_000  # bytes of a text read at a time
KNOWN_FEATURES = 2 ** 18  # features whose buckets a task remembers
ACCURACY = 10_000  # of the quantile sketch: ranks are off by up to one part in so many


class Buckets(dict):
    """Hash buckets of features, remembered while there is room."""

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size = size

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.size
        return bucket

    def of_text(self, text: bytes | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """(words, buckets of the features that end with them) for each slice of a text."""
        text, at, before = text or b"", 0, []
        while at < len(text):
            end = text.find(b" ", at + SLICE)
            end = len(text) if end < 0 else end
            words = WORD.findall(text[at:end].lower())
            features, row = list(words), before + words
            for n in range(2, longest + 1):
                first = max(len(before) - n + 1, 0)
                features += map(b" ".join, zip(*(row[first + k:] for k in range(n))))
            yield len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))
            before = row[max(len(row) - longest + 1, 0):]
            at = end


def bucket_counts(texts: DataFrame, size: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket; tasks add up before they send."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = Buckets(size), np.zeros(size, dtype=np.int64)
        for batch in source:
            for text in batch.column(0):
                for _, found in buckets.of_text(text.as_py(), longest):
                    counts += np.bincount(found, minlength=size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, dtype=np.int64)
    for row in rows.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def log_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature's log chance is higher in the target than in the source, per bucket.

    Every bucket counts as seen once more than it was.
    """
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row: the mean gain of its features, rounded down; 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        buckets = Buckets(len(gains))
        for batch in source:
            sums = np.zeros((3, batch.num_rows), dtype=np.int64)
            for k, text in enumerate(batch.column(1)):
                for n, found in buckets.of_text(text.as_py(), longest):
                    sums[:, k] += n, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (*sums[:2], sums[2] // np.maximum(sums[1], 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the document's number alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def drawing_order() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def find_cutoff(scores: DataFrame, k: int, n: int, accuracy: int = ACCURACY) -> tuple[int, int | None]:
    """(score, doc_id) of the ``k``-th of ``n`` rows by falling score, ties by doc_id; ``k`` is from 1 to ``n``.

    A quantile sketch gives a bracket around the cutoff. The rows above and in
    it are then counted: if the k-th isn't in it, the bracket is widened. Only
    rows of the bracket are sorted, over several tasks.
    """
    margin = 2 / accuracy
    while True:
        low, high = (min(max(1 - k / n + side, 0.0), 1.0) for side in (-margin, margin))
        at = scores.agg(F.percentile_approx("score", [low, high], accuracy).alias("at")).first()["at"]
        bracket = scores.where(F.lit(low == 0) | (F.col("score") >= at[0])).where(F.lit(high == 1) | (F.col("score") <= at[1]))
        above = 0 if high == 1 else scores.where(F.col("score") > at[1]).count()
        if above < k <= above + bracket.count():
            break
        margin *= 8
    ranked = with_global_ordinal(bracket.select("score", "doc_id"), drawing_order(), "place", 1, type="long")
    row = ranked.where(F.col("place") == k - above).first()
    return row.score, row.doc_id


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, as if by chances in proportion to how target-like they are.

    Returns (doc_id, n_words, n_features, weight, score, rank) for every row of
    ``docs`` (doc_id, text). Features are runs of one to ``longest`` words, hashed
    into buckets; a document's weight is the mean log ratio of their chances
    under ``target`` (text) and under all documents. Its score adds Gumbel noise, so that
    taking the highest scores draws without replacement. rank counts the
    drawn from 1 by falling score; it is null for all others.

    Documents with fewer than ``least_words`` words, null and empty texts among
    them, are scored but never drawn. Repeated rows are drawn each for
    themselves, ties go to the smaller doc_id, and a null doc_id comes last. An
    empty target has every feature equally likely. Equal tables and seeds
    give equal draws, however the rows are spread.
    """
    gains = log_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = staged(weigh(docs, gains, longest).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling-scores")
    fit = scored.where(F.col("n_words") >= least_words)
    n = fit.count()
    k = percent * n // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = find_cutoff(fit, k, n)
    up_to = F.col("doc_id").isNotNull() & (F.col("doc_id") <= doc_id) if doc_id is not None else F.lit(True)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & up_to))
    ranked = with_global_ordinal(scored.where(drawn), drawing_order(), "rank", 1, type="long")
    # copies of the last row drawn may reach over the limit
    return ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))).unionByName(
        scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the whole documents table, drawn to read like the benchmark's texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
