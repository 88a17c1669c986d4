"""Documents that contain test items of a benchmark, found by a BM25 index with block-max WAND."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.sources.tables import read_table

K1, B = 1.2, 0.75
BLOCK = 2  # items that share one score bound
USUAL_SHARE = 0.05  # of the items: a term of more of them is no reason to read a block
USUAL_SCORE = 0.7  # of the threshold, at most, that such terms may reach together
BATCH_CHARS = 2_000_000  # of text that query the index at once
MIN_SCORE = 0.6  # of the score that an item gives itself
SHINGLE_WORDS = 5
MIN_QUESTION = 0.8  # of the question's shingles
MIN_ANSWER = 0.5  # of the answer's words
SHARD_CHARS = 20_000_000  # item text in one broadcast index

#: ASCII letters in lower case; ASCII punctuation parts words
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_LAST_SENTENCE = re.compile(r"(?s)(.*[.!?:\n])\s*(\S.*)")


def words_of(text: str) -> list[bytes]:
    """Words of letters and digits, in UTF-8 and lower case."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def split_item(text: str) -> tuple[str, str]:
    """(question, answer) of an item kept as one text: its last sentence is the answer, unless it is the only one."""
    m = _LAST_SENTENCE.fullmatch(text.strip())
    return (m[1], m[2]) if m else (text, "")


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words."""
    return set(zip(*(words[i:] for i in range(size)), strict=False))


@dataclass
class Item:
    item_id: int
    size: int  # words of a shingle; a shorter question is one
    question: set[tuple[bytes, ...]]
    answer: set[bytes]
    weights: dict[int, float]  # by term: its share of what the item scores on itself


@dataclass
class Benchmark:
    """What BM25 has to know of all test items."""

    items: int
    words: int  # of all items, repeats included
    longest: int  # words of an item
    found_in: dict[bytes, int]  # by word: the items that have it


class ItemIndex:
    """Inverted index of test items; an item's BM25 scores are given as shares of what it scores on itself.

    Items stand in blocks of BLOCK, and a term's postings are the blocks that
    have it, each with the largest weight that the term has there. If the index
    holds a part of a benchmark, ``whole`` describes all of it, so that an
    item's scores don't depend on the part it is in.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float = MIN_SCORE, whole: Benchmark | None = None) -> None:
        self.threshold = threshold
        texts = [(i, words_of(q), words_of(a)) for i, q, a in items]
        texts = sorted((t for t in texts if t[1] or t[2]), key=lambda t: len(t[1]) + len(t[2]))
        counts = [Counter(q + a) for _, q, a in texts]
        lengths = [c.total() for c in counts]
        own_words = Counter(w for c in counts for w in c)
        whole = whole or Benchmark(len(texts), sum(lengths), max(lengths, default=0), own_words)
        self.longest, found_in = whole.longest, whole.found_in
        mean = whole.words / max(whole.items, 1)
        self.terms = {w: t for t, w in enumerate(own_words)}
        self.items: list[Item] = []
        tops: dict[tuple[int, int], float] = defaultdict(float)
        for k, ((item_id, question, answer), count) in enumerate(zip(texts, counts, strict=True)):
            norm = K1 * (1 - B + B * lengths[k] / mean)
            weights = {self.terms[w]: log(1 + (whole.items - found_in[w] + 0.5) / (found_in[w] + 0.5))
                       * n * (K1 + 1) / (n + norm) for w, n in count.items()}
            own = sum(weights.values())
            size = max(1, min(SHINGLE_WORDS, len(question)))
            self.items.append(Item(item_id, size, shingles(question, size), set(answer),
                                   {t: x / own for t, x in weights.items()}))
            for t, x in self.items[k].weights.items():
                tops[t, k // BLOCK] = max(tops[t, k // BLOCK], x)
        # Terms of many items hardly tell them apart: their postings stay unread, and every block counts its own as
        # present. They never reach the threshold by themselves, so a block above it has another term of the passage.
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for (t, b), x in tops.items():
            lists[t].append((b, x))
        self.base = np.zeros(-(-len(texts) // BLOCK))
        for w, n in own_words.most_common():
            held = lists[self.terms[w]]
            if n <= max(3, USUAL_SHARE * len(texts)):
                break
            if all(self.base[b] + x < USUAL_SCORE * threshold for b, x in held):
                for b, x in lists.pop(self.terms[w]):
                    self.base[b] += x
        postings = sorted((t, b, x) for t, held in lists.items() for b, x in held)
        self.blocks = np.array([b for _, b, _ in postings], dtype=np.int64)
        self.tops = np.array([x for _, _, x in postings])
        self.starts = np.searchsorted([t for t, _, _ in postings], np.arange(len(self.terms) + 2))

    def candidates(self, ids: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """(passage, block) pairs whose bound reaches the threshold; ids[i] is a term that starts passage passages[i].

        This is the pivot test of WAND, made for all passages at once: a
        block's bound is the sum of its largest weights for the terms there, and
        only blocks that reach the threshold are read. A term counts for its
        own passage and for the one before, which ends with it.
        """
        sizes = self.starts[ids + 1] - self.starts[ids]
        at = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = np.repeat(passages, sizes) * len(self.base) + self.blocks[at]
        keys, weights = np.concatenate([keys, keys - len(self.base)]), np.tile(self.tops[at], 2)
        found, where = np.unique(keys, return_inverse=True)
        bounds = np.bincount(where, weights, minlength=len(found)) + self.base[found % len(self.base)]
        found = found[(bounds >= self.threshold - 1e-6) & (found >= 0)]
        return np.stack([found // len(self.base), found % len(self.base)], axis=1)

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, float, float, float]]:
        """(text number, item id, score, question overlap, answer overlap) of the items that ``texts`` contain.

        A text is read in passages of twice the longest item, half of each in
        the next one, so that an item lies whole in one of them. Every passage
        queries the index.
        """
        if not self.items:
            return []
        words: list[bytes] = []
        begins = [0]  # of texts, in steps of half a passage, the last one padded
        for text in texts:
            own = words_of(text or "")
            words += own
            words += [b""] * (-len(own) % self.longest + self.longest)
            begins.append(len(words) // self.longest)
        ids = np.fromiter((self.terms.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        at = np.flatnonzero(ids >= 0)
        distinct = np.unique(at // self.longest * (len(self.terms) + 1) + ids[at])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, block in self.candidates(distinct % (len(self.terms) + 1), distinct // (len(self.terms) + 1)).tolist():
            text = bisect_right(begins, passage) - 1
            if passage + 1 == begins[text + 1]:
                continue  # padding and the start of the next text, which has a passage of its own
            span = slice(passage * self.longest, (passage + 2) * self.longest)
            said = set(ids[span].tolist())
            for item in self.items[block * BLOCK:(block + 1) * BLOCK]:
                score = sum(x for t, x in item.weights.items() if t in said)
                if score < self.threshold - 1e-6:
                    continue
                question = len(item.question & shingles(words[span], item.size)) / len(item.question) if item.question else 1.0
                answer = len(item.answer.intersection(words[span])) / len(item.answer) if item.answer else 1.0
                if question >= MIN_QUESTION and answer >= MIN_ANSWER:
                    key = (text, item.item_id)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        return [(*key, *value) for key, value in best.items()]


def _item_of(row: dict) -> tuple[int, str, str]:
    """(item_id, question, answer) of a row; without an answer, the question's last sentence is one."""
    question = row["question"] or ""
    return row["item_id"], *(split_item(question) if row["answer"] is None else (question, row["answer"]))


def _described(sharded: DataFrame) -> tuple[Benchmark, DataFrame]:
    """Sizes of all items, and (word, n, shards): the number of items that have each word, and the shards of these."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for row in batch.to_pylist():
                _, question, answer = _item_of(row)
                words = words_of(question) + words_of(answer)
                rows += [(row["_shard"], None, len(words))] if words else []
                rows += [(row["_shard"], word, None) for word in dict.fromkeys(words)]
            shards, words, sizes = zip(*rows, strict=True) if rows else ([],) * 3
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(words, pa.binary()), pa.array(sizes, pa.int64())],
                                             ["shard", "word", "size"])

    found = staged(sharded.select("item_id", "question", "answer", "_shard").mapInArrow(batches, "shard long, word binary, size long"),
                   "benchmark-words")
    sizes = found.where("size IS NOT NULL").agg(F.count("size"), F.sum("size"), F.max("size")).first()
    words = found.where("word IS NOT NULL").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.collect_set("shard").alias("shards"))
    return Benchmark(sizes[0], sizes[1] or 0, sizes[2] or 0, {}), staged(words, "benchmark-word-counts")


def item_indexes(items: DataFrame, shard_chars: int = SHARD_CHARS) -> list[Broadcast[ItemIndex]]:
    """Indexes of all ``items`` for the executors, each of about ``shard_chars`` characters at most.

    Scores are those of one index of all items, however many there are.
    """
    if "question" not in items.columns:
        items = items.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    length = F.length(F.concat_ws(" ", "question", "answer"))
    n_shards = ceil((items.agg(F.sum(length)).first()[0] or 0) / shard_chars * 1.5) or 1
    sharded = items.withColumn("_shard", F.pmod(F.xxhash64("item_id", "question"), F.lit(n_shards)))
    whole, words = _described(sharded) if n_shards > 1 else (None, None)  # a single index sees all items by itself
    indexes = []
    for shard in range(n_shards):
        rows = sharded.where(F.col("_shard") == shard).select("item_id", "question", "answer").toArrow().to_pylist()
        if whole:
            own = words.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "n").toArrow()
            whole = replace(whole, found_in=dict(zip(own["word"].to_pylist(), own["n"].to_pylist(), strict=True)))
        indexes.append(items.sparkSession.sparkContext.broadcast(ItemIndex([_item_of(r) for r in rows], whole=whole)))
    return indexes


def _leaks_in(index: ItemIndex, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
    """``ItemIndex.leaks`` of a column of texts, BATCH_CHARS at a time."""
    texts = texts.to_pylist()
    sizes = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARS
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
        for text, *found in index.leaks([texts[i] for i in part]):
            yield int(part[text]), *found


def find_leaks(docs: DataFrame, items: DataFrame, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): the test items that each document contains.

    ``items`` has item_id and question and answer, or one text whose last
    sentence is the answer. A document contains an item if one of its passages
    scores MIN_SCORE or more, holds MIN_QUESTION of the question's five-word
    shingles and MIN_ANSWER of the answer's words. Items go to the executors as
    broadcast indexes of ``shard_chars`` characters at most, one pass over the
    documents for each, whatever the size of the benchmark. Null and empty
    texts and items contain and match nothing; items with equal texts are all
    reported.
    """
    kept = docs.select(F.col("doc_id").cast("long"), "text")
    parts = []
    for index in item_indexes(items, shard_chars):

        def batches(source: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in source:
                columns = list(zip(*_leaks_in(index.value, batch.column(1)), strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.float64()) for c in columns[2:])],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        parts.append(kept.mapInArrow(batches, "doc_id long, item_id long, score double, question_overlap double, "
                                              "answer_overlap double"))
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a test item, as ``find_leaks`` finds them.

    Rows are dropped where their text is read: each is judged by itself,
    whatever its doc_id.
    """
    at = docs.columns.index("text")
    for index in item_indexes(items):

        def clean(source: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in source:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, *_ in _leaks_in(index.value, batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
