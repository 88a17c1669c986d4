"""Cross-entropy difference: how much better a target language model predicts a document than a background one."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.tables import read_table

PIECE = 1_000_000  # characters read at a time, which bounds the memory of a long text
BLOCK = 8_000_000  # characters of the texts that are counted and scored together; larger blocks send fewer word pairs
FREQUENT = 255  # occurrences from which on a count takes nine bytes instead of one
KEY_BITS = 52  # of the numbers that stand for words and word pairs in the models
DROPPED = np.uint64(64 - KEY_BITS)
START = np.uint64(0)  # stands before a text's first word
START_WORD = np.array([START])
BASE = 0x9E3779B97F4A7C17  # of the words' polynomial hash; odd, so that it has an inverse

SPACE, LETTER, SINGLE = 0, 1, 2
#: scripts that put no spaces between words; each of their characters counts as a word
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and 64-bit number of every code point; white space has number zero."""
    kinds = np.full(0x110000, SINGLE, dtype=np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isspace():
            kinds[code] = SPACE
        elif c.isalnum() or unicodedata.category(c)[0] == "M":
            kinds[code] = LETTER
    for first, last in _UNSPACED:
        kinds[first:last + 1][kinds[first:last + 1] == LETTER] = SINGLE
    numbers = np.random.default_rng(11).integers(1, 2 ** 64, 0x110000, dtype=np.uint64)
    numbers[kinds == SPACE] = 0
    return kinds, numbers


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of 0 to 2 ** bits - 1, and the inverses, modulo 2 ** 64."""
    found = []
    for base in (BASE, pow(BASE, -1, 2 ** 64)):
        factors = np.full(2 ** bits, base, dtype=np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors, dtype=np.uint64))
    return found[0], found[1]


def word_hashes(text: str) -> Iterator[np.ndarray]:
    """The 64-bit hashes of a text's words, in order and a piece at a time.

    A word is a run of letters and digits in lower case, or any other visible character.
    """
    kind_of, number_of = _characters()
    text = text.lower()
    at, size = 0, PIECE
    while at < len(text):
        codes = np.frombuffer(text[at:at + size].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = kind_of[codes]
        begins = kinds != SPACE
        begins[1:] &= (kinds[1:] == SINGLE) | (kinds[:-1] != LETTER)
        starts, end = np.flatnonzero(begins), len(codes)
        if at + end < len(text) and len(starts):  # the last word may go on after this piece
            if len(starts) == 1:
                size *= 2
                continue
            end, starts = int(starts[-1]), starts[:-1]
        if len(starts):
            powers, inverses = _powers(max(12, (end - 1).bit_length()))
            yield np.add.reduceat(number_of[codes[:end]] * powers[:end], starts) * inverses[starts]
        at, size = at + end, PIECE


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit number for each pair of words."""
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ words


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often the value at each place occurs."""
    _, where, n = np.unique(values, return_inverse=True, return_counts=True)
    return n.astype(np.int32)[where]


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values in order, a place of each, and every place's rank among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    ranks = np.empty(len(values), dtype=np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], order[new], ranks


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, all first bytes before all second ones: high bytes are zeros, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def packed_counts(counts: np.ndarray) -> list[bytes]:
    """A byte for each count, and the whole of those that are FREQUENT or more."""
    return [np.minimum(counts, FREQUENT).astype(np.uint8).tobytes(), counts[counts >= FREQUENT].astype(np.int64).tobytes()]


def unpacked_counts(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(small, dtype=np.uint8).astype(np.int64)
    counts[counts == FREQUENT] = np.frombuffer(large, dtype=np.int64)
    return counts


#: what blocks of texts and parts of the models send each other: sorted keys, counts in their order, parts of kinds, and sums
LETTER_TYPE = "block int, part int, keys binary, counts array<binary>, kinds binary, sums array<double>"
_LETTER = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.list_(pa.binary())),
                     ("kinds", pa.binary()), ("sums", pa.list_(pa.float64()))])


def letters(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _LETTER.types, strict=True)], schema=_LETTER)


def to_parts(block: int, parts: int, keys: np.ndarray, counts: list[np.ndarray], kinds: np.ndarray | None = None,
             sums: list[float] | None = None) -> pa.Table:
    """A letter to each part of a model, with the keys in its range, if any."""
    ends = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(2 ** KEY_BITS // parts))
    rows = []
    for part, (start, end) in enumerate(zip([0, *ends], [*ends, len(keys)], strict=True)):
        rows.append((block, part, packed_keys(keys[start:end]), [b for c in counts for b in packed_counts(c[start:end])],
                     None if kinds is None else kinds[start:end].astype(np.float32).tobytes(), sums))
    return letters(rows)


def opened(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The counts and the parts of kinds in some letters, one letter after another."""
    columns = zip(*table["counts"].to_pylist(), strict=True)
    counts = [np.concatenate([*map(unpacked_counts, small, large)]) for small, large in zip(columns, columns, strict=True)]
    return counts, np.frombuffer(b"".join(k or b"" for k in table["kinds"].to_pylist()), dtype=np.float32)


def kinds_of(counts: np.ndarray, share: float) -> np.ndarray:
    """How many of the things with these counts a random ``share`` of the texts has, one by one."""
    return 1 - (1 - share) ** counts


class Block:
    """The words of some texts, one after another, and the different words and word pairs among them."""

    def __init__(self, rows: pa.Table) -> None:
        texts, ids = rows.filter(rows["is_text"]), rows.filter(pc.invert(rows["is_text"]))["doc_id"]
        self.number = rows["block"][0].as_py()
        self.doc_ids = texts["doc_id"]
        self.is_target = pc.is_in(self.doc_ids, value_set=ids.combine_chunks()).to_numpy()
        found = [[START_WORD, *word_hashes(t.as_py() or "")] for t in texts["text"]]
        self.sizes = np.array([sum(map(len, f)) - 1 for f in found], dtype=np.int64)
        self.all = np.concatenate([START_WORD[:0], *(words for f in found for words in f)])
        starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.at = np.delete(np.arange(len(self.all)), starts)  # places of words, without the starts of texts
        self.lasts = starts + self.sizes
        self.doc = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.chosen = self.is_target[self.doc]
        self.pairs, self.pair_at, self.pair = ranked(pair_keys(self.all[self.at - 1], self.all[self.at]) >> DROPPED)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The different words, START among them, and the rank of each place's word."""
        words, _, ranks = ranked(self.all >> DROPPED)
        return words, ranks

    def counts(self, ranks: np.ndarray, chosen: np.ndarray, size: int) -> list[np.ndarray]:
        """Occurrences of each rank in target texts and in all."""
        return [np.bincount(ranks[chosen], minlength=size), np.bincount(ranks, minlength=size)]

    def own(self) -> list[np.ndarray]:
        """How often each word's text has its pair, the word and the word before."""
        ranks, ends = self.words[1], np.cumsum(self.sizes)
        pair = [occurrences(self.pair[end - n:end]) for n, end in zip(self.sizes, ends, strict=True)]
        word = [occurrences(ranks[end - n:end + 1]) for n, end in zip(self.sizes, self.lasts, strict=True)]
        pair, word = (np.concatenate([np.zeros(0, dtype=np.int32), *parts]) for parts in (pair, word))
        # the last word of a text stands before one word less
        return [pair, word[self.at], word[self.at - 1] - (ranks[self.at - 1] == ranks[self.lasts[self.doc]])]


def model_losses(counts: list[np.ndarray], own: list[np.ndarray], is_in: np.ndarray | bool, share: float,
                 totals: tuple[float, float], even: float) -> np.ndarray:
    """Negative log chances of words after the ones before them, without the document that asks.

    ``counts`` are those of the pair, its word, the word before and the kinds
    that follow it; ``own`` the first three within the document, which are taken
    out if it ``is_in`` the model.

    Witten-Bell smoothing: the chance after a word is mixed with the word's
    chance anywhere, the more so the more different words follow; that one with
    equal chances for all words of all texts. The background model is the one
    expected of a random part of the texts as large as the target: with a share
    s of them, n occurrences count as s * n, and as 1 - (1 - s) ** n different ones.
    """
    # the models' counts have single precision
    pair, word, before = (np.maximum((share * n).astype(np.float32) - share * np.where(is_in, o, 0), 0.0)
                          for n, o in zip(counts[:3], own, strict=True))
    n, kinds = totals
    anywhere = (word + kinds * even) / (n + kinds) if n + kinds else np.full(len(word), even)
    return -np.log(np.where(before > 1e-9, (pair + counts[3] * anywhere) / np.maximum(before + counts[3], 1e-9), anywhere))


def send_pairs(parts: int, rows: pa.Table) -> pa.Table:
    """A block's different word pairs and their counts."""
    block = Block(rows)
    return to_parts(block.number, parts, block.pairs, block.counts(block.pair, block.chosen, len(block.pairs)))


def add_letters(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Where the letters to a part of a model end in a row of all their keys, and from ``ranked`` the different keys, a place
    of each and the ranks; then the sums of the counts and the kinds of each different key."""
    found = [unpacked_keys(k) for k in table["keys"].to_pylist()]
    keys, at, ranks = ranked(np.concatenate(found))
    counts, kinds = opened(table)
    sums = [np.bincount(ranks, c, len(keys)).astype(np.int64) for c in counts]
    return np.cumsum([len(f) for f in found]), keys, at, ranks, sums, np.bincount(ranks, kinds, len(keys)) if len(kinds) else kinds


def answers(table: pa.Table, ends: np.ndarray, counts: list[np.ndarray], kinds: np.ndarray | None, sums: list[float]) -> pa.Table:
    """Each letter's answer: ``counts`` and ``kinds`` of its keys in their order, and the ``sums`` of this part."""
    return letters([(block, part, None, [b for c in counts for b in packed_counts(c[start:end])],
                     None if kinds is None else kinds[start:end].astype(np.float32).tobytes(), sums)
                    for block, part, start, end in zip(table["block"].to_pylist(), table["part"].to_pylist(), [0, *ends[:-1]], ends, strict=True)])


def count_pairs(table: pa.Table) -> pa.Table:
    """Counts of word pairs in target texts and in all; each pair is marked in one of the letters that have it."""
    ends, _, at, ranks, sums, _ = add_letters(table)
    marks = np.zeros(len(ranks), dtype=np.int64)
    marks[at] = 1
    return answers(table, ends, [*(s[ranks] for s in sums), marks], None, [float(s.sum()) for s in sums])


def pair_answers(table: pa.Table) -> tuple[list[np.ndarray], float]:
    """Counts and marks of a block's word pairs, and the target's share of all words."""
    target, background = np.sum(table["sums"].to_pylist(), axis=0)
    return opened(table)[0], (target or background or 1) / (background or 1)


def send_words(parts: int, rows: pa.Table, answered: pa.Table) -> pa.Table:
    """A block's different words: their counts, how often they end a text, and how many of the marked pairs they begin."""
    block = Block(rows)
    (target, background, marks), share = pair_answers(answered.sort_by("part"))
    words, ranks = block.words
    before = ranks[block.at - 1][block.pair_at]
    kinds = [np.bincount(before, marks * k, len(words)) for k in (target > 0, kinds_of(background, share))]
    full = block.sizes > 0
    starts = np.delete(np.arange(len(block.all)), block.at)[full]
    places = np.append(block.at, starts)
    chosen = np.append(block.chosen, block.is_target[full])
    return to_parts(block.number, parts, words, [*block.counts(ranks[places], chosen, len(words)), *block.counts(
        ranks[block.lasts[full]], block.is_target[full], len(words)), kinds[0].astype(np.int64)], kinds[1], [share])


def count_words(table: pa.Table) -> pa.Table:
    """The same of all blocks together, and the number of different words in all texts and in each model."""
    ends, keys, _, ranks, sums, kinds = add_letters(table)
    words = (keys != START) & (sums[1] > 0)
    share = table["sums"][0].as_py()[0]
    totals = [words.sum(), (sums[0][words] > 0).sum(), kinds_of(sums[1][words], share).sum(), sums[0][words].sum(), sums[1][words].sum()]
    return answers(table, ends, [s[ranks] for s in sums], kinds[ranks] if len(kinds) else kinds, [*map(float, totals)])


def score_block(rows: pa.Table, answered: pa.Table) -> pa.Table:
    """Mean losses of a block's texts."""
    is_words = pc.equal(pc.list_value_length(answered["sums"]), 5)
    (target, background, _), share = pair_answers(answered.filter(pc.invert(is_words)).sort_by("part"))
    of_words = answered.filter(is_words).sort_by("part")
    (*counts, target_kinds), background_kinds = opened(of_words)
    different, *kinds, in_target, in_all = np.sum(of_words["sums"].to_pylist(), axis=0)
    block = Block(rows)
    own, word = block.own(), block.words[1][block.at]
    before = block.words[1][block.at - 1]
    columns = {"doc_id": block.doc_ids, "n_tokens": pa.array(block.sizes)}
    for name, pair, n, ends, follow, part, total, is_in in (
            ("target", target, counts[0], counts[2], target_kinds, 1.0, (in_target, kinds[0]), block.chosen),
            ("background", background, counts[1], counts[3], background_kinds, share, (share * in_all, kinds[1]), True)):
        losses = model_losses([pair[block.pair], n[word], (n - ends)[before], follow[before].astype(np.float64)], own, is_in, part, total,
                              1 / max(different, 1))
        means = np.bincount(block.doc, losses, len(block.sizes)) / np.maximum(block.sizes, 1)
        columns[f"{name}_loss"] = pa.array(means, mask=block.sizes == 0)
    return pa.table(columns)


def score_texts(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, difference) for every row of ``docs`` (doc_id, text).

    The target model is counted over the documents in ``target_ids`` (doc_id), the
    background model over all. Both predict each word from the one before,
    with all words of all texts as vocabulary, the same smoothing and the same
    size, so that losses differ by what the texts say, not by how much of them
    there is. A document's own words are taken out of the counts that score it,
    so that being in the target doesn't help it. ``difference`` is the mean of
    target minus background loss per word: the lower, the closer to the
    target. Texts without words have null losses; without any target text its
    model gives equal chances.

    The models are spread over parts by ranges of keys. A block of texts sends its
    different word pairs, then its words, to these parts once, in order, and gets back
    only their counts in the same order. Every part answers every block, so
    the answers also bring the sums over all parts.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1
    pair_parts, word_parts = blocks // 2 + 1, blocks // 8 + 1  # a block has several times more different pairs than words
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(blocks)).cast("int").alias("block")
    rows = [docs.select(F.col("doc_id").cast("long"), "text", F.lit(True).alias("is_text")),
            target_ids.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(False).alias("is_text")).where(
                "doc_id IS NOT NULL")]
    # the three steps that read a block's texts share one shuffle, as do the two that read the answers about its pairs
    texts = rows[0].unionByName(rows[1]).select(block, "*").repartition(blocks, "block")
    by_block = texts.groupBy("block")

    pairs = by_block.applyInArrow(lambda t: send_pairs(pair_parts, t), LETTER_TYPE).repartition(
        pair_parts, "part").groupBy("part").applyInArrow(count_pairs, LETTER_TYPE).repartition(blocks, "block")
    words = by_block.cogroup(pairs.groupBy("block")).applyInArrow(lambda t, a: send_words(word_parts, t, a), LETTER_TYPE).repartition(
        word_parts, "part").groupBy("part").applyInArrow(count_words, LETTER_TYPE).repartition(blocks, "block")
    scored = by_block.cogroup(pairs.union(words).groupBy("block")).applyInArrow(
        score_block, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole documents table against its documents labelled as good and not toxic."""
    good = read_table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return score_texts(read_table(spark, root, "documents"), good)
