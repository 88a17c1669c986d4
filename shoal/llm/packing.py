"""Training sequences without padding: documents cut into pieces of power-of-two lengths."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoal.sources.tables import read_table

END = 2  # id that closes every document
SLICE = 1_000_000  # characters tokenized, or ids sent on, at a time
KNOWN_WORDS, LONG_WORD = 2 ** 18, 64  # bounds of the memory for words' ids
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,\-./:;=?@^_~]*)")  # and the marks after it
BUCKET = 2 ** 58  # sequence numbers kept for each length


class WordIds(dict):
    """Little-endian 32-bit ids of words, each tokenized once while there is room to remember it.

    Runs of Latin letters, most words of most texts, go straight to the
    tokenizer's merges; its other steps would take ten times as long for them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer, self._merges = tokenizer, tokenizer.model
        self.apart = self._encode("a b") == self._encode("a") + self._encode("b") and self._encode("a\n") == self._encode("a")
        if self.apart:
            # what the merges get to see of a letter
            self._letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0]
                             for c in map(chr, range(256)) if LATIN_WORD.fullmatch(c)}

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        latin = LATIN_WORD.fullmatch(word)
        if latin:
            ids = array("I", [t.id for t in self._merges.tokenize(latin[1].translate(self._letters))]).tobytes()
            ids += self[latin[2]] if latin[2] else b""
        else:
            ids = self._encode(word)
        if len(word) < LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> np.ndarray:
        """Ids of a whole text, whose words are tokenized apart if no token reaches over a space or line break."""
        if not self.apart:
            return np.frombuffer(self._encode(text), dtype="<u4")
        text, at, found = text.replace("\n", " "), 0, []
        while at < len(text):
            end = text.find(" ", at + SLICE)
            end = len(text) if end < 0 else end
            found.append(b"".join(map(self.__getitem__, text[at:end].split(" "))))
            at = end + 1
        return np.frombuffer(b"".join(found), dtype="<u4")


@cache
def word_ids(described: str) -> WordIds:
    """The words that this process knows, for a tokenizer's description; later tasks go on with them."""
    return WordIds(Tokenizer.from_str(described))


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two: ``longest`` as often as it fits, then each smaller one at most once."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_file: str, longest: int = 4096) -> DataFrame:
    """Cut every row of ``docs`` (doc_id, text) into training sequences whose lengths are powers of two.

    Returns one row per sequence: doc_id, start (ids of the document before it),
    length, ids (binary, four little-endian bytes each), doc_tokens,
    sequence_id and offset. A sequence holds one piece of one document, so
    nothing is padded and no attention crosses documents; offset is always 0.
    Sequences of one length have numbers in one range of BUCKET, the shorter
    ones first, so that batches of equal length can be read off.

    ``longest`` is a power of two up to 2 ** 31. Every document ends with END: a
    null or empty text gives one sequence of that id alone. Repeated rows are
    packed each for themselves. Rows never leave their task, whose memory is
    that of one text and its ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    with open(tokenizer_file, encoding="utf-8") as file:  # here alone: executors may not have it
        described = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "bucket"]

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(described.value)
        rows, size = [], 0
        for batch in source:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(words.of_text(text.as_py() or ""), np.uint32(END)).astype("<u4", copy=False)
                start = 0
                for length in binary_lengths(len(ids), longest):
                    rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids), length.bit_length() - 1))
                    start, size = start + length, size + length
                    if size >= SLICE:
                        yield sent(rows)
                        rows, size = [], 0
        if rows:
            yield sent(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, start long, length long, ids binary, doc_tokens long, bucket long")
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens",
                         (F.col("bucket") * BUCKET + F.monotonically_increasing_id()).alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, from which a training job draws its batches."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole documents table as sequences of at most 4,096 tokens, with a checksum of each one's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
