"""Near-duplicate documents by SimHash fingerprints and an inverted index of their positional bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.components import connected_components
from shoal.llm.staging import staged
from shoal.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 65_536  # shingle hashes counted at a time, which bounds the memory of a very long text


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it set.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. Fewer words than a shingle form one; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(p), HASH_SEED) for p in parts], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; fp holds the 64 bits as a signed long."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, fp long")


def _links_in_list(members: np.ndarray, open_bytes: tuple[int, ...], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of one posting list: (member, smallest member it is joined to in the list).

    The members are equal in all but ``open_bytes``, so their remaining bits
    are looked up in a table over all values of those bytes: each member asks
    for every value within ``max_bits``, however long the list is.
    """
    low = np.zeros(len(members), dtype=np.int64)
    for place, byte in enumerate(open_bytes):
        low |= ((members >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.int64) << (8 * place)
    bits = range(8 * len(open_bytes))
    flips = np.array([0, *(sum(1 << b for b in c) for k in range(1, max_bits + 1) for c in combinations(bits, k))])
    where = np.full(1 << (8 * len(open_bytes)), -1, dtype=np.int32)
    where[low] = np.arange(len(members))
    near = where[low[:, None] ^ flips[None, :]]
    near = np.where(near < 0, np.arange(len(members))[:, None], near)
    label = np.arange(len(members))
    while True:
        lower = label[near].min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(members))
    return members[joined], members[label[joined]]


def linked_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect exactly those within ``max_bits`` bits.

    Two fingerprints that differ in at most ``max_bits`` bits share at least
    8 - ``max_bits`` of their eight positional bytes. The inverted index
    therefore has an entry for each set of that many positions with their
    bytes: whoever meets in a list has reached the guaranteed number of
    matches, and no pair below it is ever formed. The members of a list differ
    in ``max_bits`` bytes at most, which bounds its length; links are verified
    bit by bit and reduced to one per member, so that a large group of copies
    gives as many rows as it has members, not pairs.
    """
    if not 0 < max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: the length of a posting list grows with 256 ** max_bits")
    open_sets = list(combinations(range(8), max_bits))
    masks = [~sum(255 << (8 * b) for b in opened) & (2**64 - 1) for opened in open_sets]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    postings = values.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                             .alias("positions", "shared"))
    lists = postings.groupBy("positions", "shared").agg(F.collect_list("fp").alias("members")).where("size(members) > 1")

    def verify(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for positions, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sorted_members = np.sort(members.values.to_numpy()).view(np.uint64)
                ends.append(_links_in_list(sorted_members, open_sets[positions], max_bits))
            if ends:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([e[k] for e in ends]).view(np.int64)) for k in (0, 1)], ["a", "b"])

    return lists.select("positions", "members").mapInArrow(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; component_id is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like any other. A null doc_id is returned as it is and never
    becomes a component_id, unless its group has no other. Equal fingerprints
    are one node of the graph, so copies are never paired.
    """
    return _with_components(staged(fingerprints(docs, shingle_words), "fingerprints"), max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _with_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (doc_id, fp) with component, which no other group has, and component_id."""
    values = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "fingerprint-values")
    components = connected_components(linked_fingerprints(values, max_bits))
    named = (values.join(components, values.fp == components.node, "left")
             .select("fp", "first_doc", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    All columns stay as they are. Rows that share a doc_id, or have none, are told
    apart by their fingerprints: different texts stay, and of copies one does. A row without a doc_id
    only stays if its group has no other.
    """
    groups = staged(_with_components(staged(fingerprints(docs, shingle_words), "fingerprints"), max_bits), "near-duplicate-groups")
    shared = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    leaving = groups.where("doc_id <> component_id").select("doc_id").distinct()
    once = docs.where("doc_id IS NOT NULL").join(leaving.union(shared), "doc_id", "left_anti").select(*docs.columns)
    # few rows: their fingerprints are made again, as a doc_id doesn't tell which is whose
    doubtful = docs.join(shared, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
    rows = doubtful.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("binary").alias("text"))
    at = rows.columns.index("text")

    def marked(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(at)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["row", "fp"])

    found = rows.mapInArrow(marked, T.StructType([rows.schema["row"], T.StructField("fp", T.LongType())]))
    known = groups.select("fp", "component", "component_id").distinct()
    first = found.join(known, "fp").where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"])
    return once.unionByName(first.select("row.*"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
