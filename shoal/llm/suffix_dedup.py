"""Removes byte strings that repeat anywhere in a corpus, found by suffix arrays over shards of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.anchors import anchor_runs, gram_hashes
from shoal.llm.staging import staged
from shoal.sources.tables import read_table

WINDOW = 400  # bytes of the shortest string that counts as repeated
SHARD_BYTES = 30_000  # of text in one suffix array, plus one anchor's blocks; small arrays stay in the CPU's cache
SHARD_BLOCKS = 4096  # blocks of one anchor in one suffix array; more are spread over several


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` sorted by the ``depth`` bytes from each on, equal ones by position, and which are in one group
    with the one before.

    Larsson-Sadakane refinement: a suffix's rank is the place of its group in
    the order so far. Each round sorts groups by the ranks one depth further on,
    which doubles the depth, and leaves alone the suffixes that are alone in
    theirs.
    """
    size = len(data)
    ranks = np.zeros(size + depth, dtype=np.uint64)
    packed = np.append(data, np.zeros(8, dtype=np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed[:-width] << np.uint64(8 * width) | packed[width:]
    active, keys, known = np.arange(size), packed[:size], 8
    ranks[:size] = 1
    first = True
    while True:
        order = np.argsort(keys, kind="stable")
        sorted_keys, at = keys[order], np.arange(len(order))
        opens = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        part = np.maximum.accumulate(np.where(opens, at, 0))
        if first:
            new, first = part + 1, False
        else:
            group = sorted_keys >> np.uint64(32)
            of_group = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), at, 0))
            new = group.astype(np.int64) + part - of_group
        active = active[order]
        ranks[active] = new
        alone = opens & np.append(opens[1:], True)
        active = active[~alone]
        if 2 * known > depth or not len(active):
            break
        keys = ranks[active] << np.uint64(32) | ranks[active + known]
        known *= 2
    final = ranks[starts] << np.uint64(32) | ranks[starts + max(0, depth - known)]
    order = np.argsort(final, kind="stable")
    return starts[order], np.append(False, np.diff(final[order]) == 0)[:len(order)]


def common_prefixes(data: np.ndarray, starts: np.ndarray, others: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that the suffixes at ``starts`` (ascending) have in common with those at ``others``.

    Kasai's rule: if two suffixes share n bytes, those that start one byte
    later share n - 1 at least. Pairs that move along together therefore form
    one comparison, which reads each byte once.
    """
    shared = np.zeros(len(starts), dtype=np.int64)
    shift = starts - others
    opens = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(shift) != 0))[:len(starts)])
    lengths = np.diff(np.append(opens, len(starts))) + limit - 1
    for some in np.split(np.arange(len(opens)), np.flatnonzero(np.diff(np.cumsum(lengths) // 1_000_000)) + 1):
        if not len(some):
            continue
        size = lengths[some]
        begin = np.cumsum(size) - size
        at = np.repeat(starts[opens[some]] - begin, size) + np.arange(size.sum())
        ends = np.flatnonzero(data[at] != data[at - np.repeat(shift[opens[some]], size)])
        runs = size - limit + 1
        inside = np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        ends = np.append(ends, len(at) + limit)[np.searchsorted(ends, inside)]
        shared[opens[some[0]]:opens[some[0]] + runs.sum()] = np.minimum(ends - inside, limit)
    return shared


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of every run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(a, b - 1) for a, b in edges.reshape(-1, 2).tolist()]


def _window_hashes(data: np.ndarray, window: int) -> np.ndarray:
    grams = gram_hashes(data)
    mixed = np.zeros(len(data) - window + 1, dtype=np.uint64)
    for at in [*range(0, window - 32, 32), window - 32]:  # grams of 32 bytes that cover the window
        mixed = (mixed ^ grams[at:at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _search_shard(blocks: list[tuple], window: int) -> pa.RecordBatch:
    """Which windows of each block (anchor, shards, digest, bytes) start twice or more in this shard."""
    data = np.frombuffer(b"".join(b[3] for b in blocks), dtype=np.uint8)
    sizes = np.array([len(b[3]) for b in blocks])
    begins, windows = np.cumsum(sizes) - sizes, sizes - window + 1
    starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    order, grouped = suffix_order(data, starts, window)
    pairs = np.flatnonzero(grouped)
    pairs = pairs[np.argsort(order[pairs])]
    pairs = pairs[common_prefixes(data, order[pairs], order[pairs - 1], window) >= window]
    later = np.zeros(len(data), dtype=bool)  # an equal window stands before it in the order
    later[order[pairs]] = True
    repeated = later.copy()
    repeated[order[pairs - 1]] = True
    spans, keys = [], []
    for (_, shards, _, text), a, n in zip(blocks, begins.tolist(), windows.tolist(), strict=True):
        spans.append([{"first": x, "last": y} for x, y in _runs(repeated[a:a + n])])
        keys.append(None if shards == 1 else np.where(
            later[a:a + n], 0, _window_hashes(np.frombuffer(text, dtype=np.uint8), window)).astype(np.uint64).view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array([b[0] for b in blocks], pa.int64()), pa.array([b[1] for b in blocks], pa.int64()),
         pa.array([b[2] for b in blocks], pa.int64()), pa.array(spans, _SPANS), pa.array(keys, pa.list_(pa.int64()))],
        ["anchor", "shards", "digest", "spans", "keys"])


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_SPANS_SQL = "spans array<struct<first: int, last: int>>"


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, anchor, digest, first, last): runs of windows that share an anchor, with a digest of their bytes."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows, columns = [], [[], [], [], []]
            for row, text in enumerate(batch.column(2)):
                data = text.as_buffer()
                if data is None or data.size < window:
                    continue
                first, last, _, grams = anchor_runs(np.frombuffer(data, dtype=np.uint8), window)
                view = memoryview(data)
                digests = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b + window])
                                       for a, b in zip(first.tolist(), last.tolist(), strict=True)),
                                      dtype=np.uint64, count=len(first))
                rows.append(np.full(len(first), row))
                for column, values in zip(columns, (grams.view(np.int64), digests.view(np.int64), first, last), strict=True):
                    column.append(values)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(np.concatenate(c)) for c in columns)],
                    ["doc_id", "text_key", "anchor", "digest", "first", "last"])

    return docs.select("doc_id", "text_key", F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, text_key long, anchor long, digest long, first long, last long")


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left.doc_id.eqNullSafe(right.doc_id) & (left.text_key == right.text_key)


def _search(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(anchor, shards, digest, spans, keys): suffix arrays over the bytes of the ``wanted`` blocks."""

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for text, blocks in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                view = memoryview(text.as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([b[c] for b in blocks], pa.int64()) for c in ("anchor", "shards", "digest")),
                     pa.array([bytes(view[b["first"]:b["last"] + window]) for b in blocks], pa.binary())],
                    ["anchor", "shards", "digest", "data"])

    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, None
        for batch in source:
            for anchor, shards, shard, digest, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (anchor, shard) != seen[:2] and (size > SHARD_BYTES or anchor == seen[0]):
                    yield _search_shard(held, window)
                    held, size = [], 0
                if (anchor, shard, digest) != seen:  # a repeated row of the documents gives its blocks twice
                    held.append((anchor, shards, digest, data))
                    size += len(data)
                seen = (anchor, shard, digest)
        if held:
            yield _search_shard(held, window)

    lists = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(
        F.struct("anchor", "shards", "digest", "first", "last")).alias("blocks"))
    texts = docs.join(lists, _same_text(docs, lists)).select(docs.text.cast("binary"), "blocks").mapInArrow(
        cut, "anchor long, shards long, digest long, data binary")
    shard = F.pmod("digest", "shards").alias("shard")
    return (texts.select("anchor", "shards", shard, "digest", "data").repartition("anchor", "shard")
            .sortWithinPartitions("anchor", "shard", "digest")
            .mapInArrow(search, f"anchor long, shards long, digest long, {_SPANS_SQL}, keys array<long>"))


def _merge_shards(found: DataFrame) -> DataFrame:
    """(anchor, digest, spans): windows of anchors with several shards that start in more than one of them.

    Every shard gives each of its different windows once. They are dealt out by
    their key, so that no task gets more than a shard's share, and the keys of
    each shard are sought in those of the others by binary search.
    """

    def merge(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for anchor, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys, digests, places = (entries.values.field(i).to_numpy() for i in range(3))
                ordered = np.sort(keys)
                twice = np.searchsorted(ordered, keys, "right") - np.searchsorted(ordered, keys, "left") > 1
                n = int(twice.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array(digests[twice]),
                     pa.array([[{"first": p, "last": p}] for p in places[twice].tolist()], _SPANS)],
                    ["anchor", "digest", "spans"])

    windows = found.where("shards > 1").select("anchor", "shards", "digest", F.posexplode("keys").alias("place", "key"))
    dealt = windows.where("key <> 0").groupBy("anchor", F.pmod(F.xxhash64("key"), "shards").alias("share")).agg(
        F.collect_list(F.struct("key", "digest", "place")).alias("entries"))
    return dealt.select("anchor", "entries").mapInArrow(merge, f"anchor long, digest long, {_SPANS_SQL}")


def repeated_spans(docs: DataFrame, window: int = WINDOW, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(doc_id, text_key, spans): where windows of ``window`` bytes start in a text that start anywhere else, too.

    ``docs`` has doc_id, text and text_key, a hash of the text. Windows fall
    into blocks by an anchor that their own bytes choose, so equal windows have
    equal anchors. A block that occurs twice as a whole is repeated, and one
    whose anchor is nowhere else is not. Only the rest, one copy of each, goes
    to the suffix arrays, sharded by anchor; an anchor of over ``shard_blocks``
    different blocks is spread over several shards, which are merged after.
    """
    blocks = staged(_blocks(docs, window), "text-blocks")
    kinds = staged(blocks.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "first", "last")).alias("at")), "text-block-kinds")
    shared = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / shard_blocks).cast("long").alias("shards"),
                                         F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(shared, "anchor").select("at.*", "anchor", "shards", "digest")
    found = staged(_search(docs, wanted, window), "text-block-search")
    partly = found.select("anchor", "digest", "spans").unionByName(_merge_shards(found)).where("size(spans) > 0")
    whole = kinds.where("n > 1").select("anchor", "digest", F.lit(None).cast(_SPANS_SQL.partition(" ")[2]).alias("spans"))
    once = partly.join(kinds.where("n = 1").select("anchor", "digest"), ["anchor", "digest"])
    spans = F.coalesce("spans", F.array(F.struct(F.lit(0).alias("first"), (F.col("last") - F.col("first")).cast("int").alias("last"))))
    begin = F.col("first")
    placed = blocks.join(whole.unionByName(once), ["anchor", "digest"]).select(
        "doc_id", "text_key", F.transform(spans, lambda s: F.struct(
            (begin + s["first"]).alias("first"), (begin + s["last"]).alias("last"))).alias("spans"))
    return placed.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` is the text's UTF-8 without each byte that a string of ``window``
    bytes covers which also starts anywhere else in the corpus, the same text
    included. Strings are judged on the input: of two equal texts nothing stays
    if they have a window's length. Null texts count as empty.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py()
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edges, first, 1)
                np.add.at(edges, last + window, -1)
                covered = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~covered].tobytes()
                rows.append((len(data), len(data) - len(kept), len(_runs(covered)), kept))
            n_bytes, removed, runs, kept = zip(*rows, strict=True) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    spans = repeated_spans(texts, window, shard_blocks)
    return texts.join(spans, _same_text(texts, spans), "left").select(
        texts.doc_id, texts.text.cast("binary"), "spans").mapInArrow(
        batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_array_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings leaves of every document, as a digest."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
