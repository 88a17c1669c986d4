import random

import numpy as np
import pytest

from shoal.llm import suffix_dedup as s


def slow_removal(texts, window):
    """(kept bytes, removed runs) per text, by looking at every window."""
    seen = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - window + 1):
            seen.setdefault(t[i:i + window], []).append((k, i))
    covered = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                covered[k][i:i + window] = b"\1" * window
    return [(bytes(b for b, c in zip(t, x, strict=True) if not c), len(bytes(x).replace(b"\0", b" ").split()))
            for t, x in zip(texts, covered, strict=True)]


def test_order_and_prefixes():
    rng = random.Random(2)
    data = bytes(rng.choice(b"ab") for _ in range(3000)) * 2 + b"a" * 500
    array = np.frombuffer(data, dtype=np.uint8)
    for depth in (40, 64, 100):
        starts = np.array([i for i in range(len(data) - depth) if i % 5])
        order, grouped = s.suffix_order(array, starts, depth)
        assert order.tolist() == sorted(starts.tolist(), key=lambda i: (data[i:i + depth], i))
        assert grouped.tolist() == [k > 0 and data[i:i + depth] == data[order[k - 1]:order[k - 1] + depth]
                                    for k, i in enumerate(order)]
        places = np.argsort(order[1:]) + 1
        shared = s.common_prefixes(array, order[places], order[places - 1], depth)
        for a, b, n in zip(order[places], order[places - 1], shared, strict=True):
            assert n == next((k for k in range(depth) if data[a + k] != data[b + k]), depth)


@pytest.mark.parametrize("shard_blocks", [4096, 2])
def test_matches_every_window(spark, shard_blocks):
    rng, window = random.Random(4), 80
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, copied = prose(140), prose(900)
    texts = [None, "", "x" * 79, "y" * 80, "z" * 300, "ab" * 200, copied, copied, prose(1500), passage * 3]
    for n in range(12):
        near = list(copied)
        for _ in range(4):
            near[rng.randrange(900)] = "#"
        texts.append("".join(near))
        texts.append(prose(rng.randrange(200)) + passage[n:140 - n] + prose(50) + passage[:79 + n % 3])
    docs = spark.createDataFrame([*enumerate(texts), (0, None), (6, copied), (None, copied)], "doc_id long, text string")
    data = [(t or "").encode() for t in texts] + [b"", copied.encode(), copied.encode()]
    expected = slow_removal(data, window)
    got = {}
    for row in s.remove_repeats(docs, window, shard_blocks).collect():
        got.setdefault(row.doc_id, []).append((bytes(row.kept), row.n_spans, row.n_bytes))
        assert row.n_removed == row.n_bytes - len(row.kept)
    assert len(got[0]) == 2 and len(got[6]) == 2 and len(got[None]) == 1
    for k, (kept, spans) in enumerate(expected[:len(texts)]):
        assert got[k][0] == (kept, spans, len(data[k])), k


def test_empty_table(spark):
    assert s.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
