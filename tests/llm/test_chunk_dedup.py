import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import chunk_dedup as c


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_hash_rolls():
    data = np.frombuffer(random.Random(1).randbytes(500), dtype=np.uint8)
    rolling, expected = 0, []
    for byte in data.tolist():
        rolling = (rolling * 2 + int(c._GEAR[byte])) % 2**32
        expected.append(rolling)
    assert c.gear_hashes(data).tolist() == expected


def test_chunks_cover_texts_and_resist_shifts():
    rng = random.Random(2)
    for text in [prose(rng, 900), "é" * 5000, "x", "a" * 9000, ""]:
        data = text.encode()
        ends = c.chunk_ends(np.frombuffer(data, dtype=np.uint8))
        parts = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        assert b"".join(parts) == data and all(p.decode() and len(p) <= c.MOST for p in parts)
    data = prose(rng, 900).encode()
    cut = lambda d: {d[a:b] for e in [c.chunk_ends(np.frombuffer(d, dtype=np.uint8))] for a, b in zip([0, *e], e, strict=False)}
    assert len(cut(data) - cut(data[:700] + b"put in" + data[700:])) <= 6


def test_later_copies_go(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 80)} {passage} {prose(rng, 40)}", 1) for i in range(20)]
    rows += [(50 + i, prose(rng, 100), 1) for i in range(20)]
    rows += [(80, None, 1), (81, "", 1), (82, rows[25][1], 1), (82, rows[25][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = {r.doc_id: r for r in c.drop_repeated_passages(docs).collect()}
    texts = {d: t or "" for d, t, _ in rows}
    middle = passage[130:-130]
    assert got[0].text == texts[0] and got[0].n_repeated > 100
    for i in range(1, 20):
        assert middle not in got[i].text and got[i].text.startswith(texts[i][:200]) and got[i].text.endswith(texts[i][-60:])
        assert got[i].n_removed == len(texts[i].encode()) - len(got[i].text.encode())
    assert all(got[50 + i].text == texts[50 + i] for i in range(20)) and got[82].text == "" and got[80].n_bytes == 0
    assert c.drop_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [None, 7])
def test_texts_with_the_same_or_no_id_are_told_apart(spark, shared):
    rng = random.Random(4)
    passage, clean = prose(rng, 200), prose(rng, 200)
    doc_id = F.lit(shared).cast("long")
    key = F.xxhash64(doc_id, "text").bitwiseAND(2**c.KEY_BITS - 1)
    copy = spark.createDataFrame([(shared, passage + " end")], "doc_id long, text string")
    wanted = copy.select(key).first()[0]
    other = spark.range(8_000_000).select(F.concat(F.lit(clean), "id").alias("text")).where(key == wanted).first().text
    docs = spark.createDataFrame([(1, passage), (shared, other)], "doc_id long, text string").union(copy)
    got = c.drop_repeated_passages(docs).collect()
    assert len(got) == 3 and {r.text for r in got if not r.n_removed} == {passage, other}


def plain_removal(texts):
    """Texts by id without repeated passages, found chunk by chunk in plain Python."""
    places = {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        ends = c.chunk_ends(np.frombuffer(data, dtype=np.uint8))
        for a, b in zip([0, *ends], ends, strict=False):
            places.setdefault(data[a:b], []).append((i, a, b))
    gone = {i: bytearray(len(t.encode())) for i, t in texts.items()}
    for found in places.values():
        for i, a, b in found[1:]:
            gone[i][a:b] = b"\1" * (b - a)
    kept = {}
    for i, text in texts.items():
        short = re.sub(rb"\x01+", lambda m: m[0] if len(m[0]) >= c.LEAST_REMOVED else bytes(len(m[0])), bytes(gone[i]))
        kept[i] = bytes(x for x, out in zip(text.encode(), short, strict=True) if not out).decode()
    return kept


def test_equals_a_plain_removal(spark):
    rng = random.Random(6)
    passages = [prose(rng, rng.randint(5, 120)) for _ in range(12)]
    texts = {i: " ".join(rng.choice([rng.choice(passages), prose(rng, 30)]) for _ in range(rng.randint(0, 8))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in c.drop_repeated_passages(docs).collect()}
    assert got == plain_removal(texts) and got != texts
