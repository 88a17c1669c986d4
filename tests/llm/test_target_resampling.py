import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shoal.llm import target_resampling as t


def expected(docs, target, percent, least, size, longest, seed=2024):
    """The whole draw in plain Python."""
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % size for n in range(1, longest + 1)
                            for i in range(len(words) - n + 1)]

    source, aim = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    total, aims = source.total() + size, aim.total() + size
    rows = []
    for doc, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * total / ((source[b] + 1) * aims))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = fit[:percent * len(fit) // 100]
    return Counter(r + (k,) for k, r in enumerate(drawn, 1)) + (Counter(r + (None,) for r in rows) - Counter(r + (None,) for r in drawn))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_slow_one(spark, monkeypatch, longest):
    monkeypatch.setattr(t, "SLICE", 40)  # texts are read in slices
    monkeypatch.setattr(t, "KNOWN_FEATURES", 20)
    rng = random.Random(4)
    words = ["The", "river", "Ünder", "x9", "漢字", "a-b", "(c)", "STONE\n", "\x00"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(120)]
    docs += [docs[7]] * 5 + [(None, "river " * 30), (None, "river " * 30), (500, None), (501, ""), (-3, docs[9][1])]
    target = ["the river and the stone", None, "x9 x9"]
    got = t.resample(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(7),
                     spark.createDataFrame([(x,) for x in target], "text string"), percent=30, least_words=5, buckets=50, longest=longest)
    assert Counter(tuple(r) for r in got.collect()) == expected(docs, target, 30, 5, 50, longest)


def test_cutoff_among_ties_and_with_a_coarse_sketch(spark):
    rng = random.Random(5)
    rows = [(rng.choice([5, 5, 5, 5, rng.randint(0, 9)]), i) for i in range(500)] + [(5, None), (5, 3), (5, 3)]
    scores = spark.createDataFrame(rows, "score long, doc_id long").cache()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    for accuracy in (3, 1000):
        for k in (1, 40, 250, len(rows)):
            assert t.find_cutoff(scores, k, len(rows), accuracy) == ordered[k - 1]


def test_target_like_documents_are_drawn(spark):
    rng = random.Random(6)
    kinds = ["tree river stone cloud".split(), "zxq vkw jqz xvv".split()]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(50))) for i in range(200)], "doc_id long, text string")
    drawn = t.resample(docs, spark.createDataFrame([("river stone tree cloud " * 50,)], "text string"), percent=40).where("rank > 0").collect()
    assert len(drawn) == 80 and sum(r.doc_id % 2 == 0 for r in drawn) > 70


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert t.resample(empty, some).count() == 0
    assert [(r.weight, r["rank"]) for r in t.resample(some, empty, percent=100).collect()] == [(t.log_gains(*_counts())[0], 1)]


def _counts():
    import numpy as np
    source = np.zeros(10_000, dtype=np.int64)
    source[0] = 30
    return source, np.zeros_like(source)
