import random

import xxhash

from shoal.llm import simhash


def slow_fingerprint(text):
    """Bit by bit, straight from the definition."""
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Components by comparing all pairs; prints maps doc_id to fingerprint."""
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: root(d) for d in prints}


def test_fingerprint_matches_definition():
    for text in [None, "", " \t\n", "one", "One TWO", "a b c", "É ß a b\x0bc d  e\nf", "x y z " * 300]:
        assert simhash.fingerprint(text.encode() if text is not None else None) == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(120)) for _ in range(12)]
    texts = [None, "", "one two", "ONE two"]
    for text in base:
        words = text.split()
        texts += [text, text]
        for _ in range(8):  # near copies: a word replaced here and there
            words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i + 7: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {d: v[0] for d, v in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: v[1] for d, v in got.items()} == slow_groups(prints)


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:40]:  # chains and clusters around some of them
        for _ in range(6):
            v ^= 1 << rng.randrange(64)
            v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.linked_fingerprints(signed).collect()]
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    assert {v: root(v) for v in values} == slow_groups({v: v for v in values})


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (9, "other words stand here", 3), (None, "a b c d", 4),
            (1, "quite another text", 5), (3, "and a third text here", 6), (None, "no name but its own text", 7), (None, "no name but its own text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[k] for k in (1, 3, 5, 6, 7)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
