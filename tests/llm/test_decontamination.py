import random

import numpy as np

from shoal.llm import decontamination as m


def slow_scores(index, said):
    """Every item's score, without bounds."""
    ids = {index.terms[w] for w in said if w in index.terms}
    return [sum(x for t, x in item.weights.items() if t in ids) for item in index.items]


def made_up(rng, n):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(n))


def test_no_passage_above_the_threshold_is_skipped():
    rng = random.Random(3)
    items = [(i, made_up(rng, rng.randint(5, 40)), made_up(rng, 4)) for i in range(60)]
    for threshold in (0.3, 0.6):
        index, reached = m.ItemIndex(items, threshold), 0
        words = m.words_of(" ".join(made_up(rng, 30) + " " + rng.choice(items)[1] for _ in range(80)))
        words += [b""] * (-len(words) % index.longest + index.longest)
        ids = np.array([index.terms.get(w, -1) for w in words])
        pairs = sorted({(t, at // index.longest) for at, t in enumerate(ids.tolist()) if t >= 0})
        found = {tuple(x) for x in index.candidates(*np.array(pairs).T).tolist()}
        for p in range(len(words) // index.longest - 1):
            scores = slow_scores(index, words[p * index.longest:(p + 2) * index.longest])
            blocks = {k // m.BLOCK for k, x in enumerate(scores) if x >= threshold}
            assert all((p, b) in found for b in blocks)
            reached += len(blocks)
        assert reached


def test_finds_items_and_nothing_else(spark):
    rng = random.Random(8)
    items = [(i, made_up(rng, 20) + ".", made_up(rng, 3)) for i in range(30)] + [(30, "Who, me?", "Yes!"), (31, None, None), (32, "", None)]
    prose = lambda n: " ".join(f"p{rng.randrange(10_000)}" for _ in range(n))
    docs, leaks = [(900, None, 0), (901, "", 0), (902, prose(5000), 0)], set()
    for i, question, answer in items[:31]:
        docs.append((i, f"{prose(rng.randrange(300))} {question.upper()}\n{answer}; {prose(50)}", 0))
        leaks.add((i, i))
        docs.append((100 + i, prose(90) + " " + " ".join(question.split()[:8 if i < 30 else 1]), 0))  # too little of it
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in m.find_leaks(docs, items).collect()} == leaks
    rounded = lambda df: sorted((r.doc_id, r.item_id, *(round(x, 9) for x in r[2:])) for r in df.collect())
    assert rounded(m.find_leaks(docs, items, shard_chars=900)) == rounded(m.find_leaks(docs, items))  # in parts, as in one index
    kept = m.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 34
    assert m.find_leaks(docs, items.limit(0)).count() == 0 and m.find_leaks(docs.limit(0), items).count() == 0


def test_one_text_items():
    assert m.split_item("What is it? A thing.") == ("What is it?", "A thing.")
    assert m.split_item("only one.") == ("only one.", "") and m.split_item(" ") == (" ", "")


def test_equals_a_plain_search(spark):
    rng = random.Random(12)
    items = [(i, made_up(rng, rng.randint(6, 25)) + "?", made_up(rng, 3)) for i in range(40)]
    docs = []
    for i in range(120):
        _, question, answer = rng.choice(items)
        words = question.split()
        kept = words[:rng.randint(len(words) // 2, len(words))]  # some hold too little of the question
        docs.append((i, " ".join([made_up(rng, rng.randrange(60)), *kept, rng.choice([answer, "no answer"]), made_up(rng, rng.randrange(60))])))
    index = m.ItemIndex(items)
    expected = set()
    for i, text in docs:
        words = m.words_of(text)
        words += [b""] * (-len(words) % index.longest + index.longest)
        for start in range(0, len(words) - index.longest, index.longest):
            passage = words[start:start + 2 * index.longest]
            for item, score in zip(index.items, slow_scores(index, passage), strict=True):
                if (score >= m.MIN_SCORE and len(item.question & m.shingles(passage, item.size)) >= m.MIN_QUESTION * len(item.question)
                        and len(item.answer & set(passage)) >= m.MIN_ANSWER * len(item.answer)):
                    expected.add((i, item.item_id))
    found = m.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 20 < len(expected) < 110
