import os
import random
from collections import Counter
from math import log

import numpy as np

from shoal.llm import lm_scoring as lm


def test_words_of_any_script():
    hashes = lambda text: np.concatenate([*lm.word_hashes(text), np.zeros(0, dtype=np.uint64)]).tolist()
    first, second = hashes("Wörter, wörter")[::2]
    assert first == second and len(hashes("ab ba\tabc  a-b")) == 6 and hashes(" \n") == hashes("") == []
    assert len(set(hashes("道可道非常道"))) == 4 and len(set(hashes("λόγος ἔργον слово дело"))) == 4


def test_losses_match_a_slow_model(spark):
    rng = random.Random(1)
    texts = [[rng.choice("abcde") for _ in range(rng.randint(1, 40))] for _ in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(docs, docs.where("doc_id < 5")).collect()}
    pairs = [Counter(p for t in part for p in zip(["", *t], t)) for part in (texts[:5], texts)]
    share = pairs[0].total() / pairs[1].total()

    def loss(text, counts, share, is_in):
        kinds = lambda found: sum(1 - (1 - share) ** n for n in found)
        words, own = Counter(), Counter(zip(["", *text], text)) if is_in else Counter()
        for (_, word), n in counts.items():
            words[word] += n
        total = 0.0
        for before, word in zip(["", *text], text):
            anywhere = (share * (words[word] - (text.count(word) if is_in else 0)) + kinds(words.values()) / 5) / (
                share * words.total() + kinds(words.values()))
            after = {w: n for (b, w), n in counts.items() if b == before}
            left = share * sum(n - own[before, w] for w, n in after.items())
            pair = share * (counts[before, word] - own[before, word])
            total -= log((pair + kinds(after.values()) * anywhere) / (left + kinds(after.values())) if left else anywhere)
        return total / len(text)

    for i, text in enumerate(texts):
        assert abs(got[i].target_loss - loss(text, pairs[0], 1, i < 5)) < 1e-5
        assert abs(got[i].background_loss - loss(text, pairs[1], share, True)) < 1e-5


def test_being_in_the_target_does_not_help(spark):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(60_000)]  # many of them stand in one text only
    docs = spark.createDataFrame([(i, " ".join(words[i * 100:i * 100 + 100])) for i in range(600)], "doc_id long, text string")
    got = {r.doc_id: r.difference for r in lm.score_texts(docs, docs.where("doc_id < 300")).collect()}
    inside, outside = ([got[i] for i in part] for part in (range(300), range(300, 600)))
    assert abs(np.mean(inside) - np.mean(outside)) < np.std(outside)


def test_target_like_texts_score_lower(spark, monkeypatch):
    rng = random.Random(2)
    kinds = {0: "tree river stone cloud".split(), 1: "zxq vkw jqz xvv".split()}
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(60)), 0.0) for i in range(80)] + [(90, None, 0.0), (91, "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, difference double")
    target = spark.createDataFrame([(i,) for i in [*range(0, 40, 2), 0, None]], "doc_id long")
    got = {r.doc_id: r for r in lm.score_texts(docs, target).collect()}
    held_out = range(40, 80)
    assert max(got[i].difference for i in held_out if i % 2 == 0) < min(got[i].difference for i in held_out if i % 2)
    assert got[90].difference is None and got[91].n_tokens == 0 and got[5].n_tokens == 60
    monkeypatch.setattr(lm, "PIECE", 17)  # long texts are read in pieces
    monkeypatch.setattr(lm, "FREQUENT", 3)  # most counts are stored whole
    again = {r.doc_id: r for r in lm.score_texts(docs, target).collect()}
    assert all(abs(again[i].difference - got[i].difference) < 1e-6 for i in range(80))
    assert lm.score_texts(docs.limit(0), target).count() == 0


def test_rare_scripts_are_told_apart(spark):
    rng = random.Random(3)
    kinds = {0: "山水石云", 1: "鱼鸟虫兽"}
    rows = [(i, "".join(rng.choice(kinds[i % 2]) for _ in range(30))) for i in range(40)]
    rows += [(100 + i, "".join(map(chr, range(33, 127))) * 9) for i in range(40)]  # more frequent than both
    docs = spark.createDataFrame([*rows, (3, rows[3][1])], "doc_id long, text string")
    out = lm.score_texts(docs, docs.where("doc_id < 20 AND doc_id % 2 = 0")).collect()
    got = {r.doc_id: r.difference for r in out}
    assert len(out) == 81 and max(got[i] for i in range(20, 40, 2)) < min(got[i] for i in range(21, 40, 2))


def test_texts_and_word_pairs_are_stored_once(spark, monkeypatch, capsys):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(0, 80)))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, "w1 w2"), (None, None)], "doc_id long, text string")
    whole = {r.doc_id: r for r in lm.score_texts(docs, docs.where("doc_id % 3 = 0")).collect()}
    monkeypatch.setattr(lm, "BLOCK", 5000)  # many blocks and parts
    stored = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    out = lm.score_texts(docs, docs.where("doc_id % 3 = 0"))
    got = out.collect()
    assert len(got) == 302 and os.listdir(spark.conf.get("spark.checkpoint.dir")) == stored
    for row in got:
        if row.doc_id is not None and row.n_tokens:
            assert abs(row.target_loss - whole[row.doc_id].target_loss) < 1e-6
            assert abs(row.background_loss - whole[row.doc_id].background_loss) < 1e-6
    out.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert final.count("ReusedExchange") == 3  # texts twice, answers about pairs once


def test_packed_numbers_are_read_back(monkeypatch):
    keys = np.unique(np.random.default_rng(6).integers(0, 2 ** lm.KEY_BITS, 5000, dtype=np.uint64))
    assert (lm.unpacked_keys(lm.packed_keys(keys)) == keys).all() and len(lm.unpacked_keys(lm.packed_keys(keys[:0]))) == 0
    monkeypatch.setattr(lm, "FREQUENT", 3)
    assert lm.unpacked_counts(*lm.packed_counts(np.array([0, 2, 3, 4, 2 ** 40, 1]))).tolist() == [0, 2, 3, 4, 2 ** 40, 1]
    text = "one two, three 山水 four " * 9
    whole = np.concatenate([*lm.word_hashes(text)])
    monkeypatch.setattr(lm, "PIECE", 17)
    assert (np.concatenate([*lm.word_hashes(text)]) == whole).all()
