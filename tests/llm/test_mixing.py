import random

import numpy as np

from shoal.llm import mixing as m


def made_up(spark, n=400):
    """Texts of two kinds; only every other one is labelled."""
    rng = random.Random(6)
    words = {"a": [f"leaf{i}" for i in range(30)], "b": [f"rock{i}" for i in range(30)]}
    rows = []
    for i in range(n):
        kind = "a" if rng.random() < 0.8 else "b"
        rows.append((i, " ".join(rng.choice(words[kind]) for _ in range(rng.randint(5, 60))), kind))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.5), (n, "", 0.5)],
                                 "doc_id long, text string, rate double")
    return rows, docs, spark.createDataFrame([(i, k) for i, _, k in rows[::2]] + [(None, "a"), (3, None)], "doc_id long, domain string")


def test_expected_tokens_match_targets(spark):
    rows, docs, labels = made_up(spark)
    out = m.mix_to_targets(docs, labels, {"a": 0.3, "b": 0.7, "absent": 9.0}).collect()
    assert len(out) == 402
    chances = np.array([r.posterior for r in out])
    tokens, rates = np.array([r.n_tokens for r in out]), np.array([r.rate for r in out])
    expected = (rates * tokens) @ chances
    assert np.allclose(expected / tokens.sum(), [0.3, 0.7], atol=1e-3) and rates.min() >= 0
    right = [(r.posterior[0] > 0.5) == (rows[r.doc_id][2] == "a") for r in out if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 2]
    assert np.mean(right) > 0.97  # held out: labels are of even documents


def test_zero_rates_where_a_domain_is_unwanted(spark):
    _, docs, labels = made_up(spark, 200)
    out = m.mix_to_targets(docs, labels, {"b": 1.0}).collect()
    assert all(r.rate < 0.2 for r in out if r.posterior[0] > 0.95)


def test_without_labels_or_rows(spark):
    _, docs, labels = made_up(spark, 20)
    assert {r.rate for r in m.mix_to_targets(docs, labels.limit(0)).collect()} == {1.0}
    assert m.mix_to_targets(docs.limit(0), labels).count() == 0


def test_four_domains_far_from_their_targets(spark):
    rng = np.random.default_rng(5)
    kinds = rng.choice(4, 4000, p=[0.3, 0.3, 0.3, 0.1])
    sizes = rng.integers(20, 900, len(kinds))
    shares = np.array([0.01, 0.05, 0.90, 0.04])
    for sharpness in (1.0, 2.0, 3.0, 5.0, 8.0):
        scores = np.exp(rng.normal(size=(len(kinds), 4)) + sharpness * np.eye(4)[kinds])
        chances = scores / scores.sum(axis=1, keepdims=True)
        members = spark.createDataFrame(list(zip(sizes.tolist(), chances.tolist(), strict=True)), "n_tokens long, posterior array<double>")
        rates = m._rates(chances, m.fit_rates(members, shares))
        missed = np.abs((rates * sizes) @ chances / sizes.sum() - shares).sum()
        assert missed < 1e-3, sharpness


def test_misses_targets_by_as_little_as_a_plain_solver(spark):
    """Least squares over rates of zero or more, by small projected-gradient steps on a few documents."""
    rng = np.random.default_rng(8)
    for shares in ([0.98, 0.01, 0.01], [0.2, 0.5, 0.3], [0.0, 0.0, 1.0]):
        chances = rng.dirichlet([0.7] * 3, 12)
        sizes = rng.integers(5, 200, len(chances))
        held = chances * sizes[:, None] / sizes.sum()
        rates = np.ones(len(chances))
        step = 1 / np.linalg.norm(held, 2) ** 2
        for _ in range(200_000):
            rates = np.maximum(0, rates - step * held @ (rates @ held - shares))
        members = spark.createDataFrame(list(zip(sizes.tolist(), chances.tolist(), strict=True)), "n_tokens long, posterior array<double>")
        found = m._rates(chances, m.fit_rates(members, np.array(shares)))
        assert np.linalg.norm(found @ held - shares) <= np.linalg.norm(rates @ held - shares) + 1e-3
