"""Edge cases of the comparison chain on small hand-built results."""

import math

import pytest
from pyspark.sql import functions as F

from shoal.functions.metrics import f1_score
from shoal.operators import compare as C

RESULT_COLS = "model string, dataset string, optimizer string, format string, transfer_learning boolean, " \
              "f1_m double, loss double"


def results(spark, rows):
    return spark.createDataFrame(rows, RESULT_COLS)


def test_f1_values(spark):
    df = spark.createDataFrame([(1.0, 0.97219), (0.0, 0.0), (None, 0.5), (float("nan"), 0.5)], "p double, r double")
    got = df.select(f1_score("p", "r").alias("a"), f1_score("p", "r", on_zero=None).alias("b")).collect()
    assert round(got[0].a, 6) == 0.985899
    assert got[1].a == 0.0 and got[1].b is None
    assert got[2].a == 0.0 and got[3].a == 0.0 and got[3].b is None


def test_difference_relative_factor_reduction(spark):
    df = results(spark, [("m", "d", "a", "f", False, 0.9, 20.0), ("m", "d", "b", "f", False, 0.9, 5.0),
                         ("n", "d", "a", "f", False, 0.9, 20.0), ("n", "d", "b", "f", False, 0.9, 0.0)])
    out = {(r.model): r for r in C.compare_cases(df, "optimizer", "a", "b", ["loss"])
           .where(F.col("includes_outliers")).collect()}
    m, n = out["m"], out["n"]
    assert (m.difference, m.relative, m.factor, m.reduction) == (-15.0, -300.0, 0.25, 0.75)
    assert n.relative is None and n.factor == 0.0


def test_duplicates_are_averaged_before_pairing(spark):
    df = results(spark, [("m", "d", "a", "f", False, 10.0, 0.0), ("m", "d", "a", "f", False, 30.0, 0.0),
                         ("m", "d", "b", "f", False, 5.0, 0.0)])
    row = C.pivot_cases(df, "optimizer", ["a", "b"], ["f1_m"]).collect()[0]
    assert (row.f1_m_a, row.f1_m_b) == (20.0, 5.0)


def test_cohorts_threshold_inclusive_and_nan_is_missing(spark):
    rows = [("p1", 0.6, 0.6), ("p2", 0.59, 0.9), ("p3", 0.9, None), ("p4", float("nan"), 0.9)]
    df = results(spark, [r for name, a, b in rows
                         for r in [(name, "d", "a", "f", False, None if a is None else a, 0.0),
                                   (name, "d", "b", "f", False, b, 0.0)]])
    df = df.withColumn("f1_m", F.nanvl("f1_m", F.lit(None).cast("double")))
    piv = C.pivot_cases(df, "optimizer", ["a", "b"], ["f1_m"])
    got = {(r.model, r.includes_outliers) for r in C.pair_cohorts(piv, "a", "b", 0.6).collect()}
    assert got == {("p1", True), ("p1", False), ("p2", True)}


def test_thresholded_cohort_is_subset_and_swap_negates(spark):
    rows = []
    for i in range(30):
        for opt, shift in (("a", 0.0), ("b", 0.05)):
            rows.append((f"m{i % 5}", f"d{i % 3}", opt, f"f{i % 2}", i % 4 == 0, 0.4 + (i % 7) / 10 + shift, 1.0 + i))
    df = results(spark, rows)
    ab = C.compare_cases(df, "optimizer", "a", "b", ["f1_m", "loss"]).collect()
    ba = C.compare_cases(df, "optimizer", "b", "a", ["f1_m", "loss"]).collect()
    key = lambda r: (r.model, r.dataset, r.format, r.transfer_learning, r.includes_outliers, r.measure)
    ab_map, ba_map = {key(r): r for r in ab}, {key(r): r for r in ba}
    assert ab_map.keys() == ba_map.keys()
    for k, r in ab_map.items():
        s = ba_map[k]
        assert math.isclose(r.difference, -s.difference, abs_tol=1e-12)
        assert math.isclose(r.factor, 1 / s.factor, rel_tol=1e-12)
    strict = {k[:4] for k in ab_map if not k[4]}
    loose = {k[:4] for k in ab_map if k[4]}
    assert strict <= loose


def test_requires_two_distinct_cases(spark):
    df = results(spark, [("m", "d", "a", "f", False, 0.9, 1.0)])
    with pytest.raises(ValueError):
        C.compare_cases(df, "optimizer", "a", "a", ["f1_m"])


def test_summary_total_is_mean_of_all_pairs(spark):
    cmp = spark.createDataFrame(
        [("X", True, "f1_m", 1.0), ("X", True, "f1_m", 3.0), ("Y", True, "f1_m", 8.0)],
        "model string, includes_outliers boolean, measure string, difference double").withColumns(
        {"relative": F.lit(None).cast("double"), "factor": F.lit(None).cast("double"),
         "reduction": F.lit(None).cast("double")})
    out = C.summarize_comparison(cmp, "model", ["X", "Z"], ["f1_m"]).where(F.col("includes_outliers")).collect()
    by = {(r.grp, r.is_total): r for r in out}
    assert by[("X", False)].difference == 2.0 and by[("X", False)].n_pairs == 2
    assert by[("Z", False)].difference is None and by[("Z", False)].n_pairs == 0
    assert by[(None, True)].difference == 4.0
    assert ("Y", False) not in by
    assert [r.ord for r in sorted(out, key=lambda r: r.ord)] == [0, 1, 2]


def test_select_unmarked_and_filter_in(spark):
    df = spark.createDataFrame([("m", 1), ("m*", 2), (None, 3)], "model string, x int")
    got = C.select_unmarked(df, ["m*"]).collect()
    assert [(r.model, r.x) for r in got] == [("m", 2)]
    assert C.select_unmarked(df, []).count() == 0
    assert C.filter_in(df, None).count() == 3
    assert C.filter_in(df, {"model": []}).count() == 0
    assert C.filter_in(df, {"model": ["m", "m*"], "x": [2, 3]}).count() == 1
