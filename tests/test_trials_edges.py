"""Edge cases of the trial analytics on small hand-built logs."""

from pyspark.sql import functions as F

from shoal.operators import trials as TR
from shoal.operators.common import with_global_ordinal

EPOCH_COLS = ("tune string, session string, trial_dir string, trial_number int, training_iteration int, "
              "precision_m double, recall_m double, map50_m double, map50_95_m double")


def test_best_epoch_skips_null_and_takes_lowest_tied_epoch(spark):
    rows = [("t", "s", "_tune_a_0_1_x", 1, 1, None, 0.5, 0.1, 0.1),
            ("t", "s", "_tune_a_0_1_x", 1, 2, 0.8, 0.8, 0.2, 0.1),
            ("t", "s", "_tune_a_0_1_x", 1, 3, 0.8, 0.8, 0.3, 0.1)]
    out = TR.best_epoch(spark.createDataFrame(rows, EPOCH_COLS)).collect()
    assert len(out) == 1 and out[0].training_iteration == 2 and round(out[0].f1_m, 6) == 0.8


def test_top_trials_ties_and_fewer_than_k(spark):
    rows = [("t", "s", f"_tune_a_0_{n}_x", n, 1, 0.8, 0.8, 0.5, 0.4) for n in (3, 1, 2)]
    rows.append(("u", "s", "_tune_a_0_7_x", 7, 1, 0.5, 0.5, 0.5, 0.4))
    best = TR.best_epoch(spark.createDataFrame(rows, EPOCH_COLS))
    out = sorted((r.tune, r.rank, r.trial_number) for r in TR.top_trials(best, 2).collect())
    assert out == [("t", 1, 1), ("t", 2, 2), ("u", 1, 7)]


def test_latest_session_keeps_greatest_session_name(spark):
    rows = [("t", "tune_2026-01-01_00-00-00", "_a", 1, 1, 0.9, 0.9, 0.9, 0.9),
            ("t", "tune_2026-02-01_00-00-00", "_b", 1, 1, 0.1, 0.1, 0.1, 0.1)]
    out = TR.latest_session(spark.createDataFrame(rows, EPOCH_COLS)).collect()
    assert [r.session for r in out] == ["tune_2026-02-01_00-00-00"]


def test_parse_trial_keys_from_the_right(spark):
    df = spark.createDataFrame([("set_LO_net-seg_SGD", "_tune_ab12_00017_17_x"), ("a_b", "_tune_x_y_zz_w")],
                               "tune string, trial_dir string")
    out = {r.tune: r for r in TR.parse_trial_keys(df).collect()}
    r = out["set_LO_net-seg_SGD"]
    assert (r.dataset, r.model, r.optimizer, r.trial_number) == ("set_LO", "net-seg", "SGD", 17)
    r = out["a_b"]
    assert (r.dataset, r.model, r.optimizer, r.trial_number) == (None, None, None, None)


def test_narrow_ranges_missing_and_clamped(spark):
    board = spark.createDataFrame([("t", 1, None, 0.0006), ("t", 2, None, 0.0004)],
                                  "tune string, rank int, momentum double, lr0 double")
    clamps = {"momentum": (0.6, 0.98), "lr0": (0.0005, 0.01)}
    out = {r.param: r for r in TR.narrow_ranges(board, clamps).collect()}
    m = out["momentum"]
    assert (m.low, m.high, m.is_valid) == (0.6, 0.0, False)
    lr = out["lr0"]
    assert lr.low == 0.0005 and abs(lr.high - 0.00066) < 1e-12 and lr.is_valid


def test_narrow_ranges_single_trial_uses_it_twice(spark):
    board = spark.createDataFrame([("t", 1, 0.5)], "tune string, rank int, lrf double")
    r = TR.narrow_ranges(board, {"lrf": (0.01, 0.5)}).collect()[0]
    assert (r.v1, r.v2) == (0.5, 0.5) and abs(r.low - 0.45) < 1e-12 and r.high == 0.5


def test_sample_trials_within_bounds_and_repeatable(spark):
    tm = spark.createDataFrame(
        [("m1", 0, "c1", 5), ("m2", 0, "c1", 9), ("m1", 1, "c2", 3)],
        "manifest string, pos int, case_key string, iterations int").select(
        "manifest", "pos", "case_key", F.struct(F.col("iterations")).alias("tuning_params"))
    a = TR.sample_trials(tm, seed=7).collect()
    b = TR.sample_trials(tm.repartition(3), seed=7).collect()
    assert sorted(a) == sorted(b)
    assert sorted((r.case_key, r.trial) for r in a) == [("c1", i) for i in range(5)] + [("c2", i) for i in range(3)]
    for r in a:
        for p, (lo, hi) in TR.SEARCH_SPACE.items():
            assert lo <= getattr(r, p) <= hi


def test_global_ordinal_matches_sorted_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k")).repartition(7)
    out = with_global_ordinal(df, ["k"], "ord", start=1, partitions=5).collect()
    assert sorted((r.k, r.ord) for r in out) == [(k, k + 1) for k in range(500)]


def test_wide_and_long_leaderboards_round_trip(spark):
    board = spark.createDataFrame(
        [("d_m_SGD", 1, 4, 0.9, 0.8, 0.7), ("d_m_SGD", 2, 2, 0.85, 0.75, 0.65)],
        "tune string, rank int, trial_number int, f1_m double, map50_m double, map50_95_m double")
    manifests = spark.createDataFrame([("x", 0, "d_m_SGD", "m"), ("x", 1, "e_m_SGD", "m")],
                                      "manifest string, pos int, case_key string, model_name string")
    epochs = spark.createDataFrame([("d_m_SGD",)], "tune string")
    wide = TR.leaderboard_wide(board, manifests, epochs)
    assert wide.count() == 2
    long = TR.leaderboard_long(wide).collect()
    assert len(long) == 4
    got = {(r.tune, r.rank): (r.trial_number, r.f1_m) for r in long}
    assert got[("d_m_SGD", 1)] == (4, 0.9) and got[("d_m_SGD", 2)] == (2, 0.85)
    assert got[("e_m_SGD", 1)] == (None, None)
    assert sorted(r.row_number for r in long) == [1, 2, 3, 4]


def test_nest_by_prefix_leaves_empty_groups_out(spark):
    rows = spark.createDataFrame([(1, 0.5, None, "x"), (2, None, None, None)], "id int, `a/lr.0` double, `a/b/c` string, `m/f` string")
    out = {r.id: r for r in TR.nest_by_prefix(rows).collect()}
    assert out[1].asDict(recursive=True) == {"id": 1, "a": {"lr.0": 0.5, "b/c": None}, "m": {"f": "x"}}
    assert out[2].a is None and out[2].m is None
