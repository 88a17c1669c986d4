"""Edge cases of manifests, work lists and status upserts."""

from pyspark.sql import functions as F

from shoal.functions.models import model_names
from shoal.operators import experiments as E

STATUS = ("status_id bigint, key_kind string, key string, manifest string, stage string, ok boolean, "
          "logged_at timestamp, detail string, best_results string")


def manifest(spark, rows):
    df = spark.createDataFrame(rows, "manifest string, pos int, run_key string, model_name string, done boolean, "
                                     "trt32 boolean, trt16 boolean, trt8 boolean")
    hp = F.struct(F.lit("d.yaml").alias("data"), F.lit("SGD").alias("optimizer"),
                  F.lit(None).cast("int").alias("freeze"), F.lit(0.01).alias("lr0"),
                  F.lit(True).alias("cos_lr"), F.lit(None).cast("boolean").alias("single_cls"),
                  F.lit("runs/p").alias("project"), F.col("run_key").alias("name"), F.lit(80).alias("epochs"),
                  F.lit(8).alias("batch"))
    return df.select("manifest", "pos", "run_key", "model_name", hp.alias("hyperparams"), "done", "trt32", "trt16",
                     "trt8")


def test_flags_are_independent_targets(spark):
    m = manifest(spark, [("p", 0, "d/m*_SGD", "m", False, None, True, False)])
    out = E.validation_targets(m).collect()
    assert [(r.format, r.dataset, r.model, r.optimizer, r.transfer_learning) for r in out] == \
        [("TensorRT-F16", "d", "m", "SGD", True)]


def test_run_key_round_trip_and_bad_keys(spark):
    m = manifest(spark, [("p", 0, "a_b/net_x*_SGD", "n", None, None, None, None),
                         ("p", 1, "nokey", "n", None, None, None, None), ("p", 2, "d/_SGD", "n", None, None, None, None)])
    out = {r.run_key: r for r in E.parse_run_key(m).collect()}
    r = out["a_b/net_x*_SGD"]
    assert (r.dataset, r.model, r.frozen, r.optimizer, r.rebuilt) == ("a_b", "net_x", True, "SGD", "a_b/net_x*_SGD")
    assert out["nokey"].rebuilt is None and out["d/_SGD"].dataset is None
    runs, rejects = E.read_run_manifests(m)
    assert runs.count() == 1 and rejects.count() == 2
    assert runs.collect()[0].done_missing


def test_pending_runs_missing_flag_is_pending(spark):
    m = manifest(spark, [("p", 0, "d/a_SGD", "a", True, False, False, False),
                         ("p", 1, "d/b_SGD", "b", None, True, True, True), ("p", 2, "d/c_SGD", "c", False, None, None, None)])
    assert sorted(r.run_key for r in E.pending_training_runs(m).collect()) == ["d/b_SGD", "d/c_SGD"]


def test_pending_by_state_and_by_name(spark):
    m = manifest(spark, [("p", n, key, "a", True, None, None, None) for n, key in enumerate("abcd")])
    state = spark.createDataFrame([("a", False), ("b", True), ("b", False), ("c", None)], "run_key string, done boolean")
    keys = lambda **how: sorted(r.run_key for r in E.pending(m, "run_key", **how).collect())
    assert keys() == [] and keys(state=state) == ["a", "c", "d"]
    assert keys(state=state, missing_is_pending=False) == ["a"]
    assert keys(state=state, names=["d", "b", "x"]) == ["d"] and keys(state=state, names=[]) == []


def test_merge_run_status_sets_flags_once_and_is_idempotent(spark):
    m = manifest(spark, [("p", 0, "d/a_SGD", "a", False, None, True, False)])
    ev = spark.createDataFrame([
        (1, "run", "d/a_SGD", "p", "train", True, None, None, None),
        (1, "run", "d/a_SGD", "p", "train", True, None, None, None),
        (2, "run", "d/a_SGD", "p", "export_int8", False, None, "boom", None),
        (3, "run", "d/a_SGD", "other", "export_fp32", True, None, None, None),
        (4, "run", "d/zzz_SGD", "p", "export_fp32", True, None, None, None)], STATUS)
    once = E.merge_run_status(m, ev)
    twice = E.merge_run_status(once, ev)
    r = once.collect()[0]
    assert (r.done, r.trt32, r.trt16, r.trt8) == (True, None, True, False)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_current_state_uses_latest_event_not_arrival(spark):
    import datetime as dt
    t = lambda h: dt.datetime(2026, 1, 1, h)
    ev = spark.createDataFrame([
        (5, "run", "k", "p", "train", False, t(3), "late failure", None),
        (2, "run", "k", "p", "train", True, t(1), None, None),
        (9, "run", "k", "p", "train", None, t(3), None, None),
        (9, "run", "k", "p", "train", None, t(3), None, None)], STATUS)
    r = E.run_status_current(ev).collect()[0]
    assert (r.attempts, r.succeeded, r.last_ok, r.last_detail) == (3, True, None, None)
    f = E.failed_stages(ev).collect()
    assert f == []


def test_plan_training_runs_grid_and_order(spark):
    images = spark.createDataFrame([("b",), ("a",), ("a",), ("export_a",)], "dataset string")
    plans = {"whole": {}, "frozen": {"rv8s-seg": 10}}
    out = E.plan_training_runs(images, plans, model_names(), ["SGD", "AdamW"], {"batch": 16}).collect()
    for name in plans:
        rows = sorted((r for r in out if r.manifest == name), key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(2 * 12 * 2))
        star = "*" if name == "frozen" else ""
        assert [r.run_key for r in rows[:3]] == ["a/rv8n-seg_SGD", "a/rv8n-seg_AdamW", f"a/rv8s-seg{star}_SGD"]
        assert {r.freeze for r in rows if r.model_name == "rv8s-seg"} == {10 if star else None}
    assert {r.lr0 for r in out if r.optimizer == "AdamW"} == {0.001} and {(r.batch, r.epochs) for r in out} == {(16, None)}


def test_merge_params_caller_wins(spark):
    m = manifest(spark, [("p", 0, "d/a_SGD", "a", None, None, None, None)])
    p = E.merge_params(m, {"lr0": "0.002", "extra": "x"}).collect()[0].params
    assert p["lr0"] == "0.002" and p["extra"] == "x" and p["freeze"] is None and p["epochs"] == "80"
    import pytest
    with pytest.raises(ValueError):
        E.merge_params(m, [("a", "1"), ("a", "2")])
