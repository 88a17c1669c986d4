"""Hand-worked cases of the analyses over results, trials, pictures and predictions."""

from datetime import datetime

from pyspark.sql import functions as F

from shoal.operators.datasets import split_leakage
from shoal.operators.experiments import tuned_validation_targets, upsert_tune_results
from shoal.operators.trials import parameter_effects
from shoal.sources.trials import SEARCH_PARAMS


def test_leaked_pictures(spark):
    rows = [("d", "train", 7, b"P"), ("d", "train", 3, b"P"), ("d", "valid", 1, b"P"), ("d", "test", 5, b"P"),
            ("d", "valid", 8, b"Q"), ("d", "valid", 9, b"Q"), ("d", "test", 2, b"Q"), ("e", "test", 4, b"P"),
            ("d", "holdout", 6, b"P"), ("d", "test", 1, None), ("d", "train", 1, None)]
    got = split_leakage(spark.createDataFrame(rows, "dataset string, split string, image_id long, content binary"))
    assert sorted(map(tuple, got.collect())) == [
        ("d", "test", 2, "valid", 8, 2), ("d", "test", 5, "train", 3, 3), ("d", "valid", 1, "train", 3, 2)]


def test_parameter_effects(spark):
    keys = "tune string, session string, trial_dir string, "
    best = spark.createDataFrame([("t", "s", str(k), f) for k, f in enumerate((0.5, 0.9, 0.7, 0.1))], keys + "f1_m double")
    params = [("t", "s", str(k), float(k + 1) if k < 3 else None, 2.0 if k else 1.0, 3.0, None, float(-k), 1.0) for k in range(4)]
    got = {r.param: (r.n_trials, r.effect) for r in parameter_effects(best, spark.createDataFrame(
        params, keys + ", ".join(p + " double" for p in SEARCH_PARAMS))).collect()}
    # lrf has ranks 1, 3, 3, 3 against 2, 4, 3, 1
    assert got == {"lr0": (3, 0.5), "lrf": (4, 0.258199), "momentum": (4, None), "weight_decay": (0, None),
                   "warmup_epochs": (4, 0.4), "warmup_momentum": (4, None)}


def test_tuning_results_are_replaced_whole(spark):
    stored = spark.createDataFrame(
        [("m", "a", ("x/d.v2.yaml",), "n", None, ("old", (0.1, 0.2))), ("m", "b", (None,), "n", False, None)],
        "manifest string, case_key string, tuning_params struct<data: string>, model_name string, done boolean, "
        "best_results struct<trial_id: string, metrics: struct<map50_m: double, f1_m: double>>")
    events = [(1, "a", '{"trial_id": "new", "metrics": {"map50_m": 0.5, "x": 1}}', True), (2, "a", "[1]", True),
              (3, "a", None, True), (4, "b", '{"trial_id": "failed"}', False), (5, "c", "{}", True)]
    status = spark.createDataFrame([(i, k, "m", "tune", "tune", ok, datetime(2026, 1, i), r) for i, k, r, ok in events],
                                   "status_id long, key string, manifest string, key_kind string, stage string, ok boolean, "
                                   "logged_at timestamp, best_results string")
    once = upsert_tune_results(stored, status)
    rows = {r.case_key: r for r in once.collect()}
    assert rows["a"].done and rows["a"].best_results == ("new", (0.5, None))
    assert rows["b"].done is False and rows["b"].best_results is None and len(rows) == 2
    assert sorted(upsert_tune_results(once, status.unionAll(status)).collect()) == sorted(once.collect())
    targets = tuned_validation_targets(once).where(F.col("format") == "TensorRT-INT8").collect()
    assert [(r.dataset, r.optimizer, r.weights_file) for r in targets] == [("d.v2", "SGD", "best_trt_int8.engine")]
