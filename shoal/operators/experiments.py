"""Experiment tables: run and tuning manifests, work lists, status events and upserts.

Manifests are keyed tables (manifest, key) with a key order ``pos``. Status
events are append-only; current state and manifest flags are derived from
them, so recomputing over the same or a grown event table is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.keys import build_run_key, file_stem, run_key_parts
from shoal.operators.common import with_global_ordinal
from shoal.operators.datasets import source_datasets


# Stage flag of a run manifest -> validation format it enables.
FLAG_FORMATS = [("done", "Pytorch"), ("trt32", "TensorRT-F32"), ("trt16", "TensorRT-F16"), ("trt8", "TensorRT-INT8")]
# Export stage of the status events -> flag it sets.
STAGE_FLAGS = [("train", "done"), ("export_fp32", "trt32"), ("export_fp16", "trt16"), ("export_int8", "trt8")]
ENGINE_FORMATS = [("trt32", "TensorRT-F32", "fp32"), ("trt16", "TensorRT-F16", "fp16"), ("trt8", "TensorRT-INT8", "int8")]

HYPERPARAMS_TYPE = T.StructType([
    T.StructField("data", T.StringType()), T.StructField("optimizer", T.StringType()),
    T.StructField("freeze", T.IntegerType()), T.StructField("lr0", T.DoubleType()),
    T.StructField("cos_lr", T.BooleanType()), T.StructField("single_cls", T.BooleanType()),
    T.StructField("project", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("epochs", T.IntegerType()), T.StructField("batch", T.IntegerType()),
])
RUN_MANIFEST_SCHEMA = T.StructType([
    T.StructField("manifest", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("run_key", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("hyperparams", HYPERPARAMS_TYPE),
    *[T.StructField(f, T.BooleanType()) for f, _ in FLAG_FORMATS],
])


def with_run_key_parts(df: DataFrame, key: str = "run_key") -> DataFrame:
    p = run_key_parts(F.col(key))
    return df.withColumns({"dataset": p["dataset"], "model": p["model"], "frozen": p["frozen"],
                           "optimizer": p["optimizer"]})


def parse_run_key(manifests: DataFrame) -> DataFrame:
    """Distinct run keys split into dataset, model, frozen marker and optimizer, and rebuilt."""
    keys = with_run_key_parts(manifests.select("run_key").distinct())
    return keys.select("run_key", "dataset", "model", "frozen", "optimizer",
                       build_run_key(F.col("dataset"), F.col("model"), F.col("frozen"), F.col("optimizer"))
                       .alias("rebuilt"))


def read_run_manifests(manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed run manifest rows with the key split; rows whose key does not parse are rejected.

    Returns (runs, rejects). Missing flags stay NULL; ``done_missing`` marks them.
    """
    parsed = with_run_key_parts(manifests)
    ok = F.col("dataset").isNotNull()
    runs = parsed.where(ok).select(
        "manifest", "pos", "run_key", "dataset", "model", "frozen", "optimizer",
        F.col("hyperparams.lr0").alias("lr0"), F.col("hyperparams.freeze").alias("freeze"),
        F.col("hyperparams.epochs").alias("epochs"), F.col("hyperparams.batch").alias("batch"),
        "done", F.col("done").isNull().alias("done_missing"), "trt32", "trt16", "trt8")
    rejects = parsed.where(~ok).select("manifest", "pos", "run_key", F.lit("unparsable_run_key").alias("reason"))
    return runs, rejects


def pending(plans: DataFrame, key: str, state: DataFrame | None = None, names: Sequence[str] | None = None,
            missing_is_pending: bool = True) -> DataFrame:
    """Planned work that isn't done yet.

    The ``done`` flag of a plan decides, or that of ``state`` (key, done) if there is such a
    table. A missing flag, or a key that ``state`` lacks, counts as ``missing_is_pending`` says.
    ``names`` leaves the work with these keys only.
    """
    if names is not None:
        plans = plans.where(F.col(key).isin(list(names)))
    if state is None:
        return plans.where(~F.coalesce(F.col("done"), F.lit(not missing_is_pending)))
    known = state.groupBy(key).agg(F.max("done").alias("_done"))
    return plans.join(known, key, "left").where(~F.coalesce(F.col("_done"), F.lit(not missing_is_pending))).select(*plans.columns)


def pending_training_runs(manifests: DataFrame) -> DataFrame:
    """Planned runs not yet done: done false or missing."""
    return pending(manifests, "run_key").select(
        "manifest", "pos", "run_key", "model_name", F.col("done").isNull().alias("done_missing"))


def pending_tunes(tune_manifests: DataFrame) -> DataFrame:
    """Tuning cases not yet done; only the done flag decides."""
    return pending(tune_manifests, "case_key").select(
        "manifest", "pos", "case_key", "model_name", F.col("best_results").isNotNull().alias("has_results"))


def validation_targets(manifests: DataFrame) -> DataFrame:
    """One row per run and true flag, with the format that flag enables."""
    cells = F.array(*[F.struct(F.lit(fmt).alias("format"), F.col(flag).alias("_on")) for flag, fmt in FLAG_FORMATS])
    long = manifests.select("manifest", "run_key", F.inline(cells)).where(F.col("_on"))
    long = with_run_key_parts(long)
    return long.select("manifest", "run_key", "format", "dataset", "model", "optimizer",
                       F.col("frozen").alias("transfer_learning"))


def artifact_paths(manifests: DataFrame) -> DataFrame:
    """Per run and format: merged-split descriptor and weights file (export and validation join keys)."""
    fmts = [("Pytorch", "best.pt")] + [(fmt, f"best_trt_{suffix}.engine") for _, fmt, suffix in ENGINE_FORMATS]
    cells = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(n).alias("_file")) for f, n in fmts])
    p = run_key_parts(F.col("run_key"))
    long = manifests.select("manifest", "run_key", F.col("hyperparams.project").alias("_project"),
                            p["dataset"].alias("dataset"), F.inline(cells))
    weights_dir = F.concat_ws("/", F.col("_project"), F.col("run_key"), F.lit("weights"))
    return long.select("manifest", "run_key", "format", "dataset",
                       F.concat(F.lit("export_"), F.col("dataset"), F.lit(".yaml")).alias("export_yaml"),
                       weights_dir.alias("weights_dir"),
                       F.concat_ws("/", weights_dir, F.col("_file")).alias("weights_file"))


def _weights_run_keys(files: DataFrame, weights_file: str = "best.pt") -> DataFrame:
    """Every run key a weights path could end with: '<...>/<run_key>/weights/<file>'.

    A path with n folders above 'weights' yields n candidate keys (each tail),
    so matching stays an equi-join on the exact key text.
    """
    suffix = f"/weights/{weights_file}"
    w = files.where((F.col("kind") == "weights") & F.col("path").endswith(suffix))
    head = F.expr(f"substring(path, 1, length(path) - {len(suffix)})")
    segs = F.split(head, "/")
    tails = F.transform(F.sequence(F.lit(2), F.size(segs)),
                        lambda i: F.array_join(F.slice(segs, i, F.size(segs) - i + 1), "/"))
    return w.select(F.explode(tails).alias("run_key")).where(F.col("run_key") != "").distinct()


def pending_exports(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Trained runs times engine formats not yet exported, with whether weights exist."""
    done = manifests.where(F.col("done"))
    cells = F.array(*[F.struct(F.lit(fmt).alias("format"), F.col(flag).alias("_on")) for flag, fmt, _ in ENGINE_FORMATS])
    gaps = done.select("manifest", "run_key", F.inline(cells)).where(~F.coalesce(F.col("_on"), F.lit(False)))
    present = _weights_run_keys(files).withColumn("weights_present", F.lit(True))
    out = gaps.join(present, "run_key", "left")
    return out.select("manifest", "run_key", "format",
                      F.coalesce("weights_present", F.lit(False)).alias("weights_present"))


def derive_params(manifests: DataFrame, depths: Mapping[str, int]) -> DataFrame:
    """Derived learning rate (0.001 for AdamW, else 0.01) and freeze depth per planned run,
    and whether the stored values differ from them (NULL equals NULL)."""
    parsed = with_run_key_parts(manifests)
    depth_map = F.create_map(*[x for m, d in depths.items() for x in (F.lit(m), F.lit(d))])
    lr0 = F.when(F.col("optimizer") == "AdamW", F.lit(0.001)).otherwise(F.lit(0.01))
    freeze = F.when(F.col("frozen"), F.try_element_at(depth_map, F.col("model"))).cast("int")
    out = parsed.select("manifest", "run_key", "optimizer", lr0.alias("lr0_derived"), freeze.alias("freeze_derived"),
                        F.col("hyperparams.lr0").alias("_lr0"), F.col("hyperparams.freeze").alias("_freeze"))
    differs = ~(F.col("_lr0").eqNullSafe(F.col("lr0_derived")) & F.col("_freeze").eqNullSafe(F.col("freeze_derived")))
    return out.select("manifest", "run_key", "optimizer", "lr0_derived", "freeze_derived", differs.alias("differs"))


def plain_text(c: Column, dtype: T.DataType) -> Column:
    """A value as plain text: true/false, integers, decimals without exponent."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        s = c.cast("decimal(38,18)").cast("string")
        s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
        return F.regexp_replace(s, r"\.$", "")
    return c.cast("string")


def merge_params(manifests: DataFrame, overrides: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Every hyperparameter as text with the caller's overrides on top (the caller wins)."""
    pairs = list(overrides.items()) if isinstance(overrides, Mapping) else list(overrides)
    names = [k for k, _ in pairs]
    if len(set(names)) != len(names):
        raise ValueError("duplicate override names")
    fields = manifests.schema["hyperparams"].dataType.fields
    base = F.map_from_arrays(F.array(*[F.lit(f.name) for f in fields]),
                             F.array(*[plain_text(F.col(f"hyperparams.{f.name}"), f.dataType) for f in fields]))
    if pairs:
        over = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v).cast("string"))])
        kept = F.map_filter(base, lambda k, _: ~k.isin(names))
        params = F.map_concat(kept, over)
    else:
        params = base
    return manifests.select("manifest", "run_key", params.alias("params"))


def plan_training_runs(images: DataFrame, plans: Mapping[str, Mapping[str, int]], models: Sequence[str],
                       optimizers: Sequence[str], extra: Mapping[str, object] | None = None) -> DataFrame:
    """Run manifests: every source dataset with images x model x optimizer, all flags false.

    ``plans`` gives for each manifest the models that it freezes, with their
    backbone depths; a frozen model is planned only frozen. ``pos`` numbers a manifest's
    rows from 0 by dataset, then models and optimizers in list order. Extra
    parameters (lr0, freeze, cos_lr, single_cls, epochs, batch) override the derived ones.
    """
    extra = dict(extra or {})
    combos = [(m, o) for m in dict.fromkeys(models) for o in dict.fromkeys(optimizers)]
    datasets = source_datasets(images).select("dataset").distinct()
    datasets = with_global_ordinal(datasets, ["dataset"], "_d")
    cells = F.array(*[F.struct(
        F.lit(name).alias("manifest"), F.lit(i).alias("_c"), F.lit(m).alias("model_name"), F.lit(o).alias("optimizer"),
        F.lit(m in frozen).alias("_frozen"), F.lit(frozen.get(m)).cast("int").alias("_depth"))
        for name, frozen in plans.items() for i, (m, o) in enumerate(combos)])
    grid = datasets.select("dataset", "_d", F.inline(cells))
    values = {"lr0": (F.when(F.col("optimizer") == "AdamW", 0.001).otherwise(0.01), "double"), "freeze": (F.col("_depth"), "int"),
              "cos_lr": (F.lit(True), "boolean"), "single_cls": (F.lit(True), "boolean"),
              "epochs": (F.lit(None), "int"), "batch": (F.lit(None), "int")}
    return grid.select(
        "manifest", (F.col("_d") * len(combos) + F.col("_c")).cast("int").alias("pos"),
        build_run_key(F.col("dataset"), F.col("model_name"), F.col("_frozen"), F.col("optimizer")).alias("run_key"),
        "model_name", "optimizer",
        *[(F.lit(extra[k]) if k in extra else value).cast(type_).alias(k) for k, (value, type_) in values.items()],
        *[F.lit(False).alias(f) for f, _ in FLAG_FORMATS])


def plan_tuning_cases(spark: SparkSession, manifest: str, models: Sequence[str], datasets: Sequence[str] | DataFrame,
                      optimizers: Sequence[str], use_ray: bool, use_freeze: bool, epochs: int, iterations: int,
                      batch: int, extra: Mapping[str, object] | None = None) -> DataFrame:
    """The tuning manifest: model x dataset x optimizer cases, done false, no results.

    No existence check. ``datasets`` is a list or a one-column DataFrame.
    Repeated entries give one case; ``pos`` counts from 0 in order model,
    dataset, optimizer.
    """
    extra = dict(extra or {})
    if isinstance(datasets, DataFrame):
        ds = datasets.select(F.col(datasets.columns[0]).alias("dataset")).where(F.col("dataset").isNotNull())
    else:
        ds = spark.createDataFrame([(d,) for d in dict.fromkeys(datasets)], "dataset string")
    ds = ds.distinct()
    combos = [(mi, m, oi, o) for mi, m in enumerate(dict.fromkeys(models)) for oi, o in enumerate(dict.fromkeys(optimizers))]
    cells = F.array(*[F.struct(F.lit(mi).alias("_m"), F.lit(m).alias("model_name"), F.lit(oi).alias("_o"),
                               F.lit(o).alias("optimizer")) for mi, m, oi, o in combos])
    grid = ds.select("dataset", F.inline(cells))
    grid = grid.withColumn("case_key", F.concat_ws("_", "dataset", "model_name", "optimizer"))
    grid = with_global_ordinal(grid, ["_m", "dataset", "_o"], "pos")
    ep = int(extra.get("epochs", epochs))
    it = int(extra.get("iterations", iterations))
    bt = int(extra.get("batch", batch))
    return grid.select(
        F.lit(manifest).alias("manifest"), "pos", "case_key", "model_name", "dataset", "optimizer",
        F.lit(ep).alias("epochs"), F.lit(it).alias("iterations"), F.lit(bt).alias("batch"),
        F.lit(bool(use_ray)).alias("use_ray"), F.lit(bool(use_freeze)).alias("use_freeze"),
        F.lit(False).alias("done"),
        F.struct(F.concat(F.lit("models/backbone/"), F.col("model_name"), F.lit(".pt")).alias("model"),
                 F.lit("segment").alias("task")).alias("model_params"),
        F.struct(F.concat(F.lit("datasets_yaml/"), F.col("dataset"), F.lit(".yaml")).alias("data"),
                 F.col("optimizer").alias("optimizer"), F.lit(ep).alias("epochs"), F.lit(it).alias("iterations"),
                 F.lit(bt).alias("batch"), F.lit(bool(extra.get("single_cls", True))).alias("single_cls"),
                 F.lit(bool(extra.get("cos_lr", True))).alias("cos_lr")).alias("tuning_params"))


def replace_manifest(existing: DataFrame, new_rows: DataFrame, manifest_col: str = "manifest") -> DataFrame:
    """The manifest table after writing ``new_rows``: rows of the same manifest
    names are replaced, rows of other manifests stay unchanged."""
    names = new_rows.select(manifest_col).distinct()
    kept = existing.join(names, manifest_col, "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True)


def distinct_events(status: DataFrame) -> DataFrame:
    """Status events once each: redelivered copies share their status_id."""
    return status.dropDuplicates(["status_id"])


def run_status_current(status: DataFrame) -> DataFrame:
    """Current state per (key_kind, key, stage) from append-only events.

    attempts counts distinct events; succeeded is whether any has ok true; the
    latest event (logged_at, then status_id) gives last_ok, last_logged_at and
    last_detail, whatever the arrival order.
    """
    ev = distinct_events(status)
    latest = F.max(F.struct("logged_at", "status_id", "ok", "detail"))
    agg = ev.groupBy("key_kind", "key", "stage").agg(
        F.count(F.lit(1)).alias("attempts"), F.coalesce(F.max("ok"), F.lit(False)).alias("succeeded"),
        latest.alias("_l"))
    return agg.select("key_kind", "key", "stage", "attempts", "succeeded", F.col("_l.ok").alias("last_ok"),
                      F.col("_l.logged_at").alias("last_logged_at"), F.col("_l.detail").alias("last_detail"))


def failed_stages(status: DataFrame) -> DataFrame:
    """Keys and stages that never succeeded but failed at least once."""
    ev = distinct_events(status)
    agg = ev.groupBy("key_kind", "key", "stage").agg(
        F.max(F.col("ok")).alias("_any_ok"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("long").alias("failures"),
        F.sum(F.when(F.col("ok").isNull(), 1).otherwise(0)).cast("long").alias("open"),
        F.max(F.when(~F.col("ok"), F.struct("logged_at", "status_id", "detail"))).alias("_l"))
    agg = agg.where(~F.coalesce(F.col("_any_ok"), F.lit(False)) & (F.col("failures") > 0))
    return agg.select("key_kind", "key", "stage", "failures", "open", F.col("_l.logged_at").alias("last_failed_at"),
                      F.col("_l.detail").alias("last_detail"))


def merge_run_status(manifests: DataFrame, status: DataFrame) -> DataFrame:
    """Upsert successful stage events into run manifest flags; flags never go back to false."""
    ok = distinct_events(status).where((F.col("key_kind") == "run") & (F.col("ok")))
    hits = ok.groupBy("manifest", F.col("key").alias("run_key")).agg(
        *[F.max(F.col("stage") == stage).alias(f"_{flag}") for stage, flag in STAGE_FLAGS])
    j = manifests.join(hits, ["manifest", "run_key"], "left")
    flags = [F.when(F.coalesce(F.col(f"_{flag}"), F.lit(False)), F.lit(True)).otherwise(F.col(flag)).alias(flag)
             for _, flag in STAGE_FLAGS]
    return j.select(*[c for c in manifests.columns if c not in {f for _, f in STAGE_FLAGS}], *flags)


def merge_tune_status(tune_manifests: DataFrame, status: DataFrame) -> DataFrame:
    """Upsert tuning successes: done becomes true; best results come from the latest success
    that carries them, else the stored record."""
    ok = distinct_events(status).where((F.col("key_kind") == "tune") & (F.col("stage") == "tune")
                                       & (F.col("ok")))
    hits = ok.groupBy("manifest", F.col("key").alias("case_key")).agg(
        F.lit(True).alias("_success"),
        F.max(F.when(F.col("best_results").isNotNull(), F.struct("logged_at", "status_id", "best_results")))
        .alias("_l"))
    j = tune_manifests.join(hits, ["manifest", "case_key"], "left")
    done = F.when(F.coalesce(F.col("_success"), F.lit(False)), F.lit(True)).otherwise(F.col("done"))
    stored = F.when(F.col("best_results").isNotNull(), F.to_json("best_results"))
    best = F.coalesce(F.col("_l.best_results"), stored)
    return j.select("manifest", "case_key", done.alias("done"),
                    F.get_json_object(best, "$.trial_id").alias("best_trial_id"), best.alias("best_results_json"))


def upsert_tune_results(tune_manifests: DataFrame, status: DataFrame) -> DataFrame:
    """``tune_manifests`` with the outcomes of successful tuning events, all columns kept.

    A success makes ``done`` true. The latest success whose record is a JSON
    object replaces the stored record whole; without one the stored one stays.
    Merging the same events again changes nothing.
    """
    record = tune_manifests.schema["best_results"].dataType
    ok = status.where((F.col("key_kind") == "tune") & (F.col("stage") == "tune") & F.col("ok"))
    is_object = F.from_json("best_results", "map<string, string>").isNotNull()
    hits = ok.groupBy("manifest", F.col("key").alias("case_key")).agg(
        F.lit(True).alias("_success"),
        F.max(F.when(is_object, F.struct("logged_at", "status_id", "best_results")))["best_results"].alias("_record"))
    joined = tune_manifests.join(hits, ["manifest", "case_key"], "left").withColumns({
        "done": F.when(F.col("_success"), F.lit(True)).otherwise(F.col("done")),
        "best_results": F.when(F.col("_record").isNotNull(), F.from_json("_record", record)).otherwise(F.col("best_results"))})
    return joined.select(*tune_manifests.columns)


def tuned_validation_targets(tune_manifests: DataFrame) -> DataFrame:
    """Runs retrained from tuning results, each to be validated in three formats.

    Having results decides, not a flag. Such runs are trained with SGD,
    whatever optimizer the case was tuned for.
    """
    formats = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(w).alias("weights_file")) for f, w in (
        ("Pytorch", "best.pt"), ("TensorRT-F16", "best_trt_fp16.engine"), ("TensorRT-INT8", "best_trt_int8.engine"))])
    data = F.col("tuning_params.data")
    rows = tune_manifests.where("best_results IS NOT NULL").select(
        "manifest", "case_key", F.col("model_name").alias("model"), data.alias("data"),
        file_stem(F.regexp_extract(data, r"([^/]*)$", 1)).alias("dataset"), F.inline(formats))
    return rows.select("manifest", "case_key", "format", "model", "data", "dataset", F.lit("SGD").alias("optimizer"),
                       "weights_file")
