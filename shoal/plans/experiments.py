"""Jobs over experiment manifests and status events: work lists, plans and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.models import backbone_depths, model_names
from shoal.operators import experiments as E
from shoal.session import lasting_path, scratch_path
from shoal.sources.manifests import has_manifests, read_manifest_table, write_manifest_table
from shoal.sources.tables import read_table, write_table
from shoal.sources.trials import SEARCH_PARAMS

OPTIMIZERS = ["SGD", "AdamW"]
# Parameters the caller lays over every run's stored hyperparameters.
PARAM_OVERRIDES = {"epochs": "100", "patience": "20"}
# The first training round trains whole models, the second one with every backbone frozen.
TRAINING_PLANS = {"first_run.json": {}, "second_run.json": backbone_depths()}
TRAINING_PARAMS = {"epochs": 80, "batch": 8}
TUNING_PLAN = {"manifest": "tuning_grid.json", "use_ray": True, "use_freeze": False, "epochs": 50,
               "iterations": 50, "batch": 8}


def manifests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_manifests", E.RUN_MANIFEST_SCHEMA)


def read_run_manifests(spark: SparkSession, root: str) -> DataFrame:
    runs, _ = E.read_run_manifests(manifests(spark, root))
    return runs


def run_manifest_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = E.read_run_manifests(manifests(spark, root))
    return rejects


def parse_run_key(spark: SparkSession, root: str) -> DataFrame:
    return E.parse_run_key(manifests(spark, root))


def pending_training_runs(spark: SparkSession, root: str) -> DataFrame:
    return E.pending_training_runs(manifests(spark, root))


def pending_tunes(spark: SparkSession, root: str) -> DataFrame:
    return E.pending_tunes(read_table(spark, root, "tune_manifests"))


def validation_targets(spark: SparkSession, root: str) -> DataFrame:
    return E.validation_targets(manifests(spark, root))


def artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    return E.artifact_paths(manifests(spark, root))


def pending_exports(spark: SparkSession, root: str) -> DataFrame:
    return E.pending_exports(manifests(spark, root), read_table(spark, root, "file_index"))


def derive_params(spark: SparkSession, root: str) -> DataFrame:
    return E.derive_params(manifests(spark, root), backbone_depths())


def merge_params(spark: SparkSession, root: str) -> DataFrame:
    return E.merge_params(manifests(spark, root), PARAM_OVERRIDES)


def plan_training_runs(spark: SparkSession, root: str) -> DataFrame:
    """The manifests of both training rounds: every source dataset with images x 12 models x 2 optimizers.

    They are written to a lasting manifest table, in place of manifests of the
    same names, and returned as read back from it.
    """
    images = read_table(spark, root, "images")
    plan = E.plan_training_runs(images, TRAINING_PLANS, model_names(), OPTIMIZERS, TRAINING_PARAMS)
    path = lasting_path(spark, "training-plans", images)
    write_manifest_table(plan, path)
    return read_manifest_table(spark, path, plan.schema)


def plan_tuning_cases(spark: SparkSession, root: str) -> DataFrame:
    """The new tuning manifest: 12 models x datasets x 2 optimizers, none of them done.

    Datasets are those the existing tuning manifests point at. The plan is
    written to the manifest table, in place of an earlier one of the same name,
    with all columns that the other manifests have; these stay as they are.
    Returned are the plan's rows, as read back.
    """
    existing = read_table(spark, root, "tune_manifests")
    p = TUNING_PLAN
    datasets = existing.select(
        F.regexp_extract("tuning_params.data", r"([^/]*)\.yaml$", 1).alias("dataset")).distinct()
    new = E.plan_tuning_cases(spark, p["manifest"], model_names(), datasets, OPTIMIZERS, p["use_ray"],
                              p["use_freeze"], p["epochs"], p["iterations"], p["batch"]).withColumn("best_results", F.lit(None))
    path = scratch_path(spark, "tune-manifests")
    write_manifest_table(existing, path)
    write_manifest_table(new.select(*[F.col(f.name).cast(f.dataType) for f in existing.schema.fields]), path)
    written = read_manifest_table(spark, path, existing.schema).where(F.col("manifest") == p["manifest"])
    t = "tuning_params."
    return written.select(
        "manifest", "pos", "case_key", "model_name",
        F.regexp_extract(t + "data", r"([^/]*)\.yaml$", 1).alias("dataset"), t + "data", "model_params.task",
        *[t + c for c in ("optimizer", "epochs", "iterations", "batch", "single_cls", "cos_lr")],
        "use_ray", "use_freeze", "done")


def run_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state per (key_kind, key, stage), written as the state table and returned as read back.

    The state is recomputed from all events, so a rerun after a stop gives
    the same table; the stream version keeps it up to date incrementally.
    """
    state = E.run_status_current(read_table(spark, root, "run_status"))
    return write_table(state, scratch_path(spark, "run-state"))


def failed_stages(spark: SparkSession, root: str) -> DataFrame:
    return E.failed_stages(read_table(spark, root, "run_status"))


def _lasting_manifests(spark: SparkSession, name: str, stored: DataFrame) -> str:
    """Path of the manifest table that status events are merged into; it starts as ``stored``."""
    path = lasting_path(spark, name, stored)
    if not has_manifests(spark, path):
        write_manifest_table(stored, path)
    return path


def _touched(table: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of the manifests that ``events`` are about."""
    return table.join(events.select("manifest").distinct(), "manifest", "left_semi")


def merge_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the status events into the run manifest table in place.

    The table outlives the job: the next run merges its events into what this
    one left. Only manifests with a successful event are written anew, and merging the
    same events again changes nothing.
    """
    status = read_table(spark, root, "run_status")
    path = _lasting_manifests(spark, "run-manifests", manifests(spark, root))
    table = read_manifest_table(spark, path, E.RUN_MANIFEST_SCHEMA)
    write_manifest_table(E.merge_run_status(_touched(table, status.where("key_kind = 'run' AND ok")), status), path)
    return read_manifest_table(spark, path, E.RUN_MANIFEST_SCHEMA).select(
        "manifest", "run_key", "done", "trt32", "trt16", "trt8")


def merge_tune_status(spark: SparkSession, root: str) -> DataFrame:
    return E.merge_tune_status(read_table(spark, root, "tune_manifests"), read_table(spark, root, "run_status"))


def merge_tune_status_table(spark: SparkSession, root: str) -> DataFrame:
    """Upsert tuning outcomes into the tuning manifest table in place; only manifests with events are rewritten."""
    stored, status = read_table(spark, root, "tune_manifests"), read_table(spark, root, "run_status")
    path = _lasting_manifests(spark, "tune-manifests", stored)
    table = read_manifest_table(spark, path, stored.schema)
    write_manifest_table(E.upsert_tune_results(_touched(table, status.where("key_kind = 'tune' AND ok")), status), path)
    config = F.col("best_results.config")

    def part(*names: str) -> Column:
        return F.when(config.isNotNull(), F.struct(*[config[n].alias(n) for n in names]))

    return read_manifest_table(spark, path, stored.schema).select(
        *[c for c in stored.columns if c != "best_results"], "best_results.trial_id",
        part(*SEARCH_PARAMS).alias("search_params"),
        part("optimizer", "batch", "single_cls", "cos_lr").alias("run_params"), "best_results.metrics")


def tuned_validation_targets(spark: SparkSession, root: str) -> DataFrame:
    """Validation work list of the runs retrained from tuning results."""
    return E.tuned_validation_targets(read_table(spark, root, "tune_manifests"))


def write_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Persist every run manifest as a keyed table and read it back with the explicit schema."""
    path = scratch_path(spark, "run-manifests")
    write_manifest_table(manifests(spark, root), path)
    back = read_manifest_table(spark, path, E.RUN_MANIFEST_SCHEMA)
    return back.select("manifest", "pos", "run_key", "model_name", F.col("hyperparams.freeze").alias("freeze"),
                       F.col("hyperparams.lr0").alias("lr0"), F.col("hyperparams.batch").alias("batch"),
                       "done", "trt32", "trt16", "trt8")


# DuckDB statements over the same tables that state what some jobs return.

PENDING_TRAINING_RUNS_SQL = """
SELECT manifest, pos, run_key, model_name, done IS NULL AS done_missing
FROM run_manifests WHERE done IS NOT TRUE
"""

PENDING_TUNES_SQL = """
SELECT manifest, pos, case_key, model_name, best_results IS NOT NULL AS has_results
FROM tune_manifests WHERE done IS NOT TRUE
"""

PARSED_RUN_KEYS_SQL = """
SELECT run_key,
       nullif(regexp_extract(run_key, '^(.*)/([^/]*)_([^_/]*)$', 1), '') AS d,
       nullif(regexp_extract(run_key, '^(.*)/([^/]*)_([^_/]*)$', 2), '') AS mp,
       nullif(regexp_extract(run_key, '^(.*)/([^/]*)_([^_/]*)$', 3), '') AS o
FROM (SELECT DISTINCT run_key FROM run_manifests)
"""

PARSE_RUN_KEY_SQL = f"""
WITH k AS ({PARSED_RUN_KEYS_SQL}),
p AS (
  SELECT run_key, CASE WHEN d IS NOT NULL AND mp IS NOT NULL AND o IS NOT NULL THEN d END AS dataset,
         CASE WHEN d IS NOT NULL AND mp IS NOT NULL AND o IS NOT NULL THEN nullif(regexp_replace(mp, '\\*$', ''), '') END AS model,
         CASE WHEN d IS NOT NULL AND mp IS NOT NULL AND o IS NOT NULL THEN ends_with(mp, '*') END AS frozen,
         CASE WHEN d IS NOT NULL AND mp IS NOT NULL AND o IS NOT NULL THEN o END AS optimizer
  FROM k)
SELECT run_key, dataset, model, frozen, optimizer,
       dataset || '/' || model || CASE WHEN frozen THEN '*' ELSE '' END || '_' || optimizer AS rebuilt
FROM p
"""

VALIDATION_TARGETS_SQL = f"""
WITH k AS ({PARSE_RUN_KEY_SQL}),
f AS (
  SELECT manifest, run_key, 'Pytorch' AS format FROM run_manifests WHERE done
  UNION ALL SELECT manifest, run_key, 'TensorRT-F32' FROM run_manifests WHERE trt32
  UNION ALL SELECT manifest, run_key, 'TensorRT-F16' FROM run_manifests WHERE trt16
  UNION ALL SELECT manifest, run_key, 'TensorRT-INT8' FROM run_manifests WHERE trt8)
SELECT f.manifest, f.run_key, f.format, k.dataset, k.model, k.optimizer, k.frozen AS transfer_learning
FROM f JOIN k USING (run_key)
"""

PENDING_EXPORTS_SQL = """
WITH g AS (
  SELECT manifest, run_key, 'TensorRT-F32' AS format FROM run_manifests WHERE done AND trt32 IS NOT TRUE
  UNION ALL SELECT manifest, run_key, 'TensorRT-F16' FROM run_manifests WHERE done AND trt16 IS NOT TRUE
  UNION ALL SELECT manifest, run_key, 'TensorRT-INT8' FROM run_manifests WHERE done AND trt8 IS NOT TRUE)
SELECT manifest, run_key, format,
       EXISTS (SELECT 1 FROM file_index f WHERE f.kind = 'weights'
               AND ends_with(f.path, '/' || g.run_key || '/weights/best.pt')) AS weights_present
FROM g
"""

RUN_STATUS_CURRENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_status)
SELECT key_kind, key, stage, count(*) AS attempts, coalesce(bool_or(ok), false) AS succeeded,
       first(ok ORDER BY logged_at DESC, status_id DESC) AS last_ok, max(logged_at) AS last_logged_at,
       first(detail ORDER BY logged_at DESC, status_id DESC) AS last_detail
FROM e GROUP BY ALL
"""

FAILED_STAGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_status)
SELECT key_kind, key, stage, count(*) FILTER (WHERE ok = false) AS failures,
       count(*) FILTER (WHERE ok IS NULL) AS open,
       max(logged_at) FILTER (WHERE ok = false) AS last_failed_at,
       first(detail ORDER BY logged_at DESC, status_id DESC) FILTER (WHERE ok = false) AS last_detail
FROM e GROUP BY ALL
HAVING coalesce(bool_or(ok), false) = false AND count(*) FILTER (WHERE ok = false) > 0
"""

MERGE_RUN_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_status WHERE key_kind = 'run' AND ok),
h AS (
  SELECT manifest, key AS run_key, bool_or(stage = 'train') AS s_done, bool_or(stage = 'export_fp32') AS s_32,
         bool_or(stage = 'export_fp16') AS s_16, bool_or(stage = 'export_int8') AS s_8
  FROM e GROUP BY ALL)
SELECT m.manifest, m.run_key,
       CASE WHEN h.s_done THEN true ELSE m.done END AS done,
       CASE WHEN h.s_32 THEN true ELSE m.trt32 END AS trt32,
       CASE WHEN h.s_16 THEN true ELSE m.trt16 END AS trt16,
       CASE WHEN h.s_8 THEN true ELSE m.trt8 END AS trt8
FROM run_manifests m LEFT JOIN h USING (manifest, run_key)
"""

READ_RUN_MANIFESTS_SQL = f"""
WITH k AS ({PARSE_RUN_KEY_SQL})
SELECT m.manifest, m.pos, m.run_key, k.dataset, k.model, k.frozen, k.optimizer, m.hyperparams.lr0 AS lr0,
       m.hyperparams.freeze AS freeze, m.hyperparams.epochs AS epochs, m.hyperparams.batch AS batch,
       m.done, m.done IS NULL AS done_missing, m.trt32, m.trt16, m.trt8
FROM run_manifests m JOIN (SELECT DISTINCT * FROM k) k USING (run_key)
WHERE k.dataset IS NOT NULL
"""

# Backbone depth per model family: rv8 10, rv9 12, rv11 11.
DERIVE_PARAMS_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM ({PARSE_RUN_KEY_SQL})),
d AS (
  SELECT m.manifest, m.run_key, k.optimizer,
         CASE WHEN k.optimizer = 'AdamW' THEN 0.001::DOUBLE ELSE 0.01::DOUBLE END AS lr0_derived,
         CASE WHEN k.frozen THEN CASE regexp_extract(k.model, '^(rv[0-9]+)[a-z]-seg$', 1)
                                   WHEN 'rv8' THEN 10 WHEN 'rv9' THEN 12 WHEN 'rv11' THEN 11 END END::INTEGER
           AS freeze_derived,
         m.hyperparams.lr0 AS s_lr0, m.hyperparams.freeze AS s_freeze
  FROM run_manifests m LEFT JOIN k USING (run_key))
SELECT manifest, run_key, optimizer, lr0_derived, freeze_derived,
       NOT (s_lr0 IS NOT DISTINCT FROM lr0_derived AND s_freeze IS NOT DISTINCT FROM freeze_derived) AS differs
FROM d
"""

WRITE_MANIFEST_SQL = """
SELECT manifest, pos, run_key, model_name, hyperparams.freeze AS freeze, hyperparams.lr0 AS lr0,
       hyperparams.batch AS batch, done, trt32, trt16, trt8
FROM run_manifests
"""

RUN_MANIFEST_REJECTS_SQL = f"""
WITH k AS ({PARSE_RUN_KEY_SQL})
SELECT m.manifest, m.pos, m.run_key, 'unparsable_run_key' AS reason
FROM run_manifests m JOIN k USING (run_key)
WHERE k.dataset IS NULL
"""
