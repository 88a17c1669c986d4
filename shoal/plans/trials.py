"""Jobs over tuning trial logs: clean logs, best epochs, leaderboards and search ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.operators import trials as TR
from shoal.sources import trials as ST
from shoal.session import scratch_path
from shoal.sources.tables import read_table, write_table

EPOCH_COLUMNS = ["tune", "session", "trial_dir", "trial_number", "training_iteration", "logged_at",
                 "precision_m", "recall_m", "map50_m", "map50_95_m", "precision_b", "recall_b", "map50_b",
                 "map50_95_b"]
SAMPLE_SEED = 20260105


def epochs(spark: SparkSession, root: str) -> DataFrame:
    return ST.clean_trial_epochs(read_table(spark, root, "trial_epochs", ST.TRIAL_EPOCHS_SCHEMA))


def latest_epochs(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Epochs of each tune's latest session, chosen before anything else is shuffled; ``distinct``
    drops repeated deliveries."""
    raw = TR.latest_session(read_table(spark, root, "trial_epochs", ST.TRIAL_EPOCHS_SCHEMA))
    return ST.clean_trial_epochs(raw) if distinct else ST.typed_trial_epochs(raw)


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """The best epoch of every trial of all sessions."""
    return TR.best_epoch(ST.typed_trial_epochs(read_table(spark, root, "trial_epochs", ST.TRIAL_EPOCHS_SCHEMA)))


def params(spark: SparkSession, root: str) -> DataFrame:
    good, _ = ST.parse_trial_params(read_table(spark, root, "trial_params", ST.TRIAL_PARAMS_SCHEMA))
    return good


def read_trial_epochs(spark: SparkSession, root: str) -> DataFrame:
    return epochs(spark, root).select(*EPOCH_COLUMNS)


def read_trial_params(spark: SparkSession, root: str) -> DataFrame:
    return params(spark, root)


def trial_params_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Keys of parameter files that are not readable JSON objects, with the reason."""
    _, bad = ST.parse_trial_params(read_table(spark, root, "trial_params", ST.TRIAL_PARAMS_SCHEMA))
    return bad


def latest_session(spark: SparkSession, root: str) -> DataFrame:
    return latest_epochs(spark, root).select(
        "tune", "session", "trial_dir", "training_iteration", "precision_m", "recall_m", "map50_m", "map50_95_m")


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    return best_epochs(spark, root).select(
        "tune", "session", "trial_dir", "trial_number", "training_iteration", "f1_m", "map50_m", "map50_95_m")


def top_trials(spark: SparkSession, root: str) -> DataFrame:
    return TR.top_trials(TR.best_epoch(latest_epochs(spark, root, distinct=False)), k=2)


def attach_params(spark: SparkSession, root: str) -> DataFrame:
    ranked = TR.top_trials(TR.best_epoch(latest_epochs(spark, root, distinct=False)), k=2)
    return TR.attach_params(ranked, params(spark, root)).select(
        "tune", "session", "rank", "trial_number", "f1_m", "params_ok", *ST.SEARCH_PARAMS, "batch")


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The two best trials per tune with their parameters, written as the leaderboard table
    (under the shared scratch folder) and returned as read back. Unreadable parameter files are
    listed in a table beside it."""
    good, unreadable = ST.parse_trial_params(read_table(spark, root, "trial_params", ST.TRIAL_PARAMS_SCHEMA))
    board = TR.leaderboard(latest_epochs(spark, root, distinct=False), good, k=2)
    out = scratch_path(spark, "leaderboard")
    unreadable.write.parquet(f"{out}/unreadable_params")
    return write_table(board, f"{out}/board")


def leaderboard_wide(spark: SparkSession, root: str) -> DataFrame:
    return TR.leaderboard_wide(trial_leaderboard(spark, root), read_table(spark, root, "tune_manifests"),
                               read_table(spark, root, "trial_epochs"))


def leaderboard_long(spark: SparkSession, root: str) -> DataFrame:
    return TR.leaderboard_long(leaderboard_wide(spark, root))


def parse_trial_keys(spark: SparkSession, root: str) -> DataFrame:
    return TR.parse_trial_keys(read_table(spark, root, "trial_epochs"))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    return TR.best_trial(latest_epochs(spark, root, distinct=False))


def best_results_record(spark: SparkSession, root: str) -> DataFrame:
    return TR.best_results_record(best_trial(spark, root), params(spark, root))


def narrow_ranges(spark: SparkSession, root: str) -> DataFrame:
    return TR.narrow_ranges(trial_leaderboard(spark, root))


def sample_trials(spark: SparkSession, root: str) -> DataFrame:
    return TR.sample_trials(read_table(spark, root, "tune_manifests"), seed=SAMPLE_SEED)


def trial_progress_curve(spark: SparkSession, root: str) -> DataFrame:
    return TR.trial_progress_curve(latest_epochs(spark, root))


def tune_summary(spark: SparkSession, root: str) -> DataFrame:
    return TR.tune_summary(epochs(spark, root))


def select_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Mask metric columns of the clean trial logs (prefix 'map' or 'precision'/'recall' ending '_m')."""
    ep = epochs(spark, root)
    by_prefix = TR.select_by_pattern(ep, include=["precision", "recall", "map"], exclude=["map50_95"],
                                     keep=["tune", "session", "trial_dir", "training_iteration"])
    return TR.select_by_pattern(by_prefix, patterns=["_m"], keep=["tune", "session", "trial_dir",
                                                                  "training_iteration"])


def iterative_range_search(spark: SparkSession, root: str) -> DataFrame:
    return TR.iterative_range_search(epochs(spark, root), params(spark, root))


def parameter_effects(spark: SparkSession, root: str) -> DataFrame:
    """Which search parameters move the score, per tune."""
    return TR.parameter_effects(best_epochs(spark, root), params(spark, root))


# DuckDB statements over the same tables that state what some jobs return.

CLEAN_EPOCHS_SQL = """
WITH d AS (SELECT DISTINCT ON (tune, session, trial_dir, training_iteration) * FROM trial_epochs)
SELECT tune, session, trial_dir,
       CASE WHEN regexp_matches(split_part(trial_dir, '_', 5), '^[0-9]+$')
            THEN TRY_CAST(split_part(trial_dir, '_', 5) AS INTEGER) END AS trial_number,
       training_iteration, logged_at,
       CASE WHEN precision_m::VARCHAR NOT ILIKE '%nan%' THEN precision_m END AS precision_m,
       CASE WHEN recall_m::VARCHAR NOT ILIKE '%nan%' THEN recall_m END AS recall_m,
       CASE WHEN map50_m::VARCHAR NOT ILIKE '%nan%' THEN map50_m END AS map50_m,
       CASE WHEN map50_95_m::VARCHAR NOT ILIKE '%nan%' THEN map50_95_m END AS map50_95_m,
       CASE WHEN precision_b::VARCHAR NOT ILIKE '%nan%' THEN precision_b END AS precision_b,
       CASE WHEN recall_b::VARCHAR NOT ILIKE '%nan%' THEN recall_b END AS recall_b,
       CASE WHEN map50_b::VARCHAR NOT ILIKE '%nan%' THEN map50_b END AS map50_b,
       CASE WHEN map50_95_b::VARCHAR NOT ILIKE '%nan%' THEN map50_95_b END AS map50_95_b,
       CASE WHEN time_this_iter_s::VARCHAR NOT ILIKE '%nan%' THEN time_this_iter_s END AS time_this_iter_s,
       CASE WHEN box_loss::VARCHAR NOT ILIKE '%nan%' THEN box_loss END AS box_loss
FROM d
"""

READ_TRIAL_EPOCHS_SQL = f"""
SELECT tune, session, trial_dir, trial_number, training_iteration, logged_at, precision_m, recall_m, map50_m,
       map50_95_m, precision_b, recall_b, map50_b, map50_95_b
FROM ({CLEAN_EPOCHS_SQL})
"""

LATEST_SESSION_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL})
SELECT tune, session, trial_dir, training_iteration, precision_m, recall_m, map50_m, map50_95_m
FROM e WHERE (tune, session) IN (SELECT tune, max(session) FROM e GROUP BY tune)
"""

BEST_EPOCH_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL}),
s AS (
  SELECT *, CASE WHEN precision_m IS NULL OR recall_m IS NULL OR precision_m + recall_m = 0 THEN NULL
                 ELSE 2 * precision_m * recall_m / (precision_m + recall_m) END AS f1_m
  FROM e)
SELECT tune, session, trial_dir, trial_number, training_iteration, f1_m, map50_m, map50_95_m
FROM s WHERE f1_m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tune, session, trial_dir ORDER BY f1_m DESC, training_iteration) = 1
"""

PARSE_TRIAL_KEYS_SQL = """
WITH k AS (SELECT DISTINCT tune, trial_dir FROM trial_epochs),
p AS (SELECT *, string_split(tune, '_') AS parts FROM k)
SELECT tune, trial_dir,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[1:len(parts) - 2], '_') END AS dataset,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS model,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS optimizer,
       CASE WHEN regexp_matches(split_part(trial_dir, '_', 5), '^[0-9]+$')
            THEN TRY_CAST(split_part(trial_dir, '_', 5) AS INTEGER) END AS trial_number
FROM p
"""

TUNE_SUMMARY_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL})
SELECT tune, count(DISTINCT session) AS n_sessions, count(DISTINCT (session, trial_dir)) AS n_trials,
       count(*) AS n_epochs, sum(time_this_iter_s) AS train_seconds, max(map50_m) AS best_map50_m,
       min(logged_at) AS first_at, max(logged_at) AS last_at, max(session) AS latest_session
FROM e GROUP BY tune
"""

TRIAL_PROGRESS_CURVE_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL}),
l AS (SELECT * FROM e WHERE (tune, session) IN (SELECT tune, max(session) FROM e GROUP BY tune))
SELECT tune, training_iteration, count(DISTINCT trial_dir) AS n_trials, avg(map50_m) AS mean_map50_m,
       max(map50_m) AS max_map50_m, avg(box_loss) AS mean_box_loss
FROM l GROUP BY ALL
"""

TOP_TRIALS_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL}),
l AS (SELECT * FROM e WHERE (tune, session) IN (SELECT tune, max(session) FROM e GROUP BY tune)),
s AS (
  SELECT *, CASE WHEN precision_m IS NULL OR recall_m IS NULL OR precision_m + recall_m = 0 THEN NULL
                 ELSE 2 * precision_m * recall_m / (precision_m + recall_m) END AS f1_m
  FROM l),
b AS (
  SELECT * FROM s WHERE f1_m IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tune, session, trial_dir ORDER BY f1_m DESC, training_iteration) = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY tune, session
                               ORDER BY f1_m DESC, trial_number ASC NULLS LAST, trial_dir) AS rank
  FROM b)
SELECT tune, session, rank::INTEGER AS rank, trial_dir, trial_number, training_iteration, f1_m, map50_m, map50_95_m
FROM k WHERE rank <= 2
"""

BEST_TRIAL_SQL = f"""
WITH e AS ({CLEAN_EPOCHS_SQL}),
l AS (SELECT * FROM e WHERE (tune, session) IN (SELECT tune, max(session) FROM e GROUP BY tune))
SELECT tune, session, trial_dir, trial_number, training_iteration, precision_m, recall_m, map50_m, map50_95_m,
       CASE WHEN precision_m IS NULL OR recall_m IS NULL OR precision_m + recall_m = 0 THEN 0.0
            ELSE 2 * precision_m * recall_m / (precision_m + recall_m) END AS f1_m
FROM l WHERE map50_m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tune
                           ORDER BY map50_m DESC, trial_number ASC NULLS LAST, trial_dir, training_iteration) = 1
"""

LEADERBOARD_WIDE_SQL = f"""
WITH t AS ({TOP_TRIALS_SQL}),
tunes AS (SELECT case_key AS tune FROM tune_manifests UNION SELECT tune FROM trial_epochs),
names AS (
  SELECT case_key AS tune, model_name FROM tune_manifests
  QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY manifest, pos) = 1),
w AS (
  SELECT tune, max(trial_number) FILTER (WHERE rank = 1) AS trial_1, max(trial_number) FILTER (WHERE rank = 2) AS trial_2,
         max(f1_m) FILTER (WHERE rank = 1) AS f1_m_1, max(f1_m) FILTER (WHERE rank = 2) AS f1_m_2,
         max(map50_m) FILTER (WHERE rank = 1) AS map50_m_1, max(map50_m) FILTER (WHERE rank = 2) AS map50_m_2,
         max(map50_95_m) FILTER (WHERE rank = 1) AS map50_95_m_1,
         max(map50_95_m) FILTER (WHERE rank = 2) AS map50_95_m_2
  FROM t GROUP BY tune)
SELECT tunes.tune, coalesce(names.model_name, tunes.tune) AS name, trial_1, trial_2, f1_m_1, f1_m_2,
       map50_m_1, map50_m_2, map50_95_m_1, map50_95_m_2
FROM tunes LEFT JOIN names USING (tune) LEFT JOIN w USING (tune)
"""

LEADERBOARD_LONG_SQL = f"""
WITH w AS ({LEADERBOARD_WIDE_SQL}),
l AS (
  SELECT tune, 1 AS rank, trial_1 AS trial_number, f1_m_1 AS f1_m, map50_m_1 AS map50_m, map50_95_m_1 AS map50_95_m
  FROM w
  UNION ALL
  SELECT tune, 2, trial_2, f1_m_2, map50_m_2, map50_95_m_2 FROM w),
p AS (SELECT *, string_split(tune, '_') AS parts FROM l)
SELECT tune, rank::INTEGER AS rank, (row_number() OVER (ORDER BY tune, rank))::INTEGER AS row_number,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[1:len(parts) - 2], '_') END AS dataset,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS model,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS optimizer,
       trial_number, f1_m, map50_m, map50_95_m
FROM p
"""

READ_TRIAL_PARAMS_SQL = """
SELECT tune, session, trial_dir,
       CASE WHEN regexp_matches(split_part(trial_dir, '_', 5), '^[0-9]+$')
            THEN TRY_CAST(split_part(trial_dir, '_', 5) AS INTEGER) END AS trial_number,
       json_extract_string(params_json, '$.data') AS data,
       TRY_CAST(json_extract(params_json, '$.epochs') AS INTEGER) AS epochs,
       TRY_CAST(json_extract(params_json, '$.batch') AS INTEGER) AS batch,
       json_extract_string(params_json, '$.optimizer') AS optimizer,
       TRY_CAST(json_extract(params_json, '$.lr0') AS DOUBLE) AS lr0,
       TRY_CAST(json_extract(params_json, '$.lrf') AS DOUBLE) AS lrf,
       TRY_CAST(json_extract(params_json, '$.momentum') AS DOUBLE) AS momentum,
       TRY_CAST(json_extract(params_json, '$.weight_decay') AS DOUBLE) AS weight_decay,
       TRY_CAST(json_extract(params_json, '$.warmup_epochs') AS DOUBLE) AS warmup_epochs,
       TRY_CAST(json_extract(params_json, '$.warmup_momentum') AS DOUBLE) AS warmup_momentum
FROM trial_params
WHERE CASE WHEN coalesce(json_valid(params_json), false) THEN json_type(params_json) = 'OBJECT' ELSE false END
"""

TRIAL_PARAMS_REJECTS_SQL = """
SELECT tune, session, trial_dir,
       CASE WHEN coalesce(json_valid(params_json), false) THEN 'not_an_object' ELSE 'invalid_json' END AS reason
FROM trial_params
WHERE NOT CASE WHEN coalesce(json_valid(params_json), false) THEN json_type(params_json) = 'OBJECT' ELSE false END
"""

ATTACH_PARAMS_SQL = f"""
WITH t AS ({TOP_TRIALS_SQL}), p AS ({READ_TRIAL_PARAMS_SQL})
SELECT t.tune, t.session, t.rank, t.trial_number, t.f1_m, p.tune IS NOT NULL AS params_ok, p.lr0, p.lrf,
       p.momentum, p.weight_decay, p.warmup_epochs, p.warmup_momentum, p.batch
FROM t LEFT JOIN p ON p.tune = t.tune AND p.session = t.session AND p.trial_dir = t.trial_dir
"""

# Clamps of the narrowed ranges, per search parameter: lr0 0.0005..0.01, lrf 0.01..0.5,
# momentum 0.6..0.98, weight_decay 0..0.001, warmup_epochs 0..5, warmup_momentum 0..0.95.
NARROW_RANGES_SQL = f"""
WITH a AS ({ATTACH_PARAMS_SQL}),
per AS (
  SELECT tune, bool_or(rank = 2) AS has2,
         max(lr0) FILTER (WHERE rank = 1) AS lr0_1, max(lr0) FILTER (WHERE rank = 2) AS lr0_2,
         max(lrf) FILTER (WHERE rank = 1) AS lrf_1, max(lrf) FILTER (WHERE rank = 2) AS lrf_2,
         max(momentum) FILTER (WHERE rank = 1) AS momentum_1, max(momentum) FILTER (WHERE rank = 2) AS momentum_2,
         max(weight_decay) FILTER (WHERE rank = 1) AS weight_decay_1,
         max(weight_decay) FILTER (WHERE rank = 2) AS weight_decay_2,
         max(warmup_epochs) FILTER (WHERE rank = 1) AS warmup_epochs_1,
         max(warmup_epochs) FILTER (WHERE rank = 2) AS warmup_epochs_2,
         max(warmup_momentum) FILTER (WHERE rank = 1) AS warmup_momentum_1,
         max(warmup_momentum) FILTER (WHERE rank = 2) AS warmup_momentum_2
  FROM a GROUP BY tune),
long AS (
  SELECT tune, 'lr0' AS param, lr0_1 AS v1, CASE WHEN has2 THEN lr0_2 ELSE lr0_1 END AS v2,
         0.0005::DOUBLE AS lo, 0.01::DOUBLE AS hi FROM per
  UNION ALL SELECT tune, 'lrf', lrf_1, CASE WHEN has2 THEN lrf_2 ELSE lrf_1 END, 0.01::DOUBLE, 0.5::DOUBLE FROM per
  UNION ALL SELECT tune, 'momentum', momentum_1, CASE WHEN has2 THEN momentum_2 ELSE momentum_1 END,
         0.6::DOUBLE, 0.98::DOUBLE FROM per
  UNION ALL SELECT tune, 'weight_decay', weight_decay_1, CASE WHEN has2 THEN weight_decay_2 ELSE weight_decay_1 END,
         0.0::DOUBLE, 0.001::DOUBLE FROM per
  UNION ALL SELECT tune, 'warmup_epochs', warmup_epochs_1,
         CASE WHEN has2 THEN warmup_epochs_2 ELSE warmup_epochs_1 END, 0.0::DOUBLE, 5.0::DOUBLE FROM per
  UNION ALL SELECT tune, 'warmup_momentum', warmup_momentum_1,
         CASE WHEN has2 THEN warmup_momentum_2 ELSE warmup_momentum_1 END, 0.0::DOUBLE, 0.95::DOUBLE FROM per),
v AS (SELECT tune, param, coalesce(v1, 0.0::DOUBLE) AS v1, coalesce(v2, 0.0::DOUBLE) AS v2, lo, hi FROM long),
r AS (
  SELECT tune, param, v1, v2,
         greatest(least(v1, v2) - 0.1::DOUBLE * abs(least(v1, v2)), lo) AS low,
         least(greatest(v1, v2) + 0.1::DOUBLE * abs(greatest(v1, v2)), hi) AS high
  FROM v)
SELECT tune, param, v1, v2, low, high, low <= high AS is_valid FROM r
"""

TRIAL_LEADERBOARD_SQL = f"""
WITH t AS ({TOP_TRIALS_SQL}), p AS ({READ_TRIAL_PARAMS_SQL})
SELECT t.tune, t.rank, t.session, t.trial_number, t.training_iteration, t.f1_m, t.map50_m, t.map50_95_m,
       p.tune IS NOT NULL AS params_ok, p.lr0, p.lrf, p.momentum, p.weight_decay, p.warmup_epochs,
       p.warmup_momentum
FROM t LEFT JOIN p ON p.tune = t.tune AND p.session = t.session AND p.trial_dir = t.trial_dir
"""
