"""Jobs over validation results: ingestion, selection, comparison reports and statistics.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.metrics import f1_score
from shoal.functions.models import model_names
from shoal.operators import compare as C
from shoal.operators import stats as S
from shoal.operators.evaluation import STAGES
from shoal.session import scratch_path
from shoal.sources import results as R
from shoal.sources.tables import read_table, read_with_row_order, table_path

FORMATS = ["Pytorch", "TensorRT-F32", "TensorRT-F16", "TensorRT-INT8"]
# Frozen-backbone (transfer learning) runs carry '*' after the model name.
FROZEN_MODELS = [f"{m}*" for m in model_names()]
# Default IN-list conditions of the filter job: SGD runs in the two end formats.
FILTER_CONDITIONS = {"optimizer": ["SGD"], "format": ["Pytorch", "TensorRT-INT8"]}


def results(spark: SparkSession, root: str) -> DataFrame:
    """The typed results table (NaN as NULL, model and transfer-learning marker derived)."""
    return R.ingest_validation_results(R.read_results_table(spark, table_path(root, "val_results")))


def ingest_validation_results(spark: SparkSession, root: str) -> DataFrame:
    return results(spark, root)


def quality_latency_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Model variants worth deploying, per dataset."""
    return S.quality_latency_frontier(results(spark, root))


def select_unmarked(spark: SparkSession, root: str) -> DataFrame:
    """Transfer-learning rows of the 12 models, with the '*' marker removed."""
    raw = read_table(spark, root, "val_results")
    return C.select_unmarked(raw, FROZEN_MODELS).select(
        "model", "dataset", "optimizer", "format", "f1_m", "map50_m", "map50_95_m", "inference")


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "val_results")
    return C.filter_in(raw, FILTER_CONDITIONS).select("model", "dataset", "optimizer", "format", "f1_m")


def add_f1(spark: SparkSession, root: str) -> DataFrame:
    """Box and mask F1 recomputed from precision and recall (0.0 on zero or missing input)."""
    raw = read_table(spark, root, "val_results")
    return raw.select("source_file", "model", "precision_b", "recall_b",
                      f1_score("precision_b", "recall_b", on_zero=0.0).alias("f1_b"),
                      "precision_m", "recall_m", f1_score("precision_m", "recall_m", on_zero=0.0).alias("f1_m"))


def pivot_cases(spark: SparkSession, root: str) -> DataFrame:
    return C.pivot_cases(results(spark, root), "optimizer", ["SGD", "AdamW"], ["f1_m", "map50_m", "inference"])


def pair_cohorts(spark: SparkSession, root: str) -> DataFrame:
    piv = C.pivot_cases(results(spark, root), "optimizer", ["SGD", "AdamW"], ["f1_m"])
    return C.pair_cohorts(piv, "SGD", "AdamW", 0.6).select(
        "model", "dataset", "format", "transfer_learning", "includes_outliers", "f1_m_SGD", "f1_m_AdamW")


def compare_cases(spark: SparkSession, root: str) -> DataFrame:
    """SGD (a) against AdamW (b) on all 15 measures, both cohorts."""
    return C.compare_cases(results(spark, root), "optimizer", "SGD", "AdamW", R.MEASURES, thr=0.6).select(
        "model", "dataset", "format", "transfer_learning", "includes_outliers", "measure", "a", "b",
        "difference", "relative", "factor", "reduction")


def summarize_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The optimizer comparison summarised per model (report order) with totals."""
    cmp = compare_cases(spark, root)
    return C.summarize_comparison(cmp, "model", model_names(), R.MEASURES)


def format_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    return C.format_comparison_report(results(spark, root), kind="difference")


def model_size_report(spark: SparkSession, root: str) -> DataFrame:
    return C.model_size_report(results(spark, root), kind="difference")


def append_results(spark: SparkSession, root: str) -> DataFrame:
    """Existing results plus one timing row per run and format averaged from the speed log.

    Only the new rows are written, to a folder that becomes part of the results
    table; the stored files stay as they are. Returns the table as read back.
    """
    new_rows = (read_table(spark, root, "speed_log").groupBy("run_key", "format", "dataset")
                .agg(*[F.avg(s).alias(s) for s in STAGES]).drop("run_key"))
    appended = scratch_path(spark, "appended-results")
    R.append_results_to_table(new_rows, appended)
    return R.read_results_table(spark, table_path(root, "val_results"), appended).select(
        "source_file", "model", "dataset", "optimizer", "format", "f1_m", *STAGES)


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.group_stats(results(spark, root), "format", FORMATS, ["f1_m", "map50_95_m"])


def model_family_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.model_family_stats(results(spark, root))


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.dataset_stats(results(spark, root))


def mean_curve(spark: SparkSession, root: str) -> DataFrame:
    return S.mean_curve(results(spark, root), "format", "model", "f1_m", model_names())


def distinct_in_order(spark: SparkSession, root: str) -> DataFrame:
    frames = [read_with_row_order(spark, root, "val_results"), read_with_row_order(spark, root, "speed_log")]
    return S.distinct_in_order(frames, "format")


def write_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the results as CSV with the original headers, then read the files back."""
    path = scratch_path(spark, "results-csv")
    R.write_results_csv(read_table(spark, root, "val_results"), path)
    return R.read_results_csv(spark, path)


# DuckDB statements over the same tables (registered as views by name) that
# state what some of the jobs above return; the tests compare both. NaN is
# detected by its text form, which also catches NaN values with the sign bit set.

ADD_F1_SQL = """
WITH v AS (
  SELECT *, CASE WHEN precision_b::VARCHAR NOT ILIKE '%nan%' THEN precision_b END AS pb,
         CASE WHEN recall_b::VARCHAR NOT ILIKE '%nan%' THEN recall_b END AS rb,
         CASE WHEN precision_m::VARCHAR NOT ILIKE '%nan%' THEN precision_m END AS pm,
         CASE WHEN recall_m::VARCHAR NOT ILIKE '%nan%' THEN recall_m END AS rm
  FROM val_results)
SELECT source_file, model, precision_b, recall_b,
       CASE WHEN pb IS NULL OR rb IS NULL OR pb + rb = 0 THEN 0.0 ELSE 2 * pb * rb / (pb + rb) END AS f1_b,
       precision_m, recall_m,
       CASE WHEN pm IS NULL OR rm IS NULL OR pm + rm = 0 THEN 0.0 ELSE 2 * pm * rm / (pm + rm) END AS f1_m
FROM v
"""

FILTER_IN_SQL = """
SELECT model, dataset, optimizer, format, f1_m FROM val_results
WHERE optimizer IN ('SGD') AND format IN ('Pytorch', 'TensorRT-INT8')
"""

SELECT_UNMARKED_SQL = """
SELECT replace(model, '*', '') AS model, dataset, optimizer, format, f1_m, map50_m, map50_95_m, inference
FROM val_results
WHERE model IN ('rv8n-seg*', 'rv8s-seg*', 'rv8m-seg*', 'rv8l-seg*', 'rv8x-seg*', 'rv9c-seg*', 'rv9e-seg*',
                'rv11n-seg*', 'rv11s-seg*', 'rv11m-seg*', 'rv11l-seg*', 'rv11x-seg*')
"""

INGESTED_RESULTS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(model, '/weights/[^/]+$')
                 THEN regexp_extract(model, '([^/]*)/weights/[^/]+$', 1) ELSE model END AS part
  FROM val_results)
SELECT source_file, model AS model_raw, replace(part, '*', '') AS model, contains(part, '*') AS transfer_learning,
       dataset, optimizer, format,
       CASE WHEN precision_b::VARCHAR NOT ILIKE '%nan%' THEN precision_b END AS precision_b,
       CASE WHEN recall_b::VARCHAR NOT ILIKE '%nan%' THEN recall_b END AS recall_b,
       CASE WHEN f1_b::VARCHAR NOT ILIKE '%nan%' THEN f1_b END AS f1_b,
       CASE WHEN map50_b::VARCHAR NOT ILIKE '%nan%' THEN map50_b END AS map50_b,
       CASE WHEN map50_95_b::VARCHAR NOT ILIKE '%nan%' THEN map50_95_b END AS map50_95_b,
       CASE WHEN precision_m::VARCHAR NOT ILIKE '%nan%' THEN precision_m END AS precision_m,
       CASE WHEN recall_m::VARCHAR NOT ILIKE '%nan%' THEN recall_m END AS recall_m,
       CASE WHEN f1_m::VARCHAR NOT ILIKE '%nan%' THEN f1_m END AS f1_m,
       CASE WHEN map50_m::VARCHAR NOT ILIKE '%nan%' THEN map50_m END AS map50_m,
       CASE WHEN map50_95_m::VARCHAR NOT ILIKE '%nan%' THEN map50_95_m END AS map50_95_m,
       CASE WHEN fitness::VARCHAR NOT ILIKE '%nan%' THEN fitness END AS fitness,
       CASE WHEN preprocess::VARCHAR NOT ILIKE '%nan%' THEN preprocess END AS preprocess,
       CASE WHEN inference::VARCHAR NOT ILIKE '%nan%' THEN inference END AS inference,
       CASE WHEN loss::VARCHAR NOT ILIKE '%nan%' THEN loss END AS loss,
       CASE WHEN postprocess::VARCHAR NOT ILIKE '%nan%' THEN postprocess END AS postprocess
FROM p
"""

PIVOT_CASES_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL})
SELECT model, dataset, format, transfer_learning,
       avg(f1_m) FILTER (WHERE optimizer = 'SGD') AS f1_m_SGD,
       avg(f1_m) FILTER (WHERE optimizer = 'AdamW') AS f1_m_AdamW,
       avg(map50_m) FILTER (WHERE optimizer = 'SGD') AS map50_m_SGD,
       avg(map50_m) FILTER (WHERE optimizer = 'AdamW') AS map50_m_AdamW,
       avg(inference) FILTER (WHERE optimizer = 'SGD') AS inference_SGD,
       avg(inference) FILTER (WHERE optimizer = 'AdamW') AS inference_AdamW
FROM r
WHERE optimizer IN ('SGD', 'AdamW') AND model IS NOT NULL AND dataset IS NOT NULL AND format IS NOT NULL
  AND transfer_learning IS NOT NULL
GROUP BY ALL
"""

COMPARE_CASES_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
long AS (
  SELECT model, dataset, format, transfer_learning, optimizer, m.measure, m.v
  FROM r, (SELECT unnest(['precision_b', 'recall_b', 'f1_b', 'map50_b', 'map50_95_b', 'precision_m', 'recall_m',
                          'f1_m', 'map50_m', 'map50_95_m', 'fitness', 'preprocess', 'inference', 'loss',
                          'postprocess']) AS measure) names,
       LATERAL (SELECT names.measure AS measure,
                       CASE names.measure WHEN 'precision_b' THEN r.precision_b WHEN 'recall_b' THEN r.recall_b
                         WHEN 'f1_b' THEN r.f1_b WHEN 'map50_b' THEN r.map50_b WHEN 'map50_95_b' THEN r.map50_95_b
                         WHEN 'precision_m' THEN r.precision_m WHEN 'recall_m' THEN r.recall_m WHEN 'f1_m' THEN r.f1_m
                         WHEN 'map50_m' THEN r.map50_m WHEN 'map50_95_m' THEN r.map50_95_m
                         WHEN 'fitness' THEN r.fitness WHEN 'preprocess' THEN r.preprocess
                         WHEN 'inference' THEN r.inference WHEN 'loss' THEN r.loss
                         ELSE r.postprocess END AS v) m
  WHERE optimizer IN ('SGD', 'AdamW') AND model IS NOT NULL AND dataset IS NOT NULL AND format IS NOT NULL
    AND transfer_learning IS NOT NULL),
piv AS (
  SELECT model, dataset, format, transfer_learning, measure,
         avg(v) FILTER (WHERE optimizer = 'SGD') AS a, avg(v) FILTER (WHERE optimizer = 'AdamW') AS b
  FROM long GROUP BY ALL),
f1 AS (SELECT model, dataset, format, transfer_learning, a AS fa, b AS fb FROM piv WHERE measure = 'f1_m'),
cohorts AS (
  SELECT f1.*, c.includes_outliers FROM f1, (SELECT unnest([true, false]) AS includes_outliers) c
  WHERE fa IS NOT NULL AND fb IS NOT NULL AND fa >= 0 AND fb >= 0
    AND (c.includes_outliers OR (fa >= 0.6 AND fb >= 0.6)))
SELECT p.model, p.dataset, p.format, p.transfer_learning, c.includes_outliers, p.measure, p.a, p.b,
       p.b - p.a AS difference,
       CASE WHEN p.b = 0 THEN NULL ELSE 100 * (p.b - p.a) / p.b END AS relative,
       CASE WHEN p.a = 0 THEN NULL ELSE p.b / p.a END AS factor,
       CASE WHEN p.measure = 'loss' AND p.a <> 0 THEN (p.a - p.b) / p.a END AS reduction
FROM piv p JOIN cohorts c USING (model, dataset, format, transfer_learning)
WHERE p.a IS NOT NULL AND p.b IS NOT NULL
"""

GROUP_STATS_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
cases AS (SELECT * FROM (VALUES ('Pytorch', 0), ('TensorRT-F32', 1), ('TensorRT-F16', 2),
                                ('TensorRT-INT8', 3)) t(format, i))
SELECT c.format, max(r.f1_m) AS f1_m_max, avg(r.f1_m) AS f1_m_mean, stddev_samp(r.f1_m) AS f1_m_std,
       max(r.map50_95_m) AS map50_95_m_max, avg(r.map50_95_m) AS map50_95_m_mean,
       stddev_samp(r.map50_95_m) AS map50_95_m_std
FROM cases c LEFT JOIN r ON r.format = c.format
GROUP BY c.format
"""

DATASET_STATS_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL})
SELECT dataset, max(f1_m) AS f1_m_max, avg(f1_m) AS f1_m_mean, stddev_samp(f1_m) AS f1_m_std,
       max(map50_m) AS map50_m_max, avg(map50_m) AS map50_m_mean, stddev_samp(map50_m) AS map50_m_std,
       max(map50_95_m) AS map50_95_m_max, avg(map50_95_m) AS map50_95_m_mean,
       stddev_samp(map50_95_m) AS map50_95_m_std
FROM r WHERE dataset IS NOT NULL GROUP BY dataset
"""

PAIR_COHORTS_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
piv AS (
  SELECT model, dataset, format, transfer_learning,
         avg(f1_m) FILTER (WHERE optimizer = 'SGD') AS f1_m_SGD,
         avg(f1_m) FILTER (WHERE optimizer = 'AdamW') AS f1_m_AdamW
  FROM r
  WHERE optimizer IN ('SGD', 'AdamW') AND model IS NOT NULL AND dataset IS NOT NULL AND format IS NOT NULL
    AND transfer_learning IS NOT NULL
  GROUP BY ALL)
SELECT model, dataset, format, transfer_learning, c.includes_outliers, f1_m_SGD, f1_m_AdamW
FROM piv, (SELECT unnest([true, false]) AS includes_outliers) c
WHERE f1_m_SGD IS NOT NULL AND f1_m_AdamW IS NOT NULL AND f1_m_SGD >= 0 AND f1_m_AdamW >= 0
  AND (c.includes_outliers OR (f1_m_SGD >= 0.6 AND f1_m_AdamW >= 0.6))
"""

# The requested groups of the summary: the 12 model names in report order.
SUMMARIZE_COMPARISON_SQL = f"""
WITH cmp AS ({COMPARE_CASES_SQL}),
g AS (SELECT * FROM (VALUES ('rv8n-seg', 0), ('rv8s-seg', 1), ('rv8m-seg', 2), ('rv8l-seg', 3), ('rv8x-seg', 4),
                            ('rv9c-seg', 5), ('rv9e-seg', 6), ('rv11n-seg', 7), ('rv11s-seg', 8),
                            ('rv11m-seg', 9), ('rv11l-seg', 10), ('rv11x-seg', 11)) t(grp, i)),
m AS (SELECT DISTINCT measure FROM (SELECT unnest(['precision_b', 'recall_b', 'f1_b', 'map50_b', 'map50_95_b',
        'precision_m', 'recall_m', 'f1_m', 'map50_m', 'map50_95_m', 'fitness', 'preprocess', 'inference', 'loss',
        'postprocess']) AS measure)),
c AS (SELECT * FROM (VALUES (true, 0), (false, 1)) t(includes_outliers, ci)),
frame AS (
  SELECT c.includes_outliers, m.measure, g.grp, false AS is_total, c.ci * 13 + g.i AS ord FROM c, m, g
  UNION ALL
  SELECT c.includes_outliers, m.measure, NULL, true, c.ci * 13 + 12 FROM c, m),
agg AS (
  SELECT includes_outliers, measure, model AS grp, false AS is_total, count(*) AS n, avg(difference) AS difference,
         avg(relative) AS relative, avg(factor) AS factor, avg(reduction) AS reduction
  FROM cmp GROUP BY includes_outliers, measure, model
  UNION ALL
  SELECT includes_outliers, measure, NULL, true, count(*), avg(difference), avg(relative), avg(factor),
         avg(reduction)
  FROM cmp GROUP BY includes_outliers, measure)
SELECT f.includes_outliers, f.measure, f.grp, f.is_total, f.ord::INTEGER AS ord,
       coalesce(a.n, 0)::BIGINT AS n_pairs, a.difference, a.relative, a.factor, a.reduction
FROM frame f LEFT JOIN agg a
  ON a.includes_outliers = f.includes_outliers AND a.measure = f.measure AND a.is_total = f.is_total
 AND a.grp IS NOT DISTINCT FROM f.grp
"""

FORMAT_COMPARISON_REPORT_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
e AS (SELECT * FROM (VALUES ('TensorRT-F32', 0), ('TensorRT-F16', 1), ('TensorRT-INT8', 2)) t(engine, i)),
piv AS (
  SELECT format, model, dataset, optimizer, transfer_learning, avg(f1_m) AS f1_m, avg(map50_m) AS map50_m,
         avg(map50_95_m) AS map50_95_m, avg(fitness) AS fitness, avg(preprocess) AS preprocess,
         avg(inference) AS inference, avg(postprocess) AS postprocess
  FROM r
  WHERE model IS NOT NULL AND dataset IS NOT NULL AND optimizer IS NOT NULL AND transfer_learning IS NOT NULL
    AND format IN ('Pytorch', 'TensorRT-F32', 'TensorRT-F16', 'TensorRT-INT8')
  GROUP BY ALL),
pairs AS (
  SELECT b.format AS engine, b.f1_m - a.f1_m AS f1_m, b.map50_m - a.map50_m AS map50_m,
         b.map50_95_m - a.map50_95_m AS map50_95_m, b.fitness - a.fitness AS fitness,
         b.preprocess - a.preprocess AS preprocess, b.inference - a.inference AS inference,
         b.postprocess - a.postprocess AS postprocess
  FROM piv a JOIN piv b USING (model, dataset, optimizer, transfer_learning)
  WHERE a.format = 'Pytorch' AND b.format <> 'Pytorch' AND a.f1_m >= 0.6 AND b.f1_m >= 0.6)
SELECT e.engine AS format, avg(p.f1_m) AS f1_m, avg(p.map50_m) AS map50_m, avg(p.map50_95_m) AS map50_95_m,
       avg(p.fitness) AS fitness, avg(p.preprocess) AS preprocess, avg(p.inference) AS inference,
       avg(p.postprocess) AS postprocess
FROM e LEFT JOIN pairs p ON p.engine = e.engine
GROUP BY e.engine, e.i
"""

MODEL_SIZE_REPORT_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
s AS (SELECT * FROM (VALUES ('n', 0), ('s', 1), ('m', 2), ('l', 3), ('x', 4)) t(size, i)),
piv AS (
  SELECT model, dataset, optimizer, format, transfer_learning, avg(f1_m) AS f1_m, avg(map50_m) AS map50_m,
         avg(map50_95_m) AS map50_95_m, avg(fitness) AS fitness, avg(preprocess) AS preprocess,
         avg(inference) AS inference, avg(postprocess) AS postprocess
  FROM r
  WHERE model IS NOT NULL AND dataset IS NOT NULL AND optimizer IS NOT NULL AND format IS NOT NULL
    AND transfer_learning IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT s.size, b.f1_m - a.f1_m AS f1_m, b.map50_m - a.map50_m AS map50_m,
         b.map50_95_m - a.map50_95_m AS map50_95_m, b.fitness - a.fitness AS fitness,
         b.preprocess - a.preprocess AS preprocess, b.inference - a.inference AS inference,
         b.postprocess - a.postprocess AS postprocess
  FROM s JOIN piv a ON a.model = 'rv8' || s.size || '-seg'
  JOIN piv b ON b.model = 'rv11' || s.size || '-seg' AND b.dataset = a.dataset AND b.optimizer = a.optimizer
   AND b.format = a.format AND b.transfer_learning = a.transfer_learning
  WHERE a.f1_m >= 0.6 AND b.f1_m >= 0.6 AND NOT a.transfer_learning)
SELECT s.size, avg(p.f1_m) AS f1_m, avg(p.map50_m) AS map50_m, avg(p.map50_95_m) AS map50_95_m,
       avg(p.fitness) AS fitness, avg(p.preprocess) AS preprocess, avg(p.inference) AS inference,
       avg(p.postprocess) AS postprocess
FROM s LEFT JOIN pairs p ON p.size = s.size
GROUP BY s.size, s.i
"""

APPEND_RESULTS_SQL = """
SELECT source_file, model, dataset, optimizer, format, f1_m, preprocess, inference, loss, postprocess
FROM val_results
UNION ALL
SELECT NULL, NULL, dataset, NULL, format, NULL, avg(preprocess), avg(inference), avg(loss), avg(postprocess)
FROM speed_log GROUP BY run_key, format, dataset
"""

MODEL_FAMILY_STATS_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
f AS (SELECT * FROM (VALUES ('rv8', 'rv8n-seg'), ('rv8', 'rv8s-seg'), ('rv8', 'rv8m-seg'), ('rv8', 'rv8l-seg'),
                            ('rv8', 'rv8x-seg'), ('rv9', 'rv9c-seg'), ('rv9', 'rv9e-seg'), ('rv11', 'rv11n-seg'),
                            ('rv11', 'rv11s-seg'), ('rv11', 'rv11m-seg'), ('rv11', 'rv11l-seg'),
                            ('rv11', 'rv11x-seg')) t(family, model))
SELECT f.family, f.model, max(r.f1_m) AS f1_m_max, avg(r.f1_m) AS f1_m_mean, stddev_samp(r.f1_m) AS f1_m_std,
       max(r.map50_m) AS map50_m_max, avg(r.map50_m) AS map50_m_mean, stddev_samp(r.map50_m) AS map50_m_std,
       max(r.map50_95_m) AS map50_95_m_max, avg(r.map50_95_m) AS map50_95_m_mean,
       stddev_samp(r.map50_95_m) AS map50_95_m_std
FROM f LEFT JOIN r ON r.model = f.model
GROUP BY f.family, f.model
"""

# The group order of the chart: the 12 model names.
MEAN_CURVE_SQL = f"""
WITH r AS ({INGESTED_RESULTS_SQL}),
g AS (SELECT * FROM (VALUES ('rv8n-seg', 0), ('rv8s-seg', 1), ('rv8m-seg', 2), ('rv8l-seg', 3), ('rv8x-seg', 4),
                            ('rv9c-seg', 5), ('rv9e-seg', 6), ('rv11n-seg', 7), ('rv11s-seg', 8),
                            ('rv11m-seg', 9), ('rv11l-seg', 10), ('rv11x-seg', 11)) t(model, i)),
s AS (SELECT DISTINCT format FROM r WHERE format IS NOT NULL)
SELECT s.format, g.model, g.i::INTEGER AS ord, avg(r.f1_m) AS value
FROM s CROSS JOIN g LEFT JOIN r ON r.format = s.format AND r.model = g.model
GROUP BY s.format, g.model, g.i
"""
