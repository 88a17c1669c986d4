"""Result comparison: pair two cases of one dimension and summarise the change.

The chain is ``pivot_cases`` -> ``pair_cohorts`` -> ``compare_cases`` ->
``summarize_comparison``; the report operators pivot all their pairs in one
aggregation (``compare_pairs``), so a report costs one aggregation shuffle
for the pairing and one small one for the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.common import literal_table

GROUP_DIMENSIONS = ["model", "dataset", "optimizer", "format", "transfer_learning"]
VALUE_COLUMNS = ["difference", "relative", "factor", "reduction"]
REPORT_MEASURES = ["f1_m", "map50_m", "map50_95_m", "fitness", "preprocess", "inference", "postprocess"]


def filter_in(df: DataFrame, conditions: Mapping[str, Sequence] | None) -> DataFrame:
    """Keep rows whose value, for every listed column, is in that column's list.

    No conditions keeps every row; an empty list keeps none; NULL never matches.
    """
    cond: Column = F.lit(True)
    for column, values in (conditions or {}).items():
        values = list(values)
        cond = cond & (F.col(column).isin(values) if values else F.lit(False))
    return df.where(F.coalesce(cond, F.lit(False)))


def select_unmarked(df: DataFrame, models: Sequence[str], column: str = "model") -> DataFrame:
    """Keep rows of the listed model names (exact text), then drop every '*' from the name."""
    models = list(models)
    kept = df.where(F.col(column).isin(models)) if models else df.where(F.lit(False))
    return kept.withColumn(column, F.regexp_replace(F.col(column), r"\*", ""))


def other_dimensions(dimension: str, dimensions: Sequence[str] = GROUP_DIMENSIONS) -> list[str]:
    return [d for d in dimensions if d != dimension]


def pivot_cases(results: DataFrame, dimension: str, cases: Sequence[str], measures: Sequence[str],
                groups: Sequence[str] | None = None) -> DataFrame:
    """Mean of each measure per case of ``dimension`` within groups of the other dimensions.

    Rows with a NULL group column or dimension are dropped. Duplicates are
    averaged, not dropped. Columns are ``<measure>_<case>``. A conditional
    average plans as a single hash aggregate (one shuffle).
    """
    groups = list(groups) if groups is not None else other_dimensions(dimension)
    keep = F.col(dimension).isin(list(cases))
    for g in groups:
        keep = keep & F.col(g).isNotNull()
    aggs = [F.avg(F.when(F.col(dimension) == case, F.col(m))).alias(f"{m}_{case}")
            for m in measures for case in cases]
    return results.where(keep).groupBy(*groups).agg(*aggs)


def pair_cohorts(pivoted: DataFrame, a: str, b: str, thr: float = 0.6, measure: str = "f1_m") -> DataFrame:
    """Split pairs into the cohort with outliers and the thresholded cohort.

    A pair whose two ``measure`` means are non-NULL and >= 0 is in
    ``includes_outliers = true``; when both are >= ``thr`` (inclusive) it is
    also in ``includes_outliers = false``. Pairs missing a side are in neither.
    """
    fa, fb = F.col(f"`{measure}_{a}`"), F.col(f"`{measure}_{b}`")
    base = fa.isNotNull() & fb.isNotNull() & (fa >= 0) & (fb >= 0)
    strict = base & (fa >= thr) & (fb >= thr)
    out = pivoted.withColumn("includes_outliers", F.explode(F.array(F.lit(True), F.lit(False))))
    return out.where(F.when(F.col("includes_outliers"), base).otherwise(strict))


def _require_two(a: str, b: str) -> None:
    if a is None or b is None or a == b:
        raise ValueError("a comparison needs exactly two distinct cases")


def _changes(a: Column, b: Column, measure: Column, reduction_measures: Sequence[str]) -> list[Column]:
    return [
        (b - a).alias("difference"),
        F.try_divide(F.lit(100.0) * (b - a), b).alias("relative"),
        F.try_divide(b, a).alias("factor"),
        F.when(measure.isin(list(reduction_measures)), F.try_divide(a - b, a)).alias("reduction"),
    ]


def compare_pivoted(pivoted: DataFrame, groups: Sequence[str], a: str, b: str, measures: Sequence[str],
                    thr: float = 0.6, cohort_measure: str = "f1_m",
                    reduction_measures: Sequence[str] = ("loss",)) -> DataFrame:
    """Long comparison rows from a pivot holding cases ``a`` and ``b``."""
    _require_two(a, b)
    paired = pair_cohorts(pivoted, a, b, thr, cohort_measure)
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"`{m}_{a}`").alias("a"), F.col(f"`{m}_{b}`").alias("b"))
        for m in measures
    ])
    long = paired.select(*groups, "includes_outliers", F.inline(cells))
    long = long.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return long.select(*groups, "includes_outliers", "measure", "a", "b",
                       *_changes(F.col("a"), F.col("b"), F.col("measure"), reduction_measures))


def compare_cases(results: DataFrame, dimension: str, a: str, b: str, measures: Sequence[str],
                  thr: float = 0.6, groups: Sequence[str] | None = None, cohort_measure: str = "f1_m",
                  reduction_measures: Sequence[str] = ("loss",)) -> DataFrame:
    """Pair cases ``a`` and ``b`` of ``dimension``, form cohorts and compute per measure:
    difference b-a, relative 100(b-a)/b, factor b/a, and for ``reduction_measures``
    the reduction (a-b)/a. Division by zero gives NULL."""
    _require_two(a, b)
    groups = list(groups) if groups is not None else other_dimensions(dimension)
    wanted = list(dict.fromkeys([*measures, cohort_measure]))
    pivoted = pivot_cases(results, dimension, [a, b], wanted, groups)
    return compare_pivoted(pivoted, groups, a, b, measures, thr, cohort_measure, reduction_measures)


def summarize_comparison(comparison: DataFrame, group_col: str, groups: Sequence, measures: Sequence[str],
                         values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Mean of each comparison value per requested group and cohort, plus a total.

    The total (``is_total``, NULL group) averages every row of the cohort and
    measure, unrequested groups included (a mean of ratios). Requested groups
    without rows still get a row; unrequested groups get none. ``ord`` orders
    rows within a measure: cohort with outliers first, groups in request order,
    total last.
    """
    spark = comparison.sparkSession
    labels = [None if g is None else str(g).lower() if isinstance(g, bool) else str(g) for g in groups]
    n = len(labels)
    frame_rows = []
    for c_idx, cohort in enumerate([True, False]):
        for m in measures:
            for i, g in enumerate(labels):
                frame_rows.append((cohort, m, g, False, c_idx * (n + 1) + i))
            frame_rows.append((cohort, m, None, True, c_idx * (n + 1) + n))
    frame = literal_table(spark, frame_rows,
                          "includes_outliers boolean, measure string, grp string, is_total boolean, ord int")
    src = comparison.withColumn("_grp", F.col(group_col).cast("string"))
    agg = (src.groupingSets([["includes_outliers", "measure", "_grp"], ["includes_outliers", "measure"]],
                            "includes_outliers", "measure", "_grp")
           .agg(F.count(F.lit(1)).alias("n_pairs"), *[F.avg(v).alias(v) for v in values],
                F.grouping("_grp").alias("_total")))
    agg = agg.select("includes_outliers", "measure", F.col("_grp").alias("_g"),
                     (F.col("_total") == 1).alias("_t"), "n_pairs", *values)
    cond = ((frame["includes_outliers"] == agg["includes_outliers"]) & (frame["measure"] == agg["measure"])
            & (frame["is_total"] == agg["_t"]) & frame["grp"].eqNullSafe(agg["_g"]))
    out = frame.join(agg, cond, "left")
    return out.select(frame["includes_outliers"], frame["measure"], "grp", "is_total", "ord",
                      F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"), *values)


def compare_pairs(results: DataFrame, dimension: str, pairs: Sequence[tuple[str, str, str]],
                  measures: Sequence[str], thr: float = 0.6, groups: Sequence[str] | None = None,
                  label_col: str = "pair", cohort_measure: str = "f1_m",
                  reduction_measures: Sequence[str] = ("loss",)) -> DataFrame:
    """``compare_cases`` for several (label, a, b) pairs of one dimension in one pass.

    A broadcast table maps each case to its (label, side); a case in several
    pairs (a shared base) joins once per pair. One aggregation then pivots
    every pair's two sides, so the whole set costs a single shuffle.
    """
    pairs = [(str(label), a, b) for label, a, b in pairs]
    for _, a, b in pairs:
        _require_two(a, b)
    groups = list(groups) if groups is not None else other_dimensions(dimension)
    wanted = list(dict.fromkeys([*measures, cohort_measure]))
    sides = literal_table(results.sparkSession,
                          [(case, label, side) for label, a, b in pairs for case, side in ((a, "a"), (b, "b"))],
                          f"_case string, {label_col} string, _side string")
    keep = F.lit(True)
    for g in groups:
        keep = keep & F.col(g).isNotNull()
    rows = results.where(keep).join(sides, F.col(dimension) == F.col("_case"), "inner")
    pivoted = rows.groupBy(*groups, label_col).agg(*[
        F.avg(F.when(F.col("_side") == side, F.col(m))).alias(f"{m}_{side}") for m in wanted for side in ("a", "b")])
    return compare_pivoted(pivoted, [*groups, label_col], "a", "b", measures, thr, cohort_measure,
                           reduction_measures)


def _report(comparisons: DataFrame, label_col: str, labels: Sequence[str], kind: str,
            measures: Sequence[str]) -> DataFrame:
    if kind not in ("difference", "relative", "factor"):
        raise ValueError(f"kind must be difference, relative or factor, not {kind!r}")
    spark = comparisons.sparkSession
    wide = comparisons.groupBy(label_col).agg(
        *[F.avg(F.when(F.col("measure") == m, F.col(kind))).alias(m) for m in measures])
    frame = literal_table(spark, [(lab, i) for i, lab in enumerate(labels)], f"{label_col} string, _i int")
    return frame.join(wide, label_col, "left").orderBy("_i").select(label_col, *measures)


def format_comparison_report(results: DataFrame, kind: str = "difference", thr: float = 0.6,
                             base: str = "Pytorch",
                             engines: Sequence[str] = ("TensorRT-F32", "TensorRT-F16", "TensorRT-INT8"),
                             measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """How each engine format changes quality and latency against ``base``.

    One comparison per engine on dimension format; from each, the total of
    the thresholded cohort (``includes_outliers`` false), every model included.
    """
    comparisons = compare_pairs(results, "format", [(e, base, e) for e in engines], measures, thr,
                                label_col="_engine")
    comparisons = comparisons.where(~F.col("includes_outliers")).withColumnRenamed("_engine", "engine")
    return _report(comparisons, "engine", list(engines), kind, measures).withColumnRenamed("engine", "format")


def model_size_report(results: DataFrame, kind: str = "difference", includes_outliers: bool = False,
                      transfer_learning: bool = False, thr: float = 0.6, older: str = "rv8", newer: str = "rv11",
                      sizes: Sequence[str] = ("n", "s", "m", "l", "x"), suffix: str = "-seg",
                      measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Compare two model generations at each size on dimension model.

    Per size the pair is '<older><size><suffix>' (a) and '<newer><size><suffix>'
    (b), grouped by dataset, optimizer, format and transfer learning; the row
    kept is the summary for one cohort and one transfer-learning value.
    """
    pairs = [(s, f"{older}{s}{suffix}", f"{newer}{s}{suffix}") for s in sizes]
    comparisons = compare_pairs(results, "model", pairs, measures, thr, label_col="size")
    comparisons = comparisons.where((F.col("includes_outliers") == F.lit(includes_outliers))
                                    & (F.col("transfer_learning") == F.lit(transfer_learning)))
    return _report(comparisons, "size", list(sizes), kind, measures)


__all__ = [
    "filter_in", "select_unmarked", "pivot_cases", "pair_cohorts", "compare_cases", "compare_pivoted", "compare_pairs",
    "summarize_comparison", "format_comparison_report", "model_size_report", "GROUP_DIMENSIONS",
    "VALUE_COLUMNS", "REPORT_MEASURES",
]
