"""Trial folders of a tuning run: ``progress.csv`` and ``params.json``, given as a table of paths and texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.metrics import nan_to_null
from shoal.sources.trials import SEARCH_PARAMS, TRIAL_KEYS, parse_trial_params

LOG_COLUMNS = {f"{name}_{kind.lower()}": f"metrics/{header}({kind})" for kind in "MB" for name, header in (
    ("precision", "precision"), ("recall", "recall"), ("map50", "mAP50"), ("map50_95", "mAP50-95"))}


def _csv_fields(line: str | Column) -> Column:
    """The fields of a CSV line; quoted ones may hold commas, and lose their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda f: F.trim(F.regexp_replace(f, '^"|"$', "")))


def read_trial_folders(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(epochs with their trial's parameters, trials whose parameter file is missing or unreadable).

    Columns of a log are found by their header, in any order; absent ones,
    empty values and ``nan`` are null. Repeated lines of a log count once.
    """
    steps = F.split("path", "/")
    placed = files.select(*[F.try_element_at(steps, F.lit(k - 4)).alias(c) for k, c in enumerate(TRIAL_KEYS)],
                          F.element_at(steps, -1).alias("_file"), "content")
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line.rlike(r"\S"))
    logs = placed.where("_file = 'progress.csv'").select(*TRIAL_KEYS, lines.alias("_lines"))
    epochs = logs.select(*TRIAL_KEYS, _csv_fields(F.get("_lines", F.lit(0))).alias("_header"),
                         F.explode(F.array_distinct(F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1))))).alias("_line"))
    epochs = epochs.withColumn("_fields", _csv_fields("_line"))

    def value(header: str) -> Column:
        return F.get("_fields", F.array_position("_header", F.lit(header)).cast("int") - 1)

    epochs = epochs.select(
        *TRIAL_KEYS, value("training_iteration").try_cast("int").alias("training_iteration"),
        *[nan_to_null(value(header).try_cast("double")).alias(c) for c, header in LOG_COLUMNS.items()])
    params, unreadable = parse_trial_params(
        placed.where("_file = 'params.json'").select(*TRIAL_KEYS, F.col("content").alias("params_json")))
    known = params.select(*TRIAL_KEYS, F.lit(True).alias("_ok"), "batch", *SEARCH_PARAMS)
    joined = epochs.join(known, TRIAL_KEYS, "left").select(
        *epochs.columns, F.coalesce("_ok", F.lit(False)).alias("params_ok"), "batch", *SEARCH_PARAMS)
    missing = logs.select(*TRIAL_KEYS).join(
        placed.where("_file = 'params.json'"), TRIAL_KEYS, "left_anti").withColumn("reason", F.lit("missing_file"))
    return joined, unreadable.unionByName(missing)
