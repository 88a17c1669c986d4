"""Parsing and building the composite keys used across experiment tables.

Run key:   '<dataset>/<model>[*]_<optimizer>'   ('*' marks a frozen backbone)
Tune key:  '<dataset>_<model>_<optimizer>'       (dataset may contain '_')
Trial dir: '_tune_<hex>_<5 digits>_<trial number>_<params>_<date>'
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.metrics import col_of

# dataset before the last '/', model part before the last '_' of the rest, optimizer after it
RUN_KEY_PATTERN = r"^(.*)/([^/]*)_([^_/]*)$"


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def run_key_parts(run_key: str | Column) -> dict[str, Column]:
    """Columns dataset, model_part, model, frozen, optimizer of a run key.

    Parts are NULL when the key does not split into three non-empty parts.
    """
    k = col_of(run_key)
    dataset = _non_empty(F.regexp_extract(k, RUN_KEY_PATTERN, 1))
    model_part = _non_empty(F.regexp_extract(k, RUN_KEY_PATTERN, 2))
    optimizer = _non_empty(F.regexp_extract(k, RUN_KEY_PATTERN, 3))
    ok = dataset.isNotNull() & model_part.isNotNull() & optimizer.isNotNull()
    model = F.regexp_replace(model_part, r"\*$", "")
    return {
        "dataset": F.when(ok, dataset),
        "model_part": F.when(ok, model_part),
        "model": F.when(ok, _non_empty(model)),
        "frozen": F.when(ok, model_part.endswith("*")),
        "optimizer": F.when(ok, optimizer),
    }


def build_run_key(dataset: Column, model: Column, frozen: Column, optimizer: Column) -> Column:
    """Inverse of run_key_parts."""
    star = F.when(frozen, F.lit("*")).otherwise(F.lit(""))
    return F.concat(dataset, F.lit("/"), model, star, F.lit("_"), optimizer)


def tune_key_parts(tune: str | Column) -> dict[str, Column]:
    """dataset, model, optimizer of a tune key, split from the right."""
    parts = F.split(col_of(tune), "_")
    n = F.size(parts)
    ok = n >= 3
    return {
        "dataset": F.when(ok, F.array_join(F.slice(parts, 1, n - 2), "_")),
        "model": F.when(ok, F.try_element_at(parts, n - 1)),
        "optimizer": F.when(ok, F.try_element_at(parts, n)),
    }


def trial_number(trial_dir: str | Column) -> Column:
    """Fifth '_' field of the trial folder (the first field is empty) as an int."""
    field = F.try_element_at(F.split(col_of(trial_dir), "_"), F.lit(5))
    return _try_int(field)


def _try_int(c: Column) -> Column:
    # digits only, so that '17' parses and '17x' or '' give NULL
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def trial_id(trial_dir: str | Column) -> Column:
    """Third and fourth '_' fields joined by '_': '_tune_ab12_00017_17_x' -> 'ab12_00017'."""
    parts = F.split(col_of(trial_dir), "_")
    a = F.try_element_at(parts, F.lit(3))
    b = F.try_element_at(parts, F.lit(4))
    return F.when(a.isNotNull() & b.isNotNull(), F.concat_ws("_", a, b))


def model_from_results(model_raw: str | Column) -> Column:
    """Model part of a stored results 'Model' text: the folder just above 'weights'
    for checkpoint paths ('.../<model>/weights/<file>'), else the whole text."""
    m = col_of(model_raw)
    folder = F.regexp_extract(m, r"([^/]*)/weights/[^/]+$", 1)
    return F.when(m.rlike(r"/weights/[^/]+$"), folder).otherwise(m)


def file_stem(file_name: str | Column) -> Column:
    """File name without its last extension (the whole name when there is no dot)."""
    return F.regexp_replace(col_of(file_name), r"\.[^.]*$", "")


def file_ext(file_name: str | Column) -> Column:
    """Text after the last '.', lower-cased; '' when there is no dot."""
    f = col_of(file_name)
    return F.when(f.contains("."), F.lower(F.regexp_extract(f, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
