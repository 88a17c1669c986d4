"""Column expressions for metric values: NaN handling, F1, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass. Spark orders NaN above every number,
    so metrics must lose NaN before any comparison or threshold."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL (no ANSI error)."""
    return F.try_divide(num, den)


def f1_score(p: str | Column, r: str | Column, on_zero: float | None = 0.0) -> Column:
    """2PR/(P+R). When P+R is 0, or P or R is NULL/NaN, the value is ``on_zero``
    (0.0 for results rows, NULL for trial logs)."""
    p = nan_to_null(p)
    r = nan_to_null(r)
    fallback = F.lit(on_zero).cast("double")
    return F.when(p.isNull() | r.isNull() | ((p + r) == 0), fallback).otherwise(2 * p * r / (p + r))


def fitness(map50_b: Column, map50_95_b: Column, map50_m: Column, map50_95_m: Column) -> Column:
    """0.1 * mAP50 + 0.9 * mAP50-95, summed over boxes and masks."""
    return (F.lit(0.1) * map50_b + F.lit(0.9) * map50_95_b) + (F.lit(0.1) * map50_m + F.lit(0.9) * map50_95_m)
