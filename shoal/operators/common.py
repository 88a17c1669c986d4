"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.session import materialize


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A caller-supplied list (cases, formats, groups) as a small DataFrame.

    Its size is bounded by the argument, so joining it with ``broadcast`` is safe.
    """
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def with_global_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ord",
                        start: int = 0, partitions: int | None = None, type: str = "int") -> DataFrame:
    """Number rows in a total order without moving them through one task; ``type`` is the numbers' type.

    Rows are range-partitioned and sorted on ``order``; each partition counts
    its rows; a running sum over the per-partition counts (one row per
    partition) gives every partition its offset. The order must be total
    (unique) for the numbering to be deterministic. The partitioned rows are
    checkpointed, as both the counts and the numbering read them: the input
    is computed once.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    ranged = materialize(ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid", "left")
    return out.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(start)).cast(type)
    ).drop("_pid", "_mid", "_local", "_off")


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``<value>_cum``: the inclusive running sum of each value within groups of ``keys`` in ``order``
    (NULL values count as 0).

    A group is never gathered into one task: rows are range-partitioned on
    keys and order, so a large group spans many partitions. Each partition
    sums its slice of every group it holds; totals per (partition, group),
    one row each, give every slice the sum of the slices before it. The
    order must be total within a group for the sums to be deterministic. The
    partitioned rows are checkpointed, so both steps read the same slices.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # checkpointed: the slice sums and the totals must see the same partitions
    ranged = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols).withColumn(
        "_pid", F.spark_partition_id()))
    slice_w = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(slice_w).alias(f"_l_{v}") for v in values])
    totals = ranged.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    out = local.join(offsets, ["_pid", *keys], "inner")
    return out.select(*df.columns, *[(F.coalesce(F.col(f"_l_{v}"), F.lit(0)) + F.col(f"_o_{v}")).alias(f"{v}_cum")
                                     for v in values])


def first_by(order: Sequence[Column], value: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` tuple.

    Implemented as ``min`` over a struct, a hash aggregate with a partial
    (map-side) step, so one hot group never lands whole in one task.
    All order fields must be non-null.
    """
    return F.min(F.struct(*order, value.alias("_v")))["_v"]
