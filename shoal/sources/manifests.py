"""Manifest tables: keyed run and tuning plans that last, and change manifest by manifest.

A change writes the new rows of some manifests beside the old ones, and then adds
to the table's list of changes in one step. Readers take each manifest from its last
listed change. So a stop before that step loses nothing, a table can be read
while it is changed, and other manifests are never rewritten. One job at a
time may change a table. Parquet keeps NULL fields such as a missing ``freeze``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGES = "change string, manifest string"


def _changes(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(CHANGES).parquet(f"{path}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def has_manifests(spark: SparkSession, path: str) -> bool:
    """Whether a manifest table was ever written at ``path``."""
    return _changes(spark, path) is not None


def write_manifest_table(rows: DataFrame, path: str) -> None:
    """Write manifest rows, in place of any earlier rows of the same manifest names.

    ``rows`` may come from the table itself. A large manifest is written by
    several tasks, small ones share a task.
    """
    spark = rows.sparkSession
    earlier = _changes(spark, path)
    last = earlier.agg(F.max("change")).first()[0] if earlier is not None else None
    number = int(last.split("-")[0]) + 1 if last else 1
    change = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/rows/change={change}"
    rows.hint("rebalance", "manifest").write.partitionBy("manifest").parquet(folder)
    names = spark.read.schema("manifest string").option("basePath", folder).parquet(folder).distinct()
    names.select(F.lit(change).alias("change"), "manifest").coalesce(1).write.mode("append").parquet(f"{path}/changes")


def read_manifest_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows with an explicit schema, columns in schema order."""
    current = _changes(spark, path).groupBy("manifest").agg(F.max("change").alias("change")).select(
        F.col("manifest").alias("_manifest"), F.col("change").alias("_change"))
    columns = [f for f in schema.fields if f.name != "manifest"]
    stored = T.StructType([*columns, T.StructField("change", T.StringType()), T.StructField("manifest", T.StringType())])
    rows = spark.read.schema(stored).parquet(f"{path}/rows")
    here = (F.col("change") == F.col("_change")) & F.col("manifest").eqNullSafe(F.col("_manifest"))
    return rows.join(current, here, "left_semi").select(*[f.name for f in schema.fields])


def write_manifest_json(rows: DataFrame, path: str) -> None:
    """Write manifest rows as JSON lines keeping NULL fields (``freeze: null`` stays present)."""
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(path)
