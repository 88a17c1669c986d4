"""Reading the workflow's Parquet tables, one folder per table set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; with ``schema`` the scan is typed explicitly."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_with_row_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its stored row order as columns _file and _row.

    Uses the Parquet file metadata (path and row index within the file), so
    the order is the stored one however Spark splits the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select("*", df["_metadata.file_path"].alias("_file"), df["_metadata.row_index"].alias("_row"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as read back.

    Reading back uses ``df``'s schema explicitly, so later steps read the
    stored rows rather than recomputing them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
