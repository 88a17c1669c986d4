"""Tables that a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoal.session import scratch_path
from shoal.sources.tables import write_table


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a fresh table in the shared checkpoint folder and return it as read back.

    Cuts the lineage: the steps before run once, and their result outlives the
    executors that computed it.
    """
    return write_table(df, scratch_path(df.sparkSession, name))
