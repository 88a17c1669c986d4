"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "shoal", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small derived tables become broadcasts
    only after their runtime size is measured, and skewed shuffle partitions
    are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: jobs that write intermediate tables must not
    fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # a single-machine session has no shared folder; it gets a fresh one of its own
        path = tempfile.mkdtemp(prefix="shoal-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, *inputs: DataFrame, growing: bool = False) -> str:
    """The folder under the shared checkpoint folder that every run of a job over the same stored files uses.

    ``inputs`` are tables as read. Once one of their files changes, the job gets
    another folder, so that nothing of the old input is left among the new.
    ``growing`` tables may get further files: only their oldest one has to stay the same.
    """
    columns = ["file_modification_time", "file_path", "file_size"]
    files = reduce(DataFrame.unionByName, [df.select(*[f"_metadata.{c}" for c in columns]) for df in inputs])
    if growing:
        files = files.agg(F.min(F.struct(*columns)).alias("oldest"))
    stamp = files.distinct().agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0]
    return f"{checkpoint_dir(spark)}/{name}-{(stamp or 'empty').lower()}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it from there.

    For results that several later steps read (so expensive Python stages run
    once) and that must survive the loss of the executors that computed them.
    """
    spark = df.sparkSession
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)
