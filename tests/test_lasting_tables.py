"""Tables that jobs change in place: a later run goes on with what an earlier one left."""

import os
import shutil

from pyspark.sql import functions as F

from shoal.operators import experiments as E
from shoal.plans import experiments as plans
from shoal.plans import streams
from shoal.session import lasting_path
from shoal.sources import manifests as M
from shoal.sources.tables import read_table

ROWS = "manifest string, pos int, done boolean"


def current(spark, path, schema):
    return sorted((tuple(r) for r in M.read_manifest_table(spark, path, schema).collect()), key=str)


def test_a_stop_before_the_switch_loses_nothing(spark, tmp_path):
    path = f"{tmp_path}/plans"
    assert not M.has_manifests(spark, path)
    first = spark.createDataFrame([("a", 1, None), ("a", 2, True), (None, 3, None), ("12", 4, False)], ROWS)
    M.write_manifest_table(first, path)
    before = current(spark, path, first.schema)
    assert before == sorted(map(tuple, first.collect()), key=str)
    table = M.read_manifest_table(spark, path, first.schema)  # a reader that started before the change
    second = table.where("manifest = 'a'").withColumn("done", F.lit(True))
    # a job that stopped after it wrote the rows and before it listed the change
    second.write.partitionBy("manifest").parquet(f"{path}/rows/change=000000000009-lost")
    assert current(spark, path, first.schema) == before
    M.write_manifest_table(second, path)
    assert current(spark, path, first.schema) == sorted([("a", 1, True), ("a", 2, True), (None, 3, None), ("12", 4, False)], key=str)
    assert sorted(map(tuple, table.collect()), key=str) == before


def copied(root, target, *names):
    for name in names:
        shutil.copy(f"{root}/{name}.parquet", f"{target}/{name}.parquet")
    return str(target)


def test_events_are_merged_into_the_same_table(spark, small_root, tmp_path):
    root = copied(small_root, tmp_path, "run_manifests", "tune_manifests")
    status = read_table(spark, small_root, "run_status").orderBy("status_id")
    half = status.count() // 2
    for merge in (plans.merge_run_status, plans.merge_tune_status_table):
        expected = {tuple(map(str, r)) for r in merge(spark, small_root).collect()}
        for part in (status.limit(half), status.offset(half)):  # the second run only sees the newer events
            part.write.mode("overwrite").parquet(f"{root}/run_status.parquet")
            merged = {tuple(map(str, r)) for r in merge(spark, root).collect()}
        if merge is plans.merge_run_status:
            assert merged == expected
        assert len(merged) == len(expected)
        assert merged == {tuple(map(str, r)) for r in merge(spark, root).collect()}


def test_streams_go_on_where_they_stopped(spark, small_root, tmp_path):
    epochs = read_table(spark, small_root, "run_status").repartition(4, "status_id")
    table = tmp_path / "run_status.parquet"
    epochs.write.parquet(str(tmp_path / "all"))
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    os.makedirs(table)
    for k, name in enumerate(files):
        os.utime(tmp_path / "all" / name, (1_700_000_000 + k,) * 2)  # delivered one after another
        os.link(tmp_path / "all" / name, table / name)
        state = streams.stream_run_status(spark, str(tmp_path))
    base = lasting_path(spark, "stream-run-status", read_table(spark, str(tmp_path), "run_status"), growing=True)
    sources = [f for f in os.listdir(base.removeprefix("file:") + "/checkpoint/sources/0") if f.isdigit()]
    assert len(sources) == len(files) > 1  # each run read one new file
    batch = E.run_status_current(epochs)
    assert sorted(map(str, state.collect())) == sorted(map(str, batch.select(*state.columns).collect()))
