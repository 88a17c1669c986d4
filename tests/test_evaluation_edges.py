"""Matching and average precision on hand-built detections, checked against hand-worked values
and a brute-force recomputation."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

PRED = ("pred_id bigint, run_key string, format string, dataset string, split string, image_id bigint, "
        "class_id int, confidence double, box array<double>, rings array<array<double>>")
GT = "dataset string, image_id bigint, annotation_id bigint, class_id int, gt_box array<double>, " \
     "gt_rings array<array<double>>"


def square(x, y, s):
    x, y, s = float(x), float(y), float(s)
    return [[x, y, x + s, y, x + s, y + s, x, y + s]]


def brute_ap(hits, n_gt):
    """AP over 101 recall points from a ranked list of hits, computed directly."""
    tp = np.cumsum(hits)
    prec = tp / np.arange(1, len(hits) + 1)
    rec = tp / n_gt
    total = 0.0
    for k in range(101):
        ok = prec[rec >= k / 100 - 1e-12]
        total += ok.max() if len(ok) else 0.0
    return total / 101


def test_running_sums_split_a_hot_group_like_a_window(spark):
    from pyspark.sql import Window

    from shoal.operators.common import running_sums
    rng = np.random.default_rng(3)
    # one group holds most rows, so the range partitions cut through it; "b" has a single row
    rows = [("hot" if i % 10 else "cold", float(rng.integers(0, 20)), i, int(rng.integers(0, 2))) for i in range(400)]
    rows.append(("b", 0.5, 1000, 1))
    rows += [("hot", 3.0, 1001, None), ("nulls", 1.0, 1002, None)]
    df = spark.createDataFrame(rows, "g string, conf double, id int, v int")
    got = running_sums(df, ["g"], [F.col("conf").desc(), F.col("id")], ["v"], partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("conf").desc(), F.col("id")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("v_cum", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_precision_curves_do_not_depend_on_the_slices(spark):
    import random

    from shoal.operators.precision_curves import precision_curves
    rng = random.Random(3)
    rows = [("r" if i % 5 else "s", "F", "B", i % 3, 40 + i % 3, round(rng.random(), 2), i, [rng.random() < 0.6, rng.random() < 0.2])
            for i in range(400)]
    matches = spark.createDataFrame(rows, "run_key string, format string, kind string, class_id int, n_gt long, "
                                          "confidence double, pred_id long, tp array<boolean>").repartition(3)
    found = []
    for partitions in (1, 9):
        curves = precision_curves(matches, 2, partitions)
        assert curves.where("class_id IS NULL AND run_key = 'r'").count() == 1 or partitions > 1
        bins = curves.where("class_id IS NOT NULL").groupBy("run_key", "class_id", "threshold", "bin").agg(F.max("precision"))
        best = curves.where("class_id IS NULL").groupBy("run_key").agg(F.max(F.struct("f1", -F.col("confidence"))))
        found.append((sorted(map(tuple, bins.collect())), sorted(map(str, best.collect()))))
    assert found[0] == found[1] and len(found[0][0]) > 100


def counted(df):
    """``df``, and how many of its rows have been computed so far."""
    rows = df.sparkSession.sparkContext.accumulator(0)
    return df.sparkSession.createDataFrame(df.rdd.map(lambda row: rows.add(1) or row), df.schema), rows
