"""Precision and recall along falling confidence, in one pass over range-partitioned matches."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["run_key", "format", "kind"]
CURVES = ("run_key string, format string, kind string, class_id int, threshold int, bin long, "
          "precision double, recall double, f1 double, confidence double")

#: (rows, hits per threshold, instances) of a class before a slice
State = tuple[int, np.ndarray, int]


def slice_curves(classes: np.ndarray, instances: np.ndarray, confidence: np.ndarray, hits: np.ndarray,
                 before: dict[int, State]) -> tuple[list[tuple], tuple | None]:
    """Curves of one slice of a series, whose rows are in order of falling confidence.

    Returns (class, threshold, recall bin, best precision) for every bin that a row
    of the slice reaches, and the sums over all classes of precision, recall and F1 at
    the first threshold where their F1 is best: (f1, confidence, precision, recall).
    ``before`` has the state that each class came to in the slices before.
    """
    def scores(rows: np.ndarray, tp: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.divide(tp, rows, out=np.zeros(len(rows)), where=rows > 0), tp / n, 2 * tp / (rows + n)])

    bins, changes, at = [], [], []
    start = sum((scores(np.array([n]), h[:1], size)[:, 0] for n, h, size in before.values()), np.zeros(3))
    for c in np.unique(classes):
        own = np.flatnonzero(classes == c)
        size = int(instances[own[0]])
        n, found, _ = before.get(int(c), (0, np.zeros(hits.shape[1], dtype=np.int64), size))
        rows, tp = n + np.arange(1, len(own) + 1), found + np.cumsum(hits[own], axis=0)
        reached = tp * 100 // size
        for t in range(hits.shape[1]):
            first = np.flatnonzero(np.append(True, np.diff(reached[:, t]) > 0))
            best = np.maximum.reduceat(tp[:, t] / rows, first)
            bins += [(int(c), t, k, p) for k, p in zip(reached[first, t].tolist(), best.tolist(), strict=True)]
        last = np.flatnonzero(np.append(np.diff(confidence[own]) != 0, True))  # rows of one confidence count together
        states = scores(np.append(n, rows[last]), np.append(found[0], tp[last, 0]), size)
        changes.append(np.diff(states, axis=1))
        at.append(confidence[own[last]])
    levels, place = np.unique(-np.concatenate(at), return_inverse=True)
    sums = np.stack([np.bincount(place, weights=w, minlength=len(levels)) for w in np.concatenate(changes, axis=1)])
    precision, recall, f1 = start[:, None] + np.cumsum(sums, axis=1)
    # rounded, so that the order of summing doesn't decide between equal points; of these the last, least confident
    rounded = np.round(f1, 9)
    best = len(rounded) - 1 - int(np.argmax(rounded[::-1]))
    return bins, (float(rounded[best]), float(-levels[best]), float(precision[best]), float(recall[best]))


def precision_curves(matches: DataFrame, thresholds: int, partitions: int | None = None) -> DataFrame:
    """Best precision per recall bin, and best F1 point, of every series (run_key, format, kind).

    ``matches`` has a series' predictions with class_id, n_gt (instances of the class),
    confidence, pred_id and tp (a flag per threshold). Rows with a class give the
    best precision of a threshold in a recall bin (hundredths of the instances,
    rounded down) within a slice; rows without one the best point of a slice.

    Matches are partitioned and sorted once, by series and confidence, so a series of any
    size is spread over many tasks. What its classes came to before a task's slice
    is summed up first. These states are the only rows that reach the driver: at
    most one per class for each partition that goes on with a series.
    """
    n = partitions or int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flags = sum((F.col("tp")[t].cast("int") * (1 << t) for t in range(thresholds)), F.lit(0))
    order = [*SERIES, F.col("confidence").desc()]
    ranged = materialize(matches.select(*SERIES, "class_id", "n_gt", "confidence", "pred_id", flags.alias("flags"))
                         .repartitionByRange(n, *order).sortWithinPartitions(*order, "pred_id").withColumn("slice", F.spark_partition_id()))
    totals = ranged.groupBy("slice", *SERIES, "class_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("n_gt").alias("n_gt"),
        F.array(*[F.sum(F.getbit("flags", F.lit(t)).cast("long")) for t in range(thresholds)]).alias("tp"))
    series = Window.partitionBy(*SERIES)
    split = totals.withColumn("slices", F.max("slice").over(series) - F.min("slice").over(series)).where("slices > 0")
    states: dict[tuple, dict[int, State]] = {}
    reached: dict[tuple, dict[int, State]] = defaultdict(dict)
    place = lambda row: (row.slice, row.run_key, row.format, row.kind)
    for key, rows in groupby(sorted(split.collect(), key=place), place):
        known = reached[key[1:]]
        states[key] = dict(known)
        for row in rows:
            before, tp, _ = known.get(row.class_id, (0, 0, 0))
            known[row.class_id] = before + row.rows, tp + np.array(row.tp), row.n_gt

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(source)
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        codes = np.stack([table.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in SERIES])
        starts = np.flatnonzero(np.append(True, (np.diff(codes, axis=1) != 0).any(axis=0))) if len(table) else []
        classes, instances, confidence, flags, slices = (table.column(c).to_numpy() for c in ("class_id", "n_gt", "confidence", "flags", "slice"))
        hits = flags[:, None] >> np.arange(thresholds) & 1
        for first, end in zip(starts, [*starts[1:], len(table)], strict=True):
            key = tuple(table.column(c)[int(first)].as_py() for c in SERIES)
            some = slice(first, end)
            bins, point = slice_curves(classes[some], instances[some], confidence[some], hits[some], states.get((int(slices[first]), *key), {}))
            f1, level, precision, recall = point
            rows = [(*key, c, t, k, p, None, None, None) for c, t, k, p in bins] + [(*key, None, None, None, precision, recall, f1, level)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [c.split()[0] for c in CURVES.split(", ")]
    types = [pa.string()] * 3 + [pa.int32()] * 2 + [pa.int64()] + [pa.float64()] * 4
    return materialize(ranged.drop("pred_id").mapInArrow(batches, CURVES))
