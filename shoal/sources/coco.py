"""COCO annotation files as tables.

Spark's JSON and binary readers skip files whose names start with '_' (such
as ``_annotations.coco.json``), so a Python data source reads them: one
partition per annotation file, rows emitted per entry. Files are found under
``<root>/<dataset>/<split>/_annotations.coco.json`` on a file system every
executor can read.
"""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANNOTATION_FILE = "_annotations.coco.json"

TABLE_SCHEMAS = {
    "images": "dataset string, split string, image_id bigint, file_name string, width int, height int",
    "annotations": ("dataset string, split string, annotation_id bigint, image_id bigint, category_id bigint, "
                    "bbox array<double>, segmentation string, area double, iscrowd int"),
    "categories": "dataset string, split string, pos int, category_id bigint, name string, supercategory string",
}


class _FilePartition(InputPartition):
    def __init__(self, path: str, dataset: str, split: str):
        super().__init__(path)
        self.path, self.dataset, self.split = path, dataset, split


class _CocoReader(DataSourceReader):
    def __init__(self, root: str, table: str):
        self.root, self.table = root, table

    def partitions(self):
        parts = []
        for dataset in sorted(os.listdir(self.root)):
            ddir = os.path.join(self.root, dataset)
            if not os.path.isdir(ddir):
                continue
            for split in sorted(os.listdir(ddir)):
                path = os.path.join(ddir, split, ANNOTATION_FILE)
                if os.path.isfile(path):
                    parts.append(_FilePartition(path, dataset, split))
        return parts

    def read(self, partition):
        with open(partition.path, encoding="utf-8") as fh:
            doc = json.load(fh)
        d, s = partition.dataset, partition.split
        if self.table == "images":
            for im in doc.get("images", []):
                yield (d, s, im.get("id"), im.get("file_name"), im.get("width"), im.get("height"))
        elif self.table == "annotations":
            for a in doc.get("annotations", []):
                seg = a.get("segmentation")
                bbox = [float(v) for v in a.get("bbox") or []]
                yield (d, s, a.get("id"), a.get("image_id"), a.get("category_id"), bbox,
                       None if seg is None else json.dumps(seg), a.get("area"), a.get("iscrowd", 0))
        else:
            for pos, c in enumerate(doc.get("categories", [])):
                yield (d, s, pos, c.get("id"), c.get("name"), c.get("supercategory"))


class CocoDataSource(DataSource):
    """``spark.read.format("coco").option("table", "annotations").load(root)``."""

    @classmethod
    def name(cls):
        return "coco"

    def schema(self):
        return TABLE_SCHEMAS[self.options.get("table", "annotations")]

    def reader(self, schema):
        return _CocoReader(self.options["path"], self.options.get("table", "annotations"))


def read_coco(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the tables images, annotations or categories from the COCO files under ``root``."""
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"table must be one of {sorted(TABLE_SCHEMAS)}")
    spark.dataSource.register(CocoDataSource)
    return spark.read.format("coco").option("table", table).load(root)
