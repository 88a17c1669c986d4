"""COCO annotation files given as a table of paths and texts, parsed by Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.sources.json_files import json_members

COCO_PATH = r"(?:^|/)([^/]+)/(train|valid|test)/_annotations\.coco\.json$"
LISTS = {"category": "categories", "image": "images", "annotation": "annotations"}
ENTRY = """id bigint, name string, file_name string, supercategory string, width int, height int, image_id bigint,
    category_id bigint, iscrowd int, area double, bbox array<double>, segmentation string"""


def parse_coco_texts(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of the annotation files among ``files`` (path, content).

    Records are the entries of each file's categories, images and annotations;
    ``segmentation`` keeps run-length shapes as JSON text, and ``rings`` holds
    polygons. Rejected are files that aren't a whole JSON object or have no
    categories.
    """
    opened = files.where(F.col("path").rlike(COCO_PATH)).select(
        "path", F.regexp_extract("path", COCO_PATH, 1).alias("dataset"), F.regexp_extract("path", COCO_PATH, 2).alias("split"),
        json_members("content").alias("_members"))
    usable = F.col("_members").isNotNull() & F.col("_members")["categories"].isNotNull()
    lists = F.array(*[F.struct(F.lit(record).alias("record"), F.from_json(
        F.col("_members")[name], "array<string>").alias("_entries")) for record, name in LISTS.items()])
    entries = opened.where(usable).select("dataset", "split", F.inline(lists))
    entries = entries.select("dataset", "split", "record", F.posexplode("_entries").alias("pos", "_text"))
    entries = entries.select("dataset", "split", "record", "pos", F.from_json("_text", ENTRY).alias("e"))
    shape = F.col("e.segmentation")
    records = entries.select(
        "dataset", "split", "record", "pos", "e.id",
        F.when(F.col("record") == "image", F.col("e.file_name")).otherwise(F.col("e.name")).alias("name"),
        *[f"e.{c}" for c in ("supercategory", "width", "height", "image_id", "category_id", "iscrowd", "area", "bbox")],
        F.when(F.ltrim(shape).startswith("["), F.from_json(shape, "array<array<double>>")).alias("rings"),
        shape.alias("segmentation"))
    rejects = opened.where(~usable).select("path", "dataset", "split", F.when(
        F.col("_members").isNull(), "not_a_json_object").otherwise("no_categories").alias("reason"))
    return records, rejects
