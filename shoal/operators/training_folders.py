"""Contents of training folders: images, one label file per stem, and a descriptor for each dataset.

A folder ``<dataset>`` holds ``images/<split>/<file>``, ``labels/<split>/<stem>.txt``
and ``data.yaml``. File contents are tables of parts (path, content and the
order of a file's parts), so that no file has to fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.keys import file_stem
from shoal.operators.datasets import filter_datasets, label_lines
from shoal.sources.file_trees import LONGEST_NAME

DESCRIPTOR = "data.yaml"
IMAGE = ["dataset", "split", "image_id"]
#: descriptor key of each split's folder
SPLIT_KEYS = {"train": "train", "valid": "val", "test": "test"}


def _fits(path: Column) -> Column:
    """Whether a file system can hold a file of that path's name."""
    return (F.octet_length(F.substring_index(path, "/", -1)) <= LONGEST_NAME) & ~path.rlike(r"(^|/)\.{0,2}(/|$)")


def _label_file(stem: Column) -> Column:
    return F.concat(F.lit("labels/"), F.col("split"), F.lit("/"), stem, F.lit(".txt"))


def prepare_training_dataset(images: DataFrame, labels: DataFrame, image_files: DataFrame) -> DataFrame:
    """Per image of the source datasets' three splits: its files, accepted instances, and whether the files can be written.

    ``image_written`` is false without bytes in ``image_files``; either flag is
    false for a name that a file system can't hold. Background images keep a row
    with 0 instances, and get an empty label file.
    """
    img = filter_datasets(images).dropDuplicates(IMAGE)
    per = labels.groupBy(*IMAGE).agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("class_id")).alias("_c"))
    stored = image_files.where(F.col("content").isNotNull()).select(*IMAGE).distinct().withColumn("_stored", F.lit(True))
    joined = img.join(per, IMAGE, "left").join(stored, IMAGE, "left")
    image_file = F.concat(F.lit("images/"), F.col("split"), F.lit("/"), F.col("file_name"))
    label_file = _label_file(file_stem(F.col("file_name")))
    return joined.select(
        *IMAGE, image_file.alias("image_file"), label_file.alias("label_file"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_instances"),
        F.coalesce("_c", F.array().cast("array<int>")).alias("class_ids"),
        (F.col("_stored").isNotNull() & _fits(image_file)).alias("image_written"), _fits(label_file).alias("label_written"))


def _under(dataset: str, file: str) -> Column:
    return F.concat_ws("/", dataset, file).alias("path")


def label_parts(prepared: DataFrame, labels: DataFrame) -> DataFrame:
    """(path, image_id, annotation_id, content): a line per label, and a part without content for every image's label file.

    Images of a split with equal stems share a file, which has the lines of all.
    Labels with a ``stem`` name their file themselves, so that their text isn't
    moved to meet the images; others get the name from their image.
    """
    files = prepared.where("label_written")
    empty = files.select(_under("dataset", "label_file"), F.lit(None).cast("long").alias("image_id"),
                         F.lit(None).cast("long").alias("annotation_id"), F.lit(None).cast("string").alias("content"))
    if "stem" in labels.columns:
        named = filter_datasets(labels).withColumn("label_file", _label_file(F.col("stem"))).where(_fits(F.col("label_file")))
    else:
        named = labels.join(files.select(*IMAGE, "label_file"), IMAGE)
    lines = label_lines(named).select(
        _under("dataset", "label_file"), "image_id", "annotation_id", F.concat("line", F.lit("\n")).alias("content"))
    return empty.unionByName(lines)


def descriptor_parts(catalog: DataFrame) -> DataFrame:
    """(path, content) of the descriptor of every dataset in ``catalog``; names are quoted so that any character survives."""
    quoted = F.regexp_replace(F.to_json(F.array("path")), r"^\[|\]$", "")
    text = F.concat(F.lit("path: "), quoted, *[F.concat(F.lit(f"\n{key}: "), F.coalesce(key, F.lit(""))) for key in SPLIT_KEYS.values()],
                    F.lit("\nnc: "), F.col("nc").cast("string"), F.lit("\nnames: "), F.to_json("names"), F.lit("\n"))
    return catalog.select(F.concat("dataset", F.lit(f"/{DESCRIPTOR}")).alias("path"), text.alias("content"))


def text_parts(prepared: DataFrame, labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label files and descriptors as a table to write, each file's parts together and in order."""
    parts = label_parts(prepared, labels).unionByName(descriptor_parts(catalog), allowMissingColumns=True)
    return parts.repartition("path").sortWithinPartitions("path", "image_id", "annotation_id").select("path", "content")


def image_parts(prepared: DataFrame, image_files: DataFrame) -> DataFrame:
    """(path, content) of every image file; of images with one file name, the smallest id's bytes are kept."""
    chosen = prepared.where("image_written").groupBy("dataset", "split", "image_file").agg(F.min("image_id").alias("image_id"))
    return image_files.where(F.col("content").isNotNull()).select(*IMAGE, "content").join(chosen, IMAGE).select(
        _under("dataset", "image_file"), "content")


def unwritten_files(prepared: DataFrame) -> DataFrame:
    """(dataset, split, image_id, file, reason) of files that weren't written, and of label files that several images share."""
    shared = prepared.groupBy("dataset", "split", "label_file").agg(F.count(F.lit(1)).alias("n"), F.min("image_id").alias("image_id"))
    too_long = F.lit("a file can't have this name")
    return (prepared.where("NOT image_written").select(*IMAGE, F.col("image_file").alias("file"), F.when(
        _fits(F.col("image_file")), "the image has no bytes").otherwise(too_long).alias("reason"))
        .unionByName(prepared.where("NOT label_written").select(*IMAGE, F.col("label_file").alias("file"), too_long.alias("reason")))
        .unionByName(shared.where("n > 1").select(*IMAGE, F.col("label_file").alias("file"), F.concat(
            F.lit("shared by "), F.col("n").cast("string"), F.lit(" images")).alias("reason"))))


def merged_copies(catalog: DataFrame, prefix: str = "export_") -> DataFrame:
    """Catalog of the merged-split copies of datasets: every split's entry is the folder that has all files."""
    return catalog.select(F.concat(F.lit(prefix), "dataset").alias("dataset"), F.concat(
        F.regexp_extract("path", "^(.*/)?", 0), F.lit(prefix), "dataset").alias("path"),
        *[F.lit("images/train").alias(key) for key in SPLIT_KEYS.values()], "nc", "names")


def _label_lines_of(content: str) -> Column:
    return F.filter(F.split(F.col(content).cast("string"), "\n"), lambda line: line != "")


def describe_files(files: DataFrame, copies: DataFrame) -> DataFrame:
    """(dataset, path, source_split, image_bytes, n_instances) of the files that datasets' folders hold.

    ``files`` have their ``content`` if they are label files; ``copies`` tells from which split a merged
    dataset has each of its files.
    """
    # lines are counted where the files are read, so that the join doesn't move their text
    counted = files.select("dataset", "kind", "split", "file_name", "size_bytes",
                           F.when(F.col("kind") == "labels", F.size(_label_lines_of("content"))).alias("n_instances"))
    from_split = copies.select("dataset", "kind", "file_name", "source_split")
    return counted.join(from_split, ["dataset", "kind", "file_name"], "left").select(
        "dataset", F.concat_ws("/", "kind", "split", "file_name").alias("path"),
        F.coalesce("source_split", "split").alias("source_split"),
        F.when(F.col("kind") == "images", F.col("size_bytes")).alias("image_bytes"), "n_instances")


def read_labels(label_files: DataFrame) -> DataFrame:
    """Label files (with their ``content``) as class_ids and polygons, one element per line."""
    fields = F.transform(_label_lines_of("content"), lambda line: F.split(line, " "))
    return label_files.select(
        "dataset", "split", F.concat_ws("/", "kind", "split", "file_name").alias("label_file"),
        F.transform(fields, lambda f: f[0].cast("int")).alias("class_ids"),
        F.transform(fields, lambda f: F.slice(f, F.lit(2), F.size(f)).cast("array<double>")).alias("polygons"))


def read_descriptors(descriptors: DataFrame) -> DataFrame:
    """Descriptors (with their ``content``) as class_names and the folders train_path, val_path and test_path."""
    def entry(key: str) -> Column:
        found = F.regexp_extract(F.col("content").cast("string"), rf"(?m)^{key}: (.*)$", 1)
        return F.when(found != "", found)

    return descriptors.select("dataset", F.from_json(entry("names"), "array<string>").alias("class_names"),
                        *[entry(key).alias(f"{key}_path") for key in SPLIT_KEYS.values()])
