"""Dataset curation: COCO annotations to polygon labels, class dictionaries, dataset variants.

Every distinct annotation ends either as a polygon label or as a reject with
exactly one reason, so the two outputs partition the annotations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.keys import file_ext, file_stem
from shoal.operators.trials import argmin_rows
from shoal.session import materialize

SPLITS = ["train", "valid", "test"]
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "gif", "bmp", "tiff"]
# Extensions that may stand for a labelled image, in order of preference (exact case).
LABELLED_IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "bmp"]
REJECT_REASONS = ["no_image", "group_category", "unknown_category", "missing_size", "crowd_or_rle", "no_shape",
                  "degenerate"]
RINGS_TYPE = "array<array<double>>"


def _split_rank(col="split"):
    c = F.col(col)
    return F.when(c == "train", 0).when(c == "valid", 1).when(c == "test", 2).otherwise(3)


def source_datasets(df: DataFrame) -> DataFrame:
    """Rows of source datasets: names containing 'export' are derived merged-split datasets."""
    return df.where(~F.col("dataset").contains("export"))


def filter_categories(categories: DataFrame) -> DataFrame:
    """Drop the group entry of each class list: supercategory exactly 'none'.

    NULL, 'None' and other spellings are real classes and stay.
    """
    return categories.where(~F.col("supercategory").eqNullSafe("none"))


def filter_datasets(files: DataFrame) -> DataFrame:
    """Keep the train, valid and test splits of source datasets."""
    return source_datasets(files).where(F.col("split").isin(SPLITS))


def class_dictionary(categories: DataFrame) -> DataFrame:
    """Merge per-split class lists by exact name and number classes from 0.

    Order is by first occurrence, visiting splits train, valid, test and,
    within a split, list position. An id reused for another name never
    replaces the earlier class; a name under another id is the same class.
    """
    src = source_datasets(filter_categories(categories))
    first = src.groupBy("dataset", "name").agg(
        F.min(F.struct(_split_rank().alias("r"), F.col("pos").alias("pos"), F.col("split").alias("split")))
        .alias("f"))
    w = Window.partitionBy("dataset").orderBy(F.col("f.r"), F.col("f.pos"), F.col("name"))
    return first.select("dataset", (F.row_number().over(w) - 1).cast("int").alias("class_id"), "name",
                        F.col("f.split").alias("first_split"))


def classify_annotations(images: DataFrame, annotations: DataFrame, categories: DataFrame,
                         dictionary: DataFrame | None = None) -> DataFrame:
    """One row per distinct annotation with its polygon label fields and ``reason``.

    ``reason`` is NULL for accepted annotations, else the first that applies:
    no_image, group_category, unknown_category, missing_size, crowd_or_rle,
    no_shape, degenerate.
    """
    if dictionary is None:
        dictionary = class_dictionary(categories)
    # copies of an annotation name the same image: one partitioning serves their removal and the image join
    ann = annotations.repartition("dataset", "split", "image_id").dropDuplicates(
        ["dataset", "split", "image_id", "annotation_id"])
    img = images.dropDuplicates(["dataset", "split", "image_id"]).select(
        "dataset", "split", "image_id", "file_name", "width", "height", F.lit(True).alias("_img"))
    cats = categories.dropDuplicates(["dataset", "split", "category_id"]).select(
        "dataset", "split", "category_id", "name", "supercategory", F.lit(True).alias("_cat"))
    j = ann.join(img, ["dataset", "split", "image_id"], "left")
    j = j.join(cats, ["dataset", "split", "category_id"], "left")
    j = j.join(dictionary.select("dataset", "name", "class_id"), ["dataset", "name"], "left")
    seg = F.col("segmentation")
    rings = F.from_json(seg, RINGS_TYPE)
    j = j.withColumn("rings", rings)
    reason = (
        F.when(F.col("_img").isNull(), "no_image")
        .when(F.col("supercategory").eqNullSafe("none"), "group_category")
        .when(F.col("_cat").isNull(), "unknown_category")
        .when(F.col("width").isNull() | F.col("height").isNull(), "missing_size")
        .when((F.col("iscrowd") == 1) | F.ltrim(seg).startswith("{"), "crowd_or_rle")
        .when(seg.isNull() | F.col("rings").isNull() | (F.size("rings") == 0), "no_shape")
        .when(F.exists("rings", lambda r: F.coalesce(F.size(r), F.lit(0)) < 6), "degenerate")
    )
    points = F.transform(F.flatten("rings"),
                         lambda v, i: F.when(i % 2 == 0, v / F.col("width")).otherwise(v / F.col("height")))
    return j.select(
        "dataset", "split", "annotation_id", "image_id", "category_id", "file_name", "width", "height", "bbox",
        "rings", file_stem(F.col("file_name")).alias("stem"), "class_id", reason.alias("reason"),
        F.size("rings").alias("n_rings"), points.alias("points"))


def coco_polygon_labels(classified: DataFrame) -> DataFrame:
    """Accepted annotations as polygon labels: class index and points scaled to 0..1."""
    return classified.where(F.col("reason").isNull()).select(
        "dataset", "split", "annotation_id", "image_id", "stem", F.col("class_id").cast("int").alias("class_id"),
        F.col("n_rings").cast("int").alias("n_rings"), "points")


def annotation_rejects(classified: DataFrame) -> DataFrame:
    """Quarantine table: every annotation that cannot become a label, with one reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "dataset", "split", "annotation_id", "image_id", "category_id", "reason")


def dataset_splits(images: DataFrame, categories: DataFrame) -> DataFrame:
    return images.select("dataset", "split").union(categories.select("dataset", "split")).distinct()


def class_instance_counts(labels: DataFrame, dictionary: DataFrame, splits: DataFrame) -> DataFrame:
    """Instances and distinct images per dataset, split and dictionary class (zeros kept)."""
    per_image = labels.groupBy("dataset", "split", "class_id", "image_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_image.groupBy("dataset", "split", "class_id").agg(
        F.sum("n").alias("n_instances"), F.count(F.lit(1)).alias("n_images"))
    grid = splits.join(dictionary, "dataset")
    out = grid.join(counts, ["dataset", "split", "class_id"], "left")
    return out.select("dataset", "split", "class_id", "name",
                      F.coalesce("n_instances", F.lit(0)).cast("long").alias("n_instances"),
                      F.coalesce("n_images", F.lit(0)).cast("long").alias("n_images"))


def dataset_catalog(images: DataFrame, dictionary: DataFrame, root: str = "datasets") -> DataFrame:
    """One descriptor row per source dataset with images: split folders, class count, names."""
    src = source_datasets(images)
    present = src.groupBy("dataset").agg(*[F.max(F.col("split") == s).alias(f"_{s}") for s in SPLITS])
    names = dictionary.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("class_id", "name"))).alias("_c"))
    out = present.join(names, "dataset", "left")
    names_col = F.coalesce(F.transform("_c", lambda x: x["name"]), F.array().cast("array<string>"))
    return out.select(
        "dataset", F.concat(F.lit(f"{root}/"), F.col("dataset")).alias("path"),
        F.when(F.col("_train"), F.lit("images/train")).alias("train"),
        F.when(F.col("_valid"), F.lit("images/valid")).alias("val"),
        F.when(F.col("_test"), F.lit("images/test")).alias("test"),
        F.size(names_col).cast("int").alias("nc"), names_col.alias("names"))


def dataset_health(images: DataFrame, classified: DataFrame) -> DataFrame:
    """Per dataset and split with images: image, background, size-less and annotation counts."""
    img = images.dropDuplicates(["dataset", "split", "image_id"])
    # the classification feeds two counts: its four needed columns are computed once
    classified = materialize(classified.select("dataset", "split", "image_id", "reason"))
    accepted = classified.where(F.col("reason").isNull()).groupBy("dataset", "split", "image_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per_img = img.join(accepted, ["dataset", "split", "image_id"], "left")
    img_stats = per_img.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum(F.when(F.col("_n").isNull(), 1).otherwise(0)).cast("long").alias("n_background"),
        F.sum(F.when(F.col("width").isNull() | F.col("height").isNull(), 1).otherwise(0)).cast("long")
        .alias("n_no_size"))
    by_reason = classified.groupBy("dataset", "split", "reason").agg(F.count(F.lit(1)).alias("n"))
    ann_stats = by_reason.groupBy("dataset", "split").agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0)).alias("n_rejected"),
        F.map_from_entries(F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("reason", "n"))))
        .alias("rejected_by_reason"))
    out = img_stats.join(ann_stats, ["dataset", "split"], "left")
    empty = F.expr("cast(map() as map<string,bigint>)")
    return out.select("dataset", "split", "n_images", "n_background", "n_no_size",
                      F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
                      F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
                      F.coalesce("rejected_by_reason", empty).alias("rejected_by_reason"))


def file_inventory(files: DataFrame) -> DataFrame:
    """Classify image and label files by lower-cased suffix, with stem and emptiness."""
    ext = file_ext(F.col("file_name"))
    role = F.when(ext.isin(IMAGE_EXTENSIONS), "image").when(ext == "txt", "label").otherwise("other")
    return files.where(F.col("kind").isin("images", "labels")).select(
        "path", "dataset", "split", file_stem(F.col("file_name")).alias("stem"), ext.alias("ext"),
        role.alias("role"), "size_bytes", (F.col("size_bytes") == 0).alias("is_empty"))


def _layout_files(files: DataFrame) -> DataFrame:
    return filter_datasets(files).where(F.col("kind").isin("images", "labels"))


def labelled_only_dataset(files: DataFrame, suffix: str = "_LO",
                          extensions: Sequence[str] = LABELLED_IMAGE_EXTENSIONS) -> DataFrame:
    """The '<name>_LO' variant: train keeps matched image and label pairs only.

    A train stem is labelled when '<stem>.txt' exists under labels/train, even
    empty; per stem one image is kept, the first present of ``extensions`` in
    exact case. Valid and test files pass through.
    """
    src = _layout_files(files)
    exact_ext = F.regexp_extract(F.col("file_name"), r"\.([^.]*)$", 1)
    prio = F.array_position(F.array(*[F.lit(e) for e in extensions]), exact_ext)
    imgs = src.where((F.col("split") == "train") & (F.col("kind") == "images")).select(
        "dataset", file_stem(F.col("file_name")).alias("stem"), "file_name", "path", prio.alias("_p"))
    imgs = imgs.where(F.col("_p") > 0)
    chosen = argmin_rows(imgs, ["dataset", "stem"], [F.col("_p"), F.col("file_name")], ["file_name", "path"])
    lbls = src.where((F.col("split") == "train") & (F.col("kind") == "labels") & F.col("file_name").endswith(".txt"))
    lbls = lbls.select("dataset", F.expr("substring(file_name, 1, length(file_name) - 4)").alias("stem"),
                       F.col("file_name").alias("_lf"), F.col("path").alias("_lp"))
    pairs = chosen.join(lbls, ["dataset", "stem"], "inner")
    name = F.concat(F.col("dataset"), F.lit(suffix))
    train = pairs.select(name.alias("dataset"), F.lit("train").alias("split"), F.inline(F.array(
        F.struct(F.lit("images").alias("kind"), F.col("file_name").alias("file_name"), F.col("path").alias("source_path")),
        F.struct(F.lit("labels").alias("kind"), F.col("_lf").alias("file_name"), F.col("_lp").alias("source_path")))))
    rest = src.where(F.col("split").isin("valid", "test")).select(
        name.alias("dataset"), "split", "kind", "file_name", F.col("path").alias("source_path"))
    return train.unionByName(rest)


def merged_split_dataset(files: DataFrame, prefix: str = "export_") -> DataFrame:
    """The 'export_<name>' variant: every split folded into train.

    Images and labels are resolved separately; per exact file name the file
    from valid wins over train, which wins over test. ``mixed_sources`` flags
    images whose label was chosen from another split.
    """
    src = _layout_files(files)
    prio = F.when(F.col("split") == "valid", 0).when(F.col("split") == "train", 1).otherwise(2)
    chosen = argmin_rows(src.withColumn("_p", prio), ["dataset", "kind", "file_name"], [F.col("_p")],
                         ["split", "path"])
    labels = chosen.where((F.col("kind") == "labels") & F.col("file_name").endswith(".txt")).select(
        "dataset", F.expr("substring(file_name, 1, length(file_name) - 4)").alias("_stem"),
        F.col("split").alias("_lsplit"))
    images = chosen.where(F.col("kind") == "images").withColumn("_stem", file_stem(F.col("file_name")))
    images = images.join(labels, ["dataset", "_stem"], "left").withColumn(
        "mixed_sources", F.coalesce(F.col("_lsplit") != F.col("split"), F.lit(False)))
    others = chosen.where(F.col("kind") != "images").withColumn("mixed_sources", F.lit(False))
    cols = [F.concat(F.lit(prefix), F.col("dataset")).alias("dataset"), F.lit("train").alias("split"), "kind",
            "file_name", F.col("split").alias("source_split"), F.col("path").alias("source_path"), "mixed_sources"]
    return images.select(*cols).unionByName(others.select(*cols))


def label_lines(labels: DataFrame) -> DataFrame:
    """``labels`` with their text as ``line``: '<class> x1 y1 x2 y2 ...', with all digits that a coordinate has."""
    coords = F.array_join(F.col("points").cast("array<string>"), " ")
    return labels.withColumn("line", F.concat_ws(" ", F.col("class_id").cast("string"), coords))


def split_leakage(pictures: DataFrame) -> DataFrame:
    """Images of valid or test whose picture is also in an earlier split of their dataset.

    ``pictures`` has dataset, split, image_id and content; pictures are equal if
    all their bytes are, by SHA-256. The copies of a picture are counted per
    split before they meet, so a picture with very many copies is one small row.
    """
    keys = ["dataset", "_digest"]
    known = pictures.where(F.col("split").isin(SPLITS) & F.col("content").isNotNull()).select(
        "dataset", "split", "image_id", F.sha2("content", 256).alias("_digest"))
    per_picture = known.groupBy(*keys).agg(*[
        f(F.when(F.col("split") == s, F.col("image_id"))).alias(f"_{name}_{s}")
        for s in SPLITS[:2] for name, f in (("n", F.count), ("first", F.min))])
    later = known.where("split <> 'train'").join(per_picture, keys)
    in_train = F.col("_n_train") > 0
    copies = F.col("_n_train") + F.when(F.col("split") == "test", F.col("_n_valid")).otherwise(0)
    return later.where(copies > 0).select(
        "dataset", "split", "image_id", F.when(in_train, "train").otherwise("valid").alias("source_split"),
        F.when(in_train, F.col("_first_train")).otherwise(F.col("_first_valid")).alias("source_image_id"),
        copies.alias("n_copies"))
