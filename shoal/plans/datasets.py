"""Jobs of dataset curation: class dictionaries, polygon labels, rejects, variants and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators import datasets as D
from shoal.operators import training_folders as TF
from shoal.session import lasting_path, materialize, scratch_path
from shoal.sources.file_trees import list_files, read_contents, write_files
from shoal.sources.tables import read_table, write_table


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "images"), read_table(spark, root, "annotations"),
            read_table(spark, root, "categories"))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test images that the model may have seen in an earlier split."""
    return D.split_leakage(read_table(spark, root, "image_files"))


def classified(spark: SparkSession, root: str) -> DataFrame:
    images, annotations, categories = _tables(spark, root)
    return D.classify_annotations(images, annotations, categories)


def filter_categories(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_categories(read_table(spark, root, "categories"))


def filter_datasets(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_datasets(read_table(spark, root, "file_index"))


def class_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return D.class_dictionary(read_table(spark, root, "categories"))


def coco_polygon_labels(spark: SparkSession, root: str) -> DataFrame:
    return D.coco_polygon_labels(classified(spark, root))


def annotation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return D.annotation_rejects(classified(spark, root))


def class_instance_counts(spark: SparkSession, root: str) -> DataFrame:
    images, annotations, categories = _tables(spark, root)
    dictionary = D.class_dictionary(categories)
    labels = D.coco_polygon_labels(D.classify_annotations(images, annotations, categories, dictionary))
    return D.class_instance_counts(labels, dictionary, D.dataset_splits(images, categories))


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    images, _, categories = _tables(spark, root)
    return D.dataset_catalog(images, D.class_dictionary(categories))


def dataset_health(spark: SparkSession, root: str) -> DataFrame:
    images, annotations, categories = _tables(spark, root)
    return D.dataset_health(images, D.classify_annotations(images, annotations, categories))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return D.file_inventory(read_table(spark, root, "file_index"))


def labelled_only_dataset(spark: SparkSession, root: str) -> DataFrame:
    return D.labelled_only_dataset(read_table(spark, root, "file_index"))


def merged_split_dataset(spark: SparkSession, root: str) -> DataFrame:
    return D.merged_split_dataset(read_table(spark, root, "file_index"))


def _lay_out(spark: SparkSession, root: str, folders: str) -> tuple[DataFrame, DataFrame]:
    """Write the training folders under ``folders``; returns their images and the datasets' catalog."""
    images, annotations, categories = _tables(spark, root)
    pictures = read_table(spark, root, "image_files")
    dictionary = D.class_dictionary(categories)
    # stored once, so that an id with several names has the same one in its label file and its image's row
    named = materialize(images.dropDuplicates(TF.IMAGE))
    classified = materialize(D.classify_annotations(named, annotations, categories, dictionary).drop(
        "file_name", "width", "height", "bbox", "rings"))
    labels, catalog = D.coco_polygon_labels(classified), D.dataset_catalog(images, dictionary)
    prepared = materialize(TF.prepare_training_dataset(named, labels, pictures))
    write_files(TF.text_parts(prepared, labels, catalog), folders)
    write_files(TF.image_parts(prepared, pictures), folders)
    reports = scratch_path(spark, "training-folders")
    write_table(TF.unwritten_files(prepared), f"{reports}-files")
    write_table(D.annotation_rejects(classified), f"{reports}-rejects")
    return prepared, catalog


def _folders(spark: SparkSession, root: str, name: str) -> str:
    return lasting_path(spark, name, *_tables(spark, root), read_table(spark, root, "image_files"))


def prepare_training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Lay out the training folders and list their images.

    Writes images, one label file per stem and a ``data.yaml`` per dataset; runs
    over the same tables write the same files in the same folder. Beside it,
    each run leaves two tables: ``-files`` has the files that could not be
    written and the label files that images share, ``-rejects`` the
    annotations without a label.
    """
    prepared, _ = _lay_out(spark, root, _folders(spark, root, "training-folders"))
    return prepared


def setup_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Set up all dataset folders and list their files.

    Beside each training folder stands its copy ``export_<name>`` with all splits
    in one, for exporting engines. All descriptors are also together in a
    folder of their own, as ``<dataset>.yaml``.
    """
    folders = _folders(spark, root, "datasets")
    _, catalog = _lay_out(spark, root, folders)
    copies = materialize(D.merged_split_dataset(list_files(spark, folders)))
    sources = copies.select(F.concat_ws("/", "dataset", "kind", "split", "file_name").alias("target"), F.col("source_path").alias("path"))
    write_files(read_contents(sources, folders).select(F.col("target").alias("path"), "content"), folders)
    merged = TF.merged_copies(catalog)
    write_files(TF.descriptor_parts(merged), folders)
    descriptors = TF.descriptor_parts(catalog.unionByName(merged))
    write_files(descriptors.withColumn("path", F.regexp_replace("path", f"/{TF.DESCRIPTOR}$", ".yaml")), f"{folders}-descriptors")
    files = list_files(spark, folders)
    labels = read_contents(files.where("kind = 'labels'"), folders)
    return TF.describe_files(labels.unionByName(files.where("kind IS DISTINCT FROM 'labels'"), allowMissingColumns=True), copies)


def prepare_training_dataset_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the label files and descriptors of all datasets to a folder and read them back from there.

    One row per label file, with its lines and what its dataset's descriptor says.
    """
    images, annotations, categories = _tables(spark, root)
    dictionary = D.class_dictionary(categories)
    labels = materialize(D.coco_polygon_labels(D.classify_annotations(images, annotations, categories, dictionary)))
    no_pictures = images.select(*TF.IMAGE, F.lit(None).cast("binary").alias("content"))
    prepared = TF.prepare_training_dataset(images, labels, no_pictures)
    folders = lasting_path(spark, "label-folders", images, annotations, categories)
    write_files(TF.text_parts(prepared, labels, D.dataset_catalog(images, dictionary)), folders)
    files = read_contents(list_files(spark, folders), folders)
    descriptors = TF.read_descriptors(files.where(F.col("file_name") == TF.DESCRIPTOR).where("kind IS NULL"))
    return TF.read_labels(files.where("kind = 'labels'")).drop("split").join(descriptors, "dataset", "left")


# DuckDB statements over the same tables that state what some jobs return.

FILTER_CATEGORIES_SQL = """
SELECT * FROM categories WHERE supercategory IS DISTINCT FROM 'none'
"""

FILTER_DATASETS_SQL = """
SELECT * FROM file_index WHERE split IN ('train', 'valid', 'test') AND NOT contains(dataset, 'export')
"""

FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS ext
  FROM file_index WHERE kind IN ('images', 'labels'))
SELECT path, dataset, split, regexp_replace(file_name, '\\.[^.]*$', '') AS stem, ext,
       CASE WHEN ext IN ('jpg', 'jpeg', 'png', 'gif', 'bmp', 'tiff') THEN 'image'
            WHEN ext = 'txt' THEN 'label' ELSE 'other' END AS role,
       size_bytes, size_bytes = 0 AS is_empty
FROM f
"""

CLASS_DICTIONARY_SQL = """
WITH c AS (
  SELECT dataset, name, split, pos,
         CASE split WHEN 'train' THEN 0 WHEN 'valid' THEN 1 WHEN 'test' THEN 2 ELSE 3 END AS r
  FROM categories WHERE supercategory IS DISTINCT FROM 'none' AND NOT contains(dataset, 'export')),
f AS (SELECT dataset, name, arg_min(split, (r, pos)) AS first_split, min((r, pos)) AS k FROM c GROUP BY ALL)
SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY k, name) - 1 AS INTEGER) AS class_id,
       name, first_split
FROM f
"""

# Every distinct annotation with its reject reason (NULL when accepted) and label fields.
CLASSIFIED_ANNOTATIONS_SQL = f"""
WITH ann AS (SELECT DISTINCT ON (dataset, split, annotation_id) * FROM annotations),
img AS (SELECT DISTINCT ON (dataset, split, image_id) dataset, split, image_id, file_name, width, height FROM images),
cats AS (SELECT DISTINCT ON (dataset, split, category_id) dataset, split, category_id, name, supercategory
         FROM categories),
dict AS ({CLASS_DICTIONARY_SQL}),
j AS (
  SELECT a.dataset, a.split, a.annotation_id, a.image_id, a.category_id, a.iscrowd, a.segmentation,
         i.image_id IS NOT NULL AS has_img, i.file_name, i.width, i.height,
         c.category_id IS NOT NULL AS has_cat, c.supercategory, d.class_id,
         TRY_CAST(TRY_CAST(a.segmentation AS JSON) AS DOUBLE[][]) AS rings
  FROM ann a LEFT JOIN img i USING (dataset, split, image_id)
  LEFT JOIN cats c USING (dataset, split, category_id)
  LEFT JOIN dict d ON d.dataset = a.dataset AND d.name = c.name)
SELECT *,
       CASE WHEN NOT has_img THEN 'no_image'
            WHEN supercategory = 'none' THEN 'group_category'
            WHEN NOT has_cat THEN 'unknown_category'
            WHEN width IS NULL OR height IS NULL THEN 'missing_size'
            WHEN iscrowd = 1 OR starts_with(ltrim(segmentation), '{{') THEN 'crowd_or_rle'
            WHEN segmentation IS NULL OR rings IS NULL OR len(rings) = 0 THEN 'no_shape'
            WHEN list_bool_or(list_transform(rings, lambda r: coalesce(len(r), 0) < 6)) THEN 'degenerate'
       END AS reason
FROM j
"""

COCO_POLYGON_LABELS_SQL = f"""
SELECT dataset, split, annotation_id, image_id, regexp_replace(file_name, '\\.[^.]*$', '') AS stem,
       class_id::INTEGER AS class_id, len(rings)::INTEGER AS n_rings,
       list_transform(flatten(rings), lambda v, i: CASE WHEN i % 2 = 1 THEN v / width ELSE v / height END) AS points
FROM ({CLASSIFIED_ANNOTATIONS_SQL}) WHERE reason IS NULL
"""

ANNOTATION_REJECTS_SQL = f"""
SELECT dataset, split, annotation_id, image_id, category_id, reason
FROM ({CLASSIFIED_ANNOTATIONS_SQL}) WHERE reason IS NOT NULL
"""

CLASS_INSTANCE_COUNTS_SQL = f"""
WITH l AS ({COCO_POLYGON_LABELS_SQL}),
dict AS ({CLASS_DICTIONARY_SQL}),
splits AS (SELECT dataset, split FROM images UNION SELECT dataset, split FROM categories),
c AS (SELECT dataset, split, class_id, count(*) AS n_instances, count(DISTINCT image_id) AS n_images
      FROM l GROUP BY ALL)
SELECT s.dataset, s.split, d.class_id, d.name, coalesce(c.n_instances, 0) AS n_instances,
       coalesce(c.n_images, 0) AS n_images
FROM splits s JOIN dict d ON d.dataset = s.dataset
LEFT JOIN c ON c.dataset = s.dataset AND c.split = s.split AND c.class_id = d.class_id
"""

# Image extensions that qualify for the labelled-only variant, in preference order.
LABELLED_ONLY_DATASET_SQL = f"""
WITH f AS (SELECT * FROM ({FILTER_DATASETS_SQL}) WHERE kind IN ('images', 'labels')),
lab AS (
  SELECT dataset, regexp_replace(file_name, '\\.txt$', '') AS stem, file_name, path
  FROM f WHERE split = 'train' AND kind = 'labels' AND ends_with(file_name, '.txt')),
img AS (
  SELECT dataset, regexp_replace(file_name, '\\.[^.]*$', '') AS stem, file_name, path,
         CASE regexp_extract(file_name, '\\.([^.]*)$', 1) WHEN 'jpg' THEN 0 WHEN 'jpeg' THEN 1 WHEN 'png' THEN 2
              WHEN 'bmp' THEN 3 END AS pref
  FROM f WHERE split = 'train' AND kind = 'images' AND contains(file_name, '.')),
pick AS (
  SELECT i.* FROM img i JOIN lab l ON l.dataset = i.dataset AND l.stem = i.stem WHERE i.pref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.dataset, i.stem ORDER BY i.pref) = 1),
out AS (
  SELECT dataset, 'train' AS split, 'images' AS kind, file_name, path FROM pick
  UNION ALL
  SELECT l.dataset, 'train', 'labels', l.file_name, l.path FROM lab l JOIN pick p ON p.dataset = l.dataset AND p.stem = l.stem
  UNION ALL
  SELECT dataset, split, kind, file_name, path FROM f WHERE split IN ('valid', 'test'))
SELECT dataset || '_LO' AS dataset, split, kind, file_name, path AS source_path FROM out
"""

MERGED_SPLIT_DATASET_SQL = f"""
WITH f AS (SELECT * FROM ({FILTER_DATASETS_SQL}) WHERE kind IN ('images', 'labels')),
c AS (
  SELECT *, CASE split WHEN 'valid' THEN 0 WHEN 'train' THEN 1 ELSE 2 END AS pref FROM f
  QUALIFY row_number() OVER (PARTITION BY dataset, kind, file_name ORDER BY pref) = 1),
labs AS (SELECT dataset, file_name, split AS label_split FROM c WHERE kind = 'labels')
SELECT 'export_' || c.dataset AS dataset, 'train' AS split, c.kind, c.file_name, c.split AS source_split,
       c.path AS source_path,
       CASE WHEN c.kind = 'images' THEN coalesce(l.label_split <> c.split, false) ELSE false END AS mixed_sources
FROM c LEFT JOIN labs l
  ON c.kind = 'images' AND l.dataset = c.dataset AND l.file_name = regexp_replace(c.file_name, '\\.[^.]*$', '') || '.txt'
"""

DATASET_HEALTH_SQL = f"""
WITH c AS ({CLASSIFIED_ANNOTATIONS_SQL}),
img AS (SELECT DISTINCT ON (dataset, split, image_id) dataset, split, image_id, width, height FROM images),
acc AS (SELECT DISTINCT dataset, split, image_id FROM c WHERE reason IS NULL),
ist AS (
  SELECT i.dataset, i.split, count(*) AS n_images, count(*) FILTER (WHERE a.image_id IS NULL) AS n_background,
         count(*) FILTER (WHERE i.width IS NULL OR i.height IS NULL) AS n_no_size
  FROM img i LEFT JOIN acc a ON a.dataset = i.dataset AND a.split = i.split AND a.image_id = i.image_id
  GROUP BY i.dataset, i.split),
ast AS (
  SELECT dataset, split, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
  FROM c GROUP BY dataset, split),
rr AS (SELECT dataset, split, reason, count(*) AS n FROM c WHERE reason IS NOT NULL GROUP BY ALL),
rm AS (SELECT dataset, split, map_from_entries(list((reason, n))) AS m FROM rr GROUP BY dataset, split)
SELECT ist.dataset, ist.split, ist.n_images, ist.n_background, ist.n_no_size,
       coalesce(ast.n_accepted, 0) AS n_accepted, coalesce(ast.n_rejected, 0) AS n_rejected,
       coalesce(rm.m, MAP([]::VARCHAR[], []::BIGINT[])) AS rejected_by_reason
FROM ist LEFT JOIN ast ON ast.dataset = ist.dataset AND ast.split = ist.split
LEFT JOIN rm ON rm.dataset = ist.dataset AND rm.split = ist.split
"""
