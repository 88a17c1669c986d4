"""Edge cases of dataset curation on small hand-built tables."""

from shoal.operators import datasets as D

IMG = "dataset string, split string, image_id bigint, file_name string, width int, height int"
ANN = ("dataset string, split string, annotation_id bigint, image_id bigint, category_id bigint, "
       "bbox array<double>, segmentation string, area double, iscrowd int")
CAT = "dataset string, split string, pos int, category_id bigint, name string, supercategory string"
FILES = "path string, dataset string, split string, kind string, file_name string, size_bytes bigint"


def test_filter_categories_only_exact_none(spark):
    cats = spark.createDataFrame([("d", "train", 0, 0, "g", "none"), ("d", "train", 1, 1, "a", "None"),
                                  ("d", "train", 2, 2, "b", None), ("d", "train", 3, 3, "c", " none")], CAT)
    assert sorted(r.name for r in D.filter_categories(cats).collect()) == ["a", "b", "c"]


def test_class_dictionary_first_seen_by_split_then_position(spark):
    cats = spark.createDataFrame([("d", "train", 0, 1, "a", "x"), ("d", "train", 1, 2, "b", "x"),
                                  ("d", "valid", 0, 1, "c", "x"), ("d", "valid", 1, 2, "a", "x"),
                                  ("export_d", "train", 0, 1, "z", "x")], CAT)
    out = sorted((r.dataset, r.class_id, r.name, r.first_split) for r in D.class_dictionary(cats).collect())
    assert out == [("d", 0, "a", "train"), ("d", 1, "b", "train"), ("d", 2, "c", "valid")]


def _annotation_tables(spark):
    images = spark.createDataFrame([("d", "valid", 1, "img.one.jpg", 200, 100), ("d", "valid", 2, "b.png", None, 5)],
                                   IMG)
    cats = spark.createDataFrame([("d", "valid", 0, 0, "grp", "none"), ("d", "valid", 1, 1, "fish", "grp")], CAT)
    ring = "[[20, 10, 100, 10, 100, 50]]"
    anns = spark.createDataFrame([
        ("d", "valid", 1, 1, 1, [20.0, 10.0, 80.0, 40.0], ring, 1.0, 0),
        ("d", "valid", 1, 1, 1, [20.0, 10.0, 80.0, 40.0], ring, 1.0, 0),  # delivered twice
        ("d", "valid", 2, 9, 1, [0.0, 0.0, 1.0, 1.0], ring, 1.0, 0),
        ("d", "valid", 3, 1, 0, [0.0, 0.0, 1.0, 1.0], ring, 1.0, 0),
        ("d", "valid", 4, 1, 5, [0.0, 0.0, 1.0, 1.0], ring, 1.0, 0),
        ("d", "valid", 5, 2, 1, [0.0, 0.0, 1.0, 1.0], ring, 1.0, 0),
        ("d", "valid", 6, 1, 1, [0.0, 0.0, 1.0, 1.0], '{"counts": [1, 2], "size": [2, 2]}', 1.0, 1),
        ("d", "valid", 7, 1, 1, [0.0, 0.0, 1.0, 1.0], "[]", 1.0, 0),
        ("d", "valid", 8, 1, 1, [0.0, 0.0, 1.0, 1.0], None, 1.0, 0),
        ("d", "valid", 9, 1, 1, [0.0, 0.0, 1.0, 1.0], "[[1, 2, 3, 4]]", 1.0, 0),
        ("d", "valid", 10, 1, 1, [0.0, 0.0, 1.0, 1.0], ring, 1.0, 1),
    ], ANN)
    return images, anns, cats


def test_every_annotation_is_a_label_or_one_reject(spark):
    images, anns, cats = _annotation_tables(spark)
    cl = D.classify_annotations(images, anns, cats)
    labels = D.coco_polygon_labels(cl).collect()
    rejects = {r.annotation_id: r.reason for r in D.annotation_rejects(cl).collect()}
    assert [r.annotation_id for r in labels] == [1]
    assert rejects == {2: "no_image", 3: "group_category", 4: "unknown_category", 5: "missing_size",
                       6: "crowd_or_rle", 7: "no_shape", 8: "no_shape", 9: "degenerate", 10: "crowd_or_rle"}
    lab = labels[0]
    assert lab.stem == "img.one" and lab.class_id == 0 and lab.n_rings == 1
    assert [round(v, 6) for v in lab.points] == [0.1, 0.1, 0.5, 0.1, 0.5, 0.5]


def test_dataset_health_counts(spark):
    images, anns, cats = _annotation_tables(spark)
    h = D.dataset_health(images, D.classify_annotations(images, anns, cats)).collect()[0]
    assert (h.n_images, h.n_background, h.n_no_size, h.n_accepted, h.n_rejected) == (2, 1, 1, 1, 9)
    assert h.rejected_by_reason["no_shape"] == 2 and "no_image" in h.rejected_by_reason


def test_labelled_only_keeps_pairs_by_extension_priority(spark):
    rows = [(f"r/{s}/{k}/{f}", "d", s, k, f, size) for s, k, f, size in [
        ("train", "images", "a.jpg", 5), ("train", "images", "a.png", 5), ("train", "images", "b.jpg", 5),
        ("train", "images", "c.gif", 5), ("train", "labels", "a.txt", 0), ("train", "labels", "c.txt", 3),
        ("train", "labels", "d.txt", 3), ("valid", "images", "e.jpg", 5)]]
    out = sorted((r.dataset, r.split, r.kind, r.file_name)
                 for r in D.labelled_only_dataset(spark.createDataFrame(rows, FILES)).collect())
    assert out == [("d_LO", "train", "images", "a.jpg"), ("d_LO", "train", "labels", "a.txt"),
                   ("d_LO", "valid", "images", "e.jpg")]


def test_merged_split_priority_and_mixed_sources(spark):
    rows = [(f"r/{s}/{k}/{f}", "d", s, k, f, 1) for s, k, f in [
        ("train", "images", "x.jpg"), ("valid", "images", "x.jpg"), ("test", "images", "x.jpg"),
        ("train", "labels", "x.txt"), ("test", "images", "y.jpg"), ("test", "labels", "y.txt")]]
    out = {(r.kind, r.file_name): r for r in D.merged_split_dataset(spark.createDataFrame(rows, FILES)).collect()}
    assert out[("images", "x.jpg")].source_split == "valid" and out[("images", "x.jpg")].mixed_sources
    assert out[("labels", "x.txt")].source_split == "train" and not out[("labels", "x.txt")].mixed_sources
    assert not out[("images", "y.jpg")].mixed_sources
    assert {r.dataset for r in out.values()} == {"export_d"} and {r.split for r in out.values()} == {"train"}


def test_file_inventory_suffixes(spark):
    rows = [("p1", "d", "train", "images", "A.JPG", 1), ("p2", "d", "train", "labels", "A.txt", 0),
            ("p3", "d", "train", "images", "noext", 1), ("p4", "d", None, "weights", "best.pt", 9)]
    out = {r.path: r for r in D.file_inventory(spark.createDataFrame(rows, FILES)).collect()}
    assert (out["p1"].stem, out["p1"].ext, out["p1"].role) == ("A", "jpg", "image")
    assert out["p2"].role == "label" and out["p2"].is_empty
    assert (out["p3"].ext, out["p3"].role) == ("", "other") and "p4" not in out
