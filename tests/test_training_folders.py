"""Training folders written to disk and read back, on small made-up datasets."""

import os
import re
from collections import Counter
from contextlib import contextmanager

import pytest

from shoal.functions.keys import file_stem
from shoal.operators import datasets as D
from shoal.operators import training_folders as TF
from shoal.plans import datasets as plans
from shoal.sources import file_trees
from shoal.sources.file_trees import list_files, read_contents, write_files

IMAGE = "dataset string, split string, image_id long, "
LONG = "x" * 252  # fits with .jpg, but not with .tiff


@pytest.fixture(scope="module")
def tables(spark):
    images = spark.createDataFrame([
        ("d", "train", 1, "a.jpg", 10, 10), ("d", "train", 2, "a.png", 10, 10), ("d", "train", 3, "_hidden é.jpg", 10, 10),
        ("d", "train", 4, "a.png", 10, 10), ("d", "valid", 1, "a.jpg", 10, 10), ("d", "test", 1, f"{LONG[:-1]}.jpg", 10, 10),
        ("d", "test", 2, f"{LONG}.tiff", 10, 10), ("d", "test", 3, "../out.jpg", 10, 10), ("export_d", "train", 1, "z.jpg", 1, 1)],
        IMAGE + "file_name string, width int, height int")
    labels = spark.createDataFrame([
        ("d", "train", 1, 7, 0, [0.1, 1e-9, 1 / 3]), ("d", "train", 2, 3, 1, [0.2]), ("d", "train", 1, 5, 2, [0.3]),
        ("d", "valid", 1, 5, 0, [0.4]), ("d", "test", 2, 5, 0, [0.5])],
        IMAGE + "annotation_id long, class_id int, points array<double>")
    pictures = spark.createDataFrame([("d", s, i, c) for s, i, c in [
        ("train", 2, b"two"), ("train", 4, b"four"), ("train", 1, None), ("train", 3, b"\x00\xff" * 9), ("valid", 1, b""), ("test", 2, b"x")]],
        IMAGE + "content binary")
    catalog = spark.createDataFrame([("d", "datasets/d", "images/train", "images/valid", None, 3, ["angler's", 'a: "b", #ü', "line\nbreak"])],
                                    "dataset string, path string, train string, val string, test string, nc int, names array<string>")
    return images, labels, pictures, catalog


def tree(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                found[os.path.relpath(os.path.join(folder, name), root)] = file.read()
    return found


def test_folders_hold_every_label_and_image(spark, tables, tmp_path):
    images, labels, pictures, catalog = tables
    root = f"{tmp_path}/with space"
    prepared = TF.prepare_training_dataset(images, labels, pictures)
    flags = {(r.split, r.image_id): (r.image_written, r.label_written) for r in prepared.collect()}
    assert flags == {("train", 1): (False, True), ("train", 2): (True, True), ("train", 3): (True, True), ("train", 4): (True, True),
                     ("valid", 1): (True, True), ("test", 1): (False, True), ("test", 2): (False, False), ("test", 3): (False, False)}
    for _ in range(2):  # a second run leaves the same files
        write_files(TF.text_parts(prepared, labels, catalog), root)
        write_files(TF.image_parts(prepared, pictures), root)
        files = tree(root)
        assert files.pop("d/data.yaml")
        assert files == {
            "d/labels/train/a.txt": b"2 0.3\n0 0.1 1.0E-9 0.3333333333333333\n1 0.2\n", "d/labels/train/_hidden é.txt": b"",
            "d/labels/valid/a.txt": b"0 0.4\n", f"d/labels/test/{LONG[:-1]}.txt": b"", "d/images/train/a.png": b"two",
            "d/images/train/_hidden é.jpg": b"\x00\xff" * 9, "d/images/valid/a.jpg": b""}
    listed = list_files(spark, root)
    assert {r.path: r.size_bytes for r in listed.collect()} == {name: len(content) for name, content in tree(root).items()}
    assert {(r.stem, r.role, r.is_empty) for r in D.file_inventory(listed).where("split = 'valid'").collect()} == {
        ("a", "image", True), ("a", "label", False)}
    read = read_contents(listed, root)
    back = {r.label_file: r for r in TF.read_labels(read.where("kind = 'labels'")).collect()}
    shared = back["labels/train/a.txt"]
    assert (shared.class_ids, shared.polygons) == ([2, 0, 1], [[0.3], [0.1, 1e-9, 1 / 3], [0.2]])
    assert back["labels/train/_hidden é.txt"].class_ids == back["labels/train/_hidden é.txt"].polygons == []
    descriptor = TF.read_descriptors(read.where("kind IS NULL")).first()
    assert tuple(descriptor) == ("d", ["angler's", 'a: "b", #ü', "line\nbreak"], "images/train", "images/valid", None)
    reasons = Counter((r.reason) for r in TF.unwritten_files(prepared).collect())
    assert reasons == {"the image has no bytes": 2, "a file can't have this name": 4, "shared by 3 images": 1}


def test_a_failed_write_leaves_no_file(spark, tmp_path):
    root = str(tmp_path / "out")
    os.makedirs(f"{root}/d")
    (tmp_path / "out/d/labels").write_text("a file where a folder has to be")
    parts = spark.createDataFrame([("d/labels/a.txt", b"x")], "path string, content binary")
    with pytest.raises(Exception):
        write_files(parts, root)
    assert list(tree(root)) == ["d/labels"] and os.listdir(root) == ["d"]


def test_large_files_are_written_in_parts(spark, tmp_path):
    parts = spark.range(20_000).selectExpr("'d/labels/train/a.txt' AS path", "id", "concat(id, '\n') AS content")
    write_files(parts.repartition("path").sortWithinPartitions("path", "id"), str(tmp_path))
    assert tree(tmp_path)["d/labels/train/a.txt"].split() == [b"%d" % n for n in range(20_000)]


def test_every_polygon_label_is_on_one_line(spark, small_root):
    lines = Counter()
    for row in plans.prepare_training_dataset_files(spark, small_root).collect():
        lines.update((row.dataset, row.label_file, c, tuple(p)) for c, p in zip(row.class_ids, row.polygons, strict=True))
    assert lines == Counter((r.dataset, f"labels/{r.split}/{r.stem}.txt", r.class_id, tuple(r.points))
                            for r in plans.coco_polygon_labels(spark, small_root).collect() if len(r.stem.encode()) <= 251
                            and r.split in D.SPLITS and "export" not in r.dataset)


def test_setup_writes_merged_copies(spark, small_root):
    first, second = ({(r.dataset, r.path): r for r in plans.setup_datasets(spark, small_root).collect()} for _ in range(2))
    assert first == second
    rank = {"valid": 0, "train": 1, "test": 2}
    best = {}
    for (dataset, path), row in first.items():
        if path != TF.DESCRIPTOR and not dataset.startswith("export_"):
            kind, split, name = path.split("/", 2)
            key = f"export_{dataset}", f"{kind}/train/{name}"
            if key not in best or rank[split] < rank[best[key][0]]:
                best[key] = split, row.image_bytes, row.n_instances
    copies = {key: (r.source_split, r.image_bytes, r.n_instances) for key, r in first.items()
              if key[0].startswith("export_") and key[1] != TF.DESCRIPTOR}
    assert copies == best and copies
    assert {d for d, path in first if path == TF.DESCRIPTOR} == {d for d, _ in first}


def moved_columns(df, capsys):
    """Columns of the rows that each shuffle or broadcast of ``df`` moves."""
    capsys.readouterr()
    df.explain("formatted")
    return [re.findall(r"(\w+)#", columns) for columns in re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)]


def test_label_text_moves_only_to_its_file(spark, tables, capsys):
    images, labels, pictures, catalog = tables
    extra = spark.createDataFrame([("export_d", "train", 1, 1, 0, [0.6]), ("d", "other", 1, 1, 0, [0.7]), ("d", "train", None, 1, 0, [0.8])], labels.schema)
    more_images = images.unionByName(spark.createDataFrame([("d", "other", 1, "o.jpg", 1, 1), ("d", "train", 9, None, 1, 1)], images.schema))
    labels = labels.unionByName(extra)
    stems = more_images.select(*TF.IMAGE, file_stem("file_name").alias("stem"))
    prepared = TF.prepare_training_dataset(more_images, labels, pictures)
    parts = TF.text_parts(prepared, labels.join(stems, TF.IMAGE).localCheckpoint(), catalog)
    moved = [columns for columns in moved_columns(parts, capsys) if {"points", "line", "content"} & set(columns)]
    assert len(moved) == 1
    assert Counter(parts.collect()) == Counter(TF.text_parts(prepared, labels, catalog).collect())


def test_lines_are_counted_before_files_meet_their_copies(spark, capsys):
    files = spark.createDataFrame([
        ("export_d", "train", "labels", "a.txt", 9, b"0 0.1\n\n1 0.2\n"), ("export_d", "train", "labels", "b.txt", 0, b""),
        ("d", "valid", "labels", "a.txt", 5, b"0 0.1"), ("export_d", "train", "images", "a.jpg", 7, None), ("d", None, None, "data.yaml", 3, None)],
        "dataset string, split string, kind string, file_name string, size_bytes long, content binary")
    copies = spark.createDataFrame([("export_d", "labels", "a.txt", "valid"), ("export_d", "images", "a.jpg", "test"), ("d", None, "data.yaml", "test")],
                                   "dataset string, kind string, file_name string, source_split string")
    described = TF.describe_files(files, copies)
    assert {tuple(r) for r in described.collect()} == {
        ("export_d", "labels/train/a.txt", "valid", None, 2), ("export_d", "labels/train/b.txt", "train", None, 0),
        ("d", "labels/valid/a.txt", "valid", None, 1), ("export_d", "images/train/a.jpg", "test", 7, None), ("d", "data.yaml", None, None, None)}
    moved = moved_columns(described, capsys)
    assert moved and not any("content" in columns for columns in moved)


def test_large_folders_are_listed_a_part_at_a_time(tmp_path, monkeypatch):
    folder = tmp_path / "reef/images/train"
    (folder / "deeper").mkdir(parents=True)
    for k in range(40):
        (folder / f"{k}.jpg").write_bytes(b"x" * k)
    (folder / "deeper/last.jpg").write_bytes(b"x")
    seen, scandir = [], os.scandir

    @contextmanager
    def counted(path):
        with scandir(path) as entries:
            yield (seen.append(e.name) or e for e in entries)

    monkeypatch.setattr(file_trees.os, "scandir", counted)
    monkeypatch.setattr(file_trees, "LISTED", 7)
    batches = file_trees._TreeReader(str(tmp_path)).read(file_trees._Folder(str(folder), "reef", "images", "train"))
    first = next(batches)
    assert len(first) == 7 and len(seen) < 12
    rows = [r for batch in (first, *batches) for r in batch.to_pylist()]
    assert {r["file_name"]: r["size_bytes"] for r in rows} == {**{f"{k}.jpg": k for k in range(40)}, "deeper/last.jpg": 1}
    assert all(r["path"] == f"reef/images/train/{r['file_name']}" for r in rows)
