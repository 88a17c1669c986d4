"""Reading COCO annotation files, on a small made-up dataset."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from shoal.operators import datasets as D
from shoal.sources.coco import read_coco


def make_coco(root: str) -> None:
    # made up for the test: two splits of one dataset, with a group entry and a crowd annotation
    docs = {
        "train": {
            "categories": [{"id": 0, "name": "fish", "supercategory": "none"},
                           {"id": 1, "name": "salmon", "supercategory": "fish"}],
            "images": [{"id": 1, "file_name": "a.jpg", "width": 200, "height": 100},
                       {"id": 2, "file_name": "b.JPG", "width": 100, "height": 100}],
            "annotations": [
                {"id": 10, "image_id": 1, "category_id": 1, "bbox": [20, 10, 80, 40],
                 "segmentation": [[20, 10, 100, 10, 100, 50]], "area": 1600, "iscrowd": 0},
                {"id": 11, "image_id": 1, "category_id": 1, "bbox": [0, 0, 5, 5],
                 "segmentation": {"counts": [1, 2], "size": [100, 200]}, "area": 3, "iscrowd": 1}],
        },
        "valid": {
            "categories": [{"id": 0, "name": "fish", "supercategory": "none"},
                           {"id": 1, "name": "trout", "supercategory": "fish"},
                           {"id": 2, "name": "salmon", "supercategory": "fish"}],
            "images": [{"id": 1, "file_name": "c.png", "width": 10, "height": 10}],
            "annotations": [{"id": 1, "image_id": 1, "category_id": 2, "bbox": [0, 0, 5, 5],
                             "segmentation": [[0, 0, 5, 0, 5, 5]], "area": 12.5, "iscrowd": 0}],
        },
    }
    for split, doc in docs.items():
        os.makedirs(os.path.join(root, "pond", split))
        with open(os.path.join(root, "pond", split, "_annotations.coco.json"), "w") as fh:
            json.dump(doc, fh)


def test_read_annotation_files(spark):
    src = tempfile.mkdtemp(prefix="coco-src-")
    make_coco(src)
    images, anns, cats = (read_coco(spark, src, t) for t in ("images", "annotations", "categories"))
    assert (images.count(), anns.count(), cats.count()) == (3, 3, 5)
    assert anns.where(F.col("iscrowd") == 1).first().segmentation.startswith("{")
    assert [r.name for r in D.class_dictionary(cats).orderBy("class_id").collect()] == ["salmon", "trout"]
