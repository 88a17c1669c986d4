"""Folders of many small files as a sink and a source: training folders with their images and label files.

Tasks write the files, each under a temporary name first, so that a lost task
leaves no half file. Paths may be on any file system that PyArrow opens: a
mount that all machines share, or a store with a URI.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH = 2 ** 24  # bytes of files sent on at a time
LISTED = 10_000  # files listed at a time
LONGEST_NAME = 255  # bytes of a file's name that file systems can hold
LISTING = "path string, dataset string, split string, kind string, file_name string, size_bytes long"


def open_root(path: str) -> tuple[FileSystem, str]:
    """File system and path in it for a path or URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path if ":" in path.split("/")[0] else os.path.abspath(path))


class _TreeWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path, self.unfinished = path, f".unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, root = open_root(self.path)
        made: set[str] = set()
        name = stream = None
        part = f"{root}/{self.unfinished}/{uuid.uuid4().hex}"

        def finish() -> None:
            if stream is not None:
                stream.close()
                folder = os.path.dirname(f"{root}/{name}")
                if folder not in made:
                    fs.create_dir(folder)
                    made.add(folder)
                fs.move(part, f"{root}/{name}")

        for batch in iterator:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if path != name:
                    finish()
                    if name is None:  # tasks without files leave no folder behind
                        fs.create_dir(f"{root}/{self.unfinished}")
                    name, stream = path, fs.open_output_stream(part, compression=None)
                if content.is_valid:
                    stream.write(content.as_buffer())
        finish()
        return WriterCommitMessage()

    def _clear(self) -> None:
        """Remove what lost tasks of this run left unfinished."""
        fs, root = open_root(self.path)
        if fs.get_file_info(f"{root}/{self.unfinished}").type != FileType.NotFound:
            fs.delete_dir(f"{root}/{self.unfinished}")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear()


def _files(fs: FileSystem, folder: str, recursive: bool) -> Iterator[tuple[str, int]]:
    """Path and size of the files in a folder. A mounted one is read as it goes, however many it holds; stores list a folder at once."""
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file():
                    yield entry.path, entry.stat().st_size
                elif recursive and entry.is_dir():
                    yield from _files(fs, entry.path, True)
    else:
        yield from ((f.path, f.size) for f in fs.get_file_info(FileSelector(folder, recursive=recursive)) if f.type == FileType.File)


class _Folder(InputPartition):
    def __init__(self, path: str, dataset: str, kind: str | None, split: str | None) -> None:
        super().__init__(path)
        self.path, self.dataset, self.kind, self.split = path, dataset, kind, split


class _TreeReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[_Folder]:
        fs, root = open_root(self.path)

        def folders(path: str) -> list[tuple[str, str]]:
            return sorted((f.path, f.base_name) for f in fs.get_file_info(FileSelector(path, allow_not_found=True))
                          if f.type == FileType.Directory and not f.base_name.startswith(".unfinished-"))

        found = []
        for path, dataset in folders(root):
            found.append(_Folder(path, dataset, None, None))
            for kind_path, kind in folders(path):
                found += [_Folder(p, dataset, kind, split) for p, split in folders(kind_path)]
        return found

    def read(self, partition: _Folder) -> Iterator[pa.RecordBatch]:
        fs, root = open_root(self.path)
        found = _files(fs, partition.path, partition.split is not None)
        while some := list(islice(found, LISTED)):
            same = lambda value: pa.array([value] * len(some), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([path[len(root) + 1:] for path, _ in some]), same(partition.dataset), same(partition.split), same(partition.kind),
                 pa.array([path[len(partition.path) + 1:] for path, _ in some]), pa.array([size for _, size in some], pa.int64())],
                ["path", "dataset", "split", "kind", "file_name", "size_bytes"])


class FileTreeSource(DataSource):
    """``df.write.format("file-tree").mode("append").save(root)`` and ``spark.read.format("file-tree").load(root)``."""

    @classmethod
    def name(cls) -> str:
        return "file-tree"

    def schema(self) -> str:
        return LISTING

    def reader(self, schema: object) -> DataSourceReader:
        return _TreeReader(self.options["path"])

    def writer(self, schema: object, overwrite: bool) -> DataSourceArrowWriter:
        return _TreeWriter(self.options["path"])


def write_files(files: DataFrame, root: str) -> None:
    """Write ``files`` (path under ``root``, content as binary), replacing files of the same path.

    Neighbouring rows of a path are parts of one file, so a large file needs no
    more memory than its rows do. All rows of a path must be in one partition, in order.
    A null content adds nothing: alone, it makes an empty file.
    """
    files.sparkSession.dataSource.register(FileTreeSource)
    files.select("path", F.col("content").cast("binary")).write.format("file-tree").mode("append").save(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file of the folders ``<dataset>/<kind>/<split>`` and of the datasets' own folders.

    Returns path (under ``root``), dataset, split, kind, file_name and
    size_bytes; no file is opened, and hidden ones are listed too. A folder is
    listed by one task. Files beside a dataset's folders have no kind or split.
    """
    spark.dataSource.register(FileTreeSource)
    return spark.read.format("file-tree").load(root)


def read_contents(files: DataFrame, root: str) -> DataFrame:
    """``files`` (with their path under ``root``) and the bytes of each as ``content``; the tasks open them."""
    schema = files.schema

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = open_root(root)
        for batch in source:
            found, size, first = [], 0, 0
            for k, path in enumerate(batch.column("path").to_pylist(), 1):
                with fs.open_input_stream(f"{top}/{path}", compression=None) as stream:
                    found.append(stream.read())
                size += len(found[-1])
                if size >= BATCH or k == len(batch):
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, k - first).columns, pa.array(found, pa.binary())],
                                                     [*batch.schema.names, "content"])
                    found, size, first = [], 0, k

    # a listing has one partition per folder, and folders differ in size
    return files.repartition("path").mapInArrow(batches, T.StructType([*schema.fields, T.StructField("content", T.BinaryType())]))
