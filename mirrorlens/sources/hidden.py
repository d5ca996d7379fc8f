"""A Spark data source for files that Spark's own readers skip.

Spark ignores every file whose name starts with a dot, even when it is named
in full.  Dataset folders keep their submodule config in such a file.  This
source lists the dataset folders once and lets the executors open the file in
each, where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FOLDERS_PER_TASK = 100


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", root.rstrip("/")))


@dataclass
class Folders(InputPartition):
    """Names of folders that one task looks into."""

    names: list[str]


class _FolderReader(DataSourceReader):
    def __init__(self, root: str, file: str):
        self.root, self.file = root, file

    def partitions(self) -> list[InputPartition]:
        system, path = open_root(self.root)
        entries = system.get_file_info(fs.FileSelector(path))
        names = sorted(e.base_name for e in entries if e.type == fs.FileType.Directory)
        return [Folders(names[i : i + FOLDERS_PER_TASK]) for i in range(0, max(len(names), 1), FOLDERS_PER_TASK)]

    def read(self, partition: Folders) -> Iterator[tuple[str, str]]:
        system, path = open_root(self.root)
        wanted = [f"{path}/{name}/{self.file}" for name in partition.names]
        for name, info in zip(partition.names, system.get_file_info(wanted), strict=True):
            if info.type == fs.FileType.File:
                with system.open_input_file(info.path) as source:
                    yield f"{name}/{self.file}", source.read().decode("utf-8", "replace")


class FolderFiles(DataSource):
    """One row (file, text) for each folder below ``path`` that holds ``file``."""

    @classmethod
    def name(cls) -> str:
        return "folder_files"

    def schema(self) -> str:
        return "file string, text string"

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["path"], self.options["file"])


def read_folder_files(spark: SparkSession, root: str, file: str) -> DataFrame:
    """``file, text``: the whole text of ``<root>/*/<file>``, dotfiles
    included; ``file`` is its path below ``root``.

    ``root`` is a path that every executor sees, or a URI of a store that
    Arrow can open (``hdfs://``, ``s3://``, ``gs://``).  Folders without the
    file are passed over.
    """
    spark.dataSource.register(FolderFiles)
    return spark.read.format(FolderFiles.name()).option("path", root).option("file", file).load()
