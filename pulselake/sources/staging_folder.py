"""A staging area as it lies in a store: a tree of small CSV files.

Names of staged files hold spaces and colons, which Spark's own file readers
refuse or escape. This source lists the tree itself and reads whole files, in
partitions of even size. Only names and sizes pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Bytes per partition; each file counts as OPEN_BYTES more, the cost of opening it.
PARTITION_BYTES = 64 << 20
OPEN_BYTES = 64 << 10

#: Text handed to Spark at once.
BATCH_BYTES = 8 << 20


@dataclass
class Files(InputPartition):
    names: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, uri: str):
        self.uri = uri

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.uri)
        groups, size = [Files([])], 0
        for file in store.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.is_file:
                size += file.size + OPEN_BYTES
                if groups[-1].names and size > PARTITION_BYTES:
                    groups.append(Files([]))
                    size = file.size + OPEN_BYTES
                groups[-1].names.append(file.path)
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.uri)
        paths, bodies, size = [], [], 0
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(bodies, pa.string())], ["path", "body"])
        for name in partition.names:
            with store.open_input_file(name) as file:
                bodies.append(file.read().decode())
            paths.append(name.removeprefix(root).lstrip("/"))
            size += len(bodies[-1])
            if size >= BATCH_BYTES:
                yield batch()
                paths, bodies, size = [], [], 0
        yield batch()


class StagingFolder(DataSource):
    """Option ``path``: the folder, as a path or URI."""

    @classmethod
    def name(cls) -> str:
        return "staging_folder"

    def schema(self) -> str:
        return "path string, body string"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])


def read_staging_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(path, body) of every file below a folder, at any depth.

    Paths are relative to the folder, with names as they are. Bodies are UTF-8
    text, unchanged. The rows serve as input of ``staging.read_staging``.
    """
    spark.dataSource.register(StagingFolder)
    return spark.read.format("staging_folder").load(folder)
