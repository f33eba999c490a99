"""A user-written parallel source built on Spark's Python data source API.

``ParquetGroupSource`` serves the rows of Parquet files. Each row group is one input partition, read by a task with pyarrow
and handed to Spark as Arrow batches. As a stream, the offset lists the files served so far; a restarted query
finds it in its checkpoint and serves the files that are not in it, whatever their names. So every file is delivered exactly once
over all runs. A file must be complete when it appears in the folder, and stay as it is.

Register it with ``spark.dataSource.register(ParquetGroupSource)`` and read with
``spark.read.format("parquet_groups").option("path", p).load()`` (or ``readStream``). A streaming read plans its offsets in a Python
process of the driver, which needs this package installed or on its ``PYTHONPATH``; files added with ``addPyFile`` only reach the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


@dataclass
class RowGroup(InputPartition):
    """One row group of a file; ``number`` is None where there is nothing to read."""

    file: str
    number: int | None


def _fs(path: str):
    """The pyarrow file system of a path (local, or any URI pyarrow can open) and the path in it."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _open(path: str):
    import pyarrow.parquet as pq

    filesystem, inner = _fs(path)
    return pq.ParquetFile(filesystem.open_input_file(inner))


def _files(path: str) -> list[str]:
    """Parquet files at or under ``path``."""
    from pyarrow import fs

    filesystem, inner = _fs(path)
    if filesystem.get_file_info(inner).type != fs.FileType.Directory:
        return [path]
    prefix = path[: len(path) - len(inner)] if "://" in path else ""
    found = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
    return sorted(prefix + f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".parquet"))


def _groups(files: list[str]) -> list[InputPartition]:
    return [RowGroup(f, n) for f in files for n in range(_open(f).metadata.num_row_groups)] or [RowGroup("", None)]


def _rows(part: RowGroup, schema: StructType) -> Iterator:
    if part.number is not None:
        yield from _open(part.file).read_row_group(part.number, columns=schema.fieldNames()).to_batches()


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def partitions(self) -> list[InputPartition]:
        return _groups(_files(self.path))

    def read(self, partition: RowGroup) -> Iterator:
        return _rows(partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": _files(self.path)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _groups(sorted(set(end["files"]) - set(start["files"])))

    def read(self, partition: RowGroup) -> Iterator:
        return _rows(partition, self.schema)

    def commit(self, end: dict) -> None:
        pass


class ParquetGroupSource(DataSource):
    """Options: ``path`` (file or folder) and ``schema`` (DDL string, required)."""

    @classmethod
    def name(cls) -> str:
        return "parquet_groups"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"], schema)
