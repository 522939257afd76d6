"""A data source that stores batches and streams as Parquet files, each commit exactly once.

``df.write.format("manifest").option("path", folder)`` and ``df.writeStream``
with the same options write to any folder that ``pyarrow.fs`` resolves. Every task
writes a file of its own. A commit then names the files of all tasks in one
manifest, which appears whole or not at all; files that no manifest names,
left by failed tasks or aborted batches, are never read.

A stream names its commits by batch. When a batch runs again after a crash, its
manifest exists already and the new files are left out.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "manifest"


def _store(folder: str):
    import pyarrow.fs as pafs

    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote and its number of rows; no file for no rows."""

    file: str | None
    rows: int


class _Files:
    """What writers of batches and streams have in common."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        import pyarrow.parquet as pq

        writer, name, rows = None, f"data/{uuid.uuid4().hex}.parquet", 0
        try:
            for batch in iterator:
                if writer is None and batch.num_rows:
                    fs, root = _store(self.folder)
                    fs.create_dir(f"{root}/data", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=fs)
                if writer is not None:
                    writer.write_batch(batch)
                rows += batch.num_rows
        finally:
            if writer is not None:
                writer.close()
        return Written(name if rows else None, rows)

    def publish(self, messages: list[Written | None], name: str) -> bool:
        """Write the manifest ``name`` unless it exists; whether it was written."""
        import pyarrow.fs as pafs

        fs, root = _store(self.folder)
        fs.create_dir(f"{root}/commits", recursive=True)
        final = f"{root}/commits/{name}.json"
        if fs.get_file_info(final).type != pafs.FileType.NotFound:
            return False
        draft = f"{root}/commits/.{name}-{uuid.uuid4().hex}"
        with fs.open_output_stream(draft) as out:
            for m in messages:
                if m is not None and m.file:
                    out.write(json.dumps({"file": m.file, "rows": m.rows}).encode() + b"\n")
        fs.move(draft, final)
        return True


class _BatchWriter(_Files, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        self.publish(messages, uuid.uuid4().hex)

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to take back: without a manifest the files are not part of the table."""


class _StreamWriter(_Files, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.publish(messages, f"batch-{batchId:012d}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Nothing to take back: without a manifest the files are not part of the table."""


class ManifestSink(DataSource):
    """The data source ``manifest``; the option ``path`` is its folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("this sink only appends")
        return _BatchWriter(self.options["path"])

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamArrowWriter:
        return _StreamWriter(self.options["path"])


def register_manifest_sink(spark: SparkSession) -> None:
    """Make ``format("manifest")`` known to the session."""
    spark.dataSource.register(ManifestSink)


def read_committed(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """The rows of all files that a manifest names."""
    import pyarrow.fs as pafs

    fs, root = _store(folder)
    if fs.get_file_info(f"{root}/commits").type == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    names = [r.file for r in spark.read.schema("file string").json(f"{folder}/commits").where("file is not null").distinct().collect()]
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in names]) if names else spark.createDataFrame([], schema)
