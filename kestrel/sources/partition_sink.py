"""A custom sink that pushes each partition through one connection to an external store.

The rows of a partition arrive as Arrow record batches, so the sink never
handles one Python object per row. Every task opens one connection, writes
its batches, commits and closes; a retried task replaces its own output, so
the export is idempotent per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

REPORT_SCHEMA = "part int, rows bigint, batches bigint"


def export_partitions(df: DataFrame, connect: Callable[[int, pa.Schema], Any]) -> DataFrame:
    """Push every row of ``df`` through ``connect(partition_id, schema)``, one connection per partition.

    The connection needs ``write(record_batch)``, ``commit()`` and ``close()``.
    Returns one report row per partition ``(part, rows, batches)``; the export
    runs when the report is computed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        conn = None
        rows = n = 0
        try:
            for batch in batches:
                if conn is None:
                    conn = connect(part, batch.schema)
                conn.write(batch)
                rows += batch.num_rows
                n += 1
            if conn is not None:
                conn.commit()
        finally:
            if conn is not None:
                conn.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "rows": [rows], "batches": [n]},
                                         schema=pa.schema([("part", pa.int32()), ("rows", pa.int64()),
                                                           ("batches", pa.int64())]))

    return df.mapInArrow(run, REPORT_SCHEMA)


def parquet_file_store(folder: str) -> Callable[[int, pa.Schema], Any]:
    """A store writing partition ``p`` to ``folder/part-<p>.parquet`` on a shared filesystem.

    ``folder`` is a path or a URI that ``pyarrow.fs`` resolves (``hdfs://``,
    ``s3://``, ``file://``). Each connection writes a private temporary file
    and moves it into place on commit, so readers never see half a partition.
    File names carry an id of this export, so a retried task replaces only the
    file its own partition wrote in this export, and files already in the
    folder are never touched.
    """
    run_id = uuid.uuid4().hex[:12]

    def connect(part: int, schema: pa.Schema):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if folder.startswith("file:"):
            fs, root = pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
        elif "://" in folder:
            fs, root = pafs.FileSystem.from_uri(folder)
        else:
            fs, root = pafs.LocalFileSystem(), folder

        class Connection:
            def __init__(self):
                fs.create_dir(root, recursive=True)
                self.final = f"{root}/part-{part:05d}-{run_id}.parquet"
                self.tmp = f"{root}/.part-{part:05d}-{run_id}-{uuid.uuid4().hex}.tmp"
                self.writer = pq.ParquetWriter(self.tmp, schema, filesystem=fs)
                self.done = False

            def write(self, batch: pa.RecordBatch) -> None:
                self.writer.write_batch(batch)

            def commit(self) -> None:
                self.writer.close()
                fs.move(self.tmp, self.final)
                self.done = True

            def close(self) -> None:
                if not self.done:
                    self.writer.close()
                    fs.delete_file(self.tmp)

        return Connection()

    return connect
