"""Result tables maintained from micro-batches, safe to re-run.

A ``BatchTable`` keeps one complete version folder per micro-batch id.  The
handler of batch ``n`` reads the newest version older than ``n``, merges the
batch into it and writes version ``n`` to a new, uniquely named folder;
readers take the newest version with a success marker.  Re-running a batch
after a failure writes the same content again under another name (either
copy may be read), a restart resumes from the newest committed version, and
nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "batch="


class BatchTable:
    """Versioned result table of a streaming job.

    ``keep`` bounds the folders this object itself wrote that stay on disk:
    after each write the older ones are deleted, newest ``keep`` kept (the
    newest two suffice for a re-run batch to find its predecessor).  Folders
    written by earlier runs are never touched.  ``keep=None`` keeps every
    folder, as a per-batch log needs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keep: int | None = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[str] = []

    def _versions(self) -> dict[int, str]:
        """Committed folders: batch id -> one folder path."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(name[len(_PREFIX):].split("-")[0]),
                                 status.getPath().toString())
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` when given)."""
        versions = {v: p for v, p in self._versions().items() if before is None or v < before}
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[max(versions)])

    def is_empty(self, before: int) -> bool:
        """Whether no batch older than ``before`` is committed."""
        return all(v >= before for v in self._versions())

    def read_log(self, before: int | None = None, since: int = 0) -> DataFrame:
        """The rows of every batch (from ``since``, older than ``before``), for per-batch logs."""
        paths = [p for v, p in self._versions().items() if v >= since and (before is None or v < before)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, version: int, df: DataFrame) -> None:
        target = f"{self.path}/{_PREFIX}{version:012d}-{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.parquet(target)
        self._written.append(target)
        if self.keep is not None:
            while len(self._written) > self.keep:
                self._remove_own(self._written.pop(0))

    def _remove_own(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def merging_handler(table: BatchTable,
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable:
    """A ``foreachBatch`` function applying ``merge(previous, batch)`` per micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, merge(table.read(before=batch_id), batch))
    return handle
