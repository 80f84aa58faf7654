"""Result tables that a streaming job replaces after every micro-batch.

Each micro-batch writes a complete new version of the result under
``<table>/v=<batch id>``; readers take the highest version whose write
finished (it has a ``_SUCCESS`` marker).  A replayed batch rewrites its own
version, so results are exactly-once without a transactional table format.
Only versions written by the same running job are cleaned up, keeping the
newest two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the finished versions of a snapshot table, oldest first."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def version_path(table: str, batch_id: int) -> str:
    return f"{table}/{_PREFIX}{batch_id:020d}"


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (optionally older than batch ``before``), or None."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(table, versions[-1]))


class SnapshotWriter:
    """Publishes one version per micro-batch and prunes the versions it wrote itself."""

    def __init__(self, table: str, keep: int = 2):
        self.table = table
        self.keep = keep
        self.written: list[int] = []

    def publish(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(version_path(self.table, batch_id))
        self.written.append(batch_id)
        spark = df.sparkSession
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            fs, _, jvm = _fs(spark, self.table)
            fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(self.table, old)), True)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_by_key(previous: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key did not change, plus every changed row (NULL keys match)."""
    if previous is None:
        return changed
    kept = previous.join(changed.select(*keys), null_safe_keys(previous, changed.select(*keys), keys), "left_anti")
    return kept.unionByName(changed)


def keyed_snapshot_sink(table: str, keys: list[str], derived: dict | None = None):
    """``foreachBatch`` function merging update-mode rows into a keyed snapshot table.

    ``derived`` maps further snapshot tables to functions of the merged
    result (for example a top-k), published in the same micro-batch.
    """
    writer = SnapshotWriter(table)
    derived_writers = {path: (SnapshotWriter(path), fn) for path, fn in (derived or {}).items()}

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_latest(spark, table, before=batch_id)
        batch.persist()  # read twice below, and each read would run the stateful plan
        try:
            writer.publish(merge_by_key(previous, batch, keys), batch_id)
        finally:
            batch.unpersist()
        current = spark.read.parquet(version_path(table, batch_id))
        for path, (w, fn) in derived_writers.items():
            w.publish(fn(current), batch_id)

    return sink
