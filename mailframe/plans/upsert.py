"""Incremental ingestion: keep the stored delivery table current, keyed by record path.

Mail records can arrive again (a path repacked with new content) or anew.
Each run replaces a path's delivery rows instead of adding duplicates.

Rows lie in buckets by extendible hashing: a bucket holds the paths whose hash
ends in certain bits, and splits by the next bits when it would hold too many
paths.  A run rewrites only the buckets that its paths fall into, so each touched
path costs at most one bucket of work, however large the table grows.

Layout: a run writes its buckets below ``<root>/data/<run>/``, then a list of all
current buckets as ``<root>/snapshots/<n>/``, which counts once its
``_COMMITTED`` marker exists.  So a run takes effect as a whole or not at all; what a
stopped run left behind is never read or removed, and running the same input
again leaves the table's rows unchanged.  Older buckets are kept for readers
that are still scanning them.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.operators.parse import explode_deliveries, parse_messages
from mailframe.schema import DELIVERIES

#: Stored columns: the record path, then the delivery columns.
PATH_DELIVERIES = T.StructType([T.StructField("path", T.StringType(), True), *DELIVERIES.fields])
MARKER = "_COMMITTED"

#: Paths that a bucket holds before it splits.
BUCKET_PATHS = 200_000


@dataclass(frozen=True)
class Bucket:
    """The paths whose hash ends in the ``depth`` bits of ``bits``, and the folder with their rows, if any."""

    depth: int
    bits: int
    paths: int = 0
    folder: str | None = None

    @property
    def name(self) -> str:
        return f"b{self.depth}_{self.bits}"

    def split(self, times: int) -> list[Bucket]:
        """The ``2 ** times`` buckets, still empty, that together take this one's place."""
        return [Bucket(self.depth + times, self.bits | more << self.depth) for more in range(1 << times)]


BUCKET_LIST = "depth int, bits long, paths long, folder string"


class PathKeyedDeliveries:
    """A delivery table whose rows are replaced per record path."""

    def __init__(self, spark: SparkSession, root: str, bucket_paths: int = BUCKET_PATHS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_paths = bucket_paths
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshots(self) -> list[tuple[int, bool]]:
        """Number of every snapshot folder and whether it was committed."""
        folder = self._Path(f"{self.root}/snapshots")
        statuses = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        return [(int(s.getPath().getName()), self._fs.exists(self._Path(s.getPath(), MARKER))) for s in statuses]

    def buckets(self) -> list[Bucket]:
        """The current buckets, which together cover every path; one row of the list per bucket."""
        committed = [number for number, done in self._snapshots() if done]
        if not committed:
            return [Bucket(0, 0)]
        rows = self.spark.read.schema(BUCKET_LIST).parquet(f"{self.root}/snapshots/{max(committed)}").collect()
        return [Bucket(*row) for row in rows]

    def read(self, buckets: list[Bucket] | None = None) -> DataFrame:
        """The current table (or only the given buckets)."""
        folders = [b.folder for b in (self.buckets() if buckets is None else buckets) if b.folder]
        if not folders:
            return self.spark.createDataFrame([], PATH_DELIVERIES)
        return self.spark.read.schema(PATH_DELIVERIES).parquet(*folders)

    def _placed(self, rows: DataFrame, buckets: list[Bucket]) -> DataFrame:
        """Add the name of the ``bucket`` that each row's path falls into; other rows are dropped."""
        deepest = max(b.depth for b in buckets)
        table = self.spark.createDataFrame([(b.name, b.depth, b.bits) for b in buckets], "bucket string, depth int, bits long")
        endings = F.expr(f"transform(sequence(0L, shiftleft(1L, {deepest} - depth) - 1), more -> bits | shiftleft(more, depth))")
        slots = table.select("bucket", F.explode(endings).alias("slot"))
        slot: Column = F.xxhash64("path").bitwiseAND(F.lit((1 << deepest) - 1))
        return rows.withColumn("slot", slot).join(slots, "slot").drop("slot")

    def upsert(self, records: DataFrame) -> None:
        """Merge one run of ``(path, content)`` records into the table, keyed by path."""
        current = self.buckets()
        arriving = self._placed(records.select("path"), current).groupBy("bucket").agg(F.count_distinct("path").alias("n"))
        arriving = {row.bucket: row.n for row in arriving.collect()}
        if not arriving:
            return
        touched, replacing = [b for b in current if b.name in arriving], []
        for bucket in touched:
            times = 0
            while bucket.paths + arriving[bucket.name] > self.bucket_paths << times:
                times += 1
            replacing += bucket.split(times)

        run = records.select("path", "content", F.sha2(F.col("content"), 256).alias("digest")).dropDuplicates(["path", "digest"])
        fresh = explode_deliveries(parse_messages(run.select("path", "content")), keep=("path",))
        kept = self.read(touched).join(records.select("path").distinct(), "path", "left_anti")
        merged = self._placed(kept.unionByName(fresh.select(*PATH_DELIVERIES.fieldNames())), replacing)
        data = f"{self.root}/data/{uuid.uuid4().hex}"
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)

        written = self.spark.read.schema("path string, bucket string").parquet(data).groupBy("bucket").agg(F.count_distinct("path").alias("n"))
        held = {row.bucket: row.n for row in written.collect()}
        filled = [Bucket(b.depth, b.bits, held[b.name], f"{data}/bucket={b.name}") if b.name in held else b for b in replacing]
        self._commit([b for b in current if b.name not in arriving] + filled)

    def _commit(self, buckets: list[Bucket]) -> None:
        """Make these the current buckets; the number is past every folder that a stopped run left."""
        number = max((number for number, _ in self._snapshots()), default=-1) + 1
        folder = f"{self.root}/snapshots/{number}"
        self.spark.createDataFrame([astuple(b) for b in buckets], BUCKET_LIST).coalesce(1).write.parquet(folder)
        self._fs.create(self._Path(folder, MARKER)).close()
