"""Reading and writing the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.schema import ARCHIVES, BETWEEN, BLOBS, DELIVERIES, MESSAGES


def bind(df: DataFrame, schema) -> DataFrame:
    """Select a schema's columns by name, in schema order, with its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """The stored delivery table, bound to its schema by column name whatever the stored order."""
    return bind(spark.read.parquet(location), DELIVERIES)


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """A stored ``messages`` table."""
    return bind(spark.read.parquet(location), MESSAGES)


def read_records(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Mail records ``(path, content)`` from Parquet or from packed SequenceFiles."""
    if fmt == "sequencefile":
        from mailframe.sources.sequencefiles import read_sequencefiles

        return read_sequencefiles(spark, location)
    return bind(spark.read.parquet(location), BLOBS)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Landed archives stored as a table shaped like a binary-file listing."""
    return bind(spark.read.parquet(location), ARCHIVES)


def write_table(df: DataFrame, destination: str, partitions: int | None = None) -> str:
    """Write a Parquet table, replacing what a previous or interrupted run left there.

    The output committer publishes files only on job success, so rerunning
    the same input after a stop leaves each row exactly once.
    """
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(destination)
    return destination


def write_by_correspondents(deliveries: DataFrame, table: str, location: str, buckets: int = 200) -> None:
    """Store deliveries at a new ``location`` so that all mail between two people lies in one bucket.

    The catalog knows it as ``table``.  Reply pairs over the stored table need no
    shuffle, which pays when it is asked again and again.  Choose ``buckets`` so
    that one fits a task, about 1 GB each.
    """
    people = dict(zip(BETWEEN, (F.least("sender", "recipient"), F.greatest("sender", "recipient"))))
    (deliveries.withColumns(people).repartition(buckets, *BETWEEN)
     .write.bucketBy(buckets, *BETWEEN).sortBy(*BETWEEN).format("parquet").option("path", location).saveAsTable(table))


def read_by_correspondents(spark: SparkSession, table: str, location: str, buckets: int = 200) -> DataFrame:
    """The deliveries that :func:`write_by_correspondents` stored, also where the catalog doesn't know them yet."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
        between = ", ".join(BETWEEN)
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({between}) SORTED BY ({between}) INTO {buckets} BUCKETS LOCATION '{escaped}'")
    return spark.table(table)
