"""Reading stored tables as streams: backfills and end-to-end runs of the streaming jobs.

A table's own files are the stream, oldest first, so nothing is copied and a
micro-batch has as many tasks as its files have splits.  The ``stream_*``
functions take ``(spark, tables_dir)``, send the relevant table through the
matching streaming job until everything available is processed, and return
the final result.  Results go to fresh folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailframe.schema import ARCHIVES, BLOBS, DELIVERIES
from mailframe.session import scratch_path
from mailframe.sources import tables
from mailframe.streaming import jobs
from mailframe.streaming.snapshots import read_latest

#: Bytes of files that a micro-batch takes, one file at least.
BATCH_BYTES = 256 << 30


def table_stream(spark: SparkSession, location: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored Parquet table as a stream of its files, oldest first, bound to ``schema`` by column name.

    ``location`` is a folder or a single file.
    """
    location = location.rstrip("/")
    stored = spark.read.parquet(location).schema
    pattern = f"{location[:-1]}[{location[-1]}]"  # streams take a single file only as a pattern
    files = spark.readStream.schema(stored).option("maxBytesPerTrigger", str(batch_bytes)).parquet(pattern)
    return tables.bind(files, schema)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _deliveries_stream(spark, tables_dir):
    return table_stream(spark, tables.table_path(tables_dir, "stored_deliveries"), DELIVERIES)


def _records_stream(spark, tables_dir):
    return table_stream(spark, tables.table_path(tables_dir, "mail_files"), BLOBS)


def stream_ingest_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest stored mail records into the stored delivery table; return the table."""
    root = scratch_path(spark, "stream-ingest")
    _finish(jobs.ingest_record_stream(_records_stream(spark, tables_dir), f"{root}/deliveries", f"{root}/checkpoint",
                                      available_now=True))
    return tables.read_deliveries(spark, f"{root}/deliveries")


def stream_ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest stored archives, in the order in which they were stored; return the stored delivery table."""
    root = scratch_path(spark, "stream-archives")
    archives = table_stream(spark, tables.table_path(tables_dir, "mail_archives"), ARCHIVES)
    _finish(jobs.ingest_archive_stream(archives, f"{root}/deliveries", f"{root}/checkpoint", available_now=True))
    return tables.read_deliveries(spark, f"{root}/deliveries")


def stream_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unreadable stored records and ingest the rest; return ``(path, problems)``."""
    root = scratch_path(spark, "stream-quarantine")
    _finish(jobs.quarantine_stream(_records_stream(spark, tables_dir), f"{root}/deliveries", f"{root}/quarantine",
                                   f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/quarantine").select("path", "problems")


def _snapshot(spark, table):
    latest = read_latest(spark, table)
    if latest is None:
        raise RuntimeError(f"the stream published nothing under {table}")
    return latest


def stream_direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running direct mail counts after the whole delivery table has streamed in."""
    root = scratch_path(spark, "stream-direct")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.direct_counts_stream(stream, f"{root}/counts", f"{root}/checkpoint", available_now=True))
    return _snapshot(spark, f"{root}/counts").select("recipient", "count_direct_emails")


def stream_top_direct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live top 3 of direct mail recipients after the whole table has streamed in."""
    root = scratch_path(spark, "stream-top-direct")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.direct_counts_stream(stream, f"{root}/counts", f"{root}/checkpoint",
                                      top_table=f"{root}/top", available_now=True))
    return _snapshot(spark, f"{root}/top").select("recipient", "count_direct_emails")


def stream_broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running broadcast mail counts after the whole delivery table has streamed in."""
    root = scratch_path(spark, "stream-broadcast")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.broadcast_counts_stream(stream, f"{root}/counts", f"{root}/checkpoint", available_now=True))
    return _snapshot(spark, f"{root}/counts").select("sender", "count_broadcast_emails")


def stream_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume after the whole delivery table has streamed in."""
    root = scratch_path(spark, "stream-daily")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.daily_volume_stream(stream, f"{root}/volume", f"{root}/checkpoint", available_now=True))
    return _snapshot(spark, f"{root}/volume").select("day", "messages", "deliveries", "senders")


def stream_reply_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply pair emitted while the delivery table streamed in."""
    root = scratch_path(spark, "stream-pairs")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.reply_pairs_stream(stream, stream, f"{root}/pairs", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/pairs")


def stream_first_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First reply time, pairs and responders per answered message after the whole table has streamed in."""
    root = scratch_path(spark, "stream-first")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.first_responses_stream(stream, stream, f"{root}/first", f"{root}/checkpoint", available_now=True))
    return _snapshot(spark, f"{root}/first").select("id", "first_response_time", "pairs", "responders")


def stream_fastest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live 5 fastest replies after the whole delivery table has streamed in."""
    root = scratch_path(spark, "stream-fastest")
    stream = _deliveries_stream(spark, tables_dir)
    _finish(jobs.fastest_responses_stream(stream, stream, f"{root}/fastest", f"{root}/checkpoint",
                                          available_now=True))
    return _snapshot(spark, f"{root}/fastest").select(*jobs.FASTEST_COLUMNS)
