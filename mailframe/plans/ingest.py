"""Ingestion jobs: raw records or landed archives to stored, parsed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators.parse import explode_deliveries, parse_messages
from mailframe.sources.archives import expand_archives, read_archive_members
from mailframe.sources.sequencefiles import read_sequencefiles, write_sequencefiles
from mailframe.sources.tables import read_records, write_table

#: Where packed records are read from when no location is given.
DEFAULT_SOURCE = "resources/mail_records.seq"
#: Output partitions of the stored delivery table.  Raise it with the corpus
#: size (about one partition per 128-256 MB of parsed rows).
DEFAULT_PARTITIONS = 20


def ingest_records(records: DataFrame, destination: str, partitions: int | None = DEFAULT_PARTITIONS,
                   strict: bool = False) -> str:
    """Parse ``(path, content)`` records into delivery rows and store them as Parquet at ``destination``.

    Parsing is one projection chain of native expressions; the rows are then
    spread over ``partitions`` output files, or with None stored by the tasks
    that parsed them.  The destination is the job's
    output table and is replaced by each run, so rerunning, or restarting
    after a stop, stores each record's rows exactly once.
    """
    deliveries = explode_deliveries(parse_messages(records, strict=strict))
    return write_table(deliveries, destination, partitions)


def ingest_sequencefile_corpus(spark: SparkSession, destination: str, source: str = DEFAULT_SOURCE,
                               fmt: str = "sequencefile", partitions: int = DEFAULT_PARTITIONS,
                               strict: bool = False) -> str:
    """Read packed records from ``source`` and store their delivery rows at ``destination``."""
    return ingest_records(read_records(spark, source, fmt), destination, partitions, strict)


def build_messages_table(records: DataFrame, destination: str, strict: bool = False) -> str:
    """Store one parsed row per record (path, id, date, sender, recipients, count, subject)."""
    return write_table(parse_messages(records, strict=strict), destination)


def pack_archives(archives: DataFrame, destination: str) -> str:
    """Expand landed archives and pack their file members into SequenceFiles keyed by member name."""
    return write_sequencefiles(expand_archives(archives).select("path", "content"), destination)


def ingest_archive_corpus(archives: DataFrame, destination: str, staging: str,
                          partitions: int | None = None, strict: bool = False) -> str:
    """Landed archives to the stored delivery table, through packed SequenceFiles under ``staging``.

    Each attempt packs into its own new folder below ``staging`` and parses
    only what that attempt wrote, so a restart after a stop never reads the
    partial output of an earlier attempt; the delivery table is replaced as a
    whole, so each archive's rows are stored exactly once.
    """
    import uuid

    spark = archives.sparkSession
    packed = f"{staging.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    pack_archives(archives, packed)
    return ingest_records(read_sequencefiles(spark, packed), destination, partitions, strict)


def ingest_landed_archives(spark: SparkSession, glob: str, destination: str,
                           partitions: int | None = None, strict: bool = False) -> str:
    """Archive files under ``glob`` straight to the stored delivery table.

    Archives are listed without reading them and each is streamed from
    storage by path (one member in memory at a time), so archives of any
    size can be ingested; their members are parsed as records named by
    member path.
    """
    members = read_archive_members(spark, glob).select("path", "content")
    return ingest_records(members, destination, partitions, strict)
