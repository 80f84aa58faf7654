"""Record-level audits of a raw mail corpus: what ingestion can and cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators.rows import keep_where

from mailframe.functions.text import decode_utf8
from mailframe.operators.parse import (
    DEFAULT_RECIPIENT_FIELDS,
    audit_records,
    extract_headers,
    to_messages,
)

#: Problems that make a record unreadable for ingestion (it is quarantined).
BLOCKING_PROBLEMS = ("no_headers", "missing_date", "bad_date", "missing_from")


def decode_mail_text(records: DataFrame) -> DataFrame:
    """``(path, text)``: content decoded as UTF-8 with invalid bytes deleted."""
    return records.select("path", decode_utf8("content").alias("text"))


def normalize_dates(records: DataFrame) -> DataFrame:
    """Records with a ``Date`` field: ``path``, the raw ``date_text`` and the parsed instant."""
    from mailframe.functions.dates import mail_date

    headers = extract_headers(records)
    return keep_where(headers, F.col("date_text").isNotNull()).select(
        "path", "date_text", mail_date("date_text").alias("date")
    )


def message_recipients(records: DataFrame, fields: tuple[str, ...] = DEFAULT_RECIPIENT_FIELDS) -> DataFrame:
    """Per record with headers: the recipient set from ``fields`` and its size."""
    return to_messages(extract_headers(records), fields).select("path", "recipients", "recipients_count")


def with_problems(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`audit_records` plus ``problems``, the sorted names of what is wrong with a record."""
    audited = audit_records(records, keep)
    h = F.col("has_headers")
    checks = [
        F.when(~F.col("valid_utf8"), F.lit("invalid_utf8")),
        F.when(~h, F.lit("no_headers")),
        F.when(h & F.col("date_text").isNull(), F.lit("missing_date")),
        F.when(h & F.col("date_text").isNotNull() & F.col("date").isNull(), F.lit("bad_date")),
        F.when(h & F.col("from_text").isNull(), F.lit("missing_from")),
        F.when(h & F.col("message_id").isNull(), F.lit("missing_message_id")),
    ]
    return audited.withColumn("problems", F.array_sort(F.array_compact(F.array(*checks))))


def validate_mail_files(records: DataFrame) -> DataFrame:
    """One row per (record, problem)."""
    return with_problems(records).select("path", F.explode("problems").alias("problem"))


def non_message_files(records: DataFrame) -> DataFrame:
    """Records that are not mail at all (no header block): ``path`` and byte length."""
    return keep_where(audit_records(records), ~F.col("has_headers")).select("path", "n_bytes")


def mailbox_summary(records: DataFrame) -> DataFrame:
    """Per mailbox owner (``maildir/OWNER/FOLDER/...``): files, folders, messages, non-mail, bytes."""
    parts = F.split(F.col("path"), "/")
    audited = audit_records(records).where((F.size(parts) >= 4) & (F.get(parts, 0) == F.lit("maildir")))
    return (
        audited.select(
            F.get(parts, 1).alias("owner"),
            F.get(parts, 2).alias("folder"),
            F.when(F.col("has_headers"), F.col("message_id")).alias("message_id"),
            "has_headers",
            "n_bytes",
        )
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("folder").alias("folders"),
            F.count_distinct("message_id").alias("messages"),
            F.count(F.when(~F.col("has_headers"), F.lit(1))).alias("non_mail"),
            F.sum("n_bytes").cast("long").alias("bytes"),
        )
    )


def duplicate_message_ids(records: DataFrame) -> DataFrame:
    """Message-IDs held by two or more records, with record, path and distinct-content counts.

    Contents are compared by SHA-256 digest so that only 32 bytes per record
    are shuffled.
    """
    digested = records.select("path", "content", F.sha2(F.col("content"), 256).alias("digest"))
    headers = keep_where(extract_headers(digested, keep=("digest",)), F.col("message_id").isNotNull())
    return (
        headers.groupBy(F.col("message_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("path").alias("n_paths"),
            F.count_distinct("digest").alias("n_contents"),
        )
        .where(F.col("n_records") >= 2)
    )
