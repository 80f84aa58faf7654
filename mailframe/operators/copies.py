"""Merging the copies of a message that several folders and mailboxes hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.operators.parse import extract_headers, to_messages

#: Records that agree on all of these are copies of one message.
COPY_KEYS = ["date", "sender", "subject", "recipients", "record"]


def mailbox_of(path: str) -> Column:
    """The owner in a path like ``maildir/OWNER/FOLDER/NAME``; NULL for other paths."""
    parts = F.split(path, "/")
    return F.when((F.size(parts) >= 4) & (F.get(parts, 0) == "maildir"), F.get(parts, 1))


def message_copies(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with headers: its path, id, mailbox and digest, and :data:`COPY_KEYS`.

    Without a date or sender the other keys would say too little, so such a
    record only matches others with its path and content.  ``keep`` names extra
    input columns to carry along.
    """
    digested = records.select("path", "content", *(c for c in keep if c != "content"), F.sha2("content", 256).alias("digest"))
    messages = to_messages(extract_headers(digested, keep=("digest", *keep)), keep=("digest", *keep))
    return messages.select(
        "path", "date", "sender", "subject", "recipients", "id", "digest", *keep, mailbox_of("path").alias("mailbox"),
        F.when(F.col("date").isNull() | F.col("sender").isNull(), F.struct("path", "digest")).alias("record"))


def merge_message_copies(records: DataFrame) -> DataFrame:
    """One row per message with the number of its records, their Message-IDs and their mailboxes.

    Records are copies if date, sender, subject and recipients are equal; the
    Message-ID may differ.  ``path`` is the smallest path of the copies; both
    lists are sorted and may be empty.
    """
    return (
        message_copies(records).groupBy(*COPY_KEYS)
        .agg(
            F.min("path").alias("path"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("id")).alias("message_ids"),
            F.array_sort(F.collect_set("mailbox")).alias("mailboxes"),
        )
        .select("path", "date", "sender", "subject", "recipients", "copies", "message_ids", "mailboxes")
    )
