"""Raw mail records to parsed tables.

Everything here is built from Spark expressions, so parsing runs inside
whole-stage generated code with no Python on the executors.  Each function
takes and returns a DataFrame; chain them with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions.dates import mail_date
from mailframe.functions.headers import INGESTED_FIELDS, field_names, has_header_fields, header_block, header_fields, header_value
from mailframe.functions.recipients import recipient_set
from mailframe.functions.text import decode_utf8, is_valid_utf8, strip_whitespace
from mailframe.operators.rows import keep_where

#: Headers that hold a message's recipients by default: To plus the copy
#: fields X-cc and X-bcc.  The standard Cc and Bcc are not read by default.
DEFAULT_RECIPIENT_FIELDS = ("to_text", "x_cc_text", "x_bcc_text")
#: The standard recipient headers, for corpora that keep copies in Cc and Bcc.
STANDARD_RECIPIENT_FIELDS = ("to_text", "cc_text", "bcc_text")

_HEADER_COLUMNS = list(INGESTED_FIELDS)


def _with_fields(records: DataFrame, keep: list[str | Column]) -> DataFrame:
    """Decode, cut the header block and split it into logical fields, once per record."""
    decoded = records.select(*keep, decode_utf8("content").alias("_text"))
    fields = decoded.select(*[c for c in decoded.columns if c != "_text"],
                            header_fields(header_block("_text")).alias("_fields"))
    return fields.select("*", field_names("_fields").alias("_names"))


def _field_columns(guard: Column | None = None) -> list[Column]:
    cols = []
    for col, name in INGESTED_FIELDS.items():
        value = header_value("_fields", "_names", name)
        cols.append((F.when(guard, value) if guard is not None else value).alias(col))
    return cols


def extract_headers(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record that has headers: ``path`` and the ingested header fields.

    Field values are as written: leading blanks dropped, trailing blanks and
    folding kept; NULL when the field is absent and '' when it is empty.
    Records without a header block give no row.  ``keep`` names extra input
    columns to carry along.
    """
    fields = _with_fields(records, ["path", *keep])
    return keep_where(fields, has_header_fields("_fields")).select("path", *keep, *_field_columns())


def audit_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with the facts needed to judge whether ingestion can read it.

    Columns: ``path``, ``n_bytes``, ``valid_utf8``, ``has_headers``, then the
    ingested header fields (all NULL for records without headers) and the
    parsed ``date``.  ``keep`` names extra input columns to carry along.
    """
    fields = _with_fields(
        records,
        ["path", *keep, F.length("content").cast("long").alias("n_bytes"), is_valid_utf8("content").alias("valid_utf8")],
    )
    with_flag = fields.select("*", has_header_fields("_fields").alias("has_headers"))
    return with_flag.select(
        "path", *keep, "n_bytes", "valid_utf8", "has_headers", *_field_columns(F.col("has_headers"))
    ).withColumn(
        "date", mail_date("date_text")
    )


def to_messages(headers: DataFrame, recipient_fields: tuple[str, ...] = DEFAULT_RECIPIENT_FIELDS,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Header rows to the ``messages`` table: one row per record with headers."""
    recipients = recipient_set(*[F.col(c) for c in recipient_fields])
    return headers.select(
        "path",
        *keep,
        F.col("message_id").alias("id"),
        mail_date("date_text").alias("date"),
        strip_whitespace("from_text").alias("sender"),
        recipients.alias("recipients"),
        F.col("subject"),
    ).select(
        "path",
        *keep,
        "id",
        "date",
        "sender",
        "recipients",
        F.size("recipients").cast("int").alias("recipients_count"),
        "subject",
    )


def parse_messages(records: DataFrame, recipient_fields: tuple[str, ...] = DEFAULT_RECIPIENT_FIELDS,
                   strict: bool = False) -> DataFrame:
    """``(path, content)`` records to the ``messages`` table.

    With ``strict=True`` the job fails on the first record whose ``Date`` is
    missing or unreadable or whose ``From`` is missing; otherwise those
    columns are NULL and the row is kept.
    """
    messages = to_messages(extract_headers(records), recipient_fields)
    if strict:
        messages = messages.withColumn(
            "date",
            F.when(
                F.col("date").isNull() | F.col("sender").isNull(),
                F.raise_error(F.concat(F.lit("unreadable Date or missing From in record "), F.col("path"))),
            ).otherwise(F.col("date")),
        )
    return messages


def explode_deliveries(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``messages`` to delivery rows: one per recipient, or one '' row when there is none."""
    exploded = messages.select(
        *keep,
        "id",
        "date",
        "sender",
        F.explode_outer("recipients").alias("recipient"),
        "recipients_count",
        "subject",
    )
    return exploded.withColumn("recipient", F.coalesce(F.col("recipient"), F.lit("")))


def parse_deliveries(records: DataFrame, strict: bool = False) -> DataFrame:
    """``(path, content)`` records straight to the delivery table."""
    return explode_deliveries(parse_messages(records, strict=strict))
