"""Mail that is quoted in other mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.headers import field_names, header_fields, header_value, mail_body
from mailframe.functions.text import strip_whitespace
from mailframe.operators.copies import mailbox_of
from mailframe.operators.parse import extract_headers

_LINE = "[^\\r\\n]*+(?:\\r\\n|\\r|\\n|\\z)"

#: A ``From`` field at the start of a line, and the fields and continuation lines that follow it.
QUOTED_BLOCK_PATTERN = "(?:\\A|(?<=[\\r\\n]))(?i:from):" + _LINE + "(?:(?:[!-9;-~]++:|[ \\t])" + _LINE + ")*+"


def quoted_messages(body: Column | str) -> Column:
    """``(sender, subject)`` of every header block quoted in a text; either may be NULL."""
    body = F.col(body) if isinstance(body, str) else body

    def message(block: Column) -> Column:
        fields = header_fields(block)
        names = field_names(fields)
        return F.struct(strip_whitespace(header_value(fields, names, "From")).alias("sender"), header_value(fields, names, "Subject").alias("subject"))

    return F.transform(F.regexp_extract_all(body, F.lit(QUOTED_BLOCK_PATTERN), F.lit(0)), message)


def deleted_mail_traces(records: DataFrame) -> DataFrame:
    """Messages that a mailbox's mail quotes but the mailbox does not hold: possible traces of deleted mail.

    A message is known by its sender and subject; those without either are
    ignored.  Returns ``(mailbox, sender, subject, quoted_in, copy_path)``: the
    number of quoting paths, and the smallest path where any mailbox still has
    the message.
    """
    filed = records.where(mailbox_of("path").isNotNull()).withColumn("body", mail_body("content"))
    headers = extract_headers(filed, keep=("body",))
    own = F.struct(strip_whitespace("from_text").alias("sender"), F.col("subject"), F.lit(True).alias("held"))
    quoted = F.transform(quoted_messages("body"), lambda m: F.struct(m["sender"].alias("sender"), m["subject"].alias("subject"), F.lit(False).alias("held")))
    said = headers.select("path", mailbox_of("path").alias("mailbox"), F.explode(F.concat(F.array(own), quoted)).alias("m")).select("mailbox", "path", "m.*")
    message = ["mailbox", "sender", "subject"]
    known = (
        said.where("sender != '' AND subject != ''")
        .groupBy(*message, "path").agg(F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("quoted"))
        .groupBy(*message).agg(F.count_if("quoted").alias("quoted_in"), F.min(F.when(F.col("held"), F.col("path"))).alias("held_at"))
    )
    # Each mailbox has one row per message here, so a message's rows are few.
    copy = F.min("held_at").over(Window.partitionBy("sender", "subject"))
    return known.withColumn("copy_path", copy).where("held_at IS NULL").select(*message, "quoted_in", "copy_path")
