"""How far a person's knowledge could have spread through chains of mail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.operators.traffic import top_broadcast_senders
from mailframe.session import ensure_checkpoint_dir


def default_start(deliveries: DataFrame) -> tuple[str, Column] | None:
    """The named sender of the most broadcast mail and their earliest date; None without such a sender or date."""
    named = deliveries.where("sender IS NOT NULL AND sender != ''")
    top = top_broadcast_senders(named, 1).select("sender").first()
    since = named.where(F.col("sender") == top.sender).agg(F.min(F.unix_micros("date"))).first()[0] if top else None
    return None if since is None else (top.sender, F.timestamp_micros(F.lit(since)))


def information_reach(deliveries: DataFrame, person: str, since: datetime | Column) -> DataFrame:
    """Everyone whom ``person`` could have informed from ``since`` on: ``(person, informed_at, informed_by)``.

    Mail passes on what its sender knew strictly before it was sent.  ``informed_at`` is
    the earliest date at which mail informs somebody, and ``informed_by`` its
    sender, of several the first in code-point order.  Rows without a date, sender
    or recipient pass nothing on.

    Each round follows only the mail of people who turned out to be informed
    earlier than known before, so it ends after the longest of all quickest chains.
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    mail = deliveries.where("date IS NOT NULL AND sender != '' AND recipient != ''").select(
        "sender", "recipient", F.unix_micros("date").alias("sent")).distinct().repartition("sender").checkpoint()
    # The start person knows it just before the start, so that mail of that moment counts.
    start = F.unix_micros(F.lit(since)) - 1
    informed = deliveries.sparkSession.range(1).select(F.lit(person).alias("person"), start.alias("at"), F.lit(True).alias("new")).checkpoint()
    while not informed.where("new").isEmpty():
        sources = informed.where("new").select(F.col("person").alias("sender"), "at")
        told = mail.join(sources, "sender").where("sent > at").groupBy(F.col("recipient").alias("person")).agg(F.min("sent").alias("told"))
        earlier = F.coalesce(F.col("told") < F.col("at"), F.col("told").isNotNull())
        informed = informed.drop("new").join(told, "person", "full").select(
            "person", F.when(earlier, F.col("told")).otherwise(F.col("at")).alias("at"), earlier.alias("new")).checkpoint()

    reached = informed.where(F.col("person") != person)
    knew = informed.select(F.col("person").alias("sender"), F.col("at").alias("knew"))
    by = (mail.join(reached.select(F.col("person").alias("recipient"), F.col("at").alias("sent")), ["recipient", "sent"])
          .join(knew, "sender").where("sent > knew").groupBy(F.col("recipient").alias("person"), "sent").agg(F.min("sender").alias("informed_by")))
    return by.select("person", F.timestamp_micros("sent").alias("informed_at"), "informed_by")
