"""Who mails whom: counts, rankings and summaries over the delivery table.

Direct mail has exactly one recipient (``recipients_count = 1``); broadcast
mail has several (``> 1``).  Messages are counted as distinct non-NULL
``id`` values, so fan-out rows and filed copies of one message count once.

Distinct counts plan as a two-level aggregation (first on the group key plus
``id``, then on the group key), so a hot sender or recipient is spread over
many tasks before its final, already partially aggregated, merge.

Each ``*_SQL`` constant states the same answer in plain SQL over a view named
``stored_deliveries``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _rc():
    return F.col("recipients_count")


def direct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows of mail with exactly one recipient."""
    return deliveries.where(_rc() == 1)


def broadcast_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows of mail with two or more recipients."""
    return deliveries.where(_rc() > 1)


def direct_counts(deliveries: DataFrame) -> DataFrame:
    """Distinct direct messages received per recipient (every recipient with a direct row)."""
    return (
        direct_deliveries(deliveries)
        .groupBy("recipient")
        .agg(F.count_distinct("id").alias("count_direct_emails"))
    )


DIRECT_COUNTS_SQL = """
SELECT recipient, count(DISTINCT id) AS count_direct_emails
FROM stored_deliveries WHERE recipients_count = 1 GROUP BY recipient
"""


def broadcast_counts(deliveries: DataFrame) -> DataFrame:
    """Distinct broadcast messages sent per sender; NULL senders form one group."""
    return (
        broadcast_deliveries(deliveries)
        .groupBy("sender")
        .agg(F.count_distinct("id").alias("count_broadcast_emails"))
    )


BROADCAST_COUNTS_SQL = """
SELECT sender, count(DISTINCT id) AS count_broadcast_emails
FROM stored_deliveries WHERE recipients_count > 1 GROUP BY sender
"""


def top_direct_recipients(deliveries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` recipients with the most direct mail; ties by recipient (code point order)."""
    return (
        direct_counts(deliveries)
        .orderBy(F.desc("count_direct_emails"), F.asc_nulls_first("recipient"))
        .limit(k)
    )


TOP_DIRECT_RECIPIENTS_SQL = DIRECT_COUNTS_SQL + """
ORDER BY count_direct_emails DESC, recipient ASC NULLS FIRST LIMIT 3
"""


def top_broadcast_senders(deliveries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` senders with the most broadcast mail; ties by sender, NULL first."""
    return (
        broadcast_counts(deliveries)
        .orderBy(F.desc("count_broadcast_emails"), F.asc_nulls_first("sender"))
        .limit(k)
    )


TOP_BROADCAST_SENDERS_SQL = BROADCAST_COUNTS_SQL + """
ORDER BY count_broadcast_emails DESC, sender ASC NULLS FIRST LIMIT 3
"""


def fanout_histogram(deliveries: DataFrame) -> DataFrame:
    """Distinct messages per ``recipients_count`` value."""
    return deliveries.groupBy("recipients_count").agg(F.count_distinct("id").alias("messages"))


FANOUT_HISTOGRAM_SQL = """
SELECT recipients_count, count(DISTINCT id) AS messages
FROM stored_deliveries GROUP BY recipients_count
"""


def sender_traffic_summary(deliveries: DataFrame) -> DataFrame:
    """Per sender: messages, and how they split into direct, broadcast and recipient-less mail."""
    per_message = deliveries.groupBy("sender", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((_rc() == 1).cast("int")).alias("is_direct"),
        F.max((_rc() > 1).cast("int")).alias("is_broadcast"),
        F.max((_rc() == 0).cast("int")).alias("is_empty"),
    )
    return per_message.groupBy("sender").agg(
        F.count("id").alias("messages"),
        F.count(F.when(F.col("is_direct") == 1, F.col("id"))).alias("direct"),
        F.count(F.when(F.col("is_broadcast") == 1, F.col("id"))).alias("broadcast"),
        F.count(F.when(F.col("is_empty") == 1, F.col("id"))).alias("no_recipient"),
        F.sum("rows").cast("long").alias("deliveries"),
    )


SENDER_TRAFFIC_SUMMARY_SQL = """
SELECT sender,
       count(DISTINCT id) AS messages,
       count(DISTINCT CASE WHEN recipients_count = 1 THEN id END) AS direct,
       count(DISTINCT CASE WHEN recipients_count > 1 THEN id END) AS broadcast,
       count(DISTINCT CASE WHEN recipients_count = 0 THEN id END) AS no_recipient,
       count(*) AS deliveries
FROM stored_deliveries GROUP BY sender
"""


def recipient_traffic_summary(deliveries: DataFrame) -> DataFrame:
    """Per recipient: direct and broadcast mail received, distinct senders, delivery rows."""
    return (
        deliveries.where(_rc() >= 1)
        .groupBy("recipient")
        .agg(
            F.count_distinct(F.when(_rc() == 1, F.col("id"))).alias("direct"),
            F.count_distinct(F.when(_rc() > 1, F.col("id"))).alias("broadcast"),
            F.count_distinct("sender").alias("senders"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


RECIPIENT_TRAFFIC_SUMMARY_SQL = """
SELECT recipient,
       count(DISTINCT CASE WHEN recipients_count = 1 THEN id END) AS direct,
       count(DISTINCT CASE WHEN recipients_count > 1 THEN id END) AS broadcast,
       count(DISTINCT sender) AS senders,
       count(*) AS deliveries
FROM stored_deliveries WHERE recipients_count >= 1 GROUP BY recipient
"""


def correspondent_pairs(deliveries: DataFrame) -> DataFrame:
    """Weighted who-mails-whom edge list: distinct messages per (sender, recipient)."""
    return (
        deliveries.where((_rc() >= 1) & F.col("sender").isNotNull())
        .groupBy("sender", "recipient")
        .agg(F.count_distinct("id").alias("messages"))
    )


CORRESPONDENT_PAIRS_SQL = """
SELECT sender, recipient, count(DISTINCT id) AS messages
FROM stored_deliveries WHERE recipients_count >= 1 AND sender IS NOT NULL
GROUP BY sender, recipient
"""


def mutual_correspondents(deliveries: DataFrame) -> DataFrame:
    """Pairs of different people who have both written to each other, with counts each way."""
    edges = correspondent_pairs(deliveries).where(F.col("messages") >= 1)
    fwd = edges.select(F.col("sender").alias("a"), F.col("recipient").alias("b"), F.col("messages").alias("a_to_b"))
    back = edges.select(F.col("recipient").alias("a"), F.col("sender").alias("b"), F.col("messages").alias("b_to_a"))
    return fwd.where(F.col("a") < F.col("b")).join(back, ["a", "b"]).select("a", "b", "a_to_b", "b_to_a")


MUTUAL_CORRESPONDENTS_SQL = """
WITH m AS (""" + CORRESPONDENT_PAIRS_SQL + """)
SELECT x.sender AS a, x.recipient AS b, x.messages AS a_to_b, y.messages AS b_to_a
FROM m x JOIN m y ON x.sender = y.recipient AND x.recipient = y.sender
WHERE x.sender < x.recipient AND x.messages >= 1 AND y.messages >= 1
"""


def top_recipients_per_sender(deliveries: DataFrame, k: int = 3) -> DataFrame:
    """For every sender, its ``k`` most-mailed recipients, ranked 1..k (ties by recipient)."""
    edges = correspondent_pairs(deliveries).where(F.col("messages") >= 1)
    order = Window.partitionBy("sender").orderBy(F.desc("messages"), F.asc("recipient"))
    return (
        edges.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("sender", F.col("rank").cast("int"), "recipient", "messages")
    )


TOP_RECIPIENTS_PER_SENDER_SQL = """
WITH m AS (""" + CORRESPONDENT_PAIRS_SQL + """), r AS (
  SELECT sender, CAST(row_number() OVER (PARTITION BY sender ORDER BY messages DESC, recipient) AS INTEGER) AS rank,
         recipient, messages
  FROM m WHERE messages >= 1)
SELECT sender, rank, recipient, messages FROM r WHERE rank <= 3
"""


def utc_day(ts_col: str = "date"):
    """Calendar day in UTC of a timestamp column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def daily_message_volume(deliveries: DataFrame) -> DataFrame:
    """Per UTC day: distinct messages, delivery rows and distinct senders."""
    return (
        deliveries.where(F.col("date").isNotNull())
        .groupBy(utc_day().alias("day"))
        .agg(
            F.count_distinct("id").alias("messages"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("sender").alias("senders"),
        )
    )


DAILY_MESSAGE_VOLUME_SQL = """
SELECT CAST(date AS DATE) AS day, count(DISTINCT id) AS messages, count(*) AS deliveries,
       count(DISTINCT sender) AS senders
FROM stored_deliveries WHERE date IS NOT NULL GROUP BY 1
"""
