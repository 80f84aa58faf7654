"""The three-question report and its JSON publication."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators.replies import fastest_responses, longest_needed_wait
from mailframe.operators.traffic import top_broadcast_senders, top_direct_recipients
from mailframe.session import ensure_checkpoint_dir
from mailframe.sources.pickles import read_pickled_rows
from mailframe.sources.views import register_emails_view

ROUTES = (
    ("direct-emails", "direct"),
    ("broadcast-emails", "broadcast"),
    ("response-times", "response"),
)


def report_sections(deliveries: DataFrame, k_direct: int = 3, k_broadcast: int = 3,
                    k_response: int = 5) -> dict[str, DataFrame]:
    """The three answers as separate tables keyed by section name."""
    return {
        "direct": top_direct_recipients(deliveries, k_direct),
        "broadcast": top_broadcast_senders(deliveries, k_broadcast),
        "response": fastest_responses(deliveries, k_response),
    }


def _ranked(df: DataFrame, order: list) -> DataFrame:
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def mail_report(deliveries: DataFrame, show: bool = False, cache: bool = True) -> DataFrame:
    """Top direct recipients, top broadcast senders and fastest replies as one ranked table.

    With ``cache=True`` the delivery table is read once into Spark's cache
    and all three questions read the cached copy; the answer (at most
    3 + 3 + 5 rows) is then checkpointed and the cache released.  Each
    section holds a handful of rows, so ranking them with a global window is
    cheap.  ``show=True`` also prints each section.
    """
    if cache:
        source = deliveries.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            answer = _report(source, show)
            ensure_checkpoint_dir(deliveries.sparkSession)
            return answer.checkpoint(eager=True)
        finally:
            source.unpersist()
    return _report(deliveries, show)


def _report(source: DataFrame, show: bool) -> DataFrame:
    sections = report_sections(source)
    if show:
        for name, table in sections.items():
            print(f"== {name}")
            table.show(truncate=False)
    direct = _ranked(sections["direct"], [F.desc("count_direct_emails"), F.asc("recipient")]).select(
        F.lit("direct").alias("section"),
        "rank",
        F.col("recipient").alias("name"),
        F.col("count_direct_emails").alias("value"),
        F.lit(None).cast("string").alias("original_subject"),
        F.lit(None).cast("string").alias("response_subject"),
        F.lit(None).cast("string").alias("sender"),
    )
    broadcast = _ranked(
        sections["broadcast"], [F.desc("count_broadcast_emails"), F.asc_nulls_first("sender")]
    ).select(
        F.lit("broadcast").alias("section"),
        "rank",
        F.col("sender").alias("name"),
        F.col("count_broadcast_emails").alias("value"),
        F.lit(None).cast("string").alias("original_subject"),
        F.lit(None).cast("string").alias("response_subject"),
        F.lit(None).cast("string").alias("sender"),
    )
    response = _ranked(
        sections["response"],
        [F.asc("response_time"), F.asc_nulls_first("id"), F.asc_nulls_first("original_subject"),
         F.asc_nulls_first("response_subject"), F.asc_nulls_first("sender")],
    ).select(
        F.lit("response").alias("section"),
        "rank",
        F.col("id").alias("name"),
        F.col("response_time").alias("value"),
        "original_subject",
        "response_subject",
        "sender",
    )
    return direct.unionByName(broadcast).unionByName(response)


def report_json(deliveries: DataFrame, positional: bool = False) -> DataFrame:
    """Each report row as compact JSON: ``route, rank, json``.

    By default each row is an object whose keys follow the answering query's
    columns in order; with ``positional=True`` it is an array of the values
    in that order, for consumers that read rows by position.  NULL is written
    as ``null`` and non-ASCII text is kept as is.
    """
    sections = report_sections(deliveries)
    orders = {
        "direct": [F.desc("count_direct_emails"), F.asc("recipient")],
        "broadcast": [F.desc("count_broadcast_emails"), F.asc_nulls_first("sender")],
        "response": [F.asc("response_time"), F.asc_nulls_first("id"), F.asc_nulls_first("original_subject"),
                     F.asc_nulls_first("response_subject"), F.asc_nulls_first("sender")],
    }
    parts = []
    for route, section in ROUTES:
        table = sections[section]
        if positional:
            row = F.to_json(F.array(*[F.col(c).cast("variant") for c in table.columns]))
        else:
            row = F.to_json(F.struct(*[F.col(c) for c in table.columns]), {"ignoreNullFields": "false"})
        parts.append(_ranked(table, orders[section]).select(F.lit(route).alias("route"), "rank", row.alias("json")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_report_json(deliveries: DataFrame, destination: str, positional: bool = False) -> DataFrame:
    """Write each route's JSON rows as JSON lines in ``destination/<route>/``.

    Returns the exported rows read back from what was written.
    """
    spark = deliveries.sparkSession
    rows = report_json(deliveries, positional)
    rows.write.mode("overwrite").partitionBy("route").parquet(f"{destination}/_rows")
    stored = spark.read.schema(rows.schema).parquet(f"{destination}/_rows")
    for route, _ in ROUTES:
        (stored.where(F.col("route") == route).orderBy("rank").select("json")
         .coalesce(1).write.mode("overwrite").text(f"{destination}/{route}"))
    return stored.select("route", "rank", "json")


MAIL_REPORT_SQL = """
WITH d AS (
  SELECT recipient, count(DISTINCT id) AS c FROM stored_deliveries WHERE recipients_count = 1
  GROUP BY recipient ORDER BY c DESC, recipient LIMIT 3
), b AS (
  SELECT sender, count(DISTINCT id) AS c FROM stored_deliveries WHERE recipients_count > 1
  GROUP BY sender ORDER BY c DESC, sender NULLS FIRST LIMIT 3
), p AS (
  SELECT o.id AS id, o.subject AS original_subject, r.subject AS response_subject, o.sender AS sender,
         CAST(epoch(r.date) AS BIGINT) - CAST(epoch(o.date) AS BIGINT) AS response_time
  FROM stored_deliveries o JOIN stored_deliveries r
    ON r.recipient = o.sender AND r.sender = o.recipient AND strpos(r.subject, o.subject) > 0
   AND CAST(epoch(r.date) AS BIGINT) - CAST(epoch(o.date) AS BIGINT) >= 1
  WHERE o.subject <> ''
  ORDER BY response_time, id NULLS FIRST, original_subject NULLS FIRST, response_subject NULLS FIRST,
           sender NULLS FIRST
  LIMIT 5
)
SELECT 'direct' AS section, CAST(row_number() OVER (ORDER BY c DESC, recipient) AS INTEGER) AS rank,
       recipient AS name, c AS value, NULL::VARCHAR AS original_subject, NULL::VARCHAR AS response_subject,
       NULL::VARCHAR AS sender
FROM d
UNION ALL
SELECT 'broadcast', CAST(row_number() OVER (ORDER BY c DESC, sender NULLS FIRST) AS INTEGER), sender, c,
       NULL, NULL, NULL
FROM b
UNION ALL
SELECT 'response', CAST(row_number() OVER (ORDER BY response_time, id NULLS FIRST, original_subject NULLS FIRST,
                                                  response_subject NULLS FIRST, sender NULLS FIRST) AS INTEGER),
       id, response_time, original_subject, response_subject, sender
FROM p
"""


#: The three questions as Spark SQL over the view ``emails``; ``:longest`` is a time in which enough replies came.
EMAILS_QUESTIONS = {
    "direct": """
SELECT recipient AS name, count(DISTINCT id) AS value FROM emails WHERE recipients_count = 1
GROUP BY recipient ORDER BY value DESC, name LIMIT 3
""",
    "broadcast": """
SELECT sender AS name, count(DISTINCT id) AS value FROM emails WHERE recipients_count > 1
GROUP BY sender ORDER BY value DESC, name NULLS FIRST LIMIT 3
""",
    "response": """
SELECT id AS name, response_time AS value, original_subject, response_subject, sender
FROM emails_replies_within(:longest)
ORDER BY value, name NULLS FIRST, original_subject NULLS FIRST, response_subject NULLS FIRST, sender NULLS FIRST LIMIT 5
""",
}


def pickled_rows_report(spark: SparkSession, location: str) -> DataFrame:
    """Answer the three questions with SQL over delivery rows kept as pickled dictionaries.

    The rows stay available to other statements as the view ``emails``.
    Returns ``(section, rank, name, value, original_subject, response_subject,
    sender)``; the last three are NULL but for responses.
    """
    emails = register_emails_view(read_pickled_rows(spark, location))
    longest = longest_needed_wait(emails, 5)
    orders = {"direct": "value DESC, name", "broadcast": "value DESC, name NULLS FIRST",
              "response": "value, name NULLS FIRST, original_subject NULLS FIRST, response_subject NULLS FIRST, sender NULLS FIRST"}
    parts = []
    for section, question in EMAILS_QUESTIONS.items():
        answer = spark.sql(question, {"longest": longest})
        for column in ("original_subject", "response_subject", "sender"):
            if column not in answer.columns:
                answer = answer.withColumn(column, F.lit(None).cast("string"))
        parts.append(answer.selectExpr(
            f"'{section}' AS section", f"CAST(row_number() OVER (ORDER BY {orders[section]}) AS int) AS rank",
            "name", "value", "original_subject", "response_subject", "sender"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
