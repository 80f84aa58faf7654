"""Properties that must hold whatever the data: row accounting and partition independence."""

import pytest
from pyspark.sql import functions as F

from mailframe.operators import graph, parse, replies, traffic
from mailframe.sources.tables import read_deliveries, read_records

from tests.conftest import normalize, tables


def test_delivery_rows_account_for_every_message(spark):
    records = read_records(spark, f"{tables('odd')}/mail_files.parquet")
    messages = parse.parse_messages(records)
    deliveries = parse.explode_deliveries(messages)
    expected = messages.select(F.sum(F.greatest(F.col("recipients_count"), F.lit(1)))).first()[0]
    assert deliveries.count() == expected
    kinds = messages.select(
        F.sum((F.col("recipients_count") == 1).cast("int")),
        F.sum((F.col("recipients_count") > 1).cast("int")),
        F.sum((F.col("recipients_count") == 0).cast("int")),
    ).first()
    assert sum(kinds) == messages.count()


@pytest.mark.parametrize("fn", [
    traffic.direct_counts, traffic.broadcast_counts, traffic.sender_traffic_summary,
    traffic.top_recipients_per_sender, replies.reply_pairs, replies.fastest_responses,
    replies.response_times_by_sender, graph.mail_threads,
], ids=lambda f: f.__name__)
def test_partitioning_never_changes_an_answer(spark, fn):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    baseline = normalize(fn(d).collect())
    assert normalize(fn(d.repartition(1)).collect()) == baseline
    assert normalize(fn(d.repartition(13, "recipient")).collect()) == baseline


def test_parsing_is_partition_independent(spark):
    records = read_records(spark, f"{tables('odd')}/mail_files.parquet")
    baseline = normalize(parse.parse_deliveries(records).collect())
    assert normalize(parse.parse_deliveries(records.repartition(7)).collect()) == baseline


def test_answers_do_not_depend_on_the_session_time_zone(spark):
    from mailframe.operators import audit, learn

    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    records = read_records(spark, f"{tables('odd')}/mail_files.parquet")

    def answers():
        return (
            normalize(traffic.daily_message_volume(d).collect()),
            normalize(audit.normalize_dates(records).select("path", F.unix_seconds("date")).collect()),
            normalize(learn.reply_examples(d).select("id", "hour", "weekday").collect()),
        )

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = answers()
        spark.conf.set(key, "Asia/Kolkata")
        shifted = answers()
    finally:
        spark.conf.set(key, before)
    assert shifted == utc
