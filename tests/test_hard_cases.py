"""Busy, empty and malformed inputs that once broke a job."""

import io
import tarfile

import pytest
from pyspark.sql import functions as F

from mailframe.functions.dates import mail_date_seconds
from mailframe.operators import detail, graph, replies
from mailframe.plans import report
from mailframe.plans.upsert import PathKeyedDeliveries
from mailframe.schema import DELIVERIES
from mailframe.sources import pickles

COPIES = 60_000


@pytest.fixture(scope="module")
def copied(spark):
    """A message and its reply, either filed many times."""
    rows = spark.createDataFrame([("m", 100, "a", "b", "hi"), ("r", 160, "b", "a", "Re: hi")], "id string, t long, sender string, recipient string, subject string")
    one = rows.select("id", F.timestamp_seconds("t").alias("date"), "sender", "recipient", F.lit(1).alias("recipients_count"), "subject")
    return one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))).drop("copy")


def test_fastest_replies_among_many_copies(copied):
    assert [tuple(r) for r in replies.fastest_responses(copied).collect()] == [("m", "hi", "Re: hi", "a", 60)] * 5
    traced = copied.withColumn("path", F.lit("p")).withColumn("recipients_list", F.array("recipient"))
    assert [r.response_time for r in detail.fastest_responses_detail(traced).collect()] == [60] * 5


def test_reply_times_of_many_copies(copied):
    assert [tuple(r) for r in replies.response_time_quantiles(copied).collect()] == [(0.5, 60), (0.9, 60), (0.99, 60)]
    assert [tuple(r) for r in replies.reply_latency_by_hour(copied).collect()] == [(0, COPIES**2, 60, 60)]


def test_quantiles_count_every_copy(spark):
    rows = spark.createDataFrame([(5, 1), (5000, 2), (9000, 7)], "response_time long, w long")
    assert replies.weighted_quantiles(rows, {"a": 0.1, "b": 0.3, "c": 0.31}).first() == (10, 5, 5000, 9000)


def test_weights_beyond_one_array(spark, monkeypatch):
    monkeypatch.setattr(replies, "COPIES_AT_ONCE", 4)
    rows = spark.createDataFrame([("x", 9), ("y", 4), ("z", 1)], "k string, w long")
    assert {r["k"]: r["count"] for r in replies.expand_weights(rows).groupBy("k").count().collect()} == {"x": 9, "y": 4, "z": 1}


@pytest.mark.parametrize("zone, hour", [("+05:30", 16), ("+0530", 11), ("-0700 (PDT)", 23), ("EST", 21), ("+12345", 16), ("", 16)])
def test_zones(spark, zone, hour):
    seconds = spark.range(1).select(mail_date_seconds(F.lit(f"Mon, 14 May 2001 16:39:00 {zone}"))).first()[0]
    assert seconds // 3600 % 24 == hour


def test_empty_table_exports_no_json(spark, scratch):
    assert report.export_report_json(spark.createDataFrame([], DELIVERIES), f"{scratch}/json").collect() == []


def test_pickled_rows_answer_like_the_report(copied, spark, scratch):
    few = copied.dropDuplicates()
    got = report.pickled_rows_report(spark, pickles.write_pickled_rows(few, f"{scratch}/rows"))
    assert [tuple(r)[:4] for r in got.orderBy("section", "rank").collect()] == [("direct", 1, "a", 1), ("direct", 2, "b", 1), ("response", 1, "m", 60)]


def test_two_circles_are_two_communities(spark):
    mail = [(f"{g}{i}{j}{n}", f"{g}{i}", f"{g}{j}") for g in "xy" for i in range(6) for j in range(6) if i != j for n in range(3)] + [("bridge", "x0", "y0")]
    rows = spark.createDataFrame(mail, "id string, sender string, recipient string").withColumn("recipients_count", F.lit(1))
    found = {r.address: r.community for r in graph.communication_communities(rows).collect()}
    assert len(set(found.values())) == 2 and all(found[a] == found[a[0] + "0"] for a in found)


def test_a_table_opened_with_another_bucket_size_keeps_its_rows(spark, scratch):
    # Made-up mail; the second and third run hold paths that are stored already.
    def mail(numbers, to):
        rows = [(f"maildir/x/inbox/{n}.", f"Message-ID: <{n}>\nFrom: s\nTo: {to}\n\n".encode()) for n in numbers]
        return spark.createDataFrame(rows, "path string, content binary")

    PathKeyedDeliveries(spark, f"{scratch}/t", 8).upsert(mail(range(60), "a"))
    PathKeyedDeliveries(spark, f"{scratch}/t", 1000).upsert(mail(range(20, 80), "b"))
    PathKeyedDeliveries(spark, f"{scratch}/t", 3).upsert(mail(range(70, 90), "c"))
    got = sorted((r.id, r.recipient) for r in PathKeyedDeliveries(spark, f"{scratch}/t").read().collect())
    assert got == sorted((f"<{n}>", "a" if n < 20 else "b" if n < 70 else "c") for n in range(90))
