"""Round trips through the storage formats, and SQL over the emails view."""

import datetime

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from mailframe.operators import replies, traffic
from mailframe.plans import report
from mailframe.schema import DELIVERIES
from mailframe.sources.pickles import read_pickled_rows, write_pickled_rows
from mailframe.sources.tables import read_deliveries, write_table
from mailframe.sources.views import register_emails_view

from tests.conftest import normalize, tables


def test_pickled_dicts_bind_by_name(spark, scratch):
    t = datetime.datetime(2001, 5, 14, 16, 0, 0)
    # Made-up rows, with keys in different orders and one NULL subject.
    dicts = [
        {"subject": "Plan", "id": "<1>", "date": t, "sender": "a", "recipient": "b", "recipients_count": 1},
        {"recipients_count": 0, "recipient": "", "sender": "c", "date": None, "id": None, "subject": None},
    ]
    spark.sparkContext.parallelize(dicts, 2).saveAsPickleFile(f"{scratch}/p")
    rows = read_pickled_rows(spark, f"{scratch}/p")
    assert rows.schema == DELIVERIES
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    assert got == sorted([("<1>", t, "a", "b", 1, "Plan"), (None, None, "c", "", 0, None)], key=repr)


def test_parquet_and_pickle_round_trips_keep_null_and_empty(spark, scratch):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    write_table(d, f"{scratch}/pq", 3)
    write_pickled_rows(d, f"{scratch}/pk")
    expected = normalize(d.collect())
    assert normalize(read_deliveries(spark, f"{scratch}/pq").collect()) == expected
    assert normalize(read_pickled_rows(spark, f"{scratch}/pk").collect()) == expected


def test_sql_over_emails_view(spark):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    view = register_emails_view(d, storage=StorageLevel.MEMORY_AND_DISK)
    try:
        rows = spark.sql(
            "SELECT recipient, COUNT(DISTINCT id) AS count_direct_emails FROM emails "
            "WHERE recipients_count = 1 GROUP BY recipient"
        ).collect()
        assert normalize(rows) == normalize(traffic.direct_counts(d).collect())
    finally:
        view.unpersist()


@pytest.mark.parametrize("seconds", [1, 3600, 10**9])
def test_sql_function_gives_the_replies_within_a_time(spark, seconds):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    register_emails_view(d, "mail")
    got = spark.sql("SELECT * FROM mail_replies_within(:seconds)", {"seconds": seconds})
    pairs = replies.reply_pairs(d).where(F.col("response_time") <= seconds).select(*got.columns)
    assert normalize(got.collect()) == normalize(pairs.collect())
    assert "BroadcastNestedLoopJoin" not in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_sql_report_answers_like_the_report(spark, scratch, sf):
    d = read_deliveries(spark, f"{tables(sf)}/stored_deliveries.parquet")
    write_pickled_rows(d, f"{scratch}/rows")
    assert normalize(report.pickled_rows_report(spark, f"{scratch}/rows").collect()) == normalize(report.mail_report(d).collect())
    write_pickled_rows(d.limit(0), f"{scratch}/none")
    assert report.pickled_rows_report(spark, f"{scratch}/none").collect() == []
