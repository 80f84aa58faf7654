"""Delivery-table queries against their reference SQL (run by DuckDB) and brute force."""

import pytest
from pyspark.sql import functions as F

from mailframe.operators import replies, sketches, traffic
from mailframe.sources.tables import read_deliveries

from tests.conftest import normalize, tables

CASES = [
    (traffic.direct_counts, traffic.DIRECT_COUNTS_SQL),
    (traffic.broadcast_counts, traffic.BROADCAST_COUNTS_SQL),
    (traffic.top_direct_recipients, traffic.TOP_DIRECT_RECIPIENTS_SQL),
    (traffic.top_broadcast_senders, traffic.TOP_BROADCAST_SENDERS_SQL),
    (traffic.fanout_histogram, traffic.FANOUT_HISTOGRAM_SQL),
    (traffic.sender_traffic_summary, traffic.SENDER_TRAFFIC_SUMMARY_SQL),
    (traffic.recipient_traffic_summary, traffic.RECIPIENT_TRAFFIC_SUMMARY_SQL),
    (traffic.correspondent_pairs, traffic.CORRESPONDENT_PAIRS_SQL),
    (traffic.mutual_correspondents, traffic.MUTUAL_CORRESPONDENTS_SQL),
    (traffic.top_recipients_per_sender, traffic.TOP_RECIPIENTS_PER_SENDER_SQL),
    (traffic.daily_message_volume, traffic.DAILY_MESSAGE_VOLUME_SQL),
    (replies.reply_pairs, replies.REPLY_PAIRS_SQL),
    (replies.fastest_responses, replies.FASTEST_RESPONSES_SQL),
    (replies.first_responses, replies.FIRST_RESPONSES_SQL),
    (replies.response_times_by_sender, replies.RESPONSE_TIMES_BY_SENDER_SQL),
    (replies.sender_reply_rate, replies.SENDER_REPLY_RATE_SQL),
    (replies.unanswered_messages, replies.UNANSWERED_MESSAGES_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf, fn, sql):
    path = f"{tables(sf)}/stored_deliveries.parquet"
    got = normalize(fn(read_deliveries(spark, path)).collect())
    expected = normalize(duck(sql, {"stored_deliveries": path}))
    assert got == expected


def test_banded_equals_plain(spark):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    for k in (1, 5, 40):
        plain = normalize(replies.fastest_responses(d, k, banded=False).collect())
        banded = normalize(replies.banded_fastest_responses(d, k, first_band_seconds=60, growth=8).collect())
        assert banded == plain
        assert normalize(replies.fastest_responses(d, k).collect()) == plain


def test_banded_falls_back_when_bands_are_too_narrow(spark):
    d = read_deliveries(spark, f"{tables('sf0.001')}/stored_deliveries.parquet")
    plain = normalize(replies.fastest_responses(d, 50, banded=False).collect())
    assert normalize(replies.banded_fastest_responses(d, 50, first_band_seconds=1, growth=2, rounds=1).collect()) == plain


def test_duplicated_rows_multiply_pairs(spark):
    # Made-up rows: one original filed twice and its reply filed three times.
    rows = [
        ("<o>", 0, "a", "b", 1, "Plan"), ("<o>", 0, "a", "b", 1, "Plan"),
        ("<r>", 60, "b", "a", 1, "Re: Plan"), ("<r>", 60, "b", "a", 1, "Re: Plan"), ("<r>", 60, "b", "a", 1, "Re: Plan"),
        ("<x>", 60, "b", "a", 1, "plan"), (None, 30, "b", "a", 1, "Plan"),
    ]
    df = spark.createDataFrame(rows, "id string, t long, sender string, recipient string, recipients_count int, subject string")
    d = df.select("id", F.timestamp_seconds("t").alias("date"), "sender", "recipient", "recipients_count", "subject")
    assert replies.reply_pairs(d).count() == 2 * 3 + 2
    first = {r.id: (r.first_response_time, r.pairs, r.responders) for r in replies.first_responses(d).collect()}
    assert first == {"<o>": (30, 8, 1)}
    top = [(r.id, r.response_time) for r in replies.fastest_responses(d, 3, banded=False).collect()]
    assert [(r.id, r.response_time) for r in replies.fastest_responses(d, 3).collect()] == top
    assert top == [("<o>", 30), ("<o>", 30), ("<o>", 60)]


def test_quantiles_within_rank_bounds(spark, duck):
    path = f"{tables('sf0.01')}/stored_deliveries.parquet"
    d = read_deliveries(spark, path)
    values = sorted(v for (v,) in duck(
        "SELECT response_time FROM (" + replies.REPLY_PAIRS_SQL + ")", {"stored_deliveries": path}))
    n = len(values)
    for row in replies.response_time_quantiles(d).collect():
        le = sum(1 for v in values if v <= row.response_time)
        lt = sum(1 for v in values if v < row.response_time)
        assert row.response_time in values
        assert le >= (row.q - 0.01) * n and lt <= (row.q + 0.01) * n


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_sketches_within_bounds(spark, sf):
    d = read_deliveries(spark, f"{tables(sf)}/stored_deliveries.parquet")

    def check(approx, exact, key, exact_col):
        est = {r[key]: r["estimate"] for r in approx.collect()}
        ex = {r[key]: r[exact_col] for r in exact.collect()}
        assert set(est) == set(ex)
        close = sum(1 for k in ex if abs(est[k] - ex[k]) <= max(1, 0.05 * ex[k]))
        assert close >= 0.95 * len(ex)
        assert all(abs(est[k] - ex[k]) <= max(2, 0.15 * ex[k]) for k in ex)

    check(sketches.approx_direct_counts(d), traffic.direct_counts(d), "recipient", "count_direct_emails")
    check(sketches.approx_broadcast_counts(d), traffic.broadcast_counts(d), "sender", "count_broadcast_emails")
    exact_corr = (d.where(F.col("sender").isNotNull() & (F.col("recipients_count") >= 1))
                  .groupBy("sender").agg(F.count_distinct("recipient").alias("n")))
    check(sketches.approx_distinct_correspondents(d), exact_corr, "sender", "n")
    total = d.select(F.count_distinct("id")).first()[0]
    est = sketches.approx_distinct_message_ids(d).first()[0]
    assert abs(est - total) <= 0.02 * total


def test_approx_top_is_close_to_exact(spark):
    d = read_deliveries(spark, f"{tables('sf0.01')}/stored_deliveries.parquet")
    exact = {r.recipient: r.count_direct_emails for r in traffic.direct_counts(d).collect()}
    c = sorted(exact.values(), reverse=True)[min(2, len(exact) - 1)]
    top = sketches.approx_top_direct_recipients(d).collect()
    assert len(top) == min(3, len(exact))
    for row in top:
        assert exact[row.recipient] >= 0.9 * c
        assert abs(row.estimate - exact[row.recipient]) <= max(1, 0.05 * exact[row.recipient])


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_approx_top_senders_keep_their_bounds(spark, sf):
    d = read_deliveries(spark, f"{tables(sf)}/stored_deliveries.parquet")
    for top, exact in ((sketches.approx_top_broadcast_senders(d), traffic.broadcast_counts(d)), (sketches.approx_top_direct_recipients(d), traffic.direct_counts(d))):
        exact = {r[0]: r[1] for r in exact.collect()}
        third = sorted(exact.values(), reverse=True)[:3][-1]
        top = {r[0]: r[1] for r in top.collect()}
        assert len(top) == min(3, len(exact)) and all(exact[name] >= 0.9 * third for name in top)
        assert all(abs(n - exact[name]) <= max(1, 0.05 * exact[name]) for name, n in top.items())


def test_few_cells_find_the_heaviest_of_many_names(spark):
    # Made-up mail: 20,000 people with three messages each, and four with thousands.
    light = spark.range(60_000).selectExpr("concat('p', id % 20000) AS recipient", "concat('<', id, '>') AS id")
    heavy = spark.range(40_000).selectExpr("concat('h', (id % 100) * (id % 100) div 2500) AS recipient", "concat('<h', id, '>') AS id")
    rows = light.union(heavy).union(heavy).union(spark.createDataFrame([(None, None)], "recipient string, id string"))
    exact = {r.recipient: r["count"] for r in heavy.groupBy("recipient").count().collect()}
    top = sketches.heaviest(rows, "recipient", 4, cells=1000).collect()
    assert {r.recipient for r in top} == set(exact) and len(exact) == 4
    assert all(exact[r.recipient] * 0.95 <= r.estimate <= exact[r.recipient] * 1.05 + 200 for r in top)


def test_copies_are_collapsed_before_the_join_shuffle(spark):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    plan = replies.weighted_reply_pairs(d)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_busy_pair_with_recurring_subject(spark):
    # Made-up traffic: two people trade 200 messages each way on one recurring subject,
    # plus one slow reply elsewhere; every reply matches every earlier original.
    rows = []
    for i in range(200):
        rows.append((f"<a{i}>", 7200 * i, "a", "b", 1, "Weekly report"))
        rows.append((f"<b{i}>", 7200 * i + 3000 + (i % 7) * 11, "b", "a", 1, "Re: Weekly report"))
    rows.append(("<x>", 0, "c", "d", 1, "Budget"))
    rows.append(("<y>", 90000, "d", "c", 1, "Re: Budget"))
    df = spark.createDataFrame(rows, "id string, t long, sender string, recipient string, recipients_count int, subject string")
    d = df.select("id", F.timestamp_seconds("t").alias("date"), "sender", "recipient", "recipients_count", "subject")
    # Each reply answers its own and every earlier original; originals never contain "Re: ...".
    assert replies.reply_pairs(d).count() == 200 * 201 // 2 + 1
    for k in (5, 450):
        plain = normalize(replies.fastest_responses(d, k, banded=False).collect())
        assert normalize(replies.banded_fastest_responses(d, k).collect()) == plain
        assert normalize(replies.fastest_responses(d, k).collect()) == plain
    assert replies.closest_pairs(d, 5).count() < 200
    pairs = replies.reply_pairs(d)
    listed = pairs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("response_time"), F.count(F.lit(1)), F.count_distinct("response_sender"))
    assert normalize(replies.first_responses(d).collect()) == normalize(listed.collect())
    answered = pairs.where(F.col("id").isNotNull()).select("sender", "id").distinct()
    assert normalize(replies._answered(d).collect()) == normalize(answered.collect())


def test_reply_latency_by_hour_within_rank_bounds(spark, duck):
    path = f"{tables('sf0.01')}/stored_deliveries.parquet"
    d = read_deliveries(spark, path)
    listed = duck("SELECT CAST(floor((epoch(original_date)::BIGINT % 86400) / 3600) AS INTEGER), response_time FROM ("
                  + replies.REPLY_PAIRS_SQL + ")", {"stored_deliveries": path})
    by_hour = {}
    for hour, rt in listed:
        by_hour.setdefault(hour, []).append(rt)
    rows = replies.reply_latency_by_hour(d).collect()
    assert {r.hour for r in rows} == set(by_hour)
    for r in rows:
        values = sorted(by_hour[r.hour])
        n = len(values)
        assert r.pairs == n
        for q, v in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_mail_report_matches_reference_sql(spark, duck, sf):
    from mailframe.plans import report

    path = f"{tables(sf)}/stored_deliveries.parquet"
    got = normalize(report.mail_report(read_deliveries(spark, path)).collect())
    assert got == normalize(duck(report.MAIL_REPORT_SQL, {"stored_deliveries": path}))
