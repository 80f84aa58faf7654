"""Replies between people who write to each other on many subjects, against comparing everything."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from mailframe.operators import reply_facts, replies, subjects

SCHEMA = "id string, date timestamp, sender string, recipient string, recipients_count int, subject string"


def exchange(rng, n, subject):
    """Made-up mail between two people, with some third person's and rows that lack something."""
    rows, start = [], datetime(2001, 5, 1)
    for i in range(n):
        people = rng.choice([("pat", "kim"), ("kim", "pat"), ("pat", "lee")])
        rows.append((f"<{i}>", start + timedelta(seconds=rng.randrange(3 * n)), *people, 1, subject(i)))
    return rows + [rows[0], (None, start, "pat", "kim", 1, "x"), ("<a>", None, "kim", "pat", 1, "x"), ("<b>", start, None, "pat", 1, "x"), ("<c>", start, "kim", "pat", 1, None)]


def mixed_subjects(rng):
    words = ["plan", "é", "a", "re", "budget 2001", "ΩΩ", "gas", " ", "%_", "", "overview of the month"]
    return lambda i: rng.choice(["", "Re: ", "RE: re: "]) + " ".join(rng.choice(words) for _ in range(rng.randint(0, 3)))


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


@pytest.mark.parametrize("job", [
    replies.reply_pairs, replies.first_responses, replies.sender_reply_rate, replies.response_times_by_sender, reply_facts.answered_originals])
def test_busy_pairs_give_the_same_answers(spark, monkeypatch, job):
    rng = random.Random(2)
    deliveries = spark.createDataFrame(exchange(rng, 400, mixed_subjects(rng)), SCHEMA)
    monkeypatch.setattr(subjects, "BUSY_ROWS", 10**9)
    plain = Counter(map(tuple, job(deliveries).collect()))
    monkeypatch.setattr(subjects, "BUSY_ROWS", 150)  # some pairs of people are busy, others are not
    assert Counter(map(tuple, job(deliveries).collect())) == plain and plain


def test_tables_stored_by_correspondents_join_without_a_shuffle(spark, scratch, large_tables):
    from mailframe.sources.tables import read_by_correspondents, write_by_correspondents

    rng = random.Random(3)
    rows = exchange(rng, 300, mixed_subjects(rng)) + [("<self>", datetime(2001, 5, 1, second=s), "kim", "kim", 1, "note") for s in (0, 9, 9)]
    deliveries = spark.createDataFrame(rows, SCHEMA)
    write_by_correspondents(deliveries, "by_people", f"{scratch}/d", buckets=4)
    expected = Counter(map(tuple, replies.reply_pairs(deliveries).collect()))
    for known in (True, False):  # the second time as in a new session, whose catalog is empty
        if not known:
            spark.sql("DROP TABLE by_people")  # the files of a table with a location stay
        pairs = replies.reply_pairs(read_by_correspondents(spark, "by_people", f"{scratch}/d", buckets=4))
        assert Counter(map(tuple, pairs.collect())) == expected
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" in plan
    spark.sql("DROP TABLE by_people")


def test_many_subjects_are_not_all_compared(spark):
    n = 30_000
    sent = spark.range(n).selectExpr("'pat' AS o_sender", "'kim' AS o_recipient", "concat('Status of order ', id * 7919 % 1000003) AS o_subject")
    back = spark.range(n).selectExpr("'kim' AS r_sender", "'pat' AS r_recipient", "concat('Re: Status of order ', id * 7919 % 1000003, ' today') AS r_subject")
    assert subjects.candidate_subjects(sent, back).count() < 40 * n  # comparing all would be n * n
    found = subjects.containing_subjects(sent, back).collect()
    replies_by_number = {r.r_subject.split()[4] for r in found if r.r_subject == f"Re: {r.o_subject} today"}
    assert len(replies_by_number) == n and all(r.o_subject in r.r_subject for r in found)
