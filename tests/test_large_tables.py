"""What jobs join, read again and broadcast, seen in their plans: it decides whether they can take large tables."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from mailframe.operators import detail, graph, learn, lookalikes


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Mail made up here, stored as Parquet, where its files are smaller than its rows in memory."""
    rows = [(f"m{i}", 1000 * i, "ab"[i % 2] + "@x", "ba"[i % 2] + "@x", 1, "plan", f"p{i}", ["a@x"]) for i in range(9)] + [("alone", 5, "c@x", "d@x", 1, "lunch", "p", ["d@x"])]
    path = str(tmp_path_factory.mktemp("mail") / "deliveries")
    made = spark.createDataFrame(rows, "id string, t long, sender string, recipient string, recipients_count int, subject string, path string, recipients_list array<string>")
    made.withColumn("date", F.timestamp_seconds("t")).drop("t").write.parquet(path)
    return spark.read.parquet(path)


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain()
    return printed.getvalue()


def test_fastest_replies_do_not_broadcast_mail(stored):
    found = detail.fastest_responses_detail(stored)
    assert "BroadcastHashJoin [o_sender" not in plan(found) and len(found.collect()) == 5


def test_lookalikes_do_not_broadcast_omissions(stored):
    found = lookalikes.lookalike_addresses(stored)
    assert "SortMergeJoin [rest" in plan(found) and len(found.collect()) == 6


def test_pairs_of_records_leave_recipient_sets_behind(stored):
    found = detail.reply_pairs_detail(stored)
    assert "recipients_list" not in plan(found) and found.count() == 20


def test_reply_model_matches_replies_once(stored):
    _, predictions = learn.reply_likelihood_model(stored)
    assert "Join" not in plan(predictions)


def test_threads_are_sought_among_linked_messages_only(stored, monkeypatch):
    seen, components = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda nodes, edges: seen.append(nodes.count()) or components(nodes, edges))
    sizes = {r.thread_id: r.messages for r in graph.thread_summary(stored).collect()}
    assert sizes == {"m0": 9, "alone": 1} and seen == [9]
