"""Parsing of whole records: golden messages and a differential check against Python's email package."""

import calendar
import email
from email.utils import parsedate_tz

from mailframe.operators import parse, replies, traffic
from mailframe.sources.tables import read_records

from tests.conftest import tables
from tests.mail_samples import golden_records


def _expected_messages(rows):
    out = []
    for path, content in rows:
        msg = email.message_from_string(bytes(content).decode("utf-8", "ignore"))
        if not (msg and len(msg.items())):
            continue
        secs = None
        if msg.get("Date") is not None:
            t = parsedate_tz(msg.get("Date"))
            if t:
                secs = calendar.timegm(t) - (t[9] or 0)
        tokens = []
        for h in ("To", "X-cc", "X-bcc"):
            v = msg.get(h)
            if v:
                tokens += [x.strip() for x in v.split(",")]
        frm = msg.get("From")
        out.append((path, msg.get("Message-ID"), secs, frm.strip() if frm is not None else None,
                    tuple(sorted(set(tokens))), msg.get("Subject")))
    return sorted(out, key=repr)


def _got_messages(df):
    from pyspark.sql import functions as F

    rows = df.select("path", "id", F.unix_seconds("date"), "sender", "recipients", "subject").collect()
    return sorted(((r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in rows), key=repr)


def test_odd_records_match_email_package(spark):
    records = read_records(spark, f"{tables('odd')}/mail_files.parquet")
    got = _got_messages(parse.parse_messages(records))
    expected = _expected_messages([(r.path, r.content) for r in records.collect()])
    assert got == expected


def test_small_corpus_matches_email_package(spark):
    records = read_records(spark, f"{tables('sf0.001')}/mail_files.parquet")
    assert _got_messages(parse.parse_messages(records)) == _expected_messages(
        [(r.path, r.content) for r in records.collect()]
    )


def _golden(spark):
    return spark.createDataFrame(golden_records(), "path string, content binary")


def test_golden_deliveries_and_counts(spark):
    deliveries = parse.parse_deliveries(_golden(spark))
    assert deliveries.count() == 21
    q1 = [tuple(r) for r in traffic.top_direct_recipients(deliveries).collect()]
    assert q1 == [("a", 5), ("b", 3), ("c", 1)]
    q2 = [tuple(r) for r in traffic.top_broadcast_senders(deliveries).collect()]
    assert q2 == [("a", 1), ("b", 1), ("c", 1)]
    counts = {r.id: r.recipients_count for r in parse.parse_messages(_golden(spark)).collect()}
    assert counts["m8"] == 1 and counts["m10"] == 0 and counts["m11"] == 2 and counts["m12"] == 3


def test_golden_reply_pairs(spark):
    deliveries = parse.parse_deliveries(_golden(spark))
    pairs = sorted((r.id, r.response_id, r.response_time) for r in replies.reply_pairs(deliveries).collect())
    assert pairs == sorted([
        ("m4", "m5", 30), ("m2", "m3", 60), ("m2", "m3", 60), ("m1", "m2", 240), ("m1", "m2", 240),
        ("m3", "m13", 600), ("m1", "m13", 900),
    ])
    top = [r.response_time for r in replies.fastest_responses(deliveries).collect()]
    assert top == [30, 60, 60, 240, 240]


def test_strict_mode_fails_on_missing_from(spark):
    import pytest

    # Made-up record without a From header.
    rows = [("x/1.", b"Message-ID: <1>\nDate: 14 May 2001 16:39:00 GMT\nTo: a\n\n")]
    df = spark.createDataFrame(rows, "path string, content binary")
    assert parse.parse_deliveries(df).count() == 1
    with pytest.raises(Exception):
        parse.parse_deliveries(df, strict=True).collect()
