"""Record-level queries against straightforward Python over the same records (odd table)."""

import calendar
import email
import hashlib
import io
import tarfile
from collections import defaultdict
from email.utils import parsedate_tz

import pytest

from mailframe.operators import audit, detail, parse
from mailframe.sources.tables import read_archives, read_records

from tests.conftest import tables


@pytest.fixture(scope="module")
def odd_records(spark):
    records = read_records(spark, f"{tables('odd')}/mail_files.parquet")
    return records, [(r.path, bytes(r.content)) for r in records.collect()]


def _message(content):
    msg = email.message_from_string(content.decode("utf-8", "ignore"))
    return msg if (msg and len(msg.items())) else None


def _seconds(value):
    if value is None:
        return None
    t = parsedate_tz(value)
    return None if not t else calendar.timegm(t) - (t[9] or 0)


def test_validation_problems(odd_records):
    records, rows = odd_records
    expected = []
    for path, content in rows:
        problems = []
        try:
            content.decode("utf-8")
        except UnicodeDecodeError:
            problems.append("invalid_utf8")
        msg = _message(content)
        if msg is None:
            problems.append("no_headers")
        else:
            if msg.get("Date") is None:
                problems.append("missing_date")
            elif _seconds(msg.get("Date")) is None:
                problems.append("bad_date")
            if msg.get("From") is None:
                problems.append("missing_from")
            if msg.get("Message-ID") is None:
                problems.append("missing_message_id")
        expected += [(path, p) for p in problems]
    got = [(r.path, r.problem) for r in audit.validate_mail_files(records).collect()]
    assert sorted(got) == sorted(expected)
    non_mail = sorted((r.path, r.n_bytes) for r in audit.non_message_files(records).collect())
    assert non_mail == sorted((p, len(c)) for p, c in rows if _message(c) is None)


def test_mailbox_summary(odd_records):
    records, rows = odd_records
    acc = defaultdict(lambda: {"files": 0, "folders": set(), "ids": set(), "non_mail": 0, "bytes": 0})
    for path, content in rows:
        parts = path.split("/")
        if len(parts) < 4 or parts[0] != "maildir":
            continue
        a = acc[parts[1]]
        a["files"] += 1
        a["folders"].add(parts[2])
        a["bytes"] += len(content)
        msg = _message(content)
        if msg is None:
            a["non_mail"] += 1
        elif msg.get("Message-ID") is not None:
            a["ids"].add(msg.get("Message-ID"))
    expected = sorted((o, a["files"], len(a["folders"]), len(a["ids"]), a["non_mail"], a["bytes"]) for o, a in acc.items())
    assert sorted(tuple(r) for r in audit.mailbox_summary(records).collect()) == expected


def test_duplicate_message_ids(odd_records):
    records, rows = odd_records
    groups = defaultdict(list)
    for path, content in rows:
        msg = _message(content)
        if msg is not None and msg.get("Message-ID") is not None:
            groups[msg.get("Message-ID")].append((path, hashlib.sha256(content).hexdigest()))
    expected = sorted((i, len(g), len({p for p, _ in g}), len({h for _, h in g})) for i, g in groups.items() if len(g) >= 2)
    assert sorted(tuple(r) for r in audit.duplicate_message_ids(records).collect()) == expected


def test_standard_recipient_headers(odd_records):
    records, rows = odd_records
    expected = []
    for path, content in rows:
        msg = _message(content)
        if msg is None:
            continue
        tokens = []
        for h in ("To", "Cc", "Bcc"):
            v = msg.get(h)
            if v:
                tokens += [t.strip() for t in v.split(",")]
        expected.append((path, tuple(sorted(set(tokens))), len(set(tokens))))
    got = audit.message_recipients(records, parse.STANDARD_RECIPIENT_FIELDS).collect()
    assert sorted((r.path, tuple(r.recipients), r.recipients_count) for r in got) == sorted(expected)


def test_detail_pairs_match_brute_force(odd_records, spark):
    records, rows = odd_records
    messages = parse.parse_messages(records)
    exploded = parse.explode_deliveries(messages.withColumn("recipients_list", messages.recipients),
                                        keep=("path", "recipients_list"))
    parsed = exploded.collect()
    expected = []
    for o in parsed:
        if o.subject in (None, "") or o.sender is None or o.date is None:
            continue
        for r in parsed:
            if (r.sender == o.recipient and r.recipient == o.sender and r.subject is not None
                    and o.subject in r.subject and r.date is not None
                    and (r.date - o.date).total_seconds() >= 1):
                expected.append((o.path, r.path, o.id, r.id, o.sender, r.sender, int((r.date - o.date).total_seconds())))
    got = [tuple(r) for r in detail.reply_pairs_detail(exploded).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    fastest = detail.fastest_responses_detail(exploded).collect()
    order = sorted(expected, key=lambda e: (e[6], e[0], e[1]))
    assert [(f.response_time, f.path, f.response_path) for f in fastest] == [(e[6], e[0], e[1]) for e in order[:5]]


def test_extracted_fields_match_email_package(odd_records):
    from mailframe.functions.headers import INGESTED_FIELDS

    records, rows = odd_records
    expected = []
    for path, content in rows:
        msg = _message(content)
        if msg is not None:
            expected.append((path, *[msg.get(name) for name in INGESTED_FIELDS.values()]))
    got = [tuple(r) for r in parse.extract_headers(records).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    dates = sorted((r.path, r.date_text, None if r.date is None else int(r.date.timestamp()))
                   for r in audit.normalize_dates(records).collect())
    # expected rows are (path, Message-ID, Date, ...): column 2 is the Date text.
    assert dates == sorted((x[0], x[2], _seconds(x[2])) for x in expected if x[2] is not None)
