"""Column functions against Python's own string, email and date handling."""

import calendar
import email
from email.utils import parsedate_tz

from hypothesis import given, settings
from hypothesis import strategies as st

from mailframe.functions import (
    decode_utf8,
    field_names,
    has_header_fields,
    header_block,
    header_fields,
    header_value,
    mail_date_seconds,
)
from mailframe.functions.text import strip_whitespace


def test_decode_deletes_invalid_bytes(spark):
    rows = [(bytes([0x61, 0xFF, 0x62]),), ("�ok".encode() + b"\xed\xa0\x80z\xe2\x82A",), (b"",), (None,)]
    df = spark.createDataFrame(rows, "content binary")
    got = [r[0] for r in df.select(decode_utf8("content")).collect()]
    assert got == ["ab", "�okzA", "", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=40))
def test_decode_matches_python_ignore(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "content binary")
    got = [r[0] for r in df.select(decode_utf8("content")).collect()]
    assert got == [b.decode("utf-8", "ignore") for b in blobs]


def test_strip_matches_python(spark):
    ws = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())
    samples = [ws + "a b" + ws, "  x\t", "\u200bz\u200b", "", ws, "a\u3000b"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_whitespace("s")).collect()]
    assert got == [s.strip() for s in samples]


# Made-up raw header texts covering edge cases of the header grammar.
HEADER_CASES = [
    ("subject:   a b  \r\n\r\nx", {"Subject": "a b  "}),
    ("Subject: a\r\n\tb\r\n\r\n", {"Subject": "a\r\n\tb"}),
    ("Subject: \r\nTo: a\r\n\r\n", {"Subject": "", "To": "a"}),
    ("To: a\nTo: b\n\n", {"To": "a"}),
    ("X-To: z\nTo: a", {"To": "a"}),
    ("From foo Mon\nTo: a\n\n", {"To": "a", "From": None}),
    ("To: a\rSubject: s\r\r", {"To": "a", "Subject": "s"}),
    ("To: a\n\nSubject: body", {"Subject": None}),
    ("To: a\njunk line\nSubject: s\n\n", {"Subject": None}),
    ("Note: hi\n", {"Date": None, "From": None}),
]
NO_HEADER_CASES = ["", "1,1,1\n2,6,1\n", "\nTo: a\n", "﻿To: a\n\n", "To : a\nSubject: s\n\n", ":x\n"]


def _fields(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(header_fields(header_block("t")).alias("f")).select("f", field_names("f").alias("n"))


def test_header_fields(spark):
    df = _fields(spark, [t for t, _ in HEADER_CASES])
    names = ["Subject", "To", "From", "Date"]
    rows = df.select(has_header_fields("f"), *[header_value("f", "n", n).alias(n) for n in names]).collect()
    for (text, expected), row in zip(HEADER_CASES, rows):
        assert row[0], text
        for name, value in expected.items():
            assert row[name] == value, (text, name)


def test_texts_without_headers(spark):
    df = _fields(spark, NO_HEADER_CASES)
    assert [r[0] for r in df.select(has_header_fields("f")).collect()] == [False] * len(NO_HEADER_CASES)


DATE_CASES = [
    ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", 989883540),
    ("Tue, 14 May 2001 16:39:00 -0700", 989883540),
    ("14 May 2001 16:39 PDT", 989883540),
    ("Mon, 14 May 0001 16:39:00 -0700", 989883540),
    ("14 May 2001 16:39:00 -0330", 989870940),
    ("14 May 68 16:39:00 GMT", 3104239140),
    ("14 May 69 16:39:00 GMT", -19984860),
    ("Mon, 14 May 2001 16:39:00", 989858340),
    ("14 May 2001 16:39:00 XYZ", 989858340),
    ("31 Feb 2001 00:00:00 +0000", 983577600),
    ("2001-05-14T16:39:00Z", None),
    ("garbage", None),
    ("", None),
    ("Monday, 14-May-01 16:39:00 GMT", 989858340),
    ("Mon May 14 16:39:00 2001", 989858340),
    ("14 January 2001 16:39:00 GMT", 979490340),
    ("14 May 2001 16.39.00 GMT", 989858340),
    ("14 may 2001 16:39:00 edt", 989872740),
]


def test_mail_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(mail_date_seconds("t")).collect()]
    assert got == [e for _, e in DATE_CASES]


def test_mail_dates_agree_with_python(spark):
    cases = [t for t, _ in DATE_CASES if t]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [r[0] for r in df.select(mail_date_seconds("t")).collect()]
    for text, value in zip(cases, got):
        parsed = parsedate_tz(text)
        expected = None if parsed is None else calendar.timegm(parsed) - (parsed[9] or 0)
        if text.startswith("2001-05-14T"):
            continue
        assert value == expected, text


def test_header_fields_agree_with_email_package(spark):
    texts = [t for t, _ in HEADER_CASES if not t.startswith("From foo")]
    df = _fields(spark, texts)
    rows = df.select(*[header_value("f", "n", n).alias(n) for n in ["Subject", "To"]]).collect()
    for text, row in zip(texts, rows):
        msg = email.message_from_string(text)
        assert row["Subject"] == msg.get("Subject"), text
        assert row["To"] == msg.get("To"), text


UTF8_EDGE_CASES = [
    b"\xed\xa0\x80",  # surrogate half
    b"\xc0\x80",  # overlong NUL
    b"\xe0\x80\x80",  # overlong three-byte form
    b"\xf4\x90\x80\x80",  # above U+10FFFF
    b"\xf5\x80\x80\x80",  # invalid lead byte
    b"\xf0\x90\x80\x80",  # first supplementary code point
    b"\xef\xbf\xbf",  # U+FFFF
    b"\xed\x9f\xbf",  # last code point before the surrogates
    b"\xc2",  # truncated sequence
    b"a\x80b",  # stray continuation byte
]


def test_utf8_validity_edge_cases(spark):
    from mailframe.functions import is_valid_utf8

    df = spark.createDataFrame([(c,) for c in UTF8_EDGE_CASES], "c binary")
    rows = df.select(is_valid_utf8("c").alias("valid"), decode_utf8("c").alias("text")).collect()
    for raw, row in zip(UTF8_EDGE_CASES, rows):
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert row.valid == valid, raw
        assert row.text == raw.decode("utf-8", "ignore"), raw
