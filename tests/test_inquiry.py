"""Traces of deleted mail, search term reports and review exports, on small mail made up here."""

import hashlib
import random
import re
import tarfile
from collections import defaultdict
from pathlib import Path

from mailframe.operators import phrases, quoted
from mailframe.plans import review

DAY = "Mon, 14 May 2001 16:39:{:02d} +0000"


def _mail(body="", **fields):
    return "".join(f"{name}: {value}\n" for name, value in fields.items()).encode() + b"\n" + body.encode()


def _records(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def test_quoted_mail_that_a_mailbox_lacks_is_traced(spark):
    quote = "see below\r\nfrom:  b@x.example \r\nTo: a\r\n c\r\nSubject: Plan\r\nFrom: inner@x.example\r\n\r\nText From: no@x.example\rFROM: c@x.example\rSubject: Other\r"
    rows = [
        ("maildir/a-a/inbox/1.", _mail(quote, From="a@x.example", Subject="Re: Plan")), ("maildir/a-a/inbox/1.", _mail(quote, From="a@x.example", Subject="Re: Plan")),
        ("maildir/a-a/inbox/2.", _mail("From: b@x.example\nSubject: Plan", From="a@x.example", Subject="Again")),
        ("maildir/a-a/inbox/3.", _mail("From: b@x.example\nno subject\nFrom: \nSubject: Plan\n", From="c@x.example", Subject="Other")),
        ("maildir/b-b/sent/2.", _mail(From="b@x.example", Subject="Plan")), ("maildir/b-b/sent/1.", _mail(From="b@x.example", Subject="Plan")),
        ("maildir/c-c/x/1.", _mail("From: z@x.example\nSubject: Gone\n", From="c@x.example")), ("elsewhere/1.", _mail(From="z@x.example", Subject="Gone")),
        ("maildir/c-c/x/2.", b"no mail"),
    ]
    assert sorted(map(tuple, quoted.deleted_mail_traces(_records(spark, rows)).collect())) == [
        ("a-a", "b@x.example", "Plan", 2, "maildir/b-b/sent/1."), ("c-c", "z@x.example", "Gone", 1, None)]
    assert quoted.deleted_mail_traces(_records(spark, [])).count() == 0


def test_phrases_find_what_a_plain_search_finds(spark):
    rng = random.Random(5)
    vocabulary = ["gas", "Plan", "meter", "été", "a1", "re"]
    some = lambda least, most: [rng.choice(vocabulary) for _ in range(rng.randint(least, most))]
    rows, messages = [], defaultdict(lambda: ([], set()))
    for i in range(50):
        subject, body = " ".join(some(0, 4)), rng.choice([", ", " \n", "-"]).join(some(0, 9))
        for copy in range(rng.randint(1, 2)):
            owner, text = f"m{rng.randrange(6)}", body + " copy" * copy
            rows.append((f"maildir/{owner}/x/{i}-{copy}.", _mail(text, Date=DAY.format(i), From="a", Subject=subject)))
            messages[i][0].extend([subject, text])
            messages[i][1].add(owner)
    texts = [" ".join(some(1, 6)) for _ in range(60)] + [None, "", "?!", "GAS: plan", "never said"]
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    listed = {" ".join(split(t)) for t in texts if t and split(t)}
    hit = {i: {p for p in listed if any(f" {p} " in f" {' '.join(split(t))} " for t in said)} for i, (said, _) in messages.items()}
    want = []
    for p in listed:
        by = [i for i in hit if p in hit[i]]
        want.append((p, len(by), sum(hit[i] == {p} for i in by), len(set().union(*(messages[i][1] for i in by)))))
    got = phrases.search_term_report(_records(spark, [*rows, ("n", b"no mail")]), spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_only_long_phrases_are_looked_up_in_the_text(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "scratch_path", lambda *_: scratch)
    texts = [("gas",), ("gas meter",), ("gas meter plan",), ("gas meter plan two",)]
    records = _records(spark, [("maildir/a/x/1.", _mail("Gas, meter: plan two", Date=DAY.format(1), From="a", Subject="s"))])
    got = phrases.search_term_report(records, spark.createDataFrame(texts, "text string"))
    assert sorted(map(tuple, got.collect())) == [(text, 1, 0, 1) for text, in texts]
    assert {(r.phrase, r.whole) for r in spark.read.parquet(f"{scratch}/met").collect()} == {(text, text != "gas meter plan two") for text, in texts}


def test_review_volumes_hold_the_files_unchanged(spark, scratch):
    rows = []
    for i in range(23):
        body = "The CONTRACT needs an amendment. \r" if i % 4 else "contracts amendment"
        dated = {"Date": DAY.format(50 - i)} if i % 5 else {}
        rows.append((f"maildir/o{i % 3}/x/{i}.", _mail(body + str(i), From="a", Subject=f"s{i}", **dated)))
    rows += [("maildir/o9/x/0.", _mail("another text", From="a", Subject="s1", Date=DAY.format(49))), rows[2], ("n", b"no mail")]
    got = review.review_export(_records(spark, rows), scratch, ("contract", "Amendment"), volume_size=5).orderBy("number").collect()
    chosen = [i for i in range(23) if i % 4]
    in_order = sorted((i for i in chosen if i % 5), reverse=True) + sorted((i for i in chosen if i % 5 == 0), key=lambda i: rows[i][0])
    assert [(r.number, r.volume, r.path) for r in got] == [(k + 1, k // 5 + 1, rows[i][0]) for k, i in enumerate(in_order)]
    first, second = ([r for r in got if r.subject == s][0] for s in ("s1", "s2"))
    assert (first.copies, first.mailboxes, second.copies) == (2, ["o1", "o9"], 2)
    files = {}
    for volume in Path(scratch, "volumes").glob("*.tar.gz"):
        with tarfile.open(volume) as archive:
            files |= {(int(volume.name[7:13]), int(m.name[:9])): archive.extractfile(m).read() for m in archive}
    assert {k: hashlib.sha256(v).hexdigest() for k, v in files.items()} == {(r.volume, r.number): r.sha256 for r in got}
    assert files[1, 1] == rows[in_order[0]][1]
    assert review.review_export(_records(spark, rows), f"{scratch}/none", ("absent",)).count() == 0
