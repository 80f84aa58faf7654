"""Merged copies, traffic per person, word search and topics, on small mail made up here."""

import math
import random
import re

from mailframe.operators import copies, people, search

DAY = "Mon, 14 May 2001 16:39:00 +0000"


def _mail(body="", **fields):
    return "".join(f"{name.replace('_', '-')}: {value}\n" for name, value in fields.items()).encode() + b"\n" + body.encode()


def _records(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def test_copies_are_merged_even_under_other_ids(spark):
    def sent(mid, **more):
        return _mail("text " + mid, Message_ID=mid, Date=DAY, From="a@x.example", To="b@x.example", **more)

    undated = _mail("same", Message_ID="<5>", From="a@x.example", To="b@x.example", Subject="s")
    rows = [
        ("maildir/b-b/inbox/1.", sent("<1>", Subject="s")), ("maildir/a-a/sent/1.", sent("<2>", Subject="s")),
        ("maildir/a-a/sent/1.", sent("<2>", Subject="s")), ("other/1.", sent("<1>", Subject="s")),
        ("maildir/c-c/x/1.", sent("<3>")), ("maildir/c-c/x/2.", sent("<4>")),  # no subject
        ("maildir/c-c/x/3.", sent("<4>", Subject="")),
        ("maildir/d-d/x/1.", undated), ("maildir/d-d/x/1.", undated), ("maildir/d-d/x/2.", undated), ("maildir/d-d/x/3.", b"\xff no mail"),
    ]
    merged = copies.merge_message_copies(_records(spark, rows)).collect()
    assert sorted((r.path, r.subject, r.copies, r.message_ids, r.mailboxes) for r in merged if r.subject is not None) == [
        ("maildir/a-a/sent/1.", "s", 4, ["<1>", "<2>"], ["a-a", "b-b"]),
        ("maildir/c-c/x/3.", "", 1, ["<4>"], ["c-c"]),
        ("maildir/d-d/x/1.", "s", 2, ["<5>"], ["d-d"]),
        ("maildir/d-d/x/2.", "s", 1, ["<5>"], ["d-d"]),
    ]
    assert [(r.path, r.copies) for r in merged if r.subject is None] == [("maildir/c-c/x/1.", 2)]


def test_a_person_has_several_addresses_and_names(spark):
    contacts = spark.createDataFrame([
        ("o", " Pat Doe ", ["pat@x.example", " pd@x.example "]), ("o", "Doe, Pat", ["pd@x.example", "old@x.example", None, " "]),
        ("o", "Sam", ["sam@x.example"]), ("o", "Sam", ["other@x.example"]), ("o", "Nobody", None), ("o", None, []),
    ], "owner string, name string, addresses array<string>")
    deliveries = spark.createDataFrame([
        ("1", "pat@x.example", "Sam"), ("1", "Pat Doe", "sam@x.example"), ("2", "P <old@x.example>", "Nobody"), ("2", "P <old@x.example>", "Nobody"),
        ("3", "sam@x.example", "Pat Doe"), ("3", "sam@x.example", "pd@x.example"), (None, "late@x.example", ""), ("4", None, "<a> b"),
    ], "id string, sender string, recipient string")
    got = {r.person: (r.known_as, r.sent, r.received) for r in people.people_traffic(deliveries, contacts).collect()}
    assert got == {
        "old@x.example": (["P <old@x.example>", "Pat Doe", "pat@x.example", "pd@x.example"], 2, 1),
        "sam@x.example": (["sam@x.example"], 1, 1), "Sam": (["Sam"], 0, 1), "Nobody": (["Nobody"], 0, 1),
        "late@x.example": (["late@x.example"], 0, 0), "<a> b": (["<a> b"], 0, 1),
    }


def test_search_scores_match_the_formula(spark, scratch):
    rng = random.Random(1)
    words = ["contract", "Amendment", "CONTRACT", "contracts", "été", "a1", "lunch"]
    rows, want, texts = [], [], []
    for i in range(60):
        subject, body = (" ".join(rng.choice(words) for _ in range(n)) for n in (2, rng.randrange(30)))
        rows += [(f"p{i}", _mail(body, Subject=subject, From="x"))] * (1 + (i % 9 == 0))
        texts += [(f"p{i}", subject, re.findall(r"[^\W_]+", f"{subject}\n{body}".lower()))] * (1 + (i % 9 == 0))
    mean = sum(len(t) for *_, t in texts) / len(texts)
    asked = ("Contract", "amendment")
    for path, subject, text in texts:
        score = 0.0
        for word in asked:
            d, f = sum(word.lower() in t for *_, t in texts), text.count(word.lower())
            score += math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
        if all(w.lower() in text for w in asked):
            want.append((path, subject, round(score, 9)))
    search.build_word_index(_records(spark, [*rows, ("none", b"not mail")]), f"{scratch}/index")
    found = search.search_index(spark, f"{scratch}/index", asked).collect()
    assert sorted((r.path, r.subject, round(r.score, 9)) for r in found) == sorted(want) and want
    assert search.search_index(spark, f"{scratch}/index", ("absent",)).count() == 0
