"""Spread of knowledge and lookalike addresses against brute force, on mail made up here and the given tables."""

import random
from datetime import datetime, timedelta

import pytest

from mailframe.operators import lookalikes, reach
from mailframe.plans import batch

from tests.conftest import normalize, tables

SCHEMA = "id string, date timestamp, sender string, recipient string, recipients_count int, subject string"


def spread(rows, person, since):
    """Follow all mail in the order of its dates."""
    informed, by = {}, {}
    mail = sorted((r.date, r.sender, r.recipient) for r in rows if r.date and r.sender and r.recipient)
    for date, sender, recipient in mail:
        knows = date >= since if sender == person else sender in informed and informed[sender] < date
        if knows and recipient != person and informed.setdefault(recipient, date) == date:
            by[recipient] = min(by.get(recipient, sender), sender)
    return [(p, informed[p], by[p]) for p in informed]


def test_knowledge_spreads_along_chains(spark):
    rng, start = random.Random(6), datetime(2001, 1, 1)
    rows = [(None, start + timedelta(seconds=rng.randrange(80)), f"p{rng.randrange(40)}", f"p{rng.randrange(40)}", 1, None) for _ in range(150)]
    rows += [(None, start + timedelta(minutes=i), f"c{i}", f"c{i + 1}", 1, None) for i in range(8)] + [(None, start, "p0", "c0", 1, None)]
    rows += rows[:5] + [(None, None, "p0", "x", 1, None), (None, start, None, "y", 1, None), (None, start, "p0", "", 1, None)]
    deliveries = spark.createDataFrame(rows, SCHEMA)
    for since in (start, start + timedelta(seconds=20)):
        got = reach.information_reach(deliveries, "p0", since).collect()
        assert normalize(got) == normalize(spread(deliveries.collect(), "p0", since))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_reach_of_the_given_tables(spark, sf):
    deliveries = spark.read.parquet(f"{tables(sf)}/stored_deliveries.parquet")
    person = reach.default_start(deliveries)[0]
    rows = deliveries.collect()
    since = min(r.date for r in rows if r.sender == person and r.date)
    assert normalize(batch.information_reach(spark, tables(sf)).collect()) == normalize(spread(rows, person, since))


def test_nobody_is_reached_without_mail(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "stored_deliveries.parquet"))
    assert batch.information_reach(spark, str(tmp_path)).collect() == []
    assert batch.lookalike_addresses(spark, str(tmp_path)).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_lookalikes_match_all_comparisons(spark, distance):
    rng = random.Random(7)
    names = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 4))) + "@x" + rng.choice(["", "y"]) for _ in range(60)]
    rows = [(rng.choice([None, str(i % 50)]), None, rng.choice(names), rng.choice([names[i % 60], f"A <b> <{names[i % 60].upper()}>", "no address", None]), 1, None) for i in range(300)]
    got = lookalikes.lookalike_addresses(spark.createDataFrame(rows, SCHEMA), distance).collect()
    ids = {}
    for id_, _, *both, _, _ in rows:
        for name in both:
            if name and "@" in name:
                ids.setdefault((name.split("<")[-1][:-1] if name.endswith(">") else name).lower(), set()).update({id_} - {None})
    order = sorted(ids, key=lambda a: (len(ids[a]), a))
    want = [(a, b, edits(a, b), len(ids[a]), len(ids[b])) for i, a in enumerate(order) for b in order[i + 1 :] if edits(a, b) <= distance]
    assert normalize(got) == normalize(want)


def test_lookalikes_match_the_sql(spark, duck):
    path = f"{tables('sf0.001')}/stored_deliveries.parquet"
    got = batch.lookalike_addresses(spark, tables("sf0.001")).collect()
    assert normalize(got) == normalize(duck(lookalikes.LOOKALIKE_ADDRESSES_SQL, {"stored_deliveries": path})) and got
