"""Graph jobs against straightforward single-machine computations on small tables."""

import datetime

import pytest

from mailframe.operators import graph, replies, traffic
from mailframe.sources.tables import read_deliveries

from tests.conftest import tables


@pytest.fixture(scope="module")
def small(spark, duck):
    path = f"{tables('sf0.001')}/stored_deliveries.parquet"
    pairs = duck("SELECT id, response_id, original_date, response_date FROM (" + replies.REPLY_PAIRS_SQL + ")",
                 {"stored_deliveries": path})
    ids = [r[0] for r in duck("SELECT DISTINCT id FROM stored_deliveries WHERE id IS NOT NULL",
                              {"stored_deliveries": path})]
    return read_deliveries(spark, path), pairs, ids, path


def test_threads_match_union_find(small):
    d, pairs, ids, _ = small
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _, _ in pairs:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    expected = {i: (min(members[find(i)]), len(members[find(i)])) for i in ids}
    got = {r.id: (r.thread_id, r.thread_size) for r in graph.mail_threads(d).collect()}
    assert got == expected


def test_chain_depth_matches_dynamic_programming(spark, small, duck):
    d, pairs, _, path = small
    nodes = duck("SELECT DISTINCT id, date FROM stored_deliveries WHERE id IS NOT NULL AND date IS NOT NULL",
                 {"stored_deliveries": path})
    key = lambda i, t: (i, t.replace(tzinfo=None))
    incoming = {}
    for a, b, ta, tb in pairs:
        if a is not None and b is not None:
            incoming.setdefault(key(b, tb), set()).add(key(a, ta))
    memo = {}

    def depth(v):
        if v not in memo:
            memo[v] = max((depth(u) + 1 for u in incoming.get(v, ())), default=0)
        return memo[v]

    expected = {key(i, t): depth(key(i, t)) for i, t in nodes}
    got = {(r.id, r.date): r.depth for r in graph.reply_chain_depth(d).collect()}
    assert got == expected


def test_rank_matches_power_iteration(small):
    d, _, _, _ = small
    edges = [(r.sender, r.recipient, r.messages) for r in traffic.correspondent_pairs(d).collect() if r.messages >= 1]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges if b != ""})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        if a != b and b in index:
            out.setdefault(a, []).append((b, w))
    rank = [1.0 / n] * n
    for _ in range(400):
        dangling = sum(rank[index[v]] for v in nodes if v not in out)
        new = [0.15 / n + 0.85 * dangling / n] * n
        for a, targets in out.items():
            total = sum(w for _, w in targets)
            for b, w in targets:
                new[index[b]] += 0.85 * rank[index[a]] * w / total
        rank = new
    got = {r.address: r.rank for r in graph.correspondent_rank(d).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(rank[index[v]], rel=1e-7, abs=1e-12)


def test_communities_cover_everyone(small):
    d, _, _, _ = small
    rows = graph.communication_communities(d).collect()
    people = {r.address for r in rows}
    assert len(people) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(sizes[r.community] == r.community_size for r in rows)
    assert all(r.community in people for r in rows)


def test_no_move_improves_the_communities(small):
    d, _, _, _ = small
    found = {r.address: r.community for r in graph.communication_communities(d).collect()}
    links = {}
    for r in traffic.correspondent_pairs(d).collect():
        if r.messages >= 1 and r.sender != r.recipient and r.recipient in found:
            for a, b in ((r.sender, r.recipient), (r.recipient, r.sender)):
                links.setdefault(a, {}).setdefault(b, 0)
                links[a][b] += r.messages
    strength = {a: sum(others.values()) for a, others in links.items()}
    everything, total = sum(strength.values()), {}
    for a, k in strength.items():
        total[found[a]] = total.get(found[a], 0) + k
    for a, others in links.items():
        def value(community):
            rest = total[community] - strength[a] * (community == found[a])
            return sum(w for b, w in others.items() if found[b] == community) - strength[a] * rest / everything

        assert all(value(found[b]) <= value(found[a]) + 1e-6 for b in others)
    assert all(found[c] == c for c in found.values())


def test_thread_summary_matches_brute_force(spark, small):
    d, _, _, _ = small
    threads = {r.id: r.thread_id for r in graph.mail_threads(d).collect()}
    acc = {}
    for r in d.collect():
        if r.id is None:
            continue
        a = acc.setdefault(threads[r.id], {"ids": set(), "people": set(), "dated": []})
        a["ids"].add(r.id)
        a["people"].update(p for p in (r.sender, r.recipient) if p)
        if r.date is not None:
            a["dated"].append((r.date, r.id, r.subject))
    expected = {}
    for t, a in acc.items():
        dated = sorted(a["dated"], key=lambda x: (x[0], x[1], x[2] is not None, x[2] or ""))
        first = dated[0] if dated else None
        last = max(x[0] for x in dated) if dated else None
        span = int((last - first[0]).total_seconds()) if dated else None
        expected[t] = (len(a["ids"]), len(a["people"]), first[0] if first else None, last, span,
                       first[2] if first else None)
    got = {r.thread_id: (r.messages, r.participants, r.first_date, r.last_date, r.span_seconds, r.first_subject)
           for r in graph.thread_summary(d).collect()}
    assert got == expected


def test_thread_links_connect_like_all_pairs(spark):
    from pyspark.sql import functions as F

    # Made-up traffic: a busy pair on a recurring subject, a reply older than some
    # originals, copies, and a reply that answers originals under two subjects.
    rows = []
    for i in range(40):
        rows.append((f"<a{i}>", 1000 * i, "a", "b", 1, "Weekly" if i % 3 else "Weekly report"))
        rows.append((f"<b{i}>", 1000 * i + 50, "b", "a", 1, "Re: Weekly report"))
    rows += [("<a0>", 0, "a", "b", 1, "Weekly report"), ("<z>", 10, "b", "a", 1, "Weekly"), (None, 5, "b", "a", 1, "Weekly")]
    df = spark.createDataFrame(rows, "id string, t long, sender string, recipient string, recipients_count int, subject string")
    d = df.select("id", F.timestamp_seconds("t").alias("date"), "sender", "recipient", "recipients_count", "subject")
    from mailframe.operators.reply_facts import thread_links

    nodes = d.where(F.col("id").isNotNull()).select("id").distinct()
    full = graph.connected_components(nodes, graph.reply_edges(d))
    linear = graph.connected_components(nodes, thread_links(d))
    assert sorted(tuple(r) for r in full.collect()) == sorted(tuple(r) for r in linear.collect())


def test_chain_depth_on_busy_pair_matches_pair_edges(spark):
    from pyspark.sql import functions as F

    # Made-up back-and-forth: alternating messages on one subject, with copies and ties in time.
    rows = []
    for i in range(30):
        who = ("a", "b") if i % 2 == 0 else ("b", "a")
        rows.append((f"<m{i}>", 1200 * (i // 2) * 2 + (i % 2) * 60, who[0], who[1], 1, "Re: Plan" if i else "Plan"))
    rows += [("<m3>", 2460, "b", "a", 1, "Re: Plan"), ("<t>", 0, "b", "a", 1, "Plan")]
    df = spark.createDataFrame(rows, "id string, t long, sender string, recipient string, recipients_count int, subject string")
    d = df.select("id", F.timestamp_seconds("t").alias("date"), "sender", "recipient", "recipients_count", "subject")
    pairs = replies.reply_pairs(d).collect()
    incoming = {}
    for p in pairs:
        incoming.setdefault((p.response_id, p.response_date), set()).add((p.id, p.original_date))
    memo = {}

    def depth(v):
        if v not in memo:
            memo[v] = max((depth(u) + 1 for u in incoming.get(v, ())), default=0)
        return memo[v]

    nodes = {(r.id, r.date) for r in d.collect() if r.id is not None}
    got = {(r.id, r.date): r.depth for r in graph.reply_chain_depth(d).collect()}
    assert got == {v: depth(v) for v in nodes}


def test_chain_depth_along_many_spans_of_time(spark):
    """A message that goes back and forth 300 times is as deep, also where time is cut into spans of a few messages."""
    from mailframe.operators.chains import chain_depths

    start = datetime.datetime(2001, 1, 1)
    rows = [(f"m{i:03d}", start + datetime.timedelta(seconds=40 * i), "ab"[i % 2], "ba"[i % 2], 1, "plan") for i in range(301)]
    # Copies, mail that nobody answers and mail without an id change nothing.
    rows += [*rows[:9], ("other", start, "a", "c", 1, "lunch"), (None, start, "a", "b", 1, "plan")]
    d = spark.createDataFrame(rows, "id string, date timestamp, sender string, recipient string, recipients_count int, subject string")
    got = {r.id: r.depth for r in chain_depths(d, events_at_once=100).collect()}
    assert got == {f"m{i:03d}": i for i in range(301)} | {"other": 0}
