"""The path-keyed delivery table: bounded buckets, replaced rows and stopped runs.  The mail is made up."""

import pytest

from mailframe.operators.parse import explode_deliveries, parse_messages
from mailframe.plans.upsert import PathKeyedDeliveries


def mail(spark, numbers, text="a"):
    rows = [(f"maildir/x/inbox/{n}.", f"Message-ID: <{n}>\nFrom: s\nTo: {text}, b{n % 3}\n\n".encode()) for n in numbers]
    return spark.createDataFrame(rows, "path string, content binary")


def rows(df):
    return sorted(map(tuple, df.select("path", "id", "recipient").collect()))


def parsed(records):
    return rows(explode_deliveries(parse_messages(records), keep=("path",)))


def test_buckets_split_and_a_run_rewrites_only_its_own(spark, scratch):
    table = PathKeyedDeliveries(spark, f"{scratch}/t", bucket_paths=50)
    table.upsert(mail(spark, range(400)))
    table.upsert(mail(spark, range(300, 900)))
    buckets = table.buckets()
    assert sum(b.paths for b in buckets) == 900 and max(b.paths for b in buckets) <= 50 and len(buckets) < 100
    assert sum(0.5**b.depth for b in buckets) == 1  # every hash has its bucket

    table.upsert(mail(spark, [7], "new"))
    after = table.buckets()
    same = set(buckets) & set(after)
    assert len(buckets) - len(same) == 1 and sum(b.paths for b in after) == 900
    assert rows(table.read()) == sorted(parsed(mail(spark, [7], "new")) + [r for r in parsed(mail(spark, range(900))) if r[0] != "maildir/x/inbox/7."])


def test_a_stopped_run_leaves_nothing_and_can_be_run_again(spark, scratch, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    table = PathKeyedDeliveries(spark, f"{scratch}/t", bucket_paths=20)
    table.upsert(mail(spark, range(60)))
    before = rows(table.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(PathKeyedDeliveries, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(mail(spark, range(40, 80), "later"))
    mail(spark, [1]).write.parquet(f"{scratch}/t/snapshots/1")  # a list without its marker
    assert rows(table.read()) == before
    for _ in range(2):
        table.upsert(mail(spark, range(40, 80), "later"))
        assert rows(table.read()) == sorted(parsed(mail(spark, range(40))) + parsed(mail(spark, range(40, 80), "later")))


def test_paths_without_mail_leave_the_table(spark, scratch):
    table = PathKeyedDeliveries(spark, f"{scratch}/t")
    table.upsert(mail(spark, [1]).limit(0))
    assert table.read().count() == 0
    table.upsert(mail(spark, [1, 2]))
    table.upsert(spark.createDataFrame([("maildir/x/inbox/1.", b""), ("maildir/x/inbox/2.", b"")], "path string, content binary"))
    assert table.read().count() == 0
    table.upsert(mail(spark, [2]))
    assert rows(table.read()) == parsed(mail(spark, [2]))
