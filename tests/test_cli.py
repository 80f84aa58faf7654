"""The command-line jobs, run in-process on small tables."""

import json

from mailframe import cli
from mailframe.plans.report import report_json
from mailframe.sources.tables import read_deliveries

from tests.conftest import tables


def test_ingest_then_report(spark, scratch, capsys):
    assert cli.main(["ingest", "--source", f"{tables('sf0.001')}/mail_files.parquet", "--format", "parquet",
                     "--destination", f"{scratch}/deliveries", "--partitions", "3"]) == 0
    stored = read_deliveries(spark, f"{scratch}/deliveries")
    assert stored.count() > 0
    assert cli.main(["report", "--source", f"{scratch}/deliveries"]) == 0
    assert "== direct" in capsys.readouterr().out
    assert cli.main(["report", "--source", f"{scratch}/deliveries", "--json", f"{scratch}/json", "--positional"]) == 0
    lines = spark.read.text(f"{scratch}/json/direct-emails").collect()
    assert lines and all(isinstance(json.loads(r.value), list) for r in lines)


def test_positional_rows_follow_column_order(spark):
    d = read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")
    named = {(r.route, r.rank): json.loads(r.json) for r in report_json(d).collect()}
    positional = {(r.route, r.rank): json.loads(r.json) for r in report_json(d, positional=True).collect()}
    assert named.keys() == positional.keys()
    for key, obj in named.items():
        assert list(obj.values()) == positional[key]
