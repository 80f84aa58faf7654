"""Physical plan properties: parsing stays in the JVM, scans are pruned and filtered."""

from mailframe.operators import parse, replies, traffic
from mailframe.sources.tables import read_deliveries, read_records

from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_without_python(spark):
    records = read_records(spark, f"{tables('sf0.001')}/mail_files.parquet")
    plan = _plan(parse.parse_deliveries(records))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDTF", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_top_direct_reads_only_needed_columns(spark):
    d = read_deliveries(spark, f"{tables('sf0.001')}/stored_deliveries.parquet")
    plan = _plan(traffic.top_direct_recipients(d))
    assert "ReadSchema: struct<id:string,recipient:string,recipients_count:int>" in plan
    assert "PushedFilters: [IsNotNull(recipients_count), EqualTo(recipients_count,1)]" in plan


def test_reply_join_pushes_null_checks_and_skips_unused_columns(spark):
    d = read_deliveries(spark, f"{tables('sf0.001')}/stored_deliveries.parquet")
    plan = _plan(replies.fastest_responses(d, banded=False))
    assert "recipients_count" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(subject)" in plan and "IsNotNull(date)" in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
