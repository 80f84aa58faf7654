"""Streaming jobs: final results equal the batch answers, and a restart neither loses nor repeats."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from mailframe.operators import parse, replies, traffic
from mailframe.sources import tables as tbl
from mailframe.streaming import jobs
from mailframe.streaming.replay import table_stream
from mailframe.streaming.snapshots import read_latest

from tests.conftest import normalize, tables


@pytest.fixture(scope="module")
def odd(spark):
    return tbl.read_deliveries(spark, f"{tables('odd')}/stored_deliveries.parquet")


def _files_in_row_order(df, folder, chunks):
    """Store ``df`` as files of consecutive rows, each newer than the one before."""
    rows = df.withColumn("_order", F.monotonically_increasing_id()).repartitionByRange(chunks, "_order")
    rows.sortWithinPartitions("_order").drop("_order").write.parquet(folder)
    files = sorted(glob.glob(f"{folder}/part-*.parquet"))
    for second, file in enumerate(files):
        os.utime(file, (1_700_000_000 + second,) * 2)
    return files


def _staged(spark, df, scratch, chunks=3):
    _files_in_row_order(df, f"{scratch}/source", chunks)
    return lambda: table_stream(spark, f"{scratch}/source", df.schema, batch_bytes=1)


def _in_two_runs(spark, df, scratch, start):
    """Stop a job after half of the files, then start it again when the others have landed."""
    files = _files_in_row_order(df, f"{scratch}/all", 4)
    os.makedirs(f"{scratch}/landing")
    for half in (files[:2], files[2:]):
        for file in half:
            shutil.copy2(file, f"{scratch}/landing/")
        start(lambda: table_stream(spark, f"{scratch}/landing", df.schema, batch_bytes=1)).awaitTermination()


def test_direct_counts_and_top(spark, odd, scratch):
    stream = _staged(spark, odd, scratch)
    jobs.direct_counts_stream(stream(), f"{scratch}/counts", f"{scratch}/ck", top_table=f"{scratch}/top",
                              available_now=True).awaitTermination()
    assert normalize(read_latest(spark, f"{scratch}/counts").collect()) == normalize(traffic.direct_counts(odd).collect())
    assert normalize(read_latest(spark, f"{scratch}/top").collect()) == normalize(
        traffic.top_direct_recipients(odd).collect())


def test_broadcast_counts_and_daily_volume(spark, odd, scratch):
    stream = _staged(spark, odd, scratch)
    jobs.broadcast_counts_stream(stream(), f"{scratch}/b", f"{scratch}/ck1", available_now=True).awaitTermination()
    jobs.daily_volume_stream(stream(), f"{scratch}/v", f"{scratch}/ck2", available_now=True).awaitTermination()
    assert normalize(read_latest(spark, f"{scratch}/b").collect()) == normalize(traffic.broadcast_counts(odd).collect())
    got = read_latest(spark, f"{scratch}/v").select("day", "messages", "deliveries", "senders")
    assert normalize(got.collect()) == normalize(traffic.daily_message_volume(odd).collect())


def test_reply_pairs_and_fastest(spark, odd, scratch):
    stream = _staged(spark, odd, scratch, chunks=4)
    jobs.reply_pairs_stream(stream(), stream(), f"{scratch}/pairs", f"{scratch}/ck1", available_now=True).awaitTermination()
    jobs.fastest_responses_stream(stream(), stream(), f"{scratch}/fast", f"{scratch}/ck2",
                                  available_now=True).awaitTermination()
    assert normalize(spark.read.parquet(f"{scratch}/pairs").collect()) == normalize(replies.reply_pairs(odd).collect())
    assert normalize(read_latest(spark, f"{scratch}/fast").collect()) == normalize(
        replies.fastest_responses(odd).collect())


def test_first_responses_over_a_restart(spark, odd, scratch):
    _in_two_runs(spark, odd, scratch, lambda stream: jobs.first_responses_stream(
        stream(), stream(), f"{scratch}/first", f"{scratch}/ck", available_now=True))
    got = read_latest(spark, f"{scratch}/first").select("id", "first_response_time", "pairs", "responders")
    assert normalize(got.collect()) == normalize(replies.first_responses(odd).collect())


def test_batches_follow_the_order_of_files(spark, scratch):
    rows = spark.range(40).withColumn("id", F.col("id"))
    batches = []
    query = _staged(spark, rows, scratch, chunks=4)().writeStream.foreachBatch(
        lambda batch, _: batches.append([r.id for r in batch.collect()])).option("checkpointLocation", f"{scratch}/ck")
    query.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 4 and sum(batches, []) == list(range(40))


def test_restart_of_running_counts(spark, odd, scratch):
    _in_two_runs(spark, odd, scratch, lambda stream: jobs.direct_counts_stream(
        stream(), f"{scratch}/counts", f"{scratch}/ck", available_now=True))
    assert normalize(read_latest(spark, f"{scratch}/counts").collect()) == normalize(traffic.direct_counts(odd).collect())


def test_restart_of_broadcast_counts(spark, odd, scratch):
    _in_two_runs(spark, odd, scratch, lambda stream: jobs.broadcast_counts_stream(
        stream(), f"{scratch}/counts", f"{scratch}/ck", available_now=True))
    assert normalize(read_latest(spark, f"{scratch}/counts").collect()) == normalize(traffic.broadcast_counts(odd).collect())


def test_restart_of_reply_pairs(spark, odd, scratch):
    _in_two_runs(spark, odd, scratch, lambda stream: jobs.reply_pairs_stream(
        stream(), stream(), f"{scratch}/pairs", f"{scratch}/ck", available_now=True))
    assert normalize(spark.read.parquet(f"{scratch}/pairs").collect()) == normalize(replies.reply_pairs(odd).collect())


def test_restart_of_fastest_replies(spark, odd, scratch):
    _in_two_runs(spark, odd, scratch, lambda stream: jobs.fastest_responses_stream(
        stream(), stream(), f"{scratch}/fast", f"{scratch}/ck", available_now=True))
    assert normalize(read_latest(spark, f"{scratch}/fast").collect()) == normalize(
        replies.fastest_responses(odd, banded=False).collect())


def test_restart_of_ingestion(spark, scratch):
    records = tbl.read_records(spark, f"{tables('odd')}/mail_files.parquet")
    _in_two_runs(spark, records, scratch, lambda stream: jobs.ingest_record_stream(
        stream(), f"{scratch}/d", f"{scratch}/ck", available_now=True))
    assert normalize(tbl.read_deliveries(spark, f"{scratch}/d").collect()) == normalize(parse.parse_deliveries(records).collect())


def test_ingest_and_quarantine_streams(spark, scratch):
    records = tbl.read_records(spark, f"{tables('odd')}/mail_files.parquet")
    stream = _staged(spark, records, scratch)
    jobs.ingest_record_stream(stream(), f"{scratch}/d", f"{scratch}/ck1", available_now=True).awaitTermination()
    jobs.quarantine_stream(stream(), f"{scratch}/q_d", f"{scratch}/q", f"{scratch}/ck2",
                           available_now=True).awaitTermination()
    expected = normalize(parse.parse_deliveries(records).collect())
    assert normalize(tbl.read_deliveries(spark, f"{scratch}/d").collect()) == expected
    quarantined = spark.read.parquet(f"{scratch}/q").select("path", "problems").collect()
    assert quarantined and all(set(r.problems) <= {"no_headers", "missing_date", "bad_date", "missing_from"}
                               for r in quarantined)
    kept = tbl.read_deliveries(spark, f"{scratch}/q_d").count()
    bad_paths = {r.path for r in quarantined}
    assert kept == parse.parse_deliveries(records.where(~records.path.isin(list(bad_paths)))).count()


def test_archives_landing_in_a_folder(spark, scratch):
    from tests.test_archives import SUFFIX_MODES, build_archive, members

    os.makedirs(f"{scratch}/landing")
    for i, (suffix, mode) in enumerate(SUFFIX_MODES.items()):
        with open(f"{scratch}/landing/a{i}{suffix}", "wb") as handle:
            handle.write(build_archive(mode, members()))
    stream = jobs.landed_archive_stream(spark, f"{scratch}/landing", files_per_batch=2)
    jobs.ingest_archive_stream(stream, f"{scratch}/d", f"{scratch}/ck", available_now=True).awaitTermination()
    files = [(n, d) for n, d in members() if d is not None] * len(SUFFIX_MODES)
    expected = parse.parse_deliveries(spark.createDataFrame(files, "path string, content binary"))
    assert normalize(tbl.read_deliveries(spark, f"{scratch}/d").collect()) == normalize(expected.collect())


def test_quarantine_stream_matches_batch_validation(spark, scratch):
    from mailframe.operators.audit import BLOCKING_PROBLEMS, with_problems

    records = tbl.read_records(spark, f"{tables('odd')}/mail_files.parquet")
    stream = _staged(spark, records, scratch, chunks=4)
    jobs.quarantine_stream(stream(), f"{scratch}/d", f"{scratch}/q", f"{scratch}/ck", available_now=True).awaitTermination()
    got = sorted((r.path, tuple(r.problems)) for r in spark.read.parquet(f"{scratch}/q").collect())
    expected = []
    for r in with_problems(records).collect():
        blocking = sorted(p for p in r.problems if p in BLOCKING_PROBLEMS)
        if blocking:
            expected.append((r.path, tuple(blocking)))
    assert got == sorted(expected)
    quarantined_bytes = {r.path: bytes(r.content) for r in spark.read.parquet(f"{scratch}/q").collect()}
    originals = {r.path: bytes(r.content) for r in records.collect()}
    assert all(originals[p] == c for p, c in quarantined_bytes.items())
