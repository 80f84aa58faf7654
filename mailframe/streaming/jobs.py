"""Structured Streaming versions of ingestion and the traffic and reply questions.

Every function takes a streaming DataFrame (delivery rows, mail records or
landed archives) plus output and checkpoint locations, and returns the
started ``StreamingQuery``.  Progress lives in the checkpoint, so a stopped
query resumes where it left off:

* ingestion appends to Parquet through the file sink, whose commit log makes
  each micro-batch's files visible exactly once;
* running counts keep exact distinct-id state with ``dropDuplicates`` on
  (key, id), so an id that arrives again, in any batch, is never counted
  twice, and publish a complete snapshot per micro-batch;
* reply pairs come from a stream-stream join that keeps both sides in state
  (there is no bound on how late a reply may pair), so each pair is emitted
  in the batch where its later row arrives.

None of the stateful operators uses a watermark: the questions are about the
whole corpus, late rows included, so state grows with the distinct keys seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailframe.operators.audit import BLOCKING_PROBLEMS, with_problems
from mailframe.operators.parse import explode_deliveries, to_messages
from mailframe.operators.replies import top_k_weighted
from mailframe.operators.rows import keep_where
from mailframe.operators.traffic import utc_day
from mailframe.sources.archives import expand_archives
from mailframe.streaming.snapshots import SnapshotWriter, keyed_snapshot_sink, read_latest, version_path


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- ingestion -------------------------------------------------------------------

def ingest_record_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse streamed ``(path, content)`` records and append their delivery rows to a Parquet table."""
    from mailframe.operators.parse import parse_deliveries

    deliveries = parse_deliveries(records.select("path", "content"))
    writer = deliveries.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, available_now)


def landed_archive_stream(spark, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Archives landing in ``folder`` as a stream of binary-file rows (path, time, length, content).

    Each new file is read once, in landing order; ``files_per_batch`` caps
    how many archives one micro-batch takes.
    """
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(listing)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def ingest_archive_stream(archives: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Expand streamed landed archives, parse their members and append delivery rows to a table."""
    from mailframe.operators.parse import parse_deliveries

    members = expand_archives(archives.select("path", "content")).select("path", "content")
    writer = parse_deliveries(members).writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, available_now)


def quarantine_stream(records: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Split streamed records: unreadable ones go unchanged to ``quarantine``, the rest are ingested.

    A record is quarantined when it has no headers, no or an unreadable Date,
    or no From.  Each micro-batch writes into folders named by its batch id
    with overwrite, so a replayed batch replaces its own output.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = with_problems(batch.select("path", "content", F.col("content").alias("_raw")), keep=("_raw",))
        blocking = F.array(*[F.lit(p) for p in BLOCKING_PROBLEMS])
        checked = checked.withColumn("blocking", F.array_sort(F.array_intersect("problems", blocking)))
        checked = checked.persist()
        try:
            bad = keep_where(checked, F.size("blocking") > 0).select(
                "path", F.col("_raw").alias("content"), F.col("blocking").alias("problems")
            )
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:020d}")
            good = keep_where(checked, (F.size("blocking") == 0) & F.col("has_headers"))
            deliveries = explode_deliveries(to_messages(good))
            deliveries.write.mode("overwrite").parquet(f"{table}/batch={batch_id:020d}")
        finally:
            checked.unpersist()

    return _start(records.writeStream.foreachBatch(sink), checkpoint, available_now)


# --- running counts -------------------------------------------------------------

def _distinct_id_counts(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Streaming count of distinct non-NULL ids per key; keys whose ids are all NULL count 0."""
    with_id = rows.where(F.col("id").isNotNull()).select(key, "id").dropDuplicates([key, "id"])
    return (
        with_id.select(key, F.lit(1).alias("one"))
        .unionByName(rows.where(F.col("id").isNull()).select(key, F.lit(0).alias("one")))
        .groupBy(key)
        .agg(F.sum("one").cast("long").alias(out))
    )


def direct_counts_stream(deliveries: DataFrame, table: str, checkpoint: str, top_table: str | None = None,
                         k: int = 3, available_now: bool = False) -> StreamingQuery:
    """Keep per-recipient direct mail counts (and optionally the top ``k``) current per micro-batch."""
    counts = _distinct_id_counts(deliveries.where(F.col("recipients_count") == 1), "recipient", "count_direct_emails")
    derived = {}
    if top_table:
        derived[top_table] = lambda cur: cur.orderBy(F.desc("count_direct_emails"), F.asc("recipient")).limit(k)
    sink = keyed_snapshot_sink(table, ["recipient"], derived)
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def broadcast_counts_stream(deliveries: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Keep per-sender broadcast mail counts current per micro-batch (NULL senders as one group)."""
    counts = _distinct_id_counts(deliveries.where(F.col("recipients_count") > 1), "sender", "count_broadcast_emails")
    sink = keyed_snapshot_sink(table, ["sender"])
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def daily_volume_stream(deliveries: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep per-UTC-day messages, delivery rows and senders current; late rows update their own day."""
    rows = deliveries.where(F.col("date").isNotNull()).select(utc_day().alias("day"), "id", "sender")
    firsts = (
        rows.where(F.col("id").isNotNull()).select("day", F.lit("id").alias("kind"), F.col("id").alias("value"))
        .unionByName(rows.where(F.col("sender").isNotNull())
                     .select("day", F.lit("sender").alias("kind"), F.col("sender").alias("value")))
        .dropDuplicates(["day", "kind", "value"])
    )
    every = rows.select("day", F.lit("row").alias("kind"), F.lit(None).cast("string").alias("value"))
    volume = firsts.unionByName(every).groupBy("day").agg(
        F.count(F.when(F.col("kind") == "id", 1)).alias("messages"),
        F.count(F.when(F.col("kind") == "row", 1)).alias("deliveries"),
        F.count(F.when(F.col("kind") == "sender", 1)).alias("senders"),
    )
    sink = keyed_snapshot_sink(table, ["day"])
    return _start(volume.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


# --- reply pairs ------------------------------------------------------------------

def stream_pairs(originals: DataFrame, responses: DataFrame) -> DataFrame:
    """Stream-stream join of two delivery streams into reply pairs (row pairs, unweighted)."""
    o = originals.where(
        F.col("subject").isNotNull() & (F.col("subject") != "") & F.col("sender").isNotNull()
        & F.col("recipient").isNotNull() & F.col("date").isNotNull()
    ).select(*[F.col(c).alias("o_" + c) for c in ("id", "sender", "recipient", "subject", "date")])
    r = responses.where(
        F.col("subject").isNotNull() & F.col("sender").isNotNull()
        & F.col("recipient").isNotNull() & F.col("date").isNotNull()
    ).select(*[F.col(c).alias("r_" + c) for c in ("id", "sender", "recipient", "subject", "date")])
    gap = F.unix_seconds("r_date") - F.unix_seconds("o_date")
    joined = o.join(
        r,
        (F.col("o_sender") == F.col("r_recipient")) & (F.col("o_recipient") == F.col("r_sender"))
        & F.col("r_subject").contains(F.col("o_subject")) & (gap >= 1),
    )
    return joined.select(
        F.col("o_id").alias("id"), F.col("r_id").alias("response_id"),
        F.col("o_sender").alias("sender"), F.col("r_sender").alias("response_sender"),
        F.col("o_subject").alias("original_subject"), F.col("r_subject").alias("response_subject"),
        F.col("o_date").alias("original_date"), F.col("r_date").alias("response_date"),
        gap.alias("response_time"),
    )


def reply_pairs_stream(originals: DataFrame, responses: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Append every reply pair to a Parquet table in the batch where its later row arrives.

    ``originals`` and ``responses`` are two reads of the same delivery stream.
    """
    writer = stream_pairs(originals, responses).writeStream.format("parquet").option("path", table)
    return _start(writer.outputMode("append"), checkpoint, available_now)


FASTEST_COLUMNS = ("id", "original_subject", "response_subject", "sender", "response_time")


def fastest_responses_stream(originals: DataFrame, responses: DataFrame, table: str, checkpoint: str,
                             k: int = 5, available_now: bool = False) -> StreamingQuery:
    """Replace the published ``k`` fastest replies after every micro-batch.

    The new pairs of a micro-batch are merged with the previously published
    ``k`` rows (never more than ``k`` rows of state outside the join).
    """
    writer = SnapshotWriter(table)
    order = [F.asc("response_time"), F.asc_nulls_first("id"), F.asc_nulls_first("original_subject"),
             F.asc_nulls_first("response_subject"), F.asc_nulls_first("sender")]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*FASTEST_COLUMNS).withColumn("w", F.lit(1).cast("long"))
        previous = read_latest(spark, table, before=batch_id)
        if previous is not None:
            fresh = fresh.unionByName(previous.select(*FASTEST_COLUMNS).withColumn("w", F.lit(1).cast("long")))
        writer.publish(top_k_weighted(fresh, order, k, FASTEST_COLUMNS), batch_id)

    pairs = stream_pairs(originals, responses)
    return _start(pairs.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now)


def first_responses_stream(originals: DataFrame, responses: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Keep the first reply time, reply pairs and responders of every answered message current.

    The new pairs of a micro-batch are summed per message and responder and
    added to the sums published before, which are kept in ``<table>-responders``.
    """
    sums, result = SnapshotWriter(f"{table}-responders"), SnapshotWriter(table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("id").isNotNull()).groupBy("id", F.col("response_sender").alias("responder")).agg(
            F.min("response_time").alias("first_response_time"), F.count(F.lit(1)).alias("pairs"))
        previous = read_latest(spark, sums.table, before=batch_id)
        if previous is not None:
            rows = previous.unionByName(rows).groupBy("id", "responder").agg(
                F.min("first_response_time").alias("first_response_time"), F.sum("pairs").alias("pairs"))
        sums.publish(rows, batch_id)
        current = spark.read.parquet(version_path(sums.table, batch_id))
        result.publish(current.groupBy("id").agg(
            F.min("first_response_time").alias("first_response_time"), F.sum("pairs").alias("pairs"),
            F.count(F.lit(1)).alias("responders")), batch_id)

    pairs = stream_pairs(originals, responses)
    return _start(pairs.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now)


def read_snapshot(spark, table: str) -> DataFrame:
    """The latest published version of a snapshot table."""
    latest = read_latest(spark, table)
    if latest is None:
        raise FileNotFoundError(f"no finished version under {table}")
    return latest


__all__ = [
    "landed_archive_stream",
    "broadcast_counts_stream",
    "daily_volume_stream",
    "direct_counts_stream",
    "fastest_responses_stream",
    "first_responses_stream",
    "ingest_archive_stream",
    "ingest_record_stream",
    "quarantine_stream",
    "read_snapshot",
    "reply_pairs_stream",
    "stream_pairs",
    "version_path",
]
