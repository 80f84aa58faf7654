"""The longest chain of replies that leads to each message.

Replies are later than what they answer, so a pass over mail in time order finds
every depth: a reply is one deeper than the deepest earlier original among the
(pair of people, subject) keys that it answers.  Time is cut into spans of a
bounded number of events, and each task passes over one.  Then every span learns
how deep the originals of its keys were before it, and passes again where that is
news.  The first span is right at once and each next one a round later at the
latest, so there are no more rounds than spans, however long the chains are.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.reply_facts import KEY, _match
from mailframe.operators.subjects import busy_pairs
from mailframe.session import scratch_path

#: Originals and replies that a task passes over at once, and the least number of spans.
EVENTS_AT_ONCE, LEAST_SPANS = 1 << 20, 4


def _pass_over(mail: pa.Table, known: pa.Table) -> tuple[np.ndarray, list[int], np.ndarray, list[int]]:
    """The keys of a span with their deepest originals so far, and its messages with their depths.

    ``mail(secs, original, key, node)`` has the events and ``known(key, before)``
    each key once, with its deepest original of earlier spans or -1.
    """
    keys, before = known["key"].to_numpy(), known["before"].to_numpy()
    order = np.argsort(keys)
    keys, deepest = keys[order], before[order].tolist()
    # Replies come first within a second, as they only answer what is older.
    in_time = np.lexsort((mail["original"].to_numpy(), mail["secs"].to_numpy()))
    nodes, node = np.unique(mail["node"].to_numpy()[in_time], return_inverse=True)
    depth = [0] * len(nodes)
    places = np.searchsorted(keys, mail["key"].to_numpy()[in_time])
    for original, k, m in zip(mail["original"].to_numpy()[in_time].tolist(), places.tolist(), node.tolist()):
        if original:
            deepest[k] = max(deepest[k], depth[m])
        else:
            depth[m] = max(depth[m], deepest[k] + 1)
    return keys, deepest, nodes, depth


def _deepest(mail: pa.Table, known: pa.Table) -> pa.Table:
    keys, deepest, _, _ = _pass_over(mail, known)
    known = known.sort_by("key")
    return pa.table({"span": known["span"], "key": keys, "before": known["before"], "deepest": pa.array(deepest, pa.int64())})


def _depths(mail: pa.Table, known: pa.Table) -> pa.Table:
    _, _, nodes, depth = _pass_over(mail, known)
    return pa.table({"node": nodes, "depth": pa.array(depth, pa.int64())})


def chain_depths(deliveries: DataFrame, events_at_once: int = EVENTS_AT_ONCE) -> DataFrame:
    """``(id, date, depth)`` of every dated message with an id: the links of the longest reply chain ending at it."""
    spark, path = deliveries.sparkSession, scratch_path(deliveries.sparkSession, "chains")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    dated = deliveries.where("id IS NOT NULL AND date IS NOT NULL")
    messages = stored(dated.select("id", "date").distinct().withColumn("node", F.monotonically_increasing_id()), "messages")
    sent = dated.where("sender IS NOT NULL AND recipient IS NOT NULL AND subject IS NOT NULL").select("id", "date", "sender", "recipient", "subject").distinct()
    originals = sent.where("subject != ''").toDF("id", "date", *KEY)
    replies = sent.toDF("id", "date", "r_sender", "r_recipient", "r_subject")
    answers = stored(_match(originals.select(*KEY).distinct(), replies, busy_pairs(deliveries)).select(*KEY, "id", "date").distinct(), "answers")
    keys = stored(answers.select(*KEY).distinct().withColumn("key", F.monotonically_increasing_id()), "keys")
    events = stored(
        originals.withColumn("original", F.lit(1)).unionByName(answers.withColumn("original", F.lit(0)))
        .join(keys.hint("merge"), KEY).join(messages.hint("merge"), ["id", "date"])
        .select(F.unix_seconds("date").alias("secs"), "original", "key", "node"), "events")

    spans = max(LEAST_SPANS, -(-events.count() // events_at_once))
    ends = events.agg(F.percentile_approx("secs", [i / spans for i in range(1, spans)], 100 * spans)).first()[0] or []
    ends = F.array(*map(F.lit, ends)).cast("array<bigint>")
    events = events.withColumn("span", F.size(F.filter(ends, lambda end: end < F.col("secs"))))
    known = events.select("span", "key", F.lit(-1).cast("long").alias("before"), F.lit(-1).cast("long").alias("deepest"), F.lit(True).alias("news")).distinct()
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    for done in count():
        known = stored(known, f"known-{done}")
        news = [row.span for row in known.where("news").select("span").distinct().collect()]
        if not news:
            break
        again = F.col("span").isin(news)
        passed = events.where(again).groupBy("span").cogroup(known.where(again).groupBy("span")).applyInArrow(
            _deepest, "span int, key long, before long, deepest long")
        before = F.coalesce(F.max("deepest").over(earlier), F.lit(-1))
        known = passed.unionByName(known.where(~again).drop("news")).select(
            "span", "key", before.alias("before"), "deepest", (before != F.col("before")).alias("news"))
    depths = events.groupBy("span").cogroup(known.groupBy("span")).applyInArrow(_depths, "node long, depth long")
    return messages.join(depths.hint("merge"), "node", "left").select("id", "date", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"))
