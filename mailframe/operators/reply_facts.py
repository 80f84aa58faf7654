"""Per-original reply facts without enumerating every reply pair.

Originals that share a sender, a recipient and a subject are matched by
exactly the same replies: those going back from that recipient to that
sender whose subject contains it.  So replies are matched once per distinct
(correspondent pair, subject) key instead of once per original, and each
original then only needs the replies later than itself within its key.

* Whether an original was answered needs only the latest matching reply.
* The number of later replies and the earliest of them come from one window
  per key over originals and replies ordered by time.

A pair that trades thousands of messages on one recurring subject stays cheap,
where listing the pairs costs (originals x replies).  One that trades them on
as many subjects does too, as :mod:`mailframe.operators.subjects` looks them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.scans import running
from mailframe.operators.subjects import PAIR, busy_pairs, containing_subjects

KEY = ["o_sender", "o_recipient", "o_subject"]


def _originals(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(
        F.col("sender").isNotNull() & F.col("recipient").isNotNull() & F.col("subject").isNotNull()
        & (F.col("subject") != F.lit("")) & F.col("date").isNotNull()
    ).select(
        F.col("sender").alias("o_sender"),
        F.col("recipient").alias("o_recipient"),
        F.col("subject").alias("o_subject"),
        F.col("id").alias("o_id"),
        F.unix_seconds("date").alias("o_secs"),
    )


def _responses(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(
        F.col("sender").isNotNull() & F.col("recipient").isNotNull() & F.col("subject").isNotNull()
        & F.col("date").isNotNull()
    ).select(
        F.col("sender").alias("r_sender"),
        F.col("recipient").alias("r_recipient"),
        F.col("subject").alias("r_subject"),
        F.unix_seconds("date").alias("r_secs"),
    )


def _match(keys: DataFrame, responses: DataFrame, busy: DataFrame | None) -> DataFrame:
    """Join keys to their replies; those of ``busy`` pairs of people by subject first.

    Stored mail is many times smaller than its rows in memory, so no side is
    broadcast by its file size, here and wherever originals meet their keys.
    """
    same_people = (F.col("o_sender") == F.col("r_recipient")) & (F.col("o_recipient") == F.col("r_sender"))
    if busy is None:
        return keys.join(responses.hint("merge"), same_people & F.col("r_subject").contains(F.col("o_subject")))
    matches = containing_subjects(keys.join(busy, PAIR, "left_semi"), responses).withColumnRenamed("r_subject", "m_reply")
    often = matches.join(responses.hint("merge"), same_people & (F.col("m_reply") == F.col("r_subject"))).drop("m_reply")
    return _match(keys.join(busy, PAIR, "left_anti"), responses, None).unionByName(often)


def answered_originals(deliveries: DataFrame) -> DataFrame:
    """Distinct ``(sender, id)`` of originals that drew at least one reply (non-NULL ids)."""
    originals = _originals(deliveries).where(F.col("o_id").isNotNull())
    keys = originals.select(*KEY).distinct()
    latest = _responses(deliveries).groupBy("r_sender", "r_recipient", "r_subject").agg(
        F.max("r_secs").alias("r_secs")
    )
    reach = _match(keys, latest, busy_pairs(deliveries)).groupBy(*KEY).agg(F.max("r_secs").alias("last_reply"))
    return (
        originals.join(reach.hint("merge"), KEY)
        .where(F.col("last_reply") - F.col("o_secs") >= 1)
        .select(F.col("o_sender").alias("sender"), F.col("o_id").alias("id"))
        .distinct()
    )


def original_reply_facts(deliveries: DataFrame) -> DataFrame:
    """Per original row with at least one reply: key, id, time, later replies and the first gap.

    Columns: ``o_sender, o_recipient, o_subject, o_id, o_secs, pairs``
    (row pairs it takes part in as the original, copies counted) and
    ``first_gap`` (seconds to its earliest reply).
    """
    originals = _originals(deliveries).groupBy(*KEY, "o_id", "o_secs").agg(F.count(F.lit(1)).alias("o_n"))
    keys = originals.select(*KEY).distinct()
    replies_by_second = _responses(deliveries).groupBy("r_sender", "r_recipient", "r_subject", "r_secs").agg(
        F.count(F.lit(1)).alias("r_n")
    )
    matched = (
        _match(keys, replies_by_second, busy_pairs(deliveries))
        .groupBy(*KEY, F.col("r_secs").alias("secs"))
        .agg(F.sum("r_n").alias("r_n"))
    )
    events = originals.select(
        *KEY, "o_id", F.col("o_secs").alias("secs"), "o_n", F.lit(None).cast("long").alias("r_n"), F.lit(0).alias("kind")
    ).unionByName(
        matched.select(
            *KEY, F.lit(None).cast("string").alias("o_id"), "secs", F.lit(None).cast("long").alias("o_n"),
            "r_n", F.lit(1).alias("kind"),
        )
    )
    # Newest first; at equal seconds originals come before replies, so the
    # rows up to an original are exactly the replies at least a second later.
    scanned = running(events, KEY, "secs", "kind", True, {
        "later_replies": ("sum", F.col("r_n")),
        "next_reply": ("min", F.when(F.col("kind") == 1, F.col("secs"))),
    })
    return scanned.where((F.col("kind") == 0) & (F.col("later_replies") > 0)).select(
        *KEY,
        "o_id",
        F.col("secs").alias("o_secs"),
        (F.col("later_replies") * F.col("o_n")).alias("pairs"),
        (F.col("next_reply") - F.col("secs")).alias("first_gap"),
    )


def first_responses(deliveries: DataFrame) -> DataFrame:
    """Per answered message id: first response time, number of reply pairs and distinct responders."""
    facts = original_reply_facts(deliveries).where(F.col("o_id").isNotNull())
    return facts.groupBy(F.col("o_id").alias("id")).agg(
        F.min("first_gap").alias("first_response_time"),
        F.sum("pairs").cast("long").alias("pairs"),
        F.count_distinct("o_recipient").alias("responders"),
    )


def thread_links(deliveries: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` between message ids with the same connectivity as all reply pairs.

    Within one (pair, subject) key, a reply links every original at least a
    second older than itself, which is always a prefix of the key's
    originals in time order.  So the components are unchanged if each reply
    links only the key's earliest original, and the originals of the longest
    prefix (those older than the key's latest reply) are chained in time
    order.  That is a number of links linear in the messages, where listing
    the pairs is quadratic for a busy pair with a recurring subject.  Only
    rows with non-NULL ids take part.
    """
    originals = _originals(deliveries).where(F.col("o_id").isNotNull()).select(*KEY, "o_id", "o_secs").distinct()
    keys = originals.select(*KEY).distinct()
    replies = (
        deliveries.where(F.col("id").isNotNull())
        .transform(_responses_with_id)
        .distinct()
    )
    matched = _match(keys, replies, busy_pairs(deliveries)).select(*KEY, "r_id", "r_secs")
    first = originals.groupBy(*KEY).agg(F.min(F.struct("o_secs", "o_id")).alias("_first")).select(
        *KEY, F.col("_first.o_id").alias("first_id"), F.col("_first.o_secs").alias("first_secs")
    )
    reply_links = matched.join(first.hint("merge"), KEY).where(F.col("r_secs") > F.col("first_secs")).select(
        F.col("first_id").alias("src"), F.col("r_id").alias("dst")
    )
    last_reply = matched.groupBy(*KEY).agg(F.max("r_secs").alias("last_secs"))
    chained = originals.join(last_reply.hint("merge"), KEY).where(F.col("o_secs") < F.col("last_secs"))
    return reply_links.unionByName(_chain(chained)).where(F.col("src") != F.col("dst")).distinct()


def _chain(originals: DataFrame) -> DataFrame:
    """Links between consecutive originals of a key in (time, id) order, split into hourly buckets.

    Consecutive originals inside a bucket are linked by a window per
    (key, bucket); the first original of each bucket is linked to the last
    of the key's previous non-empty bucket by a window over bucket ends.
    """
    from mailframe.operators.scans import BUCKET_SECONDS

    staged = originals.withColumn("_bucket", F.floor(F.col("o_secs") / BUCKET_SECONDS))
    inside = Window.partitionBy(*KEY, "_bucket").orderBy("o_secs", "o_id")
    within = (
        staged.withColumn("prev_id", F.lag("o_id").over(inside))
        .where(F.col("prev_id").isNotNull())
        .select(F.col("prev_id").alias("src"), F.col("o_id").alias("dst"))
    )
    ends = staged.groupBy(*KEY, "_bucket").agg(
        F.min(F.struct("o_secs", "o_id")).alias("_head"), F.max(F.struct("o_secs", "o_id")).alias("_tail")
    )
    buckets = Window.partitionBy(*KEY).orderBy("_bucket")
    across = (
        ends.withColumn("_prev_tail", F.lag("_tail").over(buckets))
        .where(F.col("_prev_tail").isNotNull())
        .select(F.col("_prev_tail.o_id").alias("src"), F.col("_head.o_id").alias("dst"))
    )
    return within.unionByName(across)


def _responses_with_id(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(
        F.col("sender").isNotNull() & F.col("recipient").isNotNull() & F.col("subject").isNotNull()
        & F.col("date").isNotNull()
    ).select(
        F.col("id").alias("r_id"),
        F.col("sender").alias("r_sender"),
        F.col("recipient").alias("r_recipient"),
        F.col("subject").alias("r_subject"),
        F.unix_seconds("date").alias("r_secs"),
    )
