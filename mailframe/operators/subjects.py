"""Finding the replies whose subject contains an original's, between people who write to each other a lot.

Comparing every original with every reply of two correspondents is fine for most
pairs of people and hopeless for the busiest.  There, each original is looked up by
one short run of its subject's characters: the one that the fewest replies have.
Every reply that contains the subject also has that run, so nothing is missed,
and a subject that no reply contains is mostly settled by a run that none has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Delivery rows from one person to another from which on a pair of people counts as busy.
BUSY_ROWS = 500

#: Lengths of the runs, longest first; a subject uses the longest that fits into it.
RUN_LENGTHS = (6, 3, 1)

PAIR = ["o_sender", "o_recipient"]


def busy_pairs(deliveries: DataFrame, rows: int | None = None) -> DataFrame | None:
    """``(o_sender, o_recipient)`` where the first sent the second ``rows`` deliveries or more; None if nobody did."""
    counts = deliveries.where("sender IS NOT NULL AND recipient IS NOT NULL").groupBy(
        F.col("sender").alias("o_sender"), F.col("recipient").alias("o_recipient")).agg(F.count(F.lit(1)).alias("n"))
    busy = counts.where(F.col("n") >= (rows or BUSY_ROWS)).select(*PAIR)
    return None if busy.isEmpty() else busy


def _runs(text: str, length: str) -> Column:
    """One row per different run of ``length`` characters in a text."""
    return F.explode(F.expr(f"""array_distinct(transform(
        if(char_length({text}) < {length}, array(), sequence(1, char_length({text}) - {length} + 1)),
        i -> substring({text}, i, {length})))"""))


def candidate_subjects(originals: DataFrame, replies: DataFrame) -> DataFrame:
    """Subjects that share the original's rarest run: ``(o_sender, o_recipient, o_subject, r_subject)``.

    Takes the distinct subjects of ``originals`` (``o_*``, not empty) and
    ``replies`` (``r_*``).  Each pair of subjects is there once at most.
    """
    length = F.lit(RUN_LENGTHS[-1])
    for longer in reversed(RUN_LENGTHS[:-1]):
        length = F.when(F.char_length("o_subject") >= longer, longer).otherwise(length)
    asked = originals.select(*PAIR, "o_subject").distinct().withColumn("length", length)
    there = replies.select(F.col("r_recipient").alias("o_sender"), F.col("r_sender").alias("o_recipient"), "r_subject").distinct()
    runs = there.join(asked.select(*PAIR, "length").distinct().hint("merge"), PAIR).withColumn("run", _runs("r_subject", "length"))
    found_in = runs.groupBy(*PAIR, "run").agg(F.count(F.lit(1)).alias("found_in"))
    # A run that no reply has stays without a number and comes first: then no reply contains the subject.
    rarest = (
        asked.withColumn("run", _runs("o_subject", "length")).join(found_in.hint("merge"), [*PAIR, "run"], "left")
        .groupBy(*PAIR, "o_subject", "length").agg(F.min(F.struct("found_in", "run")).alias("least"))
        .where("least.found_in IS NOT NULL").select(*PAIR, "length", "o_subject", F.col("least.run").alias("run"))
    )
    return rarest.join(runs.hint("merge"), [*PAIR, "length", "run"]).select(*PAIR, "o_subject", "r_subject")


def containing_subjects(originals: DataFrame, replies: DataFrame) -> DataFrame:
    """Every subject of an original with every reply subject that contains it, for each pair of people."""
    return candidate_subjects(originals, replies).where(F.contains("r_subject", "o_subject"))
