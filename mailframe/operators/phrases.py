"""How many messages each phrase of a long search list finds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.headers import mail_body
from mailframe.operators.copies import COPY_KEYS, message_copies
from mailframe.operators.search import words_of
from mailframe.session import scratch_path

#: Phrases and mail meet on runs of up to this many words.
RUN_WORDS = 3


def _runs(words: str, length: int) -> Column:
    """All runs of ``length`` words, joined by spaces."""
    n = F.greatest(F.size(words) - length + 1, F.lit(0))
    runs = F.slice(words, 1, n)
    for start in range(2, length + 1):
        runs = F.zip_with(runs, F.slice(words, start, n), lambda run, word: F.concat(run, F.lit(" "), word))
    return runs


def phrase_anchors(texts: DataFrame) -> DataFrame:
    """``(phrase, anchor)`` for every distinct word sequence in ``texts(text)``.

    The anchor is the phrase itself, or the run of its words that the fewest
    phrases have if it is longer than :data:`RUN_WORDS`.
    """
    phrases = texts.select(words_of("text").alias("words")).where(F.size("words") > 0).distinct()
    phrases = phrases.select(F.array_join("words", " ").alias("phrase"), "words")
    short = phrases.where(F.size("words") <= RUN_WORDS).select("phrase", F.col("phrase").alias("anchor"))
    runs = phrases.where(F.size("words") > RUN_WORDS).select("phrase", F.explode(F.array_distinct(_runs("words", RUN_WORDS))).alias("anchor"))
    found_in = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    rarest = runs.join(found_in, "anchor").groupBy("phrase").agg(F.min_by("anchor", F.struct("n", "anchor")).alias("anchor"))
    return short.union(rarest)


def search_term_report(records: DataFrame, texts: DataFrame) -> DataFrame:
    """For every phrase in ``texts(text)``: the messages it hits, those only it hits, and their mailboxes.

    A phrase hits a message if its words follow each other in the subject or
    in the body of a copy, in any case and whatever separates them.  Returns
    ``(phrase, hits, only_hits, mailboxes)``, also for phrases without hits.
    """
    spark, path = records.sparkSession, scratch_path(records.sparkSession, "search-terms")
    phrase_anchors(texts).write.parquet(f"{path}/phrases")
    phrases = spark.read.parquet(f"{path}/phrases")

    copies = message_copies(records.withColumn("body", mail_body("content")), keep=("body",))
    copies.select(
        F.monotonically_increasing_id().alias("copy"), F.sha2(F.to_json(F.struct(*COPY_KEYS)), 256).alias("message"), "mailbox",
        words_of("subject").alias("subject"), words_of("body").alias("body")).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")

    runs = F.array_distinct(F.concat(*[_runs(part, n) for part in ("subject", "body") for n in range(1, RUN_WORDS + 1)]))
    met = copies.select("copy", "message", F.explode(runs).alias("anchor")).join(phrases, "anchor")
    met.select("copy", "message", "phrase", (F.col("phrase") == F.col("anchor")).alias("whole")).write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    # Only phrases longer than their anchor are looked up in the text.  Words hold no blanks, so a phrase between blanks stands for whole words; the line break keeps subject and body apart.
    said = F.concat(F.lit(" "), F.array_join("subject", " "), F.lit(" \n "), F.array_join("body", " "), F.lit(" "))
    longer = met.where("NOT whole").join(copies.select("copy", said.alias("said")), "copy").where(F.contains("said", F.concat(F.lit(" "), "phrase", F.lit(" "))))
    found = met.where("whole").select("message", "phrase").union(longer.select("message", "phrase")).distinct()

    alone = F.count(F.lit(1)).over(Window.partitionBy("message")) == 1
    holders = copies.groupBy("message").agg(F.collect_set("mailbox").alias("holders"))
    hits = found.withColumn("alone", alone).join(holders, "message").select("phrase", "alone", F.posexplode_outer("holders").alias("nth", "mailbox"))
    # Per mailbox first, so that the messages of a common phrase are spread before the last sum.
    once = F.coalesce("nth", F.lit(0)) == 0
    counted = (
        hits.groupBy("phrase", "mailbox").agg(F.count_if(once).alias("hits"), F.count_if(once & F.col("alone")).alias("only_hits"))
        .groupBy("phrase").agg(F.sum("hits").alias("hits"), F.sum("only_hits").alias("only_hits"), F.count("mailbox").alias("mailboxes"))
    )
    return phrases.select("phrase").join(counted, "phrase", "left").select(
        "phrase", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("hits", "only_hits", "mailboxes")))
