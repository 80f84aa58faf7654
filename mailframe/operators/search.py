"""Word search over mail: an index stored once, and searches that read the index instead of the mail.

The index has two tables.  ``records`` has a row per mail record with its path,
subject and number of words; ``postings`` says how often a record holds a word
and is sorted by word, so a search reads only the row groups of its own words.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.functions.headers import mail_body
from mailframe.operators.parse import extract_headers

#: Runs of letters and digits.
WORD_PATTERN = "[\\p{L}\\p{N}]+"


def words_of(text: Column | str) -> Column:
    """The words of a text in lower case; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)), F.lower)


def build_word_index(records: DataFrame, location: str) -> None:
    """Index the words of the subject and body of every ``(path, content)`` record with headers."""
    spark = records.sparkSession
    headers = extract_headers(records.withColumn("body", mail_body("content")), keep=("body",))
    texts = headers.select("path", "subject", F.concat(words_of("subject"), words_of("body")).alias("words"))
    # Numbers are final once written; searches do not read the column of words.
    (texts.select(F.monotonically_increasing_id().alias("record"), "path", "subject", F.size("words").alias("length"), "words")
     .write.parquet(f"{location}/records"))
    postings = (
        spark.read.parquet(f"{location}/records").select("record", F.explode("words").alias("word"))
        .groupBy("word", "record").agg(F.count(F.lit(1)).alias("times"))
    )
    postings.repartitionByRange("word", "record").sortWithinPartitions("word", "record").write.parquet(f"{location}/postings")


def search_index(spark: SparkSession, location: str, words: tuple[str, ...]) -> DataFrame:
    """Records that hold all ``words``, in any case, with their BM25 score: ``(path, subject, score)``.

    Only whole words match.  Repeated records are found each time.
    """
    wanted = list(dict.fromkeys(w.lower() for w in words))
    if not wanted:
        raise ValueError("a search needs at least one word")
    records = spark.read.parquet(f"{location}/records").select("record", "path", "subject", "length")
    postings = spark.read.parquet(f"{location}/postings").where(F.col("word").isin(wanted))
    columns = [f"times_{k}" for k in range(len(wanted))]
    hits = postings.groupBy("record").agg(
        *(F.max(F.when(F.col("word") == w, F.col("times"))).alias(c) for w, c in zip(wanted, columns)))
    total, mean_length = records.agg(F.count(F.lit(1)), F.avg("length")).first()
    holders = hits.agg(*(F.count(c) for c in columns)).first()
    length_share = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean_length or 1.0))
    score = reduce(add, (
        F.lit(math.log(1 + (total - d + 0.5) / (d + 0.5)) * 2.2) * F.col(c) / (F.col(c) + length_share)
        for c, d in zip(columns, holders)))
    return hits.dropna(subset=columns).join(records, "record").select("path", "subject", score.alias("score"))
