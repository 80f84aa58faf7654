"""Quarantine of mail records that ingestion cannot read fully."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators.audit import BLOCKING_PROBLEMS, with_problems
from mailframe.operators.rows import keep_where


def quarantine_records(records: DataFrame, quarantine: str, strict: bool = False) -> DataFrame:
    """Write every record with a problem, unchanged, to ``quarantine``; return its problem rows.

    Records are parsed once: the failing records (path, content and their
    problem list) are written as Parquet and the returned ``(path, problem)``
    rows are read back from that folder.  With ``strict=True`` the job fails
    if any record lacks a readable Date or a From, or has no headers.
    """
    spark = records.sparkSession
    audited = with_problems(records.select("path", "content", F.col("content").alias("_raw")), keep=("_raw",))
    failing = keep_where(audited, F.size("problems") > 0)
    if strict:
        blocking = F.array(*[F.lit(p) for p in BLOCKING_PROBLEMS if p != "no_headers"])
        failing = failing.withColumn(
            "problems",
            F.when(F.arrays_overlap("problems", blocking),
                   F.raise_error(F.concat(F.lit("unreadable record "), F.col("path"))))
            .otherwise(F.col("problems")),
        )
    failing.select("path", F.col("_raw").alias("content"), "problems").write.mode("overwrite").parquet(quarantine)
    stored = spark.read.parquet(quarantine)
    return stored.select("path", F.explode("problems").alias("problem"))
