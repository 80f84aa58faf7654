"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written before the next one reads it.  All but the last keep the columns of
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import byte_bpe, line_dedup, near_duplicates, quality_classifier, source_mixing
from mailframe.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_classifier.fit_quality(docs, labels)
    return docs.where(model.column("text") >= quality_classifier.THRESHOLD)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in the order of the source mix."""
    return source_mixing.in_mixed_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of the text they decode to.

    Rows are written in the order of the source mix.  Readers may take files in
    another order, so ``mix_position`` is worked out again from the rows and kept.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    mixed = source_mixing.in_mixed_order(docs, keep_position=True).select(F.struct("doc_id", "mix_position").alias("row"), "text")
    tokens = byte_bpe.checked_tokens(mixed, ranks, "row", keep_ids=True)
    return tokens.select("row.doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256", "row.mix_position")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    path = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
