"""Quality rules: plain counts, then a hashed n-gram log-likelihood ratio.

Words and word pairs are hashed into a fixed number of bins.  One multinomial
over the bins is learned from trusted documents, another from the whole
corpus.  A document's value is the mean, over its words and pairs, of the log
ratio of the two; documents under a fixed threshold are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.words import Texts, chunks, ngram_hashes, read_texts, repeats, within_text

#: Number of bins, as a power of two.
BIN_BITS = 16
#: Documents with a lower mean log ratio are rejected.
THRESHOLD = -0.1


def _bins(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bin and text of every word and every pair of words."""
    of, shift = t.word_text(), np.uint64(64 - BIN_BITS)
    pairs = ngram_hashes(t.word_hash, 2)
    whole = of[: len(pairs)] == of[len(of) - len(pairs) :]
    return (np.concatenate([t.word_hash >> shift, pairs[whole] >> shift]).astype(np.int64),
            np.concatenate([of, of[: len(pairs)][whole]]))


def basic_counts(t: Texts) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines and words in repeated triples."""
    blank, symbol = np.zeros(256, bool), np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    symbol[list(b"#*$%&|<>")] = True
    stop = np.flatnonzero(t.data == 10)
    start = np.concatenate([[0], stop[:-1] + 1])
    at = np.searchsorted(t.word_start, np.concatenate([start, [len(t.data)]]))
    spoken = np.diff(at) > 0
    line_text = (np.searchsorted(t.offsets, start, side="right") - 1)[spoken]
    _, again = repeats(within_text(t.hashes(start[spoken], stop[spoken]), line_text))
    of, triples = t.word_text(), ngram_hashes(t.word_hash, 3)
    inner = np.flatnonzero(of[: len(triples)] == of[len(of) - len(triples) :])
    several, _ = repeats(within_text(triples[inner], of[inner]))
    repeated = np.zeros(len(of), bool)
    for k in range(3):
        repeated[inner[several] + k] = True
    return {
        "n_words": t.n_words,
        "word_chars": t.count(~blank[t.data] & (t.data & 0xC0 != 0x80)),
        "n_symbols": t.count(symbol[t.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(t)),
        "n_repeat_words": np.bincount(of[repeated], minlength=len(t)),
    }


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << BIN_BITS), np.int64)
    for batch in batches:
        for part in chunks(batch, "text"):
            bins, of = _bins(read_texts(part.column("text")))
            trusted = part.column("trusted").to_numpy(zero_copy_only=False)[of]
            totals[0] += np.bincount(bins, minlength=totals.shape[1])
            totals[1] += np.bincount(bins[trusted], minlength=totals.shape[1])
    used = np.flatnonzero(totals[0])
    yield pa.record_batch([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bin", "raw", "target"])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of target to corpus probability of every bin.

    The corpus counts cover every text of ``docs(doc_id, text)``; the target
    counts those of all ids in ``trusted``.  The result has a fixed size.
    """
    chosen = trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    # Trusted ids grow with the corpus, so they are merged with the texts and never broadcast.
    marked = docs.select("doc_id", "text").join(chosen.withColumn("trusted", F.lit(True)).hint("merge"), "doc_id", "left")
    counts = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_bins, "bin long, raw long, target long")
        .groupBy("bin").agg(F.sum("raw"), F.sum("target")).collect()
    )
    raw, target = np.full(1 << BIN_BITS, 0.0), np.full(1 << BIN_BITS, 0.0)
    for i, a, b in counts:
        raw[i], target[i] = a, b
    if not target.sum():
        return np.zeros(1 << BIN_BITS)
    # Smoothed towards the corpus, so a bin that neither has says nothing.
    share = (raw + 1) / (raw + 1).sum()
    return np.log((target + 10 * len(raw) * share / 20) / (target.sum() + 10 * len(raw) / 20)) - np.log(share)


def apply_rules(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    Null and empty texts have no words, so they fail the base rules; repeated
    rows are judged alike.  Other columns are ignored.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, log_ratio double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                t = read_texts(part.column("text"))
                counts = basic_counts(t)
                failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
                bins, of = _bins(t)
                value = np.bincount(of, ratios[bins], len(t)) / np.maximum(np.bincount(of, minlength=len(t)), 1)
                yield pa.record_batch(
                    [part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts.values()),
                     pa.array(failed), pa.array(~failed & (value >= threshold)), pa.array(value)],
                    ["doc_id", *counts, "base_failed", "kept", "log_ratio"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document; good, harmless labelled documents are the target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return apply_rules(docs, log_ratios(docs, labels.where("quality = 1 AND toxic = 0")))
