"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics (length, word shape, symbols,
repetition), transformed so that they spread evenly.  Either class gets a
Gaussian over them whose covariance is shrunk towards the pooled one and its
diagonal.  The score is the logistic of the difference of the log densities,
from Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.words import chunks, ngram_hashes, read_texts, repeats, within_text

FEATURES = ("length", "word_length", "capitals", "symbols", "marks", "digits", "line_feeds",
            "known_words", "echoes", "repeated_words", "bare_symbols")

#: From this score on a text counts as good.
THRESHOLD = 0.3


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; null counts as empty."""
    t = read_texts(column)
    # Every text counts as 100 bytes and 20 words longer: a few odd signs in a short text say little.
    size, of = np.diff(t.offsets) + 99, t.word_text()

    def share(characters: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(characters)] = True
        return np.arcsin(np.sqrt(t.count(table[t.data]) / size))

    def word_share(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.bincount(at[mask], minlength=len(t)) / (t.n_words + 20)))

    _, again = repeats(within_text(t.word_hash, of))
    echo = np.concatenate([[False], (t.word_hash[1:] == t.word_hash[:-1]) & (of[1:] == of[:-1])])[: len(of)]
    triples = ngram_hashes(t.word_hash, 3)
    whole = of[: len(triples)] == of[len(of) - len(triples) :]
    _, phrase = repeats(within_text(triples, of[: len(triples)]))
    letters = np.zeros(256, bool)
    letters[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    wordlike = np.concatenate([[0], np.cumsum(letters[t.data], dtype=np.int64)])
    bare = wordlike[t.word_stop] == wordlike[t.word_start]
    line_feeds = np.arcsin(np.sqrt(np.maximum(0, t.count(t.data == 10) - 1) / size))
    return np.column_stack([
        np.log1p(t.n_words), np.log1p(np.bincount(of, t.word_stop - t.word_start, len(t)) / np.maximum(t.n_words, 1)),
        share(bytes(range(65, 91))), share(b"#*$%&|<>{}[]\\^~_=+@"), share(b"!?"), share(b"0123456789"), line_feeds,
        word_share(again, of), word_share(echo, of), word_share(phrase & whole, of[: len(triples)]), word_share(bare, of),
    ]).astype(float)


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors of the covariances, and log weights, for labels 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        logs = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def column(self, text: str | Column) -> Column:
        """The score of a text column."""
        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                parts = [self.score(text_statistics(c.column(0))) for c in chunks(pa.record_batch([texts], ["text"]), "text")]
                yield pa.array(np.concatenate(parts or [[]]), pa.float64())

        return quality_score(text)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and products of the statistics of a part of the rows, by label."""
    total = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        x = np.column_stack([np.ones(batch.num_rows), np.array(batch.column("x").to_pylist()).reshape(-1, len(FEATURES))])
        y = batch.column("label").to_numpy()
        for k in (0, 1):
            total[k] += x[y == k].T @ x[y == k]
    index = np.arange(total.size)
    yield pa.record_batch([pa.array(index), pa.array(total.ravel())], ["i", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 0 or 1.

    Every labelled row counts.  Only sums of products per class reach the
    driver, whatever the number of rows.  Rows without an id or with another
    label are left out; a row labelled twice counts twice.  A class without
    rows gets the pooled shape; without any labels every text scores 0.5.
    ``shrinkage`` is the weight of the pooled covariance, and again of its
    diagonal.
    """
    @F.arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [row for c in chunks(pa.record_batch([texts], ["text"]), "text") for row in text_statistics(c.column(0))]
            yield pa.array(rows, pa.list_(pa.float64()))

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = docs.select("doc_id", statistics("text").alias("x")).join(known, "doc_id").select("x", "label")
    sums = rows.mapInArrow(_moments, "i long, value double").groupBy("i").agg(F.sum("value")).collect()
    d = len(FEATURES)
    total = np.zeros(2 * (d + 1) ** 2)
    for i, value in sums:
        total[i] = value
    total = total.reshape(2, d + 1, d + 1)
    n = total[:, 0, 0]
    if not n.sum():
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    means = np.where(n[:, None] > 0, total[:, 0, 1:] / np.maximum(n, 1)[:, None], total[:, 0, 1:].sum(axis=0) / n.sum())
    scatter = np.array([t[1:, 1:] - k * np.outer(m, m) for t, k, m in zip(total, n, means)])
    pooled = scatter.sum(axis=0) / n.sum() + 1e-4 * np.eye(d)
    factors, offsets = [], []
    for k in (0, 1):
        own = scatter[k] / n[k] if n[k] else pooled
        cov = (1 - shrinkage) * own + shrinkage * pooled
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov))
        chol = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(chol))
        offsets.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(chol)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def held_out(doc_id: str, parts: int) -> Column:
    """Whether a row is kept away from learning, by a checksum of its id; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality(docs.where(~held_out("doc_id", 5)), labels.where(~held_out("doc_id", 5)))
    scored = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
