"""Whitening of vectors by spectral divide and conquer.

The orthogonal polar factor of a shifted covariance matrix has eigenvalue 1
where the covariance has eigenvalues above the shift, and -1 elsewhere, so it gives
the projector onto the directions of most spread.  The covariance is compressed
to either side and split again until single directions are left.  Polar factors are
found by dynamically weighted Halley steps, which need a handful of
factorisations each.

Spark sums up the vectors; only matrices of the vectors' own width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size from which on entries count as this size.
LARGEST = 2.0**30


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix without eigenvalue 0."""
    one = np.eye(len(a))
    x = a / np.linalg.norm(a)
    least = max(np.finfo(float).eps, 1 / np.linalg.norm(np.linalg.inv(x)))  # no singular value lies below
    while 1 - least > 1e-15:
        square = least**2
        root = np.cbrt(4 * (1 - square) / square**2)
        first = np.sqrt(1 + root)
        first += np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * first)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, one]))
        x = second / third * x + (first - second / third) / np.sqrt(third) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        least = min(1.0, least * (first + second * square) / (1 + third * square))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors span the eigenvectors above the mean eigenvalue, and their number."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n))
    for nudge in (0, 1e-3, -1e-3, 1e-2, -1e-2):  # away from a shift that is itself an eigenvalue
        try:
            sign = polar_factor(a - (mean + nudge * spread) * np.eye(n))
        except np.linalg.LinAlgError:
            continue
        above = int(round((n + np.trace(sign)) / 2))
        if 0 < above < n and np.abs(sign @ sign - np.eye(n)).max() < 1e-10:
            projector = (np.eye(n) + sign) / 2
            basis = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((n, above)))[0]
            return np.linalg.qr(projector @ basis, mode="complete")[0], above
    return None


def largest_components(a: np.ndarray, k: int) -> np.ndarray:
    """Unit eigenvectors of the ``k`` largest eigenvalues of a symmetric matrix, as columns, largest first.

    Of equal eigenvalues any directions that span their space are returned.
    """
    k, size = min(k, len(a)), np.linalg.norm(a)

    def components(part: np.ndarray, wanted: int) -> np.ndarray:
        n = len(part)
        flat = np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= 4e-16 * n * size
        found = None if n == 1 or flat else _split(part)
        if found is None:
            return np.eye(n)[:, :wanted]
        basis, above = found
        upper, lower = basis[:, :above], basis[:, above:]
        first = upper @ components(upper.T @ part @ upper, min(wanted, above))
        if wanted <= above:
            return first
        return np.hstack([first, lower @ components(lower.T @ part @ lower, wanted - above)])

    return components(a, k) if k else np.zeros((len(a), 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors ``x`` of a batch as rows."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of a matrix that ``part`` makes of the vectors, worked out per partition and added up line by line."""
    values = pa.float64() if kind == "double" else pa.int64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch))
                total = made if total is None else total + made
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(values))], ["line", "v"])

    def add(lines: pa.Table) -> pa.Table:
        v = lines.column("v").combine_chunks()
        return pa.table({"line": lines.column("line")[:1], "v": pa.array([v.flatten().to_numpy().reshape(len(v), -1).sum(axis=0)], pa.list_(values))})

    schema = f"line int, v array<{kind}>"
    return np.array([row.v for row in sorted(rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect())])


@dataclass
class Whitening:
    """Number and sums of the vectors learned from, and their directions of most spread as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    spread: np.ndarray  # variance along each component
    total: float  # variance in all directions

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Each vector's place along the components, in standard deviations."""
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.spread))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``n`` times each vector to the sums, exactly; None where a long can't hold it."""
        away = self.n * x - self.sums
        if float(np.abs(away).max(initial=0)) ** 2 * x.shape[1] >= 2**62:
            away = away.astype(object)
        return [int(d) if d < 2**63 else None for d in (away**2).sum(axis=1)]


def whole_vectors(rows: DataFrame, vector: str | Column) -> DataFrame:
    """``rows`` with ``x``, the whole numbers ``floor(1024 * c) + 100000`` of the entries of a vector.

    Rows whose vector is null, empty or shorter than the longest, or holds null or
    non-finite entries, are dropped.  Entries beyond :data:`LARGEST` count as that.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(sound, F.lit(False)))
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    bound = F.lit(LARGEST)
    whole = F.transform(vector, lambda c: F.floor(F.greatest(-bound, F.least(bound, c.cast("double"))) * 1024).cast("long") + 100000)
    return rows.where(F.size(vector) == width).withColumn("x", whole)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn from all vectors ``x``, arrays of whole numbers of one length; None without any.

    Directions without spread are left out, so there may be fewer components.
    """
    rows = vectors.select("x")
    sums = _total(rows, lambda x: np.hstack([[len(x)], x.sum(axis=0)])[None].astype(np.int64), "long")
    if not len(sums):
        return None
    n, sums = int(sums[0, 0]), sums[0, 1:]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _total(rows, products, "double") / n
    total = float(np.trace(covariance))
    found = largest_components(covariance, components)
    spread = np.einsum("ij,ij->j", found, covariance @ found)
    real = spread > 1e-13 * total
    return Whitening(n, sums, found[:, real], spread[real], total)


def whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        w = np.hstack([np.ones((len(x), 1)), model.whiten(x)])
        return w.T @ w

    if not len(model.spread):
        return 0.0
    sums = _total(vectors.select("x"), products, "double") / model.n
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(len(model.spread))).max())


def whiten_vectors(vectors: DataFrame, model: Whitening, id_column: str = "vec_id") -> DataFrame:
    """``(id, deviation, whitened array<double>)`` of every row with ``x``; the model is broadcast."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                yield pa.record_batch([batch.column("id"), pa.array(shared.value.deviation(x), pa.int64()),
                                       pa.array(list(shared.value.whiten(x)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_column).alias("id"), "x")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 8 directions in which embeddings spread most.

    Returns ``(vec_id, component, n, deviation, whitened, explained,
    identity_error)``, one row per embedding and component.  Embeddings that
    :func:`whole_vectors` drops are absent; repeated ones count each time.
    """
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    error = whitening_error(vectors, model)
    explained = F.array(*(F.lit(float(e)) for e in model.spread / (model.total or 1))).cast("array<double>")
    rows = whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
