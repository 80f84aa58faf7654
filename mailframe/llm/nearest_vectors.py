"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension of a block of vectors is a list sorted by value.  The lists are
read in step, from the large end where the query is positive and from the small
end where it is negative.  The products read so far are the known part of a
score.  Two things bound the rest from below and above: an unread value lies
between the last one read and the end of its list; and as a vector comes with its
length, the length of its unread part is known, and no inner product exceeds the
product of both lengths.  Reading stops when few vectors can still be among the
best k, at the latest when the lists end and the bounds meet.  Only the scores of
those vectors are worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Largest numbers of vectors and of queries that are searched together.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048

#: Queries whose bounds are held in memory at once.
SLICE = 256

#: Parts of the lists that have been read when the bounds are compared.
DEPTHS = (0.4, 0.65, 0.8, 0.9, 1.0)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    column = table.column("v").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Best ``k`` of a block for each query: arrays of query index, vector index, score and part of the lists read.

    Higher scores come first, then smaller ids; a query's own id is left out.
    """
    n, width = vectors.shape
    largest = width * max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0)) ** 2
    # Sums of whole numbers below 2**53 are exact as floats, and much faster.
    kind, slack = (np.float64, 1e-12 * largest) if largest < 1 << 53 else (np.int64, 1e-6 * largest)
    exact, exact_queries = vectors.astype(kind), queries.astype(kind)
    lists, squares = np.sort(vectors, axis=0), vectors**2  # each column is read from either end
    open_queries, found = np.arange(len(query_ids)), []
    for depth in DEPTHS:
        read = max(1, int(n * depth)) if n else 0
        if not read or not len(open_queries):
            break
        from_top, from_bottom = vectors >= lists[n - read], vectors <= lists[read - 1]
        seen = [(side.T.astype(float), (vectors * side).T, (squares * side).T, (~side * last).T, (~side * end).T)
                for side, last, end in ((from_top, lists[n - read], lists[0]), (from_bottom, lists[read - 1], lists[-1]))]
        still_open = []
        for at in range(0, len(open_queries), SLICE):
            some = open_queries[at : at + SLICE]
            asked = queries[some]
            known, most, fewest = 0.0, 0.0, 0.0
            query_rest, vector_rest = (asked**2).sum(1)[:, None], squares.sum(1)[None]
            for sign, (there, values, squared, last, end) in zip((asked > 0, asked < 0), seen):
                known = known + (asked * sign) @ values
                most, fewest = most + (asked * sign) @ last, fewest + (asked * sign) @ end
                query_rest = query_rest - (asked**2 * sign) @ there
                vector_rest = vector_rest - sign.astype(float) @ squared
            product = np.sqrt(np.maximum(query_rest, 0) * np.maximum(vector_rest, 0))
            own = query_ids[some][:, None] == ids
            lower = np.where(own, -np.inf, known + np.maximum(fewest, -product) - slack)
            upper = known + np.minimum(most, product) + slack
            least = np.partition(lower, max(0, n - k), axis=1)[:, max(0, n - k)]
            rivals = (upper >= least[:, None]) & ~own
            done = (rivals.sum(axis=1) <= max(4 * k, n // 20)) | (depth == DEPTHS[-1])
            for row in np.flatnonzero(done):
                among = np.flatnonzero(rivals[row])
                score = (exact[among] @ exact_queries[some[row]]).astype(np.int64)
                best = np.lexsort((ids[among], -score))[:k]
                found.append((np.full(len(best), some[row]), among[best], score[best], np.full(len(best), depth)))
            still_open.append(some[~done])
        open_queries = np.concatenate(still_open)
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to smaller ids.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers without
    nulls.  Rows whose id or array is null take no part, and other columns are
    ignored.  Returns ``(query_id, rank, vec_id, score)``, with fewer ranks if
    there are fewer vectors.  Rows are dealt out in blocks, and every block of
    queries meets every block of vectors.
    """
    vectors, queries = (rows.select("vec_id", "v").dropna() for rows in (vectors, queries))
    counts = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    n_queries, widest = queries.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    vector_blocks, query_blocks = max(1, -(-counts[0] // BLOCK_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    width = max(counts[1] or 0, widest or 0)

    def blocks(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.select("vec_id", "v", F.pmod(F.xxhash64("vec_id", "v"), F.lit(own_blocks)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        query_ids, ids = asked.column("vec_id").to_numpy(), there.column("vec_id").to_numpy()
        q, x, score, _ = search_block(_matrix(asked, width), query_ids, _matrix(there, width), ids, k)
        return pa.table({"query_id": pa.array(query_ids[q], pa.int64()), "vec_id": pa.array(ids[x], pa.int64()), "score": pa.array(score, pa.int64())})

    keys = ["query_block", "vector_block"]
    best = (
        blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
        .cogroup(blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding, the 5 others with the highest inner product.

    Components become ``floor(256 * x)``.  Vectors that are null or hold null or
    non-finite components take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return top_inner_products(whole, whole.where("vec_id % 50 = 0"))
