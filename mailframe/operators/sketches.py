"""Approximate counts with bounded error, for corpora where exact distinct counting is too costly.

Per-group estimates use HyperLogLog++ (``approx_count_distinct``): one
shuffle of fixed-size partial sketches per group instead of a shuffle of
every distinct (group, id) pair; the corpus-wide count uses a
DataSketches HLL sketch, and the top-k answers a fixed table of them.  ``rsd`` is the target relative standard deviation; for
small groups the sketch is in its sparse/linear-counting range and is close
to exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _rc():
    return F.col("recipients_count")

#: Relative standard deviation for per-group estimates (about 3 KB per group sketch).
GROUP_RSD = 0.02
#: Log2 of the bucket count of the single corpus-wide sketch.
TOTAL_LG_K = 16


def approx_direct_counts(deliveries: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Estimated distinct direct messages per recipient."""
    return (
        deliveries.where(_rc() == 1)
        .groupBy("recipient")
        .agg(F.approx_count_distinct("id", rsd).cast("long").alias("estimate"))
    )


def approx_broadcast_counts(deliveries: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Estimated distinct broadcast messages per sender (NULL senders as one group)."""
    return (
        deliveries.where(_rc() > 1)
        .groupBy("sender")
        .agg(F.approx_count_distinct("id", rsd).cast("long").alias("estimate"))
    )


#: Log2 of the bucket count of the sketches behind the top-k answers (about
#: 0.8% relative standard error, so a 5% bound is about six standard errors away).
TOP_LG_K = 14

#: Cells that names are dealt to by a hash, and how often they are dealt out anew.
CELLS, DEALS = 1 << 16, 2

#: Names that each cell remembers.
NAMES = 3


def heaviest(rows: DataFrame, name: str, k: int, lg_config_k: int = TOP_LG_K, cells: int = CELLS) -> DataFrame:
    """The ``k`` names with the most distinct ``id`` by estimate, in one pass and a fixed amount of memory.

    Names share a fixed number of cells, whatever their own number.  A cell
    sketches the distinct ids of all its names and remembers a few names, drawn
    evenly from its distinct messages, so one that dominates its cell is
    remembered.  A name's estimate is the least of its cells in all deals: too high
    by what shares the cell with it, about a ``cells``-th of all messages.  Returns ``(name, estimate)``.
    """
    def cell(of, deal):
        return F.pmod(F.xxhash64(of, deal), F.lit(cells))

    deals = F.explode(F.sequence(F.lit(1), F.lit(DEALS)))
    drawn = [F.min_by(F.struct(F.col(name).alias("name")), F.xxhash64(name, "id", F.lit(draw))) for draw in range(NAMES)]
    table = (
        rows.select(name, "id", deals.alias("deal")).groupBy("deal", cell(F.col(name), F.col("deal")).alias("cell"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("estimate"), F.array(*drawn).alias("names"))
    )
    known = table.select(F.explode("names").alias("known")).select("known.name").distinct()
    looked_up = known.withColumn("deal", deals).withColumn("cell", cell(F.col("name"), F.col("deal")))
    estimates = looked_up.join(table.select("deal", "cell", "estimate"), ["deal", "cell"]).groupBy("name").agg(F.min("estimate").alias("estimate"))
    return (estimates.select(F.col("name").alias(name), F.col("estimate").cast("long"))
            .orderBy(F.desc("estimate"), F.asc_nulls_first(name)).limit(k))


def approx_top_direct_recipients(deliveries: DataFrame, k: int = 3, lg_config_k: int = TOP_LG_K) -> DataFrame:
    """Heaviest direct-mail recipients by estimated count; see :func:`heaviest`."""
    return heaviest(deliveries.where(_rc() == 1), "recipient", k, lg_config_k)


def approx_top_broadcast_senders(deliveries: DataFrame, k: int = 3, lg_config_k: int = TOP_LG_K) -> DataFrame:
    """Heaviest broadcast senders by estimated count; see :func:`heaviest`."""
    return heaviest(deliveries.where(_rc() > 1), "sender", k, lg_config_k)


def approx_distinct_correspondents(deliveries: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Estimated distinct recipients per (non-NULL) sender over mail with recipients."""
    return (
        deliveries.where(F.col("sender").isNotNull() & (_rc() >= 1))
        .groupBy("sender")
        .agg(F.approx_count_distinct("recipient", rsd).cast("long").alias("estimate"))
    )


def approx_distinct_message_ids(deliveries: DataFrame, lg_config_k: int = TOTAL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL message ids, as one row.

    Uses a DataSketches HLL sketch (``hll_sketch_agg``): its buffer is one
    compact binary value, so a high-precision corpus-wide sketch stays cheap
    to merge (2**16 buckets: relative standard error about 0.4%).
    """
    sketch = F.hll_sketch_agg("id", lg_config_k)
    return deliveries.agg(F.hll_sketch_estimate(sketch).cast("long").alias("messages"))
