"""Running aggregates along time within a key, split so a hot key spreads over many tasks.

A window partitioned by key sorts a whole key in one task; a key holding a
large share of the data would then be one huge task.  Here each key is cut
into time buckets: one window per (key, bucket) computes the running value
inside the bucket, a small window over per-bucket totals carries the running
value of all earlier buckets (one row per bucket of the key), and the two
are combined.  Work spreads over buckets; only the per-bucket totals of a
key meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a time bucket in seconds.
BUCKET_SECONDS = 3600

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(fn: str, inner: Column, carried: Column) -> Column:
    if fn == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))
    # least/greatest skip NULL arguments
    return F.least(inner, carried) if fn == "min" else F.greatest(inner, carried)


def running(events: DataFrame, keys: list[str], secs: str, tie: str, descending: bool,
            aggregates: dict[str, tuple[str, Column]], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add running aggregates over each key's rows in time order, up to and including the row.

    ``aggregates`` maps an output name to ``(function, column)`` with
    function ``sum``, ``min`` or ``max``.  Rows are ordered by ``secs``
    (newest first when ``descending``) and then by ``tie`` ascending.
    """
    bucket = F.floor(F.col(secs) / bucket_seconds)
    staged = events.withColumn("_bucket", bucket)
    for name, (_, column) in aggregates.items():
        staged = staged.withColumn(f"_v_{name}", column)
    time_order = F.desc(secs) if descending else F.asc(secs)
    bucket_order = F.desc("_bucket") if descending else F.asc("_bucket")

    inside = Window.partitionBy(*keys, "_bucket").orderBy(time_order, F.asc(tie)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = staged.select(
        "*", *[_AGG[fn](f"_v_{name}").over(inside).alias(f"_i_{name}") for name, (fn, _) in aggregates.items()]
    )
    totals = staged.groupBy(*keys, "_bucket").agg(
        *[_AGG[fn](f"_v_{name}").alias(f"_t_{name}") for name, (fn, _) in aggregates.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys, "_bucket",
        *[_AGG[fn](f"_t_{name}").over(earlier).alias(f"_c_{name}") for name, (fn, _) in aggregates.items()],
    )
    combined = scanned.join(carried.hint("merge"), [*keys, "_bucket"])
    result = combined.select(
        *events.columns,
        *[_combine(fn, F.col(f"_i_{name}"), F.col(f"_c_{name}")).alias(name) for name, (fn, _) in aggregates.items()],
    )
    return result
