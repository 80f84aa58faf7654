"""Bucketed running aggregates against a direct computation."""

import random

import pytest
from pyspark.sql import functions as F

from mailframe.operators.scans import running


@pytest.mark.parametrize("descending", [False, True])
def test_running_matches_direct_scan(spark, descending):
    rng = random.Random(7)
    # As in the reply scans: rows of kind 1 carry values, rows of kind 0 ask for
    # the aggregate over rows strictly earlier in scan order.
    rows = []
    for _ in range(600):
        kind = rng.randint(0, 1)
        rows.append((rng.choice("abc"), rng.randint(0, 500), kind, rng.choice([None, rng.randint(-5, 9)]) if kind else None))
    df = spark.createDataFrame(rows, "k string, secs long, kind int, v long").withColumn("row", F.monotonically_increasing_id())
    got = running(df, ["k"], "secs", "kind", descending,
                  {"total": ("sum", F.col("v")), "low": ("min", F.col("v")), "high": ("max", F.col("v"))},
                  bucket_seconds=37)
    result = {r.row: (r.total, r.low, r.high) for r in got.collect()}
    base = df.collect()
    for r in base:
        if r.kind == 1:
            continue

        def before(o):
            if o.k != r.k:
                return False
            return o.secs > r.secs if descending else o.secs < r.secs
        values = [o.v for o in base if before(o) and o.v is not None]
        expected = (sum(values), min(values) if values else None, max(values) if values else None)
        assert result[r.row] == expected
