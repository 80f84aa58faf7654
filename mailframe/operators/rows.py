"""Row selection on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, evaluating it once per row.

    A plain ``where`` on a column derived by parsing is pushed below the
    projection that computes it, and Catalyst then inlines the whole parsing
    chain into the predicate: every record is parsed twice and the inlined
    predicate is far slower than the projection.  Selecting through a
    generator (each kept row yields one element, each dropped row none) keeps
    the predicate above the projection, on the computed column.
    """
    marker = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(marker).alias("_kept")).drop("_kept")
