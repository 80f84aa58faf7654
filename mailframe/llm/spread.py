"""Whole rows as one column, and joins to one row per key where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are dealt to.
SPREAD = 16


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that no name of theirs can clash with a column added to them."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in df.columns))


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns; those that hold maps or variants, which Spark does not hash, count by their JSON text."""
    parts = []
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name.replace('`', '``')}`"), field.dataType.simpleString()
        parts.append(F.to_json(F.struct(column)) if "map<" in kind or "variant" in kind else column)
    return F.xxhash64(*parts)


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``many`` to ``one`` on ``key``, dealing the rows of each key out by a hash of ``by``.

    ``one`` has at most one row per key and is copied :data:`SPREAD` times, so
    it should hold only the keys that matter.  ``how`` is inner or left.
    """
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    copies = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
