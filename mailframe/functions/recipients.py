"""Column functions for recipient lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailframe.functions.text import strip_whitespace


def recipient_set(*headers: Column) -> Column:
    """Distinct recipients of a message from one or more header values.

    Every comma splits (so ``Doe, Pat`` gives two tokens and a trailing comma
    adds ``''``); each token is stripped; absent or empty headers add nothing.
    The result is sorted by code point.
    """
    parts = [
        F.when(h.isNotNull() & (h != F.lit("")), F.split(h, ",")).otherwise(
            F.array().cast("array<string>")
        )
        for h in headers
    ]
    tokens = F.transform(F.flatten(F.array(*parts)), lambda t: strip_whitespace(t))
    return F.array_sort(F.array_distinct(tokens))
