"""Pickled row dictionaries: the interchange format of earlier Python ingestion jobs.

Earlier jobs stored parsed delivery rows with ``saveAsPickleFile`` as one
dictionary per row.  These functions read such files into a DataFrame bound
to the delivery schema by key name (whatever order the keys were written
in), and write DataFrames back in the same form for consumers that still
expect it.  Unpickling runs arbitrary code, so read only trusted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.schema import DELIVERIES


def read_pickled_rows(spark: SparkSession, location: str, schema=DELIVERIES) -> DataFrame:
    """Read pickled dictionaries (or dict-like rows) from ``location`` bound to ``schema`` by name."""
    names = schema.fieldNames()
    rows = spark.sparkContext.pickleFile(location).map(lambda d: tuple(d.get(n) for n in names))
    return spark.createDataFrame(rows, schema)


def write_pickled_rows(df: DataFrame, location: str, batch_size: int = 10) -> str:
    """Write each row as a pickled dictionary keyed by column name; instants are kept in UTC."""
    def entry(row):
        from datetime import datetime, timezone

        return {k: v.astimezone(timezone.utc) if isinstance(v, datetime) else v for k, v in row.asDict().items()}

    df.rdd.map(entry).saveAsPickleFile(location, batch_size)
    return location
