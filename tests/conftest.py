import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return f"{data_root()}/{sf}"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("mailframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(sql: str, views: dict[str, str]):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for name, path in views.items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()

    return run


def normalize(rows):
    """Order-insensitive, type-normalised form of result rows for comparison."""
    import datetime

    def cell(x):
        if isinstance(x, float):
            return round(x, 9)
        if isinstance(x, datetime.datetime):
            if x.tzinfo is not None:
                x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            return x.isoformat()
        if isinstance(x, (list, tuple)):
            return tuple(cell(y) for y in x)
        if isinstance(x, (bytes, bytearray)):
            return bytes(x)
        return x

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
