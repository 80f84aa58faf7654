"""Mail addresses that are easily taken for each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which addresses are spread before their omissions are listed.
SPREAD = 96


def bare_address(name: str) -> Column:
    """The lower-case address in a sender or recipient, also from ``Pat Doe <pat@x>``; NULL if there is none."""
    inside = f"substring_index({name}, '<', -1)"
    inside = F.when(F.endswith(F.col(name), F.lit(">")) & F.contains(F.col(name), F.lit("<")), F.expr(f"left({inside}, char_length({inside}) - 1)"))
    address = F.lower(F.coalesce(inside, F.col(name)))
    return F.when(F.contains(address, F.lit("@")), address)


def address_messages(deliveries: DataFrame) -> DataFrame:
    """``(address, messages)``: distinct non-NULL ids of the rows that an address sent or received."""
    used = deliveries.select("id", F.explode(F.array(bare_address("sender"), bare_address("recipient"))).alias("address"))
    return used.where("address IS NOT NULL").groupBy("address").agg(F.count_distinct("id").alias("messages"))


def lookalike_addresses(deliveries: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of addresses at most ``distance`` (1 or 2) insertions, deletions or replacements apart.

    The one with fewer messages is said to resemble the other; of equals the
    first in code-point order.  Two such addresses become equal when up to
    ``distance`` characters are left out of either, so addresses meet on what is left
    after every such omission, and no address is compared with all others.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    rest = "concat(left(address, i - 1), substring(address, i + 1, j - i - 1), substring(address, j + 1))"
    omissions = {
        1: "transform(sequence(1, char_length(address)), i -> xxhash64(concat(left(address, i - 1), substring(address, i + 1))))",
        2: f"flatten(transform(sequence(1, char_length(address)), i -> transform(sequence(i + 1, char_length(address) + 1), j -> xxhash64({rest}))))",
    }[distance]
    # With two omissions the second may fall behind the end, which leaves out one character only.
    addresses = address_messages(deliveries)
    # Addresses are few and small, but the omissions of each are not: spread them over tasks first.
    left = addresses.select("address").repartition(SPREAD, "address").select("address", F.explode(F.expr(f"array_distinct(concat(array(xxhash64(address)), {omissions}))")).alias("rest"))
    # An address has hundreds of omissions, which Spark's size estimate leaves out: without the hint it may broadcast them all.
    met = left.join(left.withColumnRenamed("address", "other").hint("merge"), "rest").where("address < other").select("address", "other").distinct()
    near = met.withColumn("distance", F.levenshtein("address", "other", distance)).where("distance >= 0")
    known = near.join(addresses, "address").join(addresses.toDF("other", "other_messages"), "other")
    first = F.col("messages") <= F.col("other_messages")
    return known.select(
        F.when(first, F.col("address")).otherwise(F.col("other")).alias("address"), F.when(first, F.col("other")).otherwise(F.col("address")).alias("resembles"),
        "distance", F.least("messages", "other_messages").alias("address_messages"), F.greatest("messages", "other_messages").alias("resembles_messages"))


LOOKALIKE_ADDRESSES_SQL = """
WITH names AS (SELECT id, unnest([sender, recipient]) AS name FROM stored_deliveries),
bare AS (SELECT id, lower(CASE WHEN name LIKE '%<%' AND name LIKE '%>' THEN regexp_extract(name, '(?s)<([^<]*)>$', 1) ELSE name END) AS address FROM names),
a AS (SELECT address, count(DISTINCT id) AS n FROM bare WHERE contains(address, '@') GROUP BY address)
SELECT x.address AS address, y.address AS resembles, CAST(levenshtein(x.address, y.address) AS INTEGER) AS distance,
       x.n AS address_messages, y.n AS resembles_messages
FROM a x JOIN a y ON (x.n < y.n OR (x.n = y.n AND x.address < y.address)) AND abs(length(x.address) - length(y.address)) <= 2
 AND levenshtein(x.address, y.address) <= 2
"""
