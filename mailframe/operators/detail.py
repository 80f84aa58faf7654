"""Reply pairs among raw records, carrying each record's path and recipient set.

Input rows are delivery rows exploded from a ``messages`` table, with the
record ``path`` and the full ``recipients_list`` carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators.replies import PAIR_COLUMNS, closest_pairs, expand_weights, join_pairs, pair_sides, top_k_weighted, weighted_reply_pairs

_WITH_PATH = (*PAIR_COLUMNS, "path")


def reply_pairs_detail(deliveries: DataFrame) -> DataFrame:
    """Every reply pair with the original's and the reply's record paths."""
    pairs = expand_weights(weighted_reply_pairs(deliveries, _WITH_PATH))
    return pairs.select(
        F.col("o_path").alias("path"),
        F.col("r_path").alias("response_path"),
        F.col("o_id").alias("id"),
        F.col("r_id").alias("response_id"),
        F.col("o_sender").alias("sender"),
        F.col("r_sender").alias("response_sender"),
        "response_time",
    )


def fastest_responses_detail(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` fastest reply pairs with both senders, recipient sets and record paths.

    A message to many people has its whole recipient set on each of its rows, so
    the pairs are found without the sets, and only their records are read again with them.
    """
    first = closest_pairs(deliveries, k, _WITH_PATH).orderBy("response_time", "o_path", "r_path").limit(k)
    paths = first.select(F.explode(F.array("o_path", "r_path")).alias("found")).distinct()
    records = deliveries.join(F.broadcast(paths), F.col("path").eqNullSafe(F.col("found")), "left_semi")
    pairs = join_pairs(*pair_sides(records, (*_WITH_PATH, "recipients_list"))).select(
        F.col("o_id").alias("id"),
        F.col("o_subject").alias("original_subject"),
        F.col("r_subject").alias("response_subject"),
        F.col("o_sender").alias("sender"),
        F.col("o_recipients_list").alias("recipients"),
        F.col("r_sender").alias("response_sender"),
        F.col("r_recipients_list").alias("response_recipients"),
        "response_time",
        F.col("o_path").alias("path"),
        F.col("r_path").alias("response_path"),
        "w",
    )
    order = [F.asc("response_time"), F.asc_nulls_first("path"), F.asc_nulls_first("response_path")]
    columns = ("id", "original_subject", "response_subject", "sender", "recipients", "response_sender",
               "response_recipients", "response_time", "path", "response_path")
    return top_k_weighted(pairs, order, k, columns)
