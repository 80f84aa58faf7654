"""mailframe: Spark-native analytics over large mail corpora.

Raw mail records (blob records, tar archives) are decoded and parsed with
built-in Spark expressions into a ``messages`` table (one row per record) and a
``deliveries`` table (one row per message and recipient).  Traffic, reply and
graph analytics are DataFrame functions over those tables, so the same code
runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
