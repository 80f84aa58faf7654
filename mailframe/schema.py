"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

#: Blob records as read from a SequenceFile of (name, bytes).
BLOBS = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

#: One parsed row per mail record that has headers.
MESSAGES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("recipients", T.ArrayType(T.StringType(), True), True),
        T.StructField("recipients_count", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
    ]
)

#: The stored delivery table: one row per (message copy, recipient).
DELIVERIES = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("recipient", T.StringType(), True),
        T.StructField("recipients_count", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
    ]
)

#: Landed tar archives, as a binary-file listing returns them.
ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

#: Further columns of deliveries stored by correspondents: the two people of a row in code-point order.
BETWEEN = ("first_person", "second_person")
