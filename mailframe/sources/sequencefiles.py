"""Block-compressed Hadoop SequenceFiles of (Text name, BytesWritable content).

Packing many small mail files into a few large SequenceFiles keeps later
scans from paying per-file listing and open costs.  SequenceFiles have no
DataFrame reader or writer, so these two functions cross to the RDD API at
the file boundary only; everything around them stays in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.schema import BLOBS

TEXT = "org.apache.hadoop.io.Text"
BYTES = "org.apache.hadoop.io.BytesWritable"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"


def write_sequencefiles(blobs: DataFrame, destination: str, codec: str = DEFAULT_CODEC) -> str:
    """Write ``(path, content)`` rows as block-compressed SequenceFiles under ``destination``.

    The Hadoop output committer publishes the files only when the job
    succeeds, so a rerun after a failure rewrites a clean folder.
    """
    pairs = blobs.select("path", "content").rdd.map(lambda row: (row[0], bytearray(row[1] or b"")))
    pairs.saveAsHadoopFile(
        destination,
        OUTPUT_FORMAT,
        keyClass=TEXT,
        valueClass=BYTES,
        compressionCodecClass=codec,
        conf={
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
            "mapred.output.compression.type": "BLOCK",
        },
    )
    return destination


def read_sequencefiles(spark: SparkSession, location: str) -> DataFrame:
    """Read SequenceFiles of (Text, BytesWritable) as ``(path string, content binary)``."""
    rdd = spark.sparkContext.sequenceFile(location, TEXT, BYTES).map(lambda kv: (kv[0], bytes(kv[1])))
    return spark.createDataFrame(rdd, BLOBS)


def corpus_manifest(blobs: DataFrame) -> DataFrame:
    """Every record name in a packed corpus, duplicates included."""
    return blobs.select("path")
