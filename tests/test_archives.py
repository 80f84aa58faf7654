"""Archives and SequenceFiles: round trips over archives the tests build themselves."""

import io
import tarfile

import pytest
from pyspark.sql import functions as F
from mailframe.sources.sequencefiles import read_sequencefiles, write_sequencefiles

from tests.mail_samples import golden_records

SUFFIX_MODES = {".tar": "w", ".tar.gz": "w:gz", ".tgz": "w:gz", ".tar.bz2": "w:bz2", ".tbz2": "w:bz2"}


def build_archive(mode: str, members) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode=mode) as tf:
        for name, data in members:
            if data is None:
                info = tarfile.TarInfo(name)
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            else:
                info = tarfile.TarInfo(name)
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def members():
    out = [("maildir/test", None), ("maildir/test/inbox", None)]
    out += golden_records()[:4]
    out += [("maildir/test/inbox/Empty File.", b""), ("maildir/test/inbox/ünï code.", b"x,y\n1,2\n")]
    out += [golden_records()[0]]  # the same member name stored twice
    return out


def archives_df(spark, contents):
    rows = [(f"file:/landing/a{i}{suffix}", len(data), data) for i, (suffix, data) in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, length long, content binary").withColumn(
        "modification_time", F.current_timestamp()
    )


def test_sequencefile_round_trip_is_block_compressed(spark, scratch):
    import glob

    blobs = spark.createDataFrame(golden_records() + [("empty.", b"")], "path string, content binary")
    write_sequencefiles(blobs, f"{scratch}/seq")
    back = read_sequencefiles(spark, f"{scratch}/seq")
    assert sorted((r.path, bytes(r.content)) for r in back.collect()) == sorted(
        (p, bytes(c)) for p, c in golden_records() + [("empty.", b"")]
    )
    part = sorted(glob.glob(f"{scratch}/seq/part-*"))[0]
    header = open(part, "rb").read(200)
    assert header[:3] == b"SEQ"
    key = b"org.apache.hadoop.io.Text"
    value = b"org.apache.hadoop.io.BytesWritable"
    pos = header.index(value) + len(value)
    assert header.index(key) < pos
    assert header[pos] == 1 and header[pos + 1] == 1  # compressed, block-compressed
