"""Hand over the mail that an inquiry asks for: a numbered list, and the files in volumes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions.headers import mail_body
from mailframe.operators.copies import COPY_KEYS, message_copies
from mailframe.operators.search import words_of
from mailframe.session import scratch_path


def matching_messages(records: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """Messages of which a copy holds all ``words``, with that copy's file.

    Of several such copies the one with the smallest path, then digest, is
    taken.  ``copies`` and ``mailboxes`` cover all copies of the message.
    """
    wanted = list(dict.fromkeys(w.lower() for w in words))
    if not wanted:
        raise ValueError("a search needs at least one word")
    spark, path = records.sparkSession, scratch_path(records.sparkSession, "review-copies")
    copies = message_copies(records.withColumn("body", mail_body("content")), keep=("content", "body"))
    said = copies.withColumn("words", F.array_distinct(F.concat(words_of("subject"), words_of("body"))))
    found = reduce(and_, (F.array_contains("words", w) for w in wanted))
    # Archives are expanded once; only files that may be handed over are stored with their content.
    said.select(*COPY_KEYS, "path", "digest", "mailbox", F.when(found, F.col("content")).alias("file")).write.parquet(path)
    copies = spark.read.parquet(path)
    chosen = F.min(F.when(F.col("file").isNotNull(), F.struct("path", "digest"))).alias("chosen")
    messages = copies.groupBy(*COPY_KEYS).agg(chosen, F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("mailbox")).alias("mailboxes"))
    files = copies.where("file IS NOT NULL").select("path", F.col("digest").alias("sha256"), "file").dropDuplicates(["path", "sha256"])
    return (messages.where("chosen IS NOT NULL").select("chosen.path", F.col("chosen.digest").alias("sha256"), "date", "sender", "subject", "copies", "mailboxes")
            .join(files, ["path", "sha256"]))


def number_rows(rows: DataFrame, order: list, location: str) -> DataFrame:
    """Store ``rows`` sorted by ``order`` and give them a ``number`` from 1 without gaps.

    Ranges of rows are sorted in tasks of their own; only their sizes are added up in one.
    """
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(location)
    stored = rows.sparkSession.read.parquet(location).withColumn("range", F.shiftright("place", 33))
    sizes = stored.groupBy("range").agg(F.count(F.lit(1)).alias("n")).groupBy().agg(F.collect_list(F.struct("range", "n")).alias("sizes"))
    starts = sizes.select(F.explode("sizes").alias("own"), "sizes").select(
        "own.range", F.aggregate(F.filter("sizes", lambda s: s["range"] < F.col("own.range")), F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("before"))
    return stored.join(starts, "range").withColumn("number", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("range", "before", "place")


def write_volumes(files: DataFrame, location: str) -> DataFrame:
    """Write ``files(volume, number, file)`` as gzip tar archives, one per volume, each file named by its number.

    Returns ``(volume, files)``.  A task streams its volumes one file at a time,
    and a volume gets its name when it is whole, so a lost task leaves none half written.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip
        import io
        import tarfile
        import uuid
        from itertools import groupby

        from pyarrow import fs

        system, folder = fs.FileSystem.from_uri(location)
        rows = ((v.as_py(), n.as_py(), f.as_py()) for batch in batches for v, n, f in zip(*(batch.column(c) for c in ("volume", "number", "file"))))
        for volume, members in groupby(rows, key=lambda row: row[0]):
            name, count = f"{folder}/volume-{volume:06d}.tar.gz", 0
            unfinished = f"{name}.{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished, compression=None) as out, gzip.GzipFile("", "wb", fileobj=out, mtime=0) as packed, \
                    tarfile.open(fileobj=packed, mode="w|") as archive:
                for _, number, file in members:
                    entry = tarfile.TarInfo(f"{number:09d}.eml")
                    entry.size = len(file)
                    archive.addfile(entry, io.BytesIO(file))
                    count += 1
            system.move(unfinished, name)
            yield pa.RecordBatch.from_pydict({"volume": [volume], "files": [count]})

    from pyarrow import fs

    system, folder = fs.FileSystem.from_uri(location)
    system.create_dir(folder)
    ordered = files.select("volume", "number", "file").repartition("volume").sortWithinPartitions("volume", "number")
    return ordered.mapInArrow(write, "volume long, files long")


def review_export(records: DataFrame, location: str, words: tuple[str, ...], volume_size: int = 100) -> DataFrame:
    """Every message that mentions all ``words``, once, numbered by date; its original file goes into a volume.

    ``{location}/volumes`` has the archives, ``{location}/manifest`` the returned
    rows and ``{location}/written`` the number of files in each volume.  Undated
    messages come last.
    """
    spark = records.sparkSession
    order = [F.asc_nulls_last("date"), F.asc("path"), F.asc("sha256")]
    numbered = number_rows(matching_messages(records, words), order, scratch_path(spark, "review-order"))
    numbered = numbered.withColumn("volume", F.floor((F.col("number") - 1) / volume_size) + 1)
    write_volumes(numbered, f"{location}/volumes").write.parquet(f"{location}/written")
    numbered.select("number", "volume", "path", "date", "sender", "subject", "copies", "mailboxes", "sha256").write.parquet(f"{location}/manifest")
    return spark.read.parquet(f"{location}/manifest")
