"""WARC archives without repeated payloads.

Writing: the headers of all captures are grouped by payload digest; of equal
payloads one capture stays a response, and the others become revisit records
that refer to it.  Reading: revisits are joined to their originals.

Every record is a gzip member of its own, so readers can start at any of them.
Tasks write files under passing names; those of the attempts that Spark accepted
get their final names at the end, so a lost executor leaves no record twice.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.spread import spread_join
from mailframe.session import scratch_path

RECORD_END = "\r\n\r\n"

#: Size at which an archive file is closed and the next one begun.
FILE_BYTES = 32 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of binary data: four characters for every five hex digits."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), *[x for k, (a, n) in enumerate([(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)])
                                           for x in ([F.lit("-")] if k else []) + [F.substring(h, a, n)]], F.lit(">"))


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Mark which captures repeat the payload of another: adds ``original_id``, null for responses.

    ``pages`` has ``page_id``, ``digest`` and ``payload``.  Of equal payloads of
    at least ``least_bytes`` the one with the largest page id is the original;
    rows that repeat that id are originals too.
    """
    headers = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    repeated = headers.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = spread_join(pages, repeated.select("digest", "newest"), "digest", "page_id", "left")
    revisit = ~F.col("page_id").eqNullSafe(F.col("newest")) & (F.octet_length("payload") >= least_bytes)
    return joined.withColumn("original_id", F.when(revisit, F.col("newest"))).drop("newest")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files without repeated payloads.

    A null html is an empty payload and a null url an empty address; line
    breaks in an address are percent-encoded.  Other columns are ignored, and an
    empty table writes no records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    resolved = resolve_revisits(captures, least_bytes)
    url = F.replace(F.replace(F.coalesce(F.col("url"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("original_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original_id"), F.col("digest")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.concat(F.lit("X-Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    records = resolved.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), F.col("block"), F.lit(RECORD_END)).cast("binary").alias("record"))
    _write_files(records, path)


def _write_files(records: DataFrame, path: str) -> None:
    """Write each binary ``record`` as a gzip member, in files of about :data:`FILE_BYTES`."""
    from pyarrow import fs

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(path)
        out, names = None, []
        for batch in batches:
            for record in batch.column(0):
                if out is None:
                    names.append(uuid.uuid4().hex)
                    out = system.open_output_stream(f"{folder}/{names[-1]}.unfinished", compression=None)
                out.write(gzip.compress(record.as_py(), 6, mtime=0))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    system, folder = fs.FileSystem.from_uri(path)
    system.create_dir(folder)
    listed = scratch_path(records.sparkSession, "warc-files")
    records.mapInArrow(write, "name string").write.parquet(listed)
    for row in records.sparkSession.read.schema("name string").parquet(listed).toLocalIterator():
        system.move(f"{folder}/{row.name}.unfinished", f"{folder}/{row.name}.warc.gz")


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in a stream of bytes.

    Raises ``ValueError`` if the stream ends within a record.
    """
    held = bytearray()

    def more(size: int) -> bool:
        while len(held) < size:
            data = next(chunks, None)
            if data is None:
                return False
            held.extend(data)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more(len(held) + 1):
                if held:
                    raise ValueError("archive ends within the header of a record")
                return
        lines = held[:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        if not more(end + 4 + size + 4):
            raise ValueError("archive ends within a record")
        yield headers, bytes(held[end + 4 : end + 4 + size])
        del held[: end + 8 + size]


def _inflate(data: bytes) -> Iterator[bytes]:
    """Unpack gzip data of one or more members, a part at a time; a member that is cut off is an error."""
    at, view = 0, memoryview(data)
    while at < len(view):
        member = zlib.decompressobj(31)
        while not member.eof:
            part = view[at : at + (1 << 16)]
            if not part:
                raise ValueError("archive ends within a gzip member")
            yield member.decompress(part)
            at += len(part) - len(member.unused_data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzipped WARC files: page id, type, ids, digest, address and payload.

    Files are unpacked as a stream, and one that is cut off fails the job.  The payload of a revisit is null;
    ``payload_bytes`` is its own only for responses.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to_id", pa.string()),
                            ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for data in batch.column("content"):
                rows, size = [], 0
                for h, block in parse_records(_inflate(data.as_py())):
                    revisit = h["warc-type"] == "revisit"
                    page = h.get("x-page-id")
                    rows.append({
                        "page_id": int(page) if page else None, "record_type": h["warc-type"], "record_id": h["warc-record-id"],
                        "refers_to_id": h.get("warc-refers-to"), "payload_digest": h["warc-payload-digest"].removeprefix("sha1:"),
                        "url": h["warc-target-uri"], "payload": None if revisit else block.partition(b"\r\n\r\n")[2]})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id long, record_type string, record_id string, refers_to_id string, "
                                  "payload_digest string, url string, payload binary")


def join_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the page id and payload size of the response it refers to.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.
    """
    rows = records.select("page_id", "record_type", "record_id", "refers_to_id", "payload_digest", F.octet_length("payload").cast("long").alias("size"))
    revisits = rows.where("record_type = 'revisit'")
    wanted = revisits.select(F.col("refers_to_id").alias("record_id")).distinct()
    originals = (rows.where("record_type = 'response'").join(wanted, "record_id", "left_semi")
                 .groupBy(F.col("record_id").alias("refers_to_id")).agg(F.max("page_id").alias("refers_to"), F.max("size").alias("original_size")))
    joined = spread_join(rows, originals, "refers_to_id", "page_id", "left")
    return joined.select("page_id", F.coalesce("size", "original_size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to deduplicated archives, read them back and resolve the revisits."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return join_revisits(read_archives(spark, path))
