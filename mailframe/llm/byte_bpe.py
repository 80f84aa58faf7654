"""Byte-level byte-pair encoding and decoding with a given vocabulary of ranks.

A token sequence is the byte-pair encoding of its bytes exactly when every two
neighbouring tokens are compatible, that is when encoding the bytes of the two
gives just these two.  So a piece of text is encoded by taking the longest
token at each place, found with an Aho-Corasick automaton over the bytes
written as Latin-1, and stepping back to shorter tokens where neighbours don't
fit.  A place that leads nowhere is never tried again, so the time is linear.
Compatibility is remembered for each pair, and the ids of each piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.words import chunks

#: How a text is split before encoding; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts whose characters all lie below U+0100, where naming the letters,
#: numbers and blanks is faster than asking for their kind.
LATIN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
    "| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    "| ?[^\t-\r \x85\xa0A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+"
    "|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)

#: Remembered pieces and pairs are forgotten beyond this number, to bound memory.
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pieces(dict):
    """Ids of pieces as bytes, encoded when they are first asked for."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        packed = self.encoder.packed
        ids = b"".join([packed[i] for i in self.encoder.encode_piece(piece.encode().decode("latin-1"))])
        if len(piece) <= 50:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes strings; built from ranks that must hold all single bytes.

    Only the ranks travel to other processes, which build the rest at first use.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.automaton = None

    def __getstate__(self):
        return self.ranks

    def __setstate__(self, ranks):
        self.__init__(ranks)

    def _build(self) -> None:
        import ahocorasick
        import regex

        self.split = regex.compile(SPLIT_PATTERN)
        self.split_latin = re.compile(LATIN_PATTERN)
        self.bytes_of = [b""] * (max(self.ranks.values()) + 1)
        self.shorter: list[int | None] = [None] * len(self.bytes_of)
        self.pieces = _Pieces(self)
        self.pairs: dict[int, bool] = {}
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = token
            automaton.add_word(token.decode("latin-1"), rank)
            self.shorter[rank] = next((self.ranks[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ranks), None)
        self.sizes = [len(token) for token in self.bytes_of]
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.bytes_of))]
        automaton.make_automaton()
        self.automaton = automaton

    def merged(self, data: bytes) -> list[int]:
        """Encoding by merging the lowest-ranked pair again and again; for short runs of bytes."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are next to each other; left -1: whether one does on its own."""
        ids = [right] if left < 0 else [left, right]
        return self.merged(b"".join([self.bytes_of[i] for i in ids])) == ids

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as the Latin-1 reading of its bytes."""
        pairs, sizes, shorter, longest = self.pairs, self.sizes, self.shorter, self.automaton.iter_long
        tokens: list[int] = []
        dead, at, end, last = set(), 0, len(piece), -1
        matches = longest(piece)
        token = next(matches)[1]
        while True:
            stop = at + sizes[token]
            fits = stop not in dead
            if fits:
                fits = pairs.get(last << 32 | token)
                if fits is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[last << 32 | token] = self.compatible(last, token)
            if fits:
                tokens.append(token)
                if stop == end:
                    return tokens
                at, last = stop, token
                if matches is None:
                    matches = longest(piece, at)
                token = next(matches)[1]  # goes on where the last longest match ended
                continue
            matches, token = None, shorter[token]
            while token is None:  # nothing fits here: take back the last token
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
                last = tokens[-1] if tokens else -1
                token = shorter[token]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.automaton is None:
            self._build()
        try:
            text.encode("latin-1")
            split = self.split_latin
        except UnicodeEncodeError:
            split = self.split
        # A very long text is split bit by bit.
        pieces = split.findall(text) if len(text) < 1 << 20 else (m[0] for m in split.finditer(text))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> bytes:
        if self.automaton is None:
            self._build()
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """``(id, ids array<int>)`` of the ``text`` of every row; null and empty texts have no ids.

    The vocabulary, of fixed size, is broadcast.  Repeated rows are encoded
    alike, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                ids = [encoder.encode(t.decode("utf-8", "replace")) if t else b"" for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded binary)`` of rows with ``ids``; null ids decode to nothing.

    The checksum is of the ids as little-endian unsigned 32-bit integers.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                rows = [np.zeros(0, "<u4") if not x.is_valid else x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in part.column("ids")]
                yield pa.record_batch(
                    [part.column(0), pa.array([len(r) for r in rows], pa.int64()),
                     pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in rows], pa.string()),
                     pa.array([shared.value.decode(r) for r in rows], pa.binary())],
                    ["id", "n_tokens", "ids_sha256", "decoded"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, n_tokens long, ids_sha256 string, decoded binary").withColumnRenamed("id", id_column)


def checked_tokens(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Encode every ``text`` and decode its ids again, in one pass with one encoder per task.

    Returns ``(id, n_tokens, ids_sha256, decoded_sha256)``, with checksums like
    those of :func:`decode_documents`; ``keep_ids`` adds the ids.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if keep_ids else [])]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                ids = [encoder.encode(t.as_py().decode("utf-8", "replace")) if t.is_valid else b"" for t in part.column("text").cast(pa.binary())]
                back = [hashlib.sha256(encoder.decode(np.frombuffer(i, "<u4"))).hexdigest() for i in ids]
                columns = [part.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                           pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()), pa.array(back, pa.string())]
                if keep_ids:
                    offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                yield pa.record_batch(columns, names)

    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return rows.mapInArrow(check, schema).withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document: see :func:`checked_tokens`.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return checked_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
