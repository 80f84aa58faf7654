"""Words, lines and their hashes for whole batches of texts, computed on byte arrays.

Words are runs of anything but blanks (``[^\\x20\\x09-\\x0D]+``).  The blanks are
single bytes in UTF-8, so words are found on the bytes without decoding.  Every
word and line gets a 64-bit hash of its bytes; equal hashes are taken for equal
strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20

#: An odd multiplier and its inverse modulo 2**64, for hashes of runs of bytes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words; entry i covers words i to i + n - 1."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(3) + words[k : k + size])
    return out


@dataclass
class Texts:
    """A chunk of texts: their bytes, each text followed by a line feed, and their words."""

    data: np.ndarray  # bytes
    offsets: np.ndarray  # where each text starts in data, and the end
    word_start: np.ndarray
    word_stop: np.ndarray
    word_hash: np.ndarray
    first_word: np.ndarray  # index of each text's first word, and the number of words
    running: np.ndarray  # running sums for hashes of any run of bytes

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def word_text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _run_hashes(self.running, start, stop)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[self.offsets])


def _run_hashes(running: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    shift = np.full(len(running), INVERSE, np.uint64)
    shift[0] = 1
    return mix((running[stop] - running[start]) * np.cumprod(shift)[start])


def read_texts(column: pa.Array, lower: bool = False) -> Texts:
    """Find and hash the words of a column of strings; null counts as empty.

    ``lower`` turns the letters A-Z into a-z first.
    """
    raw = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False) + 1)]).astype(np.int64)
    data = np.frombuffer(b"\n".join(raw.to_pylist()) + b"\n", np.uint8)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    inside = np.concatenate([[False], ~blank[data]])  # each text ends in a line feed
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    power = np.full(len(data), BASE, np.uint64)
    power[:1] = 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(power), out=running[1:])
    return Texts(data, offsets, start, stop, _run_hashes(running, start, stop),
                 np.searchsorted(start, offsets), running)


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about :data:`CHUNK_BYTES` of text each."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it is found more than once, and whether it was found before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return several, later


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
