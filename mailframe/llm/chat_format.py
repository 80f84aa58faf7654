"""Conversations as training text, assembled column by column.

A turn becomes ``[INST]role[/INST]text</s>``.  Control strings inside roles and
texts get a backslash after their first character (one more, if they have some
already), so a text can never open or close a turn, and reading it back gives
the text as it was.  The output of many turns is one array of bytes: lengths of
all segments give their offsets, and one gather copies headers and texts there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "[INST]", "[/INST]", "</s>"

#: Control strings, with any backslashes after the first character.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"

#: Turns that are assembled at once, unless one conversation has more.
TURNS = 4000


def _strings(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column.cast(pa.large_string()), ""), CONTROL, r"\1\\\2\3")


def _offsets(column: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])


def assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Format whole conversations, given as turns in order, into one row each."""
    n = turns.num_rows
    role, text = _strings(turns.column("role")), _strings(turns.column("text"))
    marks = [s.encode() for s in (OPEN, BETWEEN, CLOSE)]
    pool = b"".join([*marks, *role.cast(pa.large_binary()).to_pylist(), *text.cast(pa.large_binary()).to_pylist()])
    mark_at = np.cumsum([0, *map(len, marks)])
    role_at = _offsets(role) + mark_at[-1]
    text_at = _offsets(text) + role_at[-1]
    start, size = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for k, (a, b) in enumerate([(mark_at[0], mark_at[1]), (role_at[:-1], role_at[1:]), (mark_at[1], mark_at[2]),
                                (text_at[:-1], text_at[1:]), (mark_at[2], mark_at[3])]):
        start[:, k], size[:, k] = a, b - a
    offset = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(offset[-1], np.uint8)
    np.take(np.frombuffer(pool, np.uint8), np.repeat(start.ravel() - offset[:-1], size.ravel()) + np.arange(len(out)), out=out)

    first = np.flatnonzero(_new_conversation(turns))
    ends = np.append(first[1:], n)
    conversation = offset[np.append(first, n) * 5]
    texts = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(conversation.astype(np.int32)), pa.py_buffer(out)])
    spoken = np.flatnonzero(pc.fill_null(pc.equal(turns.column("role"), "assistant"), False).to_numpy(zero_copy_only=False))
    base = np.repeat(conversation[:-1], ends - first)[spoken]
    spans = pa.StructArray.from_arrays(
        [pa.array(offset[spoken * 5 + 3] - base), pa.array(offset[spoken * 5 + 4] - base)], ["start", "stop"])
    per = pa.ListArray.from_arrays(pa.array(np.searchsorted(spoken, np.append(first, n)).astype(np.int32)), spans)
    return pa.record_batch([turns.column("conv_id").take(pa.array(first)), texts, per], ["conv_id", "text", "loss_spans"])


def _new_conversation(turns: pa.RecordBatch) -> np.ndarray:
    """Marks the first turn of each conversation."""
    ids = turns.column("conv_id")
    value, known = pc.fill_null(ids, 0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
    return np.concatenate([[True], (value[1:] != value[:-1]) | (known[1:] != known[:-1])])[: len(ids)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []  # turns of a conversation that may go on
    for batch in batches:
        for a in range(0, batch.num_rows, TURNS):
            part = batch.slice(a, TURNS)
            firsts = np.flatnonzero(_new_conversation(part))
            if held and held[-1].column("conv_id")[-1] == part.column("conv_id")[0]:
                firsts = firsts[1:]
            if len(firsts):
                whole = [*held, part.slice(0, firsts[-1])]
                if sum(b.num_rows for b in whole):
                    yield assemble(pa.Table.from_batches(whole).combine_chunks().to_batches()[0])
                held = []
            held.append(part.slice(firsts[-1] if len(firsts) else 0))
    if held:
        yield assemble(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation from ``turns(conv_id, turn, role, text)``.

    Returns ``(conv_id, text, loss_spans)``; the spans are the byte ranges of the
    assistant's texts, the part a model learns to write.  Turns are ordered by
    number, then role and text, so repeated turns stay.  Null roles and texts
    count as empty, turns without a conversation form one of their own, and
    other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format, "conv_id long, text string, loss_spans array<struct<start: long, stop: long>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    import re

    plain = re.compile(ESCAPED)
    turns = [turn.removeprefix(OPEN).split(BETWEEN) for turn in text.split(CLOSE)[:-1]]
    return [(plain.sub(r"\1\2\3", role), plain.sub(r"\1\2\3", said)) for role, said in turns]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import re

    plain = re.compile(ESCAPED)
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "text", "loss_spans"))):
            turns, data = read_turns(text), text.encode()
            learned = "".join(plain.sub(r"\1\2\3", data[s["start"] : s["stop"]].decode()) for s in spans)
            said = "".join(f"{role}\n{content}\n" for role, content in turns)
            rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn counts and checksums of turns and of learned text."""
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
