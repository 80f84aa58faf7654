"""Scoring texts with a word-pair model by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and the same for every word.  The mixture
weights depend on how often the word before occurs.  They are learned by
expectation-maximisation on pairs of a held-out part of the training documents,
with counts from the rest.

Documents are turned into batches of word numbers once.  Each batch asks for the
counts of its distinct words and pairs; the requests are dealt out by hash,
added up over the whole corpus, and answered per batch.  So no task needs the
whole table of counts, and a word that is everywhere is one entry per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.words import chunks, mix, read_texts
from mailframe.session import scratch_path

#: Words in a batch, and requested entries that are added up together.
BATCH_TOKENS, PART_ENTRIES = 1 << 20, 1 << 20

#: The end of a text, a token of its own; also the word before the first.
END = np.uint64(0x5851F42D4C957F2D)

#: What the documents of a batch are for.
SCORED_ONLY, WEIGHTS, COUNTS = 0, 1, 2

#: Classes of context frequency: 0, 1, 2-3, 4-7, ...
CLASSES = 48

#: Width of the bins of log ratios that the weights are learned from.
BIN = 0.1

BATCH = "batch string, part int, doc_ids array<long>, sizes array<int>, words binary, tokens binary, n_tokens long"


def _pack(numbers: np.ndarray, width: int) -> bytes:
    """Whole numbers as ``width`` planes of bytes, which compress well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def _batch_row(part: int, ids: list, sizes: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    words, index, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return pa.record_batch(
        [pa.array([uuid.uuid4().hex]), pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
         pa.array([np.concatenate(sizes).astype(np.int32)], pa.list_(pa.int32())), pa.array([words[order].tobytes()], pa.binary()),
         pa.array([_pack(number[index], 4)], pa.binary()), pa.array([len(index)], pa.int64())],
        ["batch", "part", "doc_ids", "sizes", "words", "tokens", "n_tokens"])


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = {part: ([], [], []) for part in (SCORED_ONLY, WEIGHTS, COUNTS)}
    for batch in batches:
        for piece in chunks(batch, "text"):
            t = read_texts(piece.column("text"), lower=True)
            hashes = np.insert(t.word_hash, t.first_word[1:], END)
            sizes, of = t.n_words + 1, np.repeat(np.arange(len(t)), t.n_words + 1)
            parts = piece.column("part").to_numpy()
            for part, (ids, lengths, words) in held.items():
                own = parts == part
                ids.extend(piece.column("doc_id").filter(pa.array(own)).to_pylist())
                lengths.append(sizes[own])
                words.append(hashes[own[of]])
                if sum(map(len, words)) >= BATCH_TOKENS:
                    yield _batch_row(part, ids, lengths, words)
                    held[part] = ([], [], [])
    for part, (ids, lengths, words) in held.items():
        if ids:
            yield _batch_row(part, ids, lengths, words)


def _pairs(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the word before it, and the number of that word; -1 for the end of a text."""
    before = np.concatenate([[-1], tokens[:-1].astype(np.int64)])
    before[np.concatenate([[0], np.cumsum(sizes)[:-1]])] = -1
    context = np.where(before < 0, END, words[before])
    return mix(context * np.uint64(3) + words[tokens]), before


def _ask(bits: int):
    """Requests of each batch for its distinct words and pairs, cut by the first bits of the hash."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, tokens = np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"], 4).astype(np.int64)
            pairs, _ = _pairs(words, tokens, np.array(row["sizes"]))
            order = np.argsort(words)
            for pair, (keys, counts) in enumerate([(words[order], np.bincount(tokens, minlength=len(words))[order]), np.unique(pairs, return_counts=True)]):
                slot = (keys >> np.uint64(63 - bits)) >> np.uint64(1)
                cuts = np.searchsorted(slot, np.arange((1 << bits) + 1, dtype=np.uint64))
                # The first bits are the same within a slot; six more bytes tell pairs apart.
                rest = (keys << np.uint64(bits)) >> np.uint64(16) if pair else keys
                out = [(slot_no, row["batch"], row["part"], pair, _pack(rest[a:b], 6 if pair else 8), _pack(counts[a:b], 4))
                       for slot_no, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*out), (pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                                      ["slot", "batch", "part", "pair", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every request of a slot, in the order of its keys."""
    rows = table.to_pylist()
    keys = [_unpack(r["keys"], 6 if r["pair"] else 8) for r in rows]
    counts = [_unpack(r["counts"], 4).astype(np.int64) for r in rows]
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    part = np.repeat([r["part"] for r in rows], list(map(len, keys)))
    counted = np.concatenate(counts)
    core = np.bincount(index, counted * (part == COUNTS), len(distinct)).astype(np.int64)
    total = core + np.bincount(index, counted * (part == WEIGHTS), len(distinct)).astype(np.int64)
    cuts = np.cumsum([0, *map(len, keys)])
    totals = [(int((x > 0).sum()), int(x.sum())) if not rows[0]["pair"] else (0, 0) for x in (total, core)]
    out = {"batch": [r["batch"] for r in rows], "part": [r["part"] for r in rows], "pair": [r["pair"] for r in rows], "slot": [r["slot"] for r in rows],
           "total": [_pack(total[index[a:b]], 5) for a, b in zip(cuts, cuts[1:])],
           "core": [_pack(core[index[a:b]], 5) if r["part"] == WEIGHTS else b"" for r, a, b in zip(rows, cuts, cuts[1:])]}
    for name, k, j in (("distinct_total", 0, 0), ("n_total", 0, 1), ("distinct_core", 1, 0), ("n_core", 1, 1)):
        out[name] = [totals[k][j]] + [0] * (len(rows) - 1)
    return pa.table(out, schema=ANSWER)


ANSWER = pa.schema([("batch", pa.string()), ("part", pa.int32()), ("pair", pa.int32()), ("slot", pa.int32()), ("total", pa.binary()), ("core", pa.binary()),
                    *((name, pa.int64()) for name in ("distinct_total", "n_total", "distinct_core", "n_core"))])


def _counts(batch: pa.Table, answers: pa.Table, which: str) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """The batch, and per token the counts of the word, of its pair, and of the word before."""
    row = batch.to_pylist()[0]
    words, tokens = np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"], 4).astype(np.int64)
    pairs, before = _pairs(words, tokens, np.array(row["sizes"]))
    found = [[], []]
    for answer in sorted(answers.select(["pair", "slot", which]).to_pylist(), key=lambda r: r["slot"]):
        found[answer["pair"]].append(_unpack(answer[which], 5).astype(np.int64))
    of_word = np.empty(len(words), np.int64)
    of_word[np.argsort(words)] = np.concatenate(found[0])
    end = of_word[words == END][0]
    _, index = np.unique(pairs, return_inverse=True)
    return row, of_word[tokens], np.concatenate(found[1])[index], np.where(before < 0, end, of_word[before])


def _estimates(word: np.ndarray, pair: np.ndarray, context: np.ndarray, n: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of the context, and the three estimates of each token."""
    kind = np.minimum(np.ceil(np.log2(context + 1)).astype(np.int64), CLASSES - 1)
    return kind, np.column_stack([pair / np.maximum(context, 1), word / max(n, 1), np.full(len(word), 1 / (distinct + 1))])


def learn_weights(kind: np.ndarray, estimates: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights for each class of context by expectation-maximisation over counted events."""
    weights = np.full((CLASSES, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        share = weights[kind] * estimates
        share *= (count / share.sum(axis=1))[:, None]
        # One event for each estimate keeps weights positive and classes without events even.
        new = np.ones_like(weights)
        np.add.at(new, kind, share)
        weights = new / new.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probabilities of every text of ``docs(doc_id, text, part)``.

    ``part`` says what a document is for: counts (2), mixture weights (1, whose
    pairs join the counts in the end) or scoring only (0).  Returns ``(doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score)``;
    ``base_score`` is that of single words with 0.1 added to each count.  A null
    or empty text is just its end.  Repeated rows are counted and scored each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("part").cast("int"))
    rows.mapInArrow(_number_words, BATCH).write.option("compression", "zstd").parquet(f"{path}/batches")
    batches = spark.read.schema(BATCH).parquet(f"{path}/batches")
    size = batches.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(0, int(size // PART_ENTRIES).bit_length())
    asked = batches.mapInArrow(_ask(bits), "slot int, batch string, part int, pair int, keys binary, counts binary")
    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'int' if f.type == pa.int32() else f.type}" for f in ANSWER)
    asked.groupBy("pair", "slot").applyInArrow(_answer, kinds).write.option("compression", "zstd").parquet(f"{path}/answers")
    answers = spark.read.schema(kinds).parquet(f"{path}/answers")
    distinct, n, distinct_core, n_core = (x or 0 for x in answers.agg(*(F.sum(c) for c in ("distinct_total", "n_total", "distinct_core", "n_core"))).first())

    def events(batch: pa.Table, found: pa.Table) -> pa.Table:
        _, word, pair, context = _counts(batch, found, "core")
        kind, estimates = _estimates(word, pair, context, n_core, distinct_core)
        with np.errstate(divide="ignore"):
            ratio = np.maximum(np.round(np.log(estimates[:, :2] / estimates[:, 2:]) / BIN), -999).astype(np.int64)
        cells, count = np.unique(np.column_stack([kind, ratio]), axis=0, return_counts=True)
        return pa.table({"kind": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": count.astype(np.int64)})

    def joined(part=None):
        keep = F.lit(True) if part is None else F.col("part") == part
        return batches.where(keep).groupBy("batch").cogroup(
            answers.where(keep).select("batch", "pair", "slot", "total" if part is None else "core").groupBy("batch"))

    cells = np.array(joined(WEIGHTS).applyInArrow(events, "kind long, pair long, word long, n long")
                     .groupBy("kind", "pair", "word").agg(F.sum("n")).orderBy("kind", "pair", "word").collect(), float).reshape(-1, 4)
    ratios = np.where(cells[:, 1:3] == -999, 0, np.exp(cells[:, 1:3] * BIN))
    weights = learn_weights(cells[:, 0].astype(int), np.column_stack([ratios, np.ones(len(ratios))]), cells[:, 3])

    def score(batch: pa.Table, found: pa.Table) -> pa.Table:
        row, word, pair, context = _counts(batch, found, "total")
        kind, estimates = _estimates(word, pair, context, n, distinct)
        of = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
        docs_here = len(row["sizes"])
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array([row["part"] == SCORED_ONLY] * docs_here),
            "n_tokens": pa.array(row["sizes"], pa.int64()), "n_known": np.bincount(of, word > 0, docs_here).astype(np.int64),
            "train_tokens": pa.array([n] * docs_here, pa.int64()),
            "base_score": np.bincount(of, np.log10((word + 0.1) / (n + 0.1 * (distinct + 1))), docs_here),
            "score": np.bincount(of, np.log10((weights[kind] * estimates).sum(axis=1)), docs_here)})

    return joined().applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a tenth is kept from learning, and another tenth sets the mixture weights."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(1))
    part = F.when(fold == 0, SCORED_ONLY).when(fold == 9, WEIGHTS).otherwise(COUNTS)
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", part.alias("part")))
