"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A document is a sequence of shingles of five words, labelled with how often
they occurred before.  Each of several hash functions picks the few with the
smallest values and keeps their order in the text, so two sketches agree when
the texts share these shingles in the same order.  Documents that agree in a
sketch are candidates.  Two documents are near duplicates if a longest common
subsequence of their different shingles, found within a band around the
diagonal, covers at least the wanted share of both.

Within a group of candidates only the most central one, the pivot, is compared
with all others.  Members that are like it are linked by it.  Any other two can
only be alike if they share enough shingles that the pivot lacks, so joining
those shingles finds the pairs that are left, without comparing all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailframe.llm.spread import spread_join
from mailframe.llm.words import BASE, Texts, chunks, mix, ngram_hashes, read_texts
from mailframe.session import ensure_checkpoint_dir, scratch_path

SHINGLE_WORDS, SIMILARITY = 5, 0.8

#: Least and most different shingles of a text, shingles picked for a sketch, and number
#: of sketches.  More shingles tell long texts apart that share a passage; texts whose
#: sizes allow the similarity share a kind.
KINDS = ((1, 60, 3, 16), (48, 1 << 62, 6, 32))

#: Each two members of a group once, without those that the pivot links already.
EITHER = "x.node < y.node AND NOT (x.alike AND y.alike)"


def sequence_hashes(t: Texts) -> np.ndarray:
    """One hash for all words of each text, in order."""
    place = np.arange(len(t.word_hash)) - np.repeat(t.first_word[:-1], t.n_words)
    power = np.full(place.max(initial=0) + 1, BASE, np.uint64)
    power[0] = 1
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(t.word_hash * np.cumprod(power)[place], dtype=np.uint64)])
    return mix(running[t.first_word[1:]] - running[t.first_word[:-1]] + t.n_words.astype(np.uint64))


def occurrences(shingles: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each shingle was found in its text before."""
    order = np.lexsort((shingles, text))
    new = np.concatenate([[True], (shingles[order][1:] != shingles[order][:-1]) | (text[order][1:] != text[order][:-1])])[: len(order)]
    nth = np.empty(len(order), np.int64)
    nth[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return nth


def order_sketches(shingles: np.ndarray, nth: np.ndarray, text: np.ndarray, n_texts: int, picked: int, sketches: int) -> np.ndarray:
    """A row of sketches for each text, given as one run of shingles.

    ``text`` is the index of the text of each shingle, in rising order, and
    ``nth`` labels repeated shingles.  A later occurrence is picked more rarely,
    so one phrase said a hundred times does not stand for the whole text.
    """
    size = np.bincount(text, minlength=n_texts)
    labelled = mix(shingles + nth.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    rarity = np.minimum((nth + 1) ** 2, 0xFFFF).astype(np.uint64)
    out = np.zeros((n_texts, sketches), np.uint64)
    for k, seed in enumerate(mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)):
        value = (labelled * seed >> np.uint64(16)) * rarity
        share = np.minimum(1, (8 + 2 * picked) / np.maximum(size, 1))
        while True:  # only values that may be among the smallest are sorted
            limit = np.where(share < 1, (share * float(1 << 48)).astype(np.uint64), np.uint64((1 << 64) - 1))
            small = np.flatnonzero(value <= limit[text])
            short = np.bincount(text[small], minlength=n_texts) < np.minimum(picked, size)
            if not short.any():
                break
            share[short] = 1
        small = small[np.lexsort((value[small], text[small]))]
        first = np.searchsorted(text[small], np.arange(n_texts))
        chosen = np.sort(small[np.arange(len(small)) - first[text[small]] < picked])  # in the order of the text
        count = np.bincount(text[chosen], minlength=n_texts)
        start = np.cumsum(count) - count
        for i in range(picked):
            there = count > i
            out[there, k] = mix(out[there, k] * np.uint64(3) + labelled[chosen[start[there] + i]] + np.uint64(k * 16 + picked))
    return out


def _shingles(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and the text of each."""
    of, grams = t.word_text(), ngram_hashes(t.word_hash, SHINGLE_WORDS)
    whole = of[: len(grams)] == of[len(of) - len(grams) :]
    return grams[whole], of[: len(grams)][whole]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            t = read_texts(part.column("text"))
            grams, of = _shingles(t)
            nth = occurrences(grams, of)
            size = np.bincount(of[nth == 0], minlength=len(t))
            owner, keys = [], []
            for least, most, picked, sketches in KINDS:
                texts = np.flatnonzero((size >= least) & (size <= most))
                own = np.isin(of, texts)
                found = order_sketches(grams[own], nth[own], np.searchsorted(texts, of[own]), len(texts), picked, sketches)
                owner.append(np.repeat(texts, sketches))
                keys.append(found.ravel())
            owner, keys = np.concatenate(owner), np.concatenate(keys)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(t) + 1)).astype(np.int32)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sequence_hashes(t).view(np.int64)), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))],
                ["doc_id", "content", "n_shingles", "sketches"])


def _read_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different shingles of each text in order, as 32-bit hashes."""
    for batch in batches:
        for part in chunks(batch, "text"):
            t = read_texts(part.column("text"))
            grams, of = _shingles(t)
            first = occurrences(grams, of) == 0
            cuts = np.searchsorted(of[first], np.arange(len(t) + 1))
            short = (grams[first] >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch([pa.array(sequence_hashes(t).view(np.int64)), pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                  ["content", "shingles"])


def common_subsequence(a: list[int], b: list[int], band: int) -> int:
    """Length of a longest common subsequence that pairs only places at most ``band`` apart.

    A row of the alignment is one large integer with a bit per element of ``a``.
    """
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row, near = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    for j, x in enumerate(b):
        match = places.get(x, 0)
        if match:
            match &= near << j - band if j > band else near >> band - j
            up = row & match
            row = row + up | row - up
    return len(a) - (row & (1 << len(a)) - 1).bit_count()


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in order, divided by all of both; 0 if it can't reach ``least``."""
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if not total or min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = differ[0] if len(differ) else n
    differ = np.flatnonzero(a[len(a) - n + head :][::-1] != b[len(b) - n + head :][::-1])
    tail = differ[0] if len(differ) else n - head
    middle = (a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist())
    common = head + tail + common_subsequence(*middle, int(max(len(a), len(b)) - needed) + 1)
    return common / (total - common)


def _components(links: DataFrame) -> DataFrame:
    """``(content, label)``: the smallest node that each linked node is connected to."""
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A written table cuts the lineage, and the size estimates that grow with every join.
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("content")).agg(F.min("b").alias("b")).select("content", F.least("content", "b").alias("label")), "0")
    for step in count(1):
        offers = both.join(labels, both.b == labels.content).groupBy(F.col("a").alias("content")).agg(F.min("label").alias("offer"))
        lower = labels.join(offers, "content").select("content", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        root = labels.select(F.col("content").alias("label"), F.col("label").alias("further"))
        moved = stored(lower.join(root, "label").select("content", "old", F.least("label", "further").alias("label")), str(step))
        if moved.where("label != old").isEmpty():
            return labels
        labels = moved.select("content", "label")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every row of ``docs(doc_id, text)``.

    Returns ``(doc_id, class_id, content)``; ``class_id`` is the smallest id in
    the class, and rows with equal ``content`` have the same words.  Texts under
    five words, empty and null ones too, are only alike if all their words are
    the same.  Repeated rows share a class; a class without ids has a null id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(_sketch, "doc_id long, content long, n_shingles long, sketches array<long>").write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    # Documents with the same words are one node from here on.
    nodes = sketches.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"), F.first("n_shingles").alias("size"), F.first("sketches").alias("sketches"))
    entries = nodes.select("content", "doc_id", "size", F.explode("sketches").alias("key"))
    several = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # How many others a document meets shows how central it is: copies meet their common original most often.
    met = F.sum("members").over(Window.partitionBy("content"))
    members = entries.join(several, "key").withColumn("met", met).drop("members").checkpoint()

    chosen = members.select("doc_id", F.col("content").alias("node")).distinct()
    texts = rows.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    (texts.mapInArrow(_read_shingles, "content long, shingles binary").join(chosen.select(F.col("node").alias("content")).distinct(), "content", "left_semi")
     .dropDuplicates(["content"]).write.parquet(f"{path}/shingles"))
    shingles = spark.read.schema("content long, shingles binary").parquet(f"{path}/shingles")

    def words_of(pairs: DataFrame) -> DataFrame:
        left = shingles.select(F.col("content").alias("a"), F.col("shingles").alias("left"))
        right = shingles.select(F.col("content").alias("b"), F.col("shingles").alias("right"))
        return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                new = ~np.isin(y, x)
                rows.append((alignment_similarity(x, y, similarity) >= similarity, len(y), len(y) - int(new.sum()), y[new].view(np.int32)))
            yield pa.record_batch(
                [batch.column("a"), batch.column("b"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int32()))))],
                ["a", "b", "alike", "size", "inside", "outside"])

    pivot = members.groupBy("key").agg(F.max_by("content", F.struct("met", "content")).alias("a"))
    pairs = members.join(pivot, "key").where("content != a").select("a", F.col("content").alias("b")).distinct()
    words_of(pairs).mapInArrow(compare, "a long, b long, alike boolean, size long, inside long, outside array<int>").write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")
    others = _other_candidates(compared, similarity / (1 + similarity))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v, np.uint32) for v in batch.column(c).to_pylist()] for c in ("left", "right"))
            alike = pa.array([alignment_similarity(v, w, similarity) >= similarity for v, w in zip(x, y)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    found = words_of(others).mapInArrow(verify, "a long, b long")
    components = _components(compared.where("alike").select("a", "b").union(found))

    joined = nodes.select("content", "doc_id", "n").join(components, "content", "left")
    known = joined.where("n > 1 OR label IS NOT NULL").select("content", "doc_id", F.coalesce("label", "content").alias("label"))
    classes = known.join(known.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select("content", "class_id").checkpoint()
    return spread_join(sketches.select("doc_id", "content"), classes, "content", "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "content")


def _from_outside(share: float, x: str, y: str) -> Column:
    """What two members must share outside the pivot to be alike: no more than either has inside can be shared there."""
    return F.lit(share) * (F.col(f"{x}.size") + F.col(f"{y}.size")) - F.least(f"{x}.inside", f"{y}.inside") - 1e-9


def _meetings(rows: DataFrame, share: float) -> DataFrame:
    """``(pivot, x, y)`` for members that share a shingle outside the pivot early enough to share all they need.

    Each lists its outside shingles, rarest first.  Two that share at least n of
    them already share one when the last n - 1 of each list are left out, and
    from the first one that they share, both lists are long enough for the rest.
    """
    least_shared = F.greatest(F.lit(1), F.ceil("least_outside"))
    found_in = F.count(F.lit(1)).over(Window.partitionBy("pivot", "shingle"))
    place = F.row_number().over(Window.partitionBy("pivot", "node").orderBy("found_in", "shingle"))
    outside = (
        rows.select("pivot", "x", "x.node", (F.size("outside") - least_shared + 1).alias("listed"), F.size("outside").alias("n"), F.explode("outside").alias("shingle"))
        .withColumn("found_in", found_in).withColumn("place", place).where("place <= listed AND found_in > 1")
        .select("pivot", "shingle", "x", (F.col("n") - F.col("place") + 1).alias("x_left"))
    )
    return (
        outside.join(outside.withColumnsRenamed({"x": "y", "x_left": "y_left"}), ["pivot", "shingle"])
        .where(EITHER).where(F.least("x_left", "y_left") >= _from_outside(share, "x", "y")).select("pivot", "x", "y")
    )


def _other_candidates(compared: DataFrame, share: float) -> DataFrame:
    """Pairs of members of a group that may be alike, though not both are like the pivot.

    Alike members have at least ``share`` of their joint size in common.  What
    they have in common is in the pivot, so no more than either has in common
    with it, or it is outside and joins them here.
    """
    open_groups = compared.groupBy("a").agg((~F.min("alike")).alias("open"), F.count(F.lit(1)).alias("n"), F.min("size").alias("least")) \
        .where("open AND n > 1").select("a", "least")
    # The smallest text that a member can be like: the smaller of two holds at least the share of their joint size.
    partner = F.greatest("least", F.ceil(F.lit(share / (1 - share)) * F.col("size") - 1e-9))
    rows = compared.join(open_groups, "a").select(
        F.col("a").alias("pivot"), F.struct(F.col("b").alias("node"), "alike", "size", "inside").alias("x"), "outside",
        (F.lit(share) * (F.col("size") + partner) - F.col("inside") - 1e-9).alias("least_outside"))
    # Count what they really share outside before any text is fetched.
    met = _meetings(rows, share).select(
        "pivot", F.col("x.node").alias("a"), F.col("y.node").alias("b"), _from_outside(share, "x", "y").alias("needed")).distinct()
    for node in ("a", "b"):
        met = met.join(rows.select("pivot", F.col("x.node").alias(node), F.col("outside").alias(f"of_{node}")), ["pivot", node])
    sharing = met.where(F.size(F.array_intersect("of_a", "of_b")) >= F.col("needed"))
    # Those with so much of the pivot that they may need nothing else in common.
    full = rows.where("least_outside <= 0").select("pivot", "x")
    inner = full.join(full.withColumnRenamed("x", "y"), "pivot").where(EITHER).where(_from_outside(share, "x", "y") <= 0)
    both = sharing.select("a", "b").union(inner.select("x.node", "y.node").toDF("a", "b"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each class keeps its smallest id.

    All columns stay, and so do rows without an id.  Rows with one id stay or go
    together, and go only if the texts of all of them are found elsewhere, so no
    text is lost.
    """
    classes = near_duplicates(docs, similarity).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("class_id")).alias("kept"))
    return docs.join(classes.where("NOT kept"), "doc_id", "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
