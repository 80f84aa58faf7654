"""Manifests of datasets as Merkle trees: one digest proves every row.

The rows of each group are the leaves of a tree in which two neighbours
become their common digest until one is left; the digests of the groups are the
leaves of one more tree.  Levels are built twelve at a time.  Each stored node
links to its ancestor above the next twelve levels and holds the siblings on the
way there.  A recursive query then climbs from every leaf to the root, collects the
siblings, and folds the digest that the leaf is claimed to have.

Above the first twelve levels a node is stored once for each 4096 leaves that
it stands over.  So no stored row meets more than 4096 leaves in the climb, even at
the top.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mailframe.session import scratch_path

#: Levels that one stored link spans.
SPAN = 12


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def framed(value: Column) -> Column:
    """A value as ``<bytes>:<text>``, or ``-`` for null, so that neighbours can't be confused."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _rounds(size: Column) -> Column:
    """Levels until one of ``size`` nodes is left, :data:`SPAN` at most."""
    return F.when(size <= 1, 0).otherwise(F.least(F.length(F.bin(size - 1)), F.lit(SPAN)))


def _levels(first: Column, rounds: Column) -> Column:
    """All levels over an array of digests, the given one first."""
    def above(below: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(below, i * 2), F.coalesce(F.get(below, i * 2 + 1), F.lit(""))))

    steps = F.slice(F.array(*map(F.lit, range(SPAN))), F.lit(1), rounds)
    return F.aggregate(steps, F.array(first), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _way_up(levels: Column, start: Column) -> Column:
    """For each level below the last, what stands before and after the node above ``start``."""
    def sides(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", start, height)
        return F.struct(F.when(at % 2 == 1, F.get(level, at - 1)).otherwise("").alias("before"),
                        F.when(at % 2 == 0, F.coalesce(F.get(level, at + 1), F.lit(""))).otherwise("").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sides)


def _linked(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, at, size, digest, row)`` with the way to their ancestor and its digest.

    ``at`` counts the nodes of a tree from 0, and ``size`` is their number.
    """
    block = F.shiftright("at", SPAN)
    groups = nodes.groupBy("tree", "size", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("members"))

    def links(levels: Column) -> Column:
        return F.transform("members", lambda m, i: F.struct(
            m["at"].alias("at"), m["digest"].alias("digest"), m["row"].alias("row"),
            _way_up(levels, i).alias("way"), F.element_at(levels, -1)[0].alias("ancestor")))

    levels = _levels(F.transform("members", lambda m: m["digest"]), _rounds(F.col("size")))
    return groups.select("tree", "size", "block", F.inline(_let(levels, links)))


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """Number the rows ``(tree, key, digest, row)`` of each tree from 0 by key, then digest.

    Rows are sorted into ranges and written; the ranges' counts then tell where
    each starts, so that no task holds a whole tree.
    """
    order = ["tree", "key", "digest", "tie"]
    ranges = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.drop("key", "tie").withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    along = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "range", (F.col("first") - F.coalesce(F.sum("n").over(along), F.lit(0))).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(starts, ["tree", "range"]).select("tree", (F.col("place") - F.col("shift")).alias("at"), "size", "digest", "row")


@dataclass
class Manifest:
    """A stored tree: its leaves, the links above them, the digest of each group, and the root."""

    leaves: DataFrame
    links: DataFrame
    groups: DataFrame
    root: str | None

    def climb(self, claimed: Callable[[Column, Column], Column]) -> DataFrame:
        """Fold a claimed digest of every leaf up to the root.

        ``claimed`` gets a leaf's own row and its stored digest.  Returns ``(row,
        leaf, subroot, folded_root, siblings)``, where ``siblings`` are the bytes
        of the digests that were met on the way.
        """
        def fold(below: str, way: str) -> str:
            return f"aggregate({way}, {below}, (d, s) -> sha2(concat(s.before, d, s.after), 256))"

        def met(way: str) -> str:
            return f"unhex(array_join(transform({way}, s -> concat(s.before, s.after)), ''))"

        leaves = self.leaves.withColumn("claimed", claimed(F.col("row"), F.col("digest")))
        climbed = leaves.sparkSession.sql(f"""
            WITH RECURSIVE climb AS (
              SELECT row, digest AS leaf, tree, stretch, parent, {fold("claimed", "way")} AS folded_root, {met("way")} AS siblings
              FROM {{leaves}}
              UNION ALL
              SELECT c.row, c.leaf, c.tree, c.stretch, n.parent, {fold("c.folded_root", "n.way")}, concat(c.siblings, {met("n.way")})
              FROM climb c JOIN {{links}} n ON c.tree = n.tree AND c.stretch = n.stretch AND c.parent = n.node)
            SELECT * FROM climb WHERE parent IS NULL LIMIT ALL""", leaves=leaves, links=self.links)
        return climbed.join(self.groups, "tree").select("row", "leaf", "subroot", "folded_root", "siblings")


def build_manifest(rows: DataFrame, path: str) -> Manifest:
    """Build and store the tree over ``rows(group, key, digest, row)`` in the new folder ``path``.

    Groups are strings, null first, then by their bytes.  Leaves follow by ``key``,
    null first; of equal keys the smaller digest comes first, so repeated rows are
    leaves of their own and their order doesn't matter.  ``row`` is kept with the
    leaf and must be of a kind that Spark can sort.  An empty table has no root.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = _linked(_numbered(rows.select(tree.alias("tree"), "key", "digest", "row"), f"{path}/numbered"))
    leaves.withColumnRenamed("block", "stretch").withColumn("parent", F.lit(1)).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    # Each stretch of leaves and the node over it, which is number `at` of `size` in the tree `within`.
    over = leaves.groupBy("tree", "stretch").agg(F.first("ancestor").alias("digest"), F.first("size").alias("size")).select(
        "tree", "stretch", F.col("tree").alias("within"), F.col("stretch").alias("at"), F.ceil(F.col("size") / (1 << SPAN)).alias("size"), "digest")
    node, groups = 1, None
    while True:
        largest = over.agg(F.max("size")).first()[0]
        if largest is None:
            return Manifest(leaves, spark.createDataFrame([], "tree string, stretch long, node int, parent int, way array<struct<before:string,after:string>>"),
                            spark.createDataFrame([], "tree string, subroot string"), None)
        if largest == 1 and groups is None:  # every group has come down to one node: they are the leaves of the last tree
            over.groupBy("tree").agg(F.first("digest").alias("subroot")).write.parquet(f"{path}/groups")
            groups = spark.read.parquet(f"{path}/groups")
            ranked = _numbered(groups.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("digest"), F.col("tree").alias("row")), f"{path}/ranked")
            over = over.select("tree", "stretch").join(ranked.select(F.col("row").alias("tree"), F.lit("").alias("within"), "at", "size", "digest"), "tree")
        elif largest == 1:
            break
        nodes = over.groupBy(F.col("within").alias("tree"), "at", "size").agg(F.first("digest").alias("digest")).withColumn("row", F.lit(0))
        ways = _linked(nodes).select(F.col("tree").alias("within"), "at", "size", "block", "way", "ancestor")
        over.drop("digest").join(ways, ["within", "at", "size"]).withColumn("node", F.lit(node)).write.parquet(f"{path}/links/{node}")
        over = spark.read.parquet(f"{path}/links/{node}").select(
            "tree", "stretch", "within", F.col("block").alias("at"), F.ceil(F.col("size") / (1 << SPAN)).alias("size"), F.col("ancestor").alias("digest"))
        node += 1
    root = over.select("digest").first()[0]
    links = spark.read.parquet(*[f"{path}/links/{n}" for n in range(1, node)])
    parent = F.when(F.col("node") < node - 1, F.col("node") + 1)
    return Manifest(leaves, links.select("tree", "stretch", "node", parent.alias("parent"), "way"), groups, root)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest of its table, after tampering with some.

    Leaves are digests of doc_id, source, lang, n_chars and text, grouped by lang in
    order of doc_id.  Documents whose checksum of the id is divisible by 7 are
    claimed to have one character more than they do; one without a count stays as
    it is.  Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified)``, where ``verified`` is false for the tampered ones.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = scratch_path(spark, "manifest")

    def leaf(n_chars: Column) -> Column:
        return digest(*map(framed, (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf(F.col("n_chars")).alias("digest"),
                F.struct("doc_id", F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered")).alias("row")).write.parquet(f"{path}/rows")
    manifest = build_manifest(spark.read.parquet(f"{path}/rows"), path)
    proofs = manifest.climb(lambda row, digest: F.coalesce(row["tampered"], digest))
    root = F.lit(manifest.root).cast("string")
    return proofs.select("row.doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == root).alias("verified"))
