"""Graph analytics over the who-mails-whom and who-answers-whom graphs.

All algorithms are iterative DataFrame jobs: each round is a join and an
aggregation, and lineage is cut with ``DataFrame.checkpoint`` (reliable, in
the shared checkpoint folder) so an executor loss recomputes at most one
round and query plans stay small.  Rounds run until a fixed point; none of
them collects node sets on the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.replies import weighted_reply_pairs
from mailframe.operators.traffic import correspondent_pairs
from mailframe.session import ensure_checkpoint_dir, scratch_path


#: Largest per-node table, in bytes, that a round may broadcast instead of shuffling.
BROADCAST_LIMIT_BYTES = 64 << 20


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Unlike a checkpoint this also forgets size estimates, which multiply with
    every join of a long loop.
    """
    path = scratch_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _broadcast_if_small(nodes: DataFrame, key: str, value_bytes: int,
                        limit: int = BROADCAST_LIMIT_BYTES):
    """A function that hints a per-node table for broadcast when its size is proven small.

    The bound is measured once from the node table (rows times longest key
    plus the value width); above ``limit`` the joins stay shuffle joins.
    """
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.max(F.length(key)).alias("w")).first()
    bound = (stats["n"] or 0) * ((stats["w"] or 0) * 4 + value_bytes + 32)
    if bound <= limit:
        return F.broadcast
    return lambda df: df


# --- connected components (reply threads) ------------------------------------

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes(id)``, ``edges(src, dst)`` (direction ignored).  Each round
    lowers every label to the smallest label among its neighbours and then
    jumps labels to their own label (``label = label(label)``), which shortens
    long chains; labels only decrease, and the fixed point gives every node
    the smallest id of its component.  Returns ``(id, component)``.
    """
    undirected = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    undirected = _stored(undirected)
    labels = _stored(nodes.select("id", F.col("id").alias("label")).distinct())
    small = _broadcast_if_small(labels, "id", 0)
    while True:
        offered = undirected.join(small(labels), undirected.src == labels.id).select(
            F.col("dst").alias("id"), F.col("label"), F.lit(None).cast("string").alias("own")
        )
        lowered = (
            labels.select("id", "label", F.col("label").alias("own"))
            .unionByName(offered)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("own").alias("old"))
        )
        target = lowered.select(F.col("id").alias("t_id"), F.col("label").alias("t_label"))
        jumped = _stored(
            lowered.join(target, lowered.label == target.t_id, "left").select(
                "id",
                F.least(F.col("label"), F.coalesce(F.col("t_label"), F.col("label"))).alias("label"),
                "old",
            )
        )
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("id", "label")
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))


def reply_edges(deliveries: DataFrame) -> DataFrame:
    """Distinct (original id, reply id) links of reply pairs with both ids present."""
    pairs = weighted_reply_pairs(deliveries)
    return (
        pairs.where(F.col("o_id").isNotNull() & F.col("r_id").isNotNull())
        .select(F.col("o_id").alias("src"), F.col("r_id").alias("dst"))
        .distinct()
    )


def mail_threads(deliveries: DataFrame) -> DataFrame:
    """Conversation threads: ids linked by any chain of reply pairs share a thread.

    Returns ``(id, thread_id, thread_size)``; ``thread_id`` is the smallest
    id of the thread in code-point order.  The components are found over a
    linear set of links with the same connectivity as all reply pairs
    (:func:`mailframe.operators.reply_facts.thread_links`).
    """
    from mailframe.operators.reply_facts import thread_links

    nodes = deliveries.where(F.col("id").isNotNull()).select("id").distinct()
    # Most messages are never answered: only the others take part in the rounds.
    links = _stored(thread_links(deliveries))
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    found = connected_components(linked, links)
    components = nodes.join(found.hint("merge"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("thread_size"))
    return components.join(sizes, "component").select(
        "id", F.col("component").alias("thread_id"), "thread_size"
    )


# --- longest reply chains -----------------------------------------------------

def reply_chain_depth(deliveries: DataFrame) -> DataFrame:
    """For every (id, date) message, the number of edges on the longest reply chain ending at it.

    Edges run from original to reply and replies are strictly later, so the
    graph has no cycles.  Depths are found along time, without listing reply
    pairs; see :mod:`mailframe.operators.chains`.
    """
    from mailframe.operators.chains import chain_depths

    return chain_depths(deliveries)


# --- correspondent rank ---------------------------------------------------------

def _people_graph(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = correspondent_pairs(deliveries).where(F.col("messages") >= 1)
    nodes = (
        pairs.select(F.col("sender").alias("address"))
        .unionByName(pairs.where(F.col("recipient") != F.lit("")).select(F.col("recipient").alias("address")))
        .distinct()
    )
    edges = (
        pairs.where(F.col("sender") != F.col("recipient"))
        .join(nodes.withColumnRenamed("address", "recipient"), "recipient", "left_semi")
        .select(F.col("sender").alias("src"), F.col("recipient").alias("dst"), F.col("messages").alias("w"))
    )
    return nodes, edges


def correspondent_rank(deliveries: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                       rounds_per_check: int = 10, extrapolate: bool = True) -> DataFrame:
    """PageRank of people in the who-mails-whom graph, links weighted by message count.

    The rank with uniform teleport and dangling mass spread uniformly is the
    normalised solution of ``x = (1 - d)/N + d * P x`` where dangling nodes
    simply lose their mass, so each round needs only the previous ranks and a
    join, with no global sum.  Rounds run in batches; after each batch the
    ranks are checkpointed and the L1 change of one more round is measured.
    Returns ``(address, rank)`` with ranks summing to 1.
    """
    nodes, edges = _people_graph(deliveries)
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = _checkpoint(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    base = (1.0 - damping) / n

    teleport = nodes.select("address", F.lit(base).alias("share"))
    small = _broadcast_if_small(nodes, "address", 8)

    def step(x: DataFrame) -> DataFrame:
        # Every node receives its teleport share plus the damped flow along
        # its in-links: one join and one aggregation per round.
        flow = transitions.join(small(x), transitions.src == x.address).select(
            F.col("dst").alias("address"), (F.lit(damping) * F.col("p") * F.col("x")).alias("share")
        )
        return teleport.unionByName(flow).groupBy("address").agg(F.sum("share").alias("x"))

    x = _checkpoint(nodes.select("address", F.lit(1.0 / n).alias("x")))
    last_change = None
    while True:
        for _ in range(rounds_per_check - 1):
            x = step(x)
        previous = _checkpoint(x)
        x = _checkpoint(step(previous))
        pair = x.join(previous.withColumnRenamed("x", "x_prev"), "address")
        change = pair.agg(F.sum(F.abs(F.col("x") - F.col("x_prev")))).first()[0]
        if change is None or change < tolerance:
            break
        if extrapolate and last_change:
            # The error shrinks by about rate**rounds_per_check per batch;
            # step along the last change to where that decay would end.
            rate = (change / last_change) ** (1.0 / rounds_per_check)
            if 0.0 < rate < damping:
                factor = rate / (1.0 - rate)
                x = _checkpoint(pair.select(
                    "address", (F.col("x") + F.lit(factor) * (F.col("x") - F.col("x_prev"))).alias("x")
                ))
        last_change = change
    total = x.agg(F.sum("x")).first()[0]
    return x.select("address", (F.col("x") / F.lit(total)).alias("rank"))


# --- communities ------------------------------------------------------------------

def _wanted_moves(links: DataFrame, labels: DataFrame, everything: int, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The change of community by which each node raises modularity most, if any does.

    ``links(src, dst, w)`` has both directions and ``labels`` the ``address``,
    its ``strength`` and its ``community``; ``everything`` is the sum of all
    strengths.  Gains are in units of link weight.
    """
    totals = labels.groupBy("community").agg(F.sum("strength").alias("total"))
    own = labels.join(small(totals), "community").select(
        F.col("address").alias("src"), "strength", F.col("community").alias("present"), (F.col("total") - F.col("strength")).alias("others"))
    towards = (
        links.join(small(labels.select(F.col("address").alias("dst"), "community")), "dst")
        .groupBy("src", "community").agg(F.sum("w").alias("w"))
        .join(small(own), "src").join(small(totals), "community")
    )
    stays = F.col("community") == F.col("present")
    value = F.col("w") - F.col("strength") * F.when(stays, F.col("others")).otherwise(F.col("total")) / F.lit(everything)
    # Without links to the present community, staying is worth what its size costs.
    unlinked = -F.col("strength") * F.col("others") / F.lit(everything)
    best = towards.withColumn("value", value).groupBy("src", "strength", "present", "others").agg(
        F.max(F.when(~stays, F.struct("value", "community"))).alias("best"),
        F.max(F.when(stays, F.col("value"))).alias("now")).withColumn("now", F.coalesce("now", unlinked))
    return best.select(F.col("src").alias("address"), "strength", "present", F.col("best.community").alias("new"),
                       (F.col("best.value") - F.col("now")).alias("gain")).where("gain > 1e-9")


def _joint_moves(wanted: DataFrame, everything: int) -> DataFrame:
    """Those of the wanted moves that raise modularity together; the strongest is always there."""
    # The strongest move that touches a community decides whether it gives or takes members.
    touched = F.explode(F.array(F.struct(F.col("present").alias("community"), F.lit(False).alias("takes")),
                                F.struct(F.col("new").alias("community"), F.lit(True).alias("takes"))))
    roles = wanted.select("gain", "address", touched.alias("t")).groupBy("t.community").agg(
        F.max_by("t.takes", F.struct("gain", "address")).alias("takes"))
    fitting = (wanted.join(roles.where("NOT takes").select(F.col("community").alias("present")), "present", "left_semi")
               .join(roles.where("takes").select(F.col("community").alias("new")), "new", "left_semi"))
    # Moves that share a community cost each other at most the product of their strengths.
    before = [F.coalesce(F.sum("strength").over(Window.partitionBy(side).orderBy(F.desc("gain"), F.desc("address"))
                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for side in ("present", "new")]
    safe = F.col("gain") - F.col("strength") * (before[0] + before[1]) / F.lit(everything)
    return fitting.withColumn("safe", safe).where("safe > 1e-9").select("address", "new")


def _settle(links: DataFrame, labels: DataFrame) -> tuple[DataFrame, bool]:
    """Make moves until none raises modularity; also tells whether there were any."""
    everything = labels.agg(F.sum("strength")).first()[0] or 0
    small = _broadcast_if_small(labels, "address", 64)
    for done in count():
        wanted = _stored(_wanted_moves(links, labels, everything, small))
        if wanted.isEmpty():
            return labels, done > 0
        moves = _joint_moves(wanted, everything)
        labels = _stored(labels.join(moves, "address", "left").select("address", "strength", F.coalesce("new", "community").alias("community")))


def communication_communities(deliveries: DataFrame) -> DataFrame:
    """Communities of the undirected who-mails-whom graph, by modularity.

    Everyone starts in a community of their own and moves to that of the
    correspondents where modularity gains most: the weight of links within
    communities beyond what chance would put there.  In each round communities
    either give or take members, and of the moves only those are made that still
    gain after all others of the round.  So modularity rises with every round,
    and rounds end by themselves.  When nobody moves, whole communities join in
    the same way, and people may move again, until neither raises modularity.
    Returns ``(address, community, community_size)``; ``community`` is the
    smallest address of its members.
    """
    nodes, edges = _people_graph(deliveries)
    links = _stored(
        edges.select("src", "dst", "w")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
    )
    strength = links.groupBy(F.col("src").alias("address")).agg(F.sum("w").alias("strength"))
    people = _stored(nodes.join(strength, "address", "left").select(
        "address", F.coalesce("strength", F.lit(0)).alias("strength"), F.col("address").alias("community")))
    joined = True
    while joined:
        people, _ = _settle(links, people)
        member = people.select("address", "community")
        between = _stored(
            links.join(member.toDF("src", "a"), "src").join(member.toDF("dst", "b"), "dst").where("a != b")
            .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")))
        groups = people.groupBy(F.col("community").alias("address")).agg(F.sum("strength").alias("strength"))
        groups, joined = _settle(between, _stored(groups.withColumn("community", F.col("address"))))
        if joined:
            of_group = groups.select(F.col("address").alias("community"), F.col("community").alias("new"))
            people = _stored(people.join(of_group, "community").select("address", "strength", F.col("new").alias("community")))
    sizes = people.groupBy("community").agg(F.min("address").alias("first"), F.count(F.lit(1)).alias("community_size"))
    return people.join(sizes, "community").select("address", F.col("first").alias("community"), "community_size")


def thread_summary(deliveries: DataFrame) -> DataFrame:
    """One row per conversation thread (see :func:`mail_threads`) with its shape.

    Columns: ``thread_id``, ``messages`` (distinct ids), ``participants``
    (distinct non-empty senders and recipients on its rows), ``first_date``
    and ``last_date`` (over its dated rows), ``span_seconds`` between them,
    and ``first_subject``, the subject of its earliest dated row (ties by id,
    then subject).
    """
    threads = mail_threads(deliveries).select("id", "thread_id")
    rows = deliveries.where(F.col("id").isNotNull()).join(threads, "id")
    people = rows.select(
        "thread_id", F.explode(F.array(F.col("sender"), F.col("recipient"))).alias("person")
    ).where(F.col("person").isNotNull() & (F.col("person") != F.lit("")))
    shape = rows.groupBy("thread_id").agg(
        F.count_distinct("id").alias("messages"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(F.col("date").isNotNull(), F.struct("date", "id", "subject"))).alias("_first"),
    )
    participants = people.groupBy("thread_id").agg(F.count_distinct("person").alias("participants"))
    return shape.join(participants, "thread_id", "left").select(
        "thread_id",
        "messages",
        F.coalesce(F.col("participants"), F.lit(0)).cast("long").alias("participants"),
        "first_date",
        "last_date",
        (F.unix_seconds("last_date") - F.unix_seconds("first_date")).alias("span_seconds"),
        F.col("_first.subject").alias("first_subject"),
    )
