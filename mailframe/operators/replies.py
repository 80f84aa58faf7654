"""Reply pairs and everything derived from them.

A reply pair is an ordered pair of delivery rows ``(o, r)`` where ``o`` has a
non-empty subject, ``r``'s subject contains ``o``'s as a literal,
case-sensitive substring, ``r`` goes to ``o``'s sender, comes from ``o``'s
recipient, and is at least one second later.  Every qualifying pair of rows
counts, so repeated rows multiply pairs.

Plan: identical candidate rows are first collapsed into one row with a
multiplicity by an ordinary aggregation (map-side partial aggregation
before its shuffle, so hot groups of copies never reach one reducer whole);
both join sides read that collapsed result.  The sort-merge join on the
directed correspondent pair then compares only messages between the same
two people in opposite directions, and its shuffles are ones adaptive
execution may split when a pair is very busy.  Collapsing copies first
divides the comparisons for a message filed in c folders by c squared.
Substring and time tests are residual conditions evaluated in generated
code.  Results that list pairs expand multiplicities back at the end;
aggregates use them as weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.rows import keep_where
from mailframe.operators.subjects import PAIR, busy_pairs, containing_subjects
from mailframe.schema import BETWEEN
from mailframe.session import ensure_checkpoint_dir

#: Delivery columns carried through the pair join by default.
PAIR_COLUMNS = ("id", "sender", "recipient", "subject", "date")


def _secs(prefix: str) -> Column:
    return F.unix_seconds(F.col(prefix + "date"))


def answerable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows that can be the original of a reply pair: a non-empty subject."""
    return deliveries.where(F.col("subject").isNotNull() & (F.col("subject") != F.lit("")))


def response_latency(pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project pairs to the original's id, both subjects, the original's sender and the gap in seconds."""
    return pairs.select(
        F.col("o_id").alias("id"),
        F.col("o_subject").alias("original_subject"),
        F.col("r_subject").alias("response_subject"),
        F.col("o_sender").alias("sender"),
        "response_time",
        *extra,
    )


def _usable() -> Column:
    return (
        F.col("sender").isNotNull()
        & F.col("recipient").isNotNull()
        & F.col("subject").isNotNull()
        & F.col("date").isNotNull()
    )


def collapsed_candidates(deliveries: DataFrame, payload: tuple[str, ...] = PAIR_COLUMNS) -> DataFrame:
    """Distinct rows that can take part in a reply pair, with their multiplicity ``n``.

    An ordinary aggregation: Spark collapses copies map-side before its
    exchange, so even a group of copies holding a large share of the table
    crosses the network as one row per map task.
    """
    return deliveries.where(_usable()).groupBy(*payload).agg(F.count(F.lit(1)).alias("n"))


def pair_sides(deliveries: DataFrame, payload: tuple[str, ...] = PAIR_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The collapsed originals (``o_*``) and responses (``r_*``) of the reply join.

    Both sides read the same collapsed rows (Spark reuses that exchange);
    originals also need a non-empty subject, selected above it so the reuse
    holds.
    """
    collapsed = collapsed_candidates(deliveries, payload)
    cols = [*payload, "n"]
    originals = keep_where(collapsed, F.col("subject") != F.lit(""))
    return (
        originals.select(*[F.col(c).alias("o_" + c) for c in cols]),
        collapsed.select(*[F.col(c).alias("r_" + c) for c in cols]),
    )


def _match_condition() -> Column:
    return (
        (F.col("o_sender") == F.col("r_recipient"))
        & (F.col("o_recipient") == F.col("r_sender"))
        & F.col("r_subject").contains(F.col("o_subject"))
        & ((_secs("r_") - _secs("o_")) >= 1)
    )


def join_pairs(o: DataFrame, r: DataFrame, extra: Column | None = None) -> DataFrame:
    """Join collapsed sides into weighted pairs with ``response_time`` and weight ``w``.

    The equi-keys are the directed correspondent pair; Spark shuffles each
    side on them, and adaptive execution can split a partition holding a
    very busy pair across several tasks.  Stored mail is many times smaller than
    its rows in memory, so neither side is ever broadcast by its file size.
    """
    cond = _match_condition()
    if extra is not None:
        cond = cond & extra
    return o.join(r.hint("merge"), cond, "inner").select(
        "*",
        (_secs("r_") - _secs("o_")).alias("response_time"),
        (F.col("o_n") * F.col("r_n")).alias("w"),
    )


def weighted_reply_pairs(deliveries: DataFrame, payload: tuple[str, ...] = PAIR_COLUMNS) -> DataFrame:
    """Reply pairs of distinct rows with weight ``w`` = number of row pairs they stand for.

    People who wrote each other a lot are joined by subject first, see
    :mod:`mailframe.operators.subjects`, instead of comparing all their messages.
    """
    if set(BETWEEN) <= set(deliveries.columns):
        return _pairs_between(deliveries, payload)
    o, r = pair_sides(deliveries, payload)
    busy = busy_pairs(deliveries)
    if busy is None:
        return join_pairs(o, r)
    often = o.join(busy, PAIR, "left_semi")
    matches = containing_subjects(often, r).toDF("m_sender", "m_recipient", "m_subject", "m_reply")
    known = often.join(matches.hint("merge"), (F.col("o_sender") == F.col("m_sender")) & (F.col("o_recipient") == F.col("m_recipient")) & (F.col("o_subject") == F.col("m_subject")))
    same_reply = F.col("m_reply") == F.col("r_subject")
    return join_pairs(o.join(busy, PAIR, "left_anti"), r).unionByName(
        join_pairs(known, r, same_reply).drop("m_sender", "m_recipient", "m_subject", "m_reply"))


def _pairs_between(deliveries: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    """Weighted reply pairs of a table stored by correspondents, joined on them alone.

    Both sides keep the layout of the stored table, so no delivery is shuffled.
    Between two people a reply goes the other way, unless somebody writes to themselves.
    """
    o, r = pair_sides(deliveries, (*payload, *BETWEEN))
    same = [F.col(f"o_{c}") == F.col(f"r_{c}") for c in BETWEEN]
    back = (F.col("o_sender") != F.col("r_sender")) | (F.col("o_sender") == F.col("o_recipient"))
    gap = _secs("r_") - _secs("o_")
    pairs = o.join(r, same[0] & same[1] & back & F.col("r_subject").contains(F.col("o_subject")) & (gap >= 1))
    return pairs.select("*", gap.alias("response_time"), (F.col("o_n") * F.col("r_n")).alias("w")).drop(*(f"{side}_{c}" for side in "or" for c in BETWEEN))


#: Copies of a row that are listed in one array.
COPIES_AT_ONCE = 1 << 20


def expand_weights(pairs: DataFrame) -> DataFrame:
    """Repeat each weighted pair ``w`` times, in blocks so that any ``w`` fits."""
    block = F.lit(COPIES_AT_ONCE).cast("long")
    blocks = pairs.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(w - 1) div {COPIES_AT_ONCE}"))))
    copies = F.sequence(F.lit(1).cast("long"), F.least(block, F.col("w") - F.col("_block") * block))
    return blocks.withColumn("_copy", F.explode(copies)).drop("_block", "_copy")


def reply_pairs(deliveries: DataFrame) -> DataFrame:
    """Every reply pair, one row per pair of delivery rows."""
    return expand_weights(weighted_reply_pairs(deliveries)).select(
        F.col("o_id").alias("id"),
        F.col("r_id").alias("response_id"),
        F.col("o_sender").alias("sender"),
        F.col("r_sender").alias("response_sender"),
        F.col("o_subject").alias("original_subject"),
        F.col("r_subject").alias("response_subject"),
        F.col("o_date").alias("original_date"),
        F.col("r_date").alias("response_date"),
        "response_time",
    )


REPLY_PAIRS_SQL = """
SELECT o.id AS id, r.id AS response_id, o.sender AS sender, r.sender AS response_sender,
       o.subject AS original_subject, r.subject AS response_subject,
       o.date AS original_date, r.date AS response_date,
       CAST(epoch(r.date) AS BIGINT) - CAST(epoch(o.date) AS BIGINT) AS response_time
FROM stored_deliveries o JOIN stored_deliveries r
  ON r.recipient = o.sender AND r.sender = o.recipient
 AND strpos(r.subject, o.subject) > 0
 AND CAST(epoch(r.date) AS BIGINT) - CAST(epoch(o.date) AS BIGINT) >= 1
WHERE o.subject <> ''
"""

_FASTEST_OUT = ("id", "original_subject", "response_subject", "sender", "response_time")


def _fastest_projection(pairs: DataFrame) -> DataFrame:
    return response_latency(pairs, extra=("w",))


def _fastest_order() -> list[Column]:
    return [
        F.asc("response_time"),
        F.asc_nulls_first("id"),
        F.asc_nulls_first("original_subject"),
        F.asc_nulls_first("response_subject"),
        F.asc_nulls_first("sender"),
    ]


def top_k_weighted(rows: DataFrame, order: list[Column], k: int, columns: tuple[str, ...]) -> DataFrame:
    """The first ``k`` rows in ``order`` of a weighted relation, counting each row ``w`` times.

    The first ``k`` distinct rows always cover the first ``k`` expanded rows,
    so only ``k`` rows are ever expanded, each to at most ``k`` copies.
    """
    head = rows.orderBy(*order).limit(k).withColumn("w", F.least("w", F.lit(k).cast("long")))
    return expand_weights(head).orderBy(*order).limit(k).select(*columns)


def pairs_within(o: DataFrame, r: DataFrame, width: int) -> DataFrame:
    """The weighted reply pairs of two collapsed sides that are at most ``width`` seconds apart.

    Times are cut into bands of that width, and each original meets only the
    replies of its own band and the next.
    """
    band = F.floor(_secs("r_") / width)
    banded_o = o.withColumn("o_band", F.floor(_secs("o_") / width))
    banded_r = r.withColumn("r_band", F.explode(F.array(band, band - 1)))
    return join_pairs(banded_o, banded_r, F.col("o_band") == F.col("r_band")).where(F.col("response_time") <= width)


def closest_pairs(deliveries: DataFrame, k: int, payload: tuple[str, ...] = PAIR_COLUMNS) -> DataFrame:
    """Weighted reply pairs among which are the ``k`` fastest, found without listing all pairs.

    Every answered original is in a pair as long as its wait for the first
    reply.  So the ``k`` fastest pairs take no longer than the ``k``-th
    shortest of these waits, and only messages that close are joined.  With
    fewer answered originals than ``k``, only those are joined.  The driver
    sees ``k`` waits.
    """
    from mailframe.operators.reply_facts import KEY, original_reply_facts

    waits = original_reply_facts(deliveries).select(*KEY, "o_secs", "first_gap").orderBy("first_gap").limit(k)
    shortest = waits.collect()
    o, r = pair_sides(deliveries, payload)
    if len(shortest) == k:
        return pairs_within(o, r, max(row.first_gap for row in shortest))
    answered = deliveries.sparkSession.createDataFrame(shortest, waits.schema)
    return join_pairs(o.withColumn("o_secs", _secs("o_")).join(answered, [*KEY, "o_secs"], "left_semi"), r)


def longest_needed_wait(deliveries: DataFrame, k: int) -> int:
    """Seconds within which the ``k`` fastest replies came; the whole time covered if fewer originals were answered."""
    from mailframe.operators.reply_facts import original_reply_facts

    waits = original_reply_facts(deliveries).select("first_gap").orderBy("first_gap").limit(k).collect()
    if len(waits) == k:
        return waits[-1].first_gap
    first, last = deliveries.agg(F.min(_secs("")), F.max(_secs(""))).first()
    return max(1, (last or 0) - (first or 0))


def fastest_responses(deliveries: DataFrame, k: int = 5, banded: bool = True) -> DataFrame:
    """The ``k`` reply pairs with the smallest response time (ties by id and subjects, NULL first).

    By default only messages close in time are compared, see
    :func:`banded_fastest_responses`, so two people who exchange thousands of
    messages on a recurring subject stay cheap; with ``banded=False`` every
    pair is enumerated and the top ``k`` kept.
    """
    if banded:
        return banded_fastest_responses(deliveries, k)
    pairs = _fastest_projection(weighted_reply_pairs(deliveries))
    return top_k_weighted(pairs, _fastest_order(), k, _FASTEST_OUT)


FASTEST_RESPONSES_SQL = """
WITH p AS (""" + REPLY_PAIRS_SQL + """)
SELECT id, original_subject, response_subject, sender, response_time FROM p
ORDER BY response_time, id NULLS FIRST, original_subject NULLS FIRST, response_subject NULLS FIRST,
         sender NULLS FIRST
LIMIT 5
"""


def banded_fastest_responses(deliveries: DataFrame, k: int = 5, first_band_seconds: int = 3600,
                             growth: int = 24, rounds: int = 2) -> DataFrame:
    """:func:`fastest_responses` computed over widening time bands.

    A round with band width ``H`` adds ``floor(seconds / H)`` to the join
    keys, matching each original to replies in its own band and the next, and
    keeps gaps of at most ``H``: every pair with a gap of at most ``H`` is
    found exactly once, and a busy correspondent pair only compares messages
    that are close in time.  If a round finds ``k`` or more row pairs, the
    true top ``k`` is among them (any other pair is slower than ``H``).
    Otherwise ``H`` grows by ``growth`` and, after ``rounds`` rounds,
    :func:`closest_pairs` finds the width that is needed.  The collapsed sides are cached across rounds and the
    answer is checkpointed before they are released.
    """
    spark = deliveries.sparkSession
    ensure_checkpoint_dir(spark)
    o, r = pair_sides(deliveries)
    o = o.persist()
    r = r.persist()
    try:
        chosen = None
        width = first_band_seconds
        for _ in range(rounds):
            pairs = pairs_within(o, r, width)
            found = pairs.agg(F.sum("w")).first()[0] or 0
            if found >= k:
                chosen = pairs
                break
            width *= growth
        if chosen is None:
            chosen = closest_pairs(deliveries, k)
        answer = top_k_weighted(_fastest_projection(chosen), _fastest_order(), k, _FASTEST_OUT)
        return answer.checkpoint(eager=True)
    finally:
        o.unpersist()
        r.unpersist()


def first_responses(deliveries: DataFrame) -> DataFrame:
    """Per answered message id: first response time, number of pairs and distinct responders.

    Computed per (correspondent pair, subject) key without listing the pairs;
    see :mod:`mailframe.operators.reply_facts`.
    """
    from mailframe.operators.reply_facts import first_responses as by_key

    return by_key(deliveries)


FIRST_RESPONSES_SQL = """
WITH p AS (""" + REPLY_PAIRS_SQL + """)
SELECT id, min(response_time) AS first_response_time, count(*) AS pairs,
       count(DISTINCT response_sender) AS responders
FROM p WHERE id IS NOT NULL GROUP BY id
"""


def response_times_by_sender(deliveries: DataFrame) -> DataFrame:
    """Per original sender: pairs, fastest, median (the ceil(n/2)-th smallest), slowest, mean.

    Pairs are first counted per (sender, response time); the median is the
    first time whose running count reaches half the sender's pairs, with the
    running count computed in response-time buckets so a sender with a huge
    number of distinct times is spread over many tasks.
    """
    from mailframe.operators.scans import running

    per_time = (
        weighted_reply_pairs(deliveries)
        .groupBy(F.col("o_sender").alias("sender"), "response_time")
        .agg(F.sum("w").cast("long").alias("n"))
    )
    totals = per_time.groupBy("sender").agg(
        F.sum("n").alias("pairs"),
        F.min("response_time").alias("min_seconds"),
        F.max("response_time").alias("max_seconds"),
        (F.sum(F.col("response_time") * F.col("n")) / F.sum("n")).cast("double").alias("mean_seconds"),
    )
    scanned = running(per_time.withColumn("_tie", F.lit(0)), ["sender"], "response_time", "_tie", False,
                      {"upto": ("sum", F.col("n"))})
    median = (
        scanned.join(totals.select("sender", "pairs"), "sender")
        .where(F.col("upto") >= F.ceil(F.col("pairs") / 2))
        .groupBy("sender")
        .agg(F.min("response_time").alias("median_seconds"))
    )
    return totals.join(median, "sender").select(
        "sender", F.col("pairs").cast("long"), "min_seconds", "median_seconds", "max_seconds", "mean_seconds"
    )


RESPONSE_TIMES_BY_SENDER_SQL = """
WITH p AS (""" + REPLY_PAIRS_SQL + """), o AS (
  SELECT sender, response_time, row_number() OVER (PARTITION BY sender ORDER BY response_time) AS pos,
         count(*) OVER (PARTITION BY sender) AS n
  FROM p)
SELECT sender, max(n) AS pairs, min(response_time) AS min_seconds,
       min(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN response_time END) AS median_seconds,
       max(response_time) AS max_seconds, avg(response_time) AS mean_seconds
FROM o GROUP BY sender
"""


def _answerable(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(
        F.col("id").isNotNull()
        & F.col("sender").isNotNull()
        & F.col("subject").isNotNull()
        & (F.col("subject") != F.lit(""))
        & (F.col("recipients_count") >= 1)
        & F.col("date").isNotNull()
    )


def _answered(deliveries: DataFrame) -> DataFrame:
    from mailframe.operators.reply_facts import answered_originals

    return answered_originals(deliveries)


def sender_reply_rate(deliveries: DataFrame) -> DataFrame:
    """Per sender: answerable message ids, how many drew a reply, and the share."""
    answerable = _answerable(deliveries).select("sender", "id").distinct()
    answered = _answered(deliveries).withColumn("hit", F.lit(1))
    joined = answerable.join(answered, ["sender", "id"], "left")
    return joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("answerable"),
        F.count("hit").alias("answered"),
    ).withColumn("reply_rate", (F.col("answered") / F.col("answerable")).cast("double"))


SENDER_REPLY_RATE_SQL = """
WITH p AS (""" + REPLY_PAIRS_SQL + """),
a AS (SELECT DISTINCT sender, id FROM stored_deliveries
      WHERE id IS NOT NULL AND sender IS NOT NULL AND subject IS NOT NULL AND subject <> ''
        AND recipients_count >= 1 AND date IS NOT NULL),
d AS (SELECT DISTINCT sender, id FROM p WHERE id IS NOT NULL)
SELECT a.sender, count(*) AS answerable, count(d.id) AS answered,
       count(d.id) / count(*) AS reply_rate
FROM a LEFT JOIN d ON a.sender = d.sender AND a.id = d.id GROUP BY a.sender
"""


def unanswered_messages(deliveries: DataFrame) -> DataFrame:
    """Message ids that could have been answered but never were."""
    answerable = _answerable(deliveries).select("id").distinct()
    answered = _answered(deliveries).select("id")
    return answerable.join(answered, "id", "left_anti")


UNANSWERED_MESSAGES_SQL = """
WITH p AS (""" + REPLY_PAIRS_SQL + """)
SELECT DISTINCT id FROM stored_deliveries
WHERE id IS NOT NULL AND sender IS NOT NULL AND subject IS NOT NULL AND subject <> ''
  AND recipients_count >= 1 AND date IS NOT NULL
  AND id NOT IN (SELECT id FROM p WHERE id IS NOT NULL)
"""


def weighted_quantiles(rows: DataFrame, levels: dict[str, float], by: tuple[str, ...] = ()) -> DataFrame:
    """Exact quantiles of ``response_time`` where each row counts ``w`` times, and ``pairs``, the sum of ``w``.

    A quantile is the smallest value that at least its share of rows do not
    exceed.  Counts run along hours first and then within each hour, so no
    task needs all values.
    """
    counts = rows.groupBy(*by, "response_time").agg(F.sum("w").alias("w")).withColumn("_hour", F.floor(F.col("response_time") / 3600))
    group = [F.col(c) for c in by] or [F.lit(0)]
    hours = counts.groupBy(*by, "_hour").agg(F.sum("w").alias("_w"))
    along = Window.partitionBy(*group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*by, "_hour", F.coalesce(F.sum("_w").over(along), F.lit(0)).alias("_before"), F.sum("_w").over(Window.partitionBy(*group)).alias("_n"))
    within = Window.partitionBy(*by, "_hour").orderBy("response_time")
    reached = F.sum("w").over(within) + F.col("_before")
    running = counts.join(hours, [*by, "_hour"]).withColumn("_reached", reached)
    return running.groupBy(*by).agg(
        F.sum("w").alias("pairs"),
        *(F.min(F.when(F.col("_reached") >= F.lit(q) * F.col("_n"), F.col("response_time"))).alias(name) for name, q in levels.items()))


def response_time_quantiles(deliveries: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of response time over all reply pairs (one row per quantile, none without pairs)."""
    pairs = weighted_reply_pairs(deliveries).select("response_time", "w")
    names = {f"q{i}": q for i, q in enumerate(quantiles)}
    found = weighted_quantiles(pairs, names)
    rows = F.explode(F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(name).cast("long").alias("response_time")) for name, q in names.items()]))
    return found.select(rows.alias("r")).select("r.*").where(F.col("response_time").isNotNull())


def reply_latency_by_hour(deliveries: DataFrame) -> DataFrame:
    """Per UTC hour of day of the original: reply pairs and median and p90 response time.

    Columns ``hour`` (0-23), ``pairs``, ``median_seconds``, ``p90_seconds``;
    hours without pairs are absent.
    """
    pairs = weighted_reply_pairs(deliveries).select(
        F.floor(F.pmod(_secs("o_"), F.lit(86400)) / 3600).cast("int").alias("hour"), "response_time", "w"
    )
    return weighted_quantiles(pairs, {"median_seconds": 0.5, "p90_seconds": 0.9}, ("hour",))
