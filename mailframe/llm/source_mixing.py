"""Interleave sources to target weights by Pfair scheduling.

Each source is cut into blocks of documents.  Were documents divisible, a source
of weight ``w`` would have handed over ``w * v`` blocks by the time ``v``, until
it runs dry and the others share its slots by their weights.  Its i-th block
(from 0) may come no sooner than the slot in which its turn ``i / w`` starts, and
no later than the one in which it ends, at ``(i + 1) / w``.  Taking the released
block with the earliest end in each slot keeps every source less than one block
from its exact share at any time, however long the run.

The plan is one fold over the slots; it sees a block as a number and never reads
documents.  No document is left out or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailframe.llm.spread import row_hash, whole_row

#: Documents in a block.
BLOCK_ROWS = 50

#: Rows whose place within their source is counted together.
BUCKET_ROWS = 20_000

#: ``parts`` has the blocks and the weight of each source, and ``times`` the time at the end of
#: each slot, in lists of some hundred.  The fold keeps the next block of each source and lists
#: the one taken in each slot.  The margin keeps rounding from releasing a block too soon.
EARLIEST_END_FIRST = """
aggregate(
  times,
  named_struct(
    'next', transform(parts, (p, i) -> named_struct('end', 1 / p.weight, 'start', 0D, 'part', i, 'nth', 0L)),
    'slots', cast(array() AS array<array<struct<end: double, start: double, part: int, nth: bigint>>>)),
  (state, some) -> transform(
    array(aggregate(
      some,
      named_struct('next', state.next, 'slots', cast(array() AS array<struct<end: double, start: double, part: int, nth: bigint>>)),
      (now, time) -> transform(
        array(array_min(filter(now.next, b -> b.start < time * (1 - 1e-12D)))),
        taken -> named_struct(
          'next', transform(now.next, b -> if(b.part != taken.part, b, named_struct(
            'end', (b.nth + 2) / parts[b.part].weight,
            'start', if(b.nth + 1 < parts[b.part].blocks, (b.nth + 1) / parts[b.part].weight, double('infinity')),
            'part', b.part, 'nth', b.nth + 1))),
          'slots', concat(now.slots, array(taken))))[0])),
    done -> named_struct('next', done.next, 'slots', concat(state.slots, array(done.slots))))[0],
  state -> flatten(state.slots))
"""


def plan_blocks(sizes: DataFrame) -> DataFrame:
    """The slot of every block of every source: ``(source, block, slot)``.

    ``sizes`` has ``source``, its number of ``blocks`` and its ``weight``, with
    at most a few thousand sources.  Those without a positive weight follow when
    all others have run dry, and share the slots by their size.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.col("blocks")).cast("double")
    parts = sizes.select("source", "blocks", (~F.coalesce(F.col("weight") > 0, F.lit(False))).alias("late"), weight.alias("weight"))
    # Between two sources running dry, time passes evenly: slots from ``first`` to ``last``.
    by_end = Window.partitionBy("late").orderBy("dry", "source")
    phases = parts.withColumn("dry", F.col("blocks") / F.col("weight"))
    phases = phases.withColumn("rate", F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing)))
    # Those that are dry have given all their blocks, the others their weight times the time.
    phases = phases.withColumn("given", F.sum("blocks").over(by_end.rowsBetween(Window.unboundedPreceding, 0)) + F.col("dry") * (F.col("rate") - F.col("weight")))
    phases = phases.withColumn("last", F.floor(F.col("given") + 1e-6)).withColumn("first", F.lag("last", 1, 0).over(by_end) + 1)
    times = F.expr("transform(sequence(first, last), slot -> dry - (given - slot) / rate)")
    plans = phases.groupBy("late").agg(
        F.sum("blocks").alias("n"), F.sort_array(F.collect_list(F.struct("source", "blocks", "weight"))).alias("parts"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.when(F.col("first") <= F.col("last"), F.struct("first", times.alias("times"))))), lambda p: p["times"])).alias("times"))
    plans = plans.withColumn("times", F.expr("transform(sequence(0, (size(times) - 1) div 500), i -> slice(times, i * 500 + 1, 500))"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("late").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = plans.withColumn("before", before).select("before", "parts", F.posexplode(F.expr(EARLIEST_END_FIRST)).alias("at", "taken"))
    return slots.select(F.expr("parts[taken.part].source").alias("source"), F.col("taken.nth").alias("block"), (F.col("before") + F.col("at")).alias("slot"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``mix_position`` to every row: reading in its order gives the sources at their weights.

    ``weights`` has ``source`` and ``weight``; sources without a positive one
    follow when the others have run dry.  Without ``weights`` a source counts as the square
    root of its size, so small ones come more often than they are large.  Rows
    without a source are one of their own.  Within a source the order is a hash
    of the row, so it is mixed and does not change; repeated rows are next to
    each other.  Positions are unique and rise, with gaps after a source's last
    block.  A column named ``mix_position`` is replaced; all others are kept,
    whatever their names and types.
    """
    docs = docs.drop("mix_position")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(whole_row(docs).alias("row"), name.alias("_source"), row_hash(docs).alias("_hash"))
    sizes = docs.groupBy(name.alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("n"))
    else:
        wanted = weights.select(name.alias("source"), F.col("weight").cast("double")).groupBy("source").agg(F.max("weight").alias("weight"))
        sizes = sizes.join(wanted, "source", "left").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / block_rows))
    count = docs.count()

    # Place of each row within its source: by bucket, then within the bucket.
    bucketed = rows.withColumn("_bucket", F.pmod("_hash", F.lit(max(1, -(-count // BUCKET_ROWS)))))
    in_bucket = Window.partitionBy("_source", "_bucket").orderBy("_hash")
    counts = (docs.select(name.alias("_source"), row_hash(docs).alias("_hash"))
              .groupBy("_source", F.pmod("_hash", F.lit(max(1, -(-count // BUCKET_ROWS)))).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_source", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    placed = (bucketed.withColumn("_place", F.row_number().over(in_bucket) - 1).join(offsets, ["_source", "_bucket"])
              .withColumn("_place", F.col("_place") + F.col("_offset")).withColumn("_block", F.floor(F.col("_place") / block_rows)))
    plan = plan_blocks(sizes).select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("slot").alias("_slot"))
    position = F.col("_slot") * block_rows + F.col("_place") % block_rows
    return placed.join(plan, ["_source", "_block"]).select("row.*", position.alias("mix_position"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None, keep_position: bool = False) -> DataFrame:
    """The same rows and columns, laid out in the order of the mix; ``keep_position`` adds ``mix_position``."""
    mixed = mix_sources(docs, weights).repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return mixed if keep_position or "mix_position" in docs.columns else mixed.drop("mix_position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source"))
