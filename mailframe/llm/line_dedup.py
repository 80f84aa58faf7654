"""Remove passages of whole lines that an earlier document, or an earlier part, has too.

Lines are hashed, and windows slide over them that hold just enough words to
count as a passage.  The smallest line hash of each window is its fingerprint:
equal passages have equal windows, so they are sure to share one.  Windows whose
fingerprint is found in one place only are dropped.  The others are matched on
all their lines; together, the windows that grow forwards from a line and those
that grow backwards cover a repeated run to both of its ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailframe.llm.spread import spread_join, whole_row
from mailframe.session import scratch_path

#: Words that a repeated run of lines must have to be removed.
PASSAGE_WORDS = 50


def _words(line: Column) -> Column:
    """Words of a line; between single spaces they are counted without a regular expression."""
    said = F.trim(line)
    apart = F.contains(said, F.lit("  "))
    for blank in "\t\v\f\r":
        apart = apart | F.contains(said, F.lit(blank))
    spaces = F.octet_length(said) - F.octet_length(F.replace(said, F.lit(" "), F.lit("")))
    return F.when(said == "", 0).when(apart, F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+"))).otherwise(spaces + 1).cast("long")


def line_windows(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every shortest run of lines with enough words, grown forwards or backwards from a line.

    Returns the place (``doc_id``, ``text_hash``, ``first`` and ``last`` line),
    the hash of the ``content`` and the ``fingerprint`` with its line ``at``.
    Lines without words are passed over.
    """
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line", "said"))
        .select("doc_id", "text_hash", "line", F.xxhash64("said").alias("h"), _words(F.col("said")).alias("words"))
        .where("words > 0")
    )
    of_text = Window.partitionBy("doc_id", "text_hash")
    in_order = of_text.orderBy("line")
    # A row that is there twice has each line twice; one is enough.
    once = lines.withColumn("again", F.lag("line").over(in_order).eqNullSafe(F.col("line"))).where("NOT again")
    sized = once.withColumn("stop", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("start", F.col("stop") - F.col("words"))
    grown = []
    for frame in (of_text.orderBy("start").rangeBetween(0, passage_words - 1), of_text.orderBy("stop").rangeBetween(1 - passage_words, 0)):
        grown.append(F.struct(
            F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"), F.sum("words").over(frame).alias("words"),
            F.collect_list("h").over(frame).alias("lines"), F.min(F.struct("h", "line")).over(frame).alias("least")))
    both = sized.select("doc_id", "text_hash", grown[0].alias("forwards"), grown[1].alias("backwards"))
    windows = both.select("doc_id", "text_hash", F.explode(F.array_distinct(F.array("forwards", "backwards"))).alias("w")).where(F.col("w.words") >= passage_words)
    return windows.select("doc_id", "text_hash", "w.first", "w.last", F.xxhash64("w.lines").alias("content"),
                          F.col("w.least.h").alias("fingerprint"), F.col("w.least.line").alias("at"))


def repeated_runs(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs of lines that were there before, as ``(doc_id, text_hash, first, last)``; runs of a text don't overlap.

    Earlier means a smaller ``doc_id``, then text hash, then line.
    """
    path = scratch_path(docs.sparkSession, "line-dedup")
    line_windows(docs, passage_words).write.parquet(f"{path}/windows")
    windows = docs.sparkSession.read.parquet(f"{path}/windows")
    place = F.struct("doc_id", "text_hash", "at")
    shared = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("fingerprint")
    spread_join(windows, shared, "fingerprint", "doc_id").write.parquet(f"{path}/candidates")
    candidates = docs.sparkSession.read.parquet(f"{path}/candidates")
    place = F.struct("doc_id", "text_hash", "first")
    earliest = candidates.groupBy("content").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest != latest").drop("latest")
    later = spread_join(candidates, earliest, "content", "doc_id").where(place > F.col("earliest"))
    # Join runs that touch or overlap.
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = later.withColumn("new", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
    return (new.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def drop_repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """All rows of ``docs`` with later repeats cut out of ``text``, and ``removed_lines`` added.

    A run of lines is cut if all of it, with ``passage_words`` words or more,
    stands earlier in the corpus; the first place keeps it.  Of a line said again
    and again the first stays.  Texts that are copies end up empty.  Null texts
    stay null, and rows with the same id and text count as one document and come
    out alike.  ``removed_lines`` is replaced; other columns are kept, whatever their names.
    """
    docs = docs.drop("removed_lines")
    runs = repeated_runs(docs.select("doc_id", "text"), passage_words).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs"))
    rows = docs.select(whole_row(docs).alias("row"))
    joined = rows.join(runs, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left")
    kept = F.expr("""
        array_join(flatten(transform(sequence(0, size(_runs)), i -> slice(
            _lines, if(i = 0, 0, _runs[i - 1].last + 1) + 1,
            if(i = size(_runs), size(_lines), _runs[i].first) - if(i = 0, 0, _runs[i - 1].last + 1)))), '\\n')""")
    removed = F.expr("aggregate(_runs, 0, (n, r) -> n + r.last - r.first + 1)")
    cut = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("row.text", "\n", -1)))
    text = F.when(F.col("_runs").isNull(), F.col("row.text")).otherwise(kept)
    return cut.select(*((text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns),
                      F.when(F.col("_runs").isNull(), 0).otherwise(removed).cast("long").alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
