"""Mix sources to target weights without sorting documents.

Every document has a hash that stays the same from run to run.  A source that
shall give part of itself takes the documents whose hash is below a threshold.
The threshold comes from a histogram: words are summed by source and leading
hash bits, the running sum shows the bucket in which the budget ends, and only
that bucket is split by the next bits.  Thresholds are nested: a larger budget
keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch, packed, unpacked
from songlake.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
BITS = 10  # hash bits a histogram resolves
LEVELS = 6
HASH_BITS = BITS * LEVELS


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` (0 for a null text) and ``_hash`` (60 bits)."""
    return docs.withColumns(
        {
            "_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "_hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
        }
    )


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Target words of each source from (source, source_size).

    Weights go round the sources in code point order, null last.  No target
    exceeds ``most`` times its source; what is cut off is shared among the
    others by weight.  That ends with ``level * weight`` for every source below
    its bound, and the level follows from sums over the sources in order of
    bound by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("bound", F.col("source_size").cast("double") * most)
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.asc_nulls_last("source"))
    spent = F.coalesce(F.sum("bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - spent) / left)
    # The first source in this order that its share does not fill sets the level.
    fits = F.min(F.when(F.col("bound") / F.col("weight") > F.col("level"), F.struct(F.col("bound") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.least("bound", F.coalesce(fits["level"], F.lit(0.0)) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_plan(rows: DataFrame, scratch: Scratch, weights: list[int], most: int = 3) -> DataFrame:
    """One row per source: source_size, target, copies, threshold.

    ``rows`` has source, _words and _hash.  Every document is taken ``copies``
    times and once more if its hash is below ``threshold``.
    """
    sizes = rows.groupBy("source").agg(F.sum("_words").alias("source_size"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = source_targets(sizes, weights, most).withColumn("copies", copies)
    plan = plan.withColumns({"budget": F.col("target") - F.col("copies") * F.col("source_size"), "prefix": F.lit(0).cast("long")})
    plan = scratch.store(plan, "plan-0")
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - BITS * level
        edge = plan.select(F.col("source").alias("of"), "prefix", "budget")
        inside = rows.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("_hash", shift + BITS) == F.col("prefix")))
        bucket = inside.groupBy("of", "budget", F.shiftrightunsigned("_hash", shift).alias("bucket")).agg(F.sum("_words").alias("words"), F.count("*").alias("docs"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        # The budget ends in the first bucket whose running sum is above it.
        end = bucket.withColumn("upto", upto).where(F.col("upto") > F.col("budget"))
        end = end.groupBy("of").agg(F.min(F.struct("bucket", "upto", "words", "docs")).alias("end"))
        old = plan.select("source", "source_size", "target", "copies", F.col("budget").alias("was"))
        plan = old.join(end, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("was") - (F.col("end.upto") - F.col("end.words"))).alias("budget"),
            F.col("end.bucket").alias("prefix"), F.col("end.words").alias("words"), F.col("end.docs").alias("docs"),
        )
        plan = scratch.store(plan, f"plan-{level}")
        if not plan.where("docs > 1").take(1):
            break
    # What is left in the last bucket is taken if that comes nearer the target.
    take_last = (F.col("budget") * 2 >= F.col("words")).cast("long")
    threshold = F.coalesce(F.shiftleft(F.col("prefix") + take_last, shift), F.lit(0))
    return plan.select("source", "source_size", "target", "copies", threshold.alias("threshold"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``_copies``, how often the mix takes the row, and the plan's figures."""
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    extra = (F.col("_hash") < F.col("_threshold")).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", F.col("_copies") + extra)


def mix_documents(docs: DataFrame, weights: list[int]) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    Documents without words carry no weight and go with their hash.  Rows that
    are equal in doc_id and text are taken alike.  An empty table stays empty.
    Columns may have any names.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = sized(packed(docs, "doc_id", "source"))
    plan = mix_plan(scratch.store(rows.select("source", "_words", "_hash"), "sizes"), scratch, weights)
    taken = with_copies(rows, plan).where("_copies > 0")
    return unpacked(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))), docs.columns)


def run_source_mix(spark, root: str) -> DataFrame:
    """Words that a mix of all sources by the weights 5, 2, 1 takes of each document."""
    scratch = Scratch(spark, "mix")
    rows = scratch.store(sized(read_table(spark, root, "documents")).select("doc_id", "source", "_words", "_hash"), "sizes")
    mixed = with_copies(rows, mix_plan(rows, scratch, [5, 2, 1]))
    return mixed.select(
        "doc_id", F.col("_words").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("_words") * F.col("_copies")).alias("taken")
    )
