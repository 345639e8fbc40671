"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a number of words to contribute.  Whole passes over a source come first; the
rest of its budget is filled in the order of exponential keys scaled by document quality, which
draws better documents earlier but leaves none without a chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import quality_ledger
from tessera.session import materialize

#: Slices of the keys' logarithm, for each unit.  Quality only shifts that logarithm, so of any source's
#: documents of one quality at most 1 in 2,700 share a slice; only those of one slice are ever ordered together.
SLICES = 1024
MOST_PASSES = 3
SOURCE_WEIGHTS = [1, 2, 3]


def quality_of(failed: Column) -> Column:
    """1 for documents that break no quality rule, halved for each one broken."""
    return F.pow(F.lit(0.5), F.bit_count(failed))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source contributes, from (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and share as many
    words as all hold.  No target exceeds three times its source; what is cut off is shared
    by weight among the others.  The level at which the shares settle follows from one pass over the sources
    ordered by the share at which they reach their limit.
    """
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.row_number().over(
        every.orderBy(F.col("source").asc_nulls_last())) - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MOST_PASSES
    ordered = every.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(every) - (F.sum(limit).over(up_to) - limit)
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(up_to) + F.col("weight")
    shares = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("share", left / open_weight)
    settled = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("at"), F.col("share")))).over(every)["share"]
    return shares.withColumn("settled", settled).select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.col("settled") * F.col("weight")).alias("target"))


def draw(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Words taken of every document, from rows (doc_id, source, size, quality).

    Adds ``source_size``, ``target`` and ``taken``.  Documents without words are taken zero
    times; the last document of a source may be taken in part.  The same input gives the same
    draw, as keys are hashes of ``doc_id``; rows equal in key follow in any order.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(seed)), 11) + 1) / F.lit(2.0 ** 53 + 2)
    keyed = documents.withColumn("key", -F.log(uniform) / F.col("quality")).withColumn(
        "slice", F.floor(F.log("key") * SLICES))
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    earlier = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    slices = slices.withColumn("earlier", earlier).alias("a").join(
        targets.alias("t"), F.col("a.source").eqNullSafe(F.col("t.source"))).select(
        F.col("a.source").alias("source"), "slice", "earlier", "source_size", "target")
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice"))
    placed = keyed.alias("d").join(slices.alias("s"), same).select("d.*", "s.earlier", "s.source_size", "s.target")
    within = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor(F.col("target") - passes * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("earlier") - within))
    return placed.withColumn("taken", (passes * F.col("size") + part).cast("long")).drop("key", "slice", "earlier")


def mix(docs: DataFrame, *carried: str) -> DataFrame:
    """doc_id, source, size (words), source_size, target and taken words of every document.

    A null text has no words.  Columns named in ``carried`` are kept, others are ignored.
    """
    named = F.struct("doc_id", *carried, F.col("source").cast("string").alias("source"))
    ledger = quality_ledger.record(quality_ledger.measure(docs.select(named.alias("row"), "text")))
    return draw(materialize(ledger.select("row.*", F.col("n_words").alias("size"), quality_of(F.col("failed")).alias("quality")), "mix-sizes"))
