"""Mixing sources to target weights without repeating any of them too often.

Every source asks for its weight's share of all words.  Sources too small for
their share are clamped at a highest number of epochs and what they leave is
dealt to the others by weight, until no source is above its limit.  Documents
are then taken a whole number of times, and once more for those first in a
seeded order, as far as the source's target reaches.

Sources are summed before any shuffle.  The seeded order is cut through a
histogram of hash ranges: only the range that holds the cut is looked at row
by row, so that a source holding most of the corpus stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkpulse.llm.frames import packed, stored, text_or_empty, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: The seeded order is first cut into this many ranges (as a power of two).
RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``rank`` from 0 by code point of the source, null last, without sorting all sources in one task."""
    ranged = stored(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "sources"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return ranged.withColumn("inside", inside).join(parts, "part").select("source", "source_size", (F.col("ahead") + F.col("inside") - 1).alias("rank"))


def water_fill(sources: DataFrame, weights: tuple[float, ...], epochs: float) -> DataFrame:
    """``source, source_size, target`` for one row per source with its ``source_size``.

    Weights go round the sources in the order of their names.  Targets add up
    to the size of everything, none exceeds ``epochs`` times its source.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    asking = stored(_ranked(sources).select("source", "source_size", weight.alias("weight"), (F.col("source_size") * epochs).alias("most")), "weights")
    total, shares = asking.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    level, clamped = (total / shares if shares else 0.0), 0
    while True:
        over = F.col("weight") * level > F.col("most")
        now, used, free = asking.agg(
            F.count(F.when(over, 1)), F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))
        ).first()
        if now == clamped or not free:
            return asking.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))
        level, clamped = (total - used) / free, now


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with ``size, source_size, target, repeats``: how often the mix takes each document.

    ``docs`` needs ``doc_id`` and ``source``; a null source is a source of its
    own, a null ``size`` counts as 0.  Rows alike in ``doc_id`` and size are
    drawn together.  The words taken from a source differ from its target by
    at most half the document at the cut.  Reruns give the same mix.
    """
    size = F.coalesce(size, F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), size).bitwiseAND(F.lit(2**63 - 1))
    rows = packed(docs, source=F.col("source"), size=size, draw=draw)
    drawn = stored(rows.select("source", "size", "draw", F.shiftright("draw", 63 - RANGE_BITS).alias("range")), "draws")
    targets = water_fill(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole", whole).withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn("upto", so_far)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    at_cut = ranges.join(targets, same(ranges, targets)).where((F.col("upto") >= F.col("more")) & (F.col("upto") - F.col("words") < F.col("more")))
    at_cut = stored(at_cut.select(ranges["source"], F.col("range").alias("cut_range"), (F.col("more") - F.col("upto") + F.col("words")).alias("left")), "cuts")

    close = drawn.join(at_cut, same(drawn, at_cut) & (drawn["range"] == at_cut["cut_range"])).groupBy(drawn["source"], "left", "draw").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) - F.col("words") / 2
    last = close.withColumn("reached", reached).where(F.col("reached") <= F.col("left")).groupBy("source").agg(F.max("draw").alias("last_draw"))
    plan = targets.join(at_cut, same(targets, at_cut), "left").drop(at_cut["source"])
    plan = stored(plan.join(last, same(plan, last), "left").drop(last["source"]).withColumnRenamed("source", "of"), "plan")

    before_cut = F.shiftright("draw", 63 - RANGE_BITS) < F.col("cut_range")
    once_more = F.coalesce(before_cut, F.lit(False)) | F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    return unpacked(
        rows.join(plan, rows["source"].eqNullSafe(plan["of"]), "left"),
        size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), repeats=(F.col("whole") + once_more.cast("int")).cast("int"),
    )
