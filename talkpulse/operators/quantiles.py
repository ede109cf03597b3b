"""Exact quantiles per group without gathering a group into one task.

``percentile``-style aggregates hold every distinct value of a group in one
task.  Here the rank of each wanted quantile is located first among coarse
buckets of the value (counts per bucket only), and only the values of the
one bucket holding that rank are ranked individually.

Coarse buckets are log-scale, like a float with ``bits`` mantissa bits:
values below ``2**bits`` keep their own bucket, larger magnitudes share a
bucket with values less than ``2**-bits`` apart relatively.  A group then
has at most a few thousand buckets however many rows it holds, and the
chosen bucket holds few distinct values wherever the data is dense.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_bucket(v: Column, bits: int = 6) -> Column:
    """An order-preserving bucket number of a whole number ``v``."""
    small = 1 << bits

    def magnitude(m: Column) -> Column:
        e = F.floor(F.log2(m.cast("double"))).cast("long")
        # A log2 a hair off at an exact power of two lands on the same key.
        scaled = F.floor(m.cast("double") / F.pow(F.lit(2.0), (e - F.lit(bits)).cast("double"))).cast("long")
        return F.when(m < F.lit(small), m).otherwise((e - F.lit(bits)) * F.lit(small) + scaled)

    return F.when(v >= 0, magnitude(v)).otherwise(-magnitude(-v) - F.lit(1))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    bits: int = 6,
) -> DataFrame:
    """For each group and ``q``: the smallest value with at least ``q`` of the
    group's values at or below it.

    ``value`` must be a whole-number column (for example microseconds).
    Returns ``groups..., q, quantile`` with one row per group and ``q``.
    """
    rows = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    rows = rows.withColumn("_c", log_bucket(F.col("_v"), bits))
    per_c = rows.groupBy(*groups, "_c").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_c.select(
        *groups,
        "_c",
        "_n",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = (
        cum.withColumn("q", F.explode(qs))
        .withColumn("_rank", F.greatest(F.lit(1), F.ceil(F.col("q") * F.col("_total")).cast("long")))
        .where((F.col("_cum") - F.col("_n") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        .select(*groups, "_c", "q", (F.col("_rank") - (F.col("_cum") - F.col("_n"))).alias("_r"))
    )
    chosen = targets.select(*groups, "_c").distinct()
    per_v = rows.join(chosen, [*groups, "_c"]).groupBy(*groups, "_c", "_v").agg(
        F.count(F.lit(1)).alias("_m")
    )
    wv = Window.partitionBy(*groups, "_c").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_v = per_v.withColumn("_mcum", F.sum("_m").over(wv))
    picked = targets.join(per_v, [*groups, "_c"]).where(
        (F.col("_mcum") - F.col("_m") < F.col("_r")) & (F.col("_r") <= F.col("_mcum"))
    )
    return picked.select(*groups, "q", F.col("_v").alias("quantile"))
