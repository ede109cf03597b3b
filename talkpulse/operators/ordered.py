"""Ordered scans per key that never put one whole key into one task.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task; with a key holding a third of all rows that task holds a third of the
data.  These helpers split each key into time buckets instead:

1. rows are grouped per ``(key, bucket)`` and reduced to one summary row
   (count, maximum, last value) by a partial aggregate;
2. a window over the summaries (one row per key and bucket, so bounded by
   the time span, not by the data) carries values across buckets;
3. rows join their bucket's carried value and finish with a window over
   ``(key, bucket)`` only.

Each task then holds at most one bucket of one key.  Pick the bucket width
so that the busiest key's bucket fits in a task (one second of a hot talk,
for example).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _ordered(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str,
    weight: Column | None = None,
) -> DataFrame:
    """Adds ``out``: the inclusive running sum of ``weight`` (default 1) per key.

    Rows are taken in ``order`` within each key; ``order`` must be unique per
    key for the result to be deterministic, and ``bucket`` must not decrease
    along it.
    """
    w_col = weight if weight is not None else F.lit(1)
    rows = df.withColumn(_B, bucket).withColumn("_w", w_col)
    per_bucket = rows.groupBy(*keys, _B).agg(F.sum("_w").alias("_n"))
    across = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, _B, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"))
    joined = rows.join(before, [*keys, _B])
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn(out, F.col("_before") + F.sum("_w").over(within)).drop(
        _B, "_w", "_before", "_n"
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same key (null for the first)."""
    rows = df.withColumn(_B, bucket).withColumn("_v", value)
    last = rows.groupBy(*keys, _B).agg(F.max_by("_v", _ordered(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_B)
    carried = last.select(*keys, _B, F.lag("_last").over(across).alias("_carry"))
    joined = rows.join(carried, [*keys, _B])
    within = Window.partitionBy(*keys, _B).orderBy(*order)
    prev = F.lag("_v").over(within)
    first_in_bucket = F.row_number().over(within) == 1
    return joined.withColumn(out, F.when(first_in_bucket, F.col("_carry")).otherwise(prev)).drop(
        _B, "_v", "_carry"
    )


def prefix_max_before(
    df: DataFrame,
    order: Sequence[str],
    fine: Column,
    coarse: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` over all earlier rows in ``order``.

    A whole-table scan (no key), split in two levels: ``coarse`` buckets (say
    hours) carry maxima across ``fine`` buckets (say seconds), which carry
    them across rows.  ``fine`` must refine ``coarse`` and neither may
    decrease along ``order``.
    """
    rows = df.withColumn("_c", coarse).withColumn("_f", fine).withColumn("_v", value)
    per_fine = rows.groupBy("_c", "_f").agg(F.max("_v").alias("_fmax"))
    per_coarse = per_fine.groupBy("_c").agg(F.max("_fmax").alias("_cmax"))
    # One row per coarse bucket: the only unpartitioned window, bounded by the time span.
    c_before = per_coarse.select(
        "_c",
        F.max("_cmax").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)).alias("_cb"),
    )
    f_win = Window.partitionBy("_c").orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    f_before = per_fine.join(c_before, "_c").select(
        "_c", "_f", F.greatest(F.col("_cb"), F.max("_fmax").over(f_win)).alias("_fb")
    )
    joined = rows.join(f_before, ["_c", "_f"])
    r_win = Window.partitionBy("_c", "_f").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out, F.greatest(F.col("_fb"), F.max("_v").over(r_win))).drop(
        "_c", "_f", "_v", "_fb"
    )
