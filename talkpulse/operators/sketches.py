"""Bounded-memory sketches built from DataFrame aggregates.

* Count-min sketch: ``depth`` hash rows of ``width`` counters.  Every
  registration adds one to one counter per row (a partial aggregate keeps at
  most ``depth * width`` rows per task), and an item's estimate is the
  smallest of its counters, which never undercounts.  With width ``w`` the
  chance that one row overshoots by more than ``eps * N`` is at most
  ``1 / (eps * w)``, and all ``depth`` rows must overshoot together.
* Misra-Gries frequent items: each task keeps at most ``2 * k`` counters
  while streaming its Arrow batches and cuts them back to ``k`` by
  subtracting the (k+1)-th largest count; summaries merge by adding and
  cutting again.  Estimates undercount by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_min_table(items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """The sketch as a table ``row, bucket, counter``."""
    rows = items.select(F.col(item), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    bucket = F.pmod(F.xxhash64(F.col(item), F.col("row")), F.lit(width))
    return rows.groupBy("row", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("counter"))


def count_min_estimates(keys: DataFrame, item: str, table: DataFrame, width: int, depth: int) -> DataFrame:
    """``item, estimate`` for each distinct key, the minimum over its counters."""
    probes = keys.select(F.col(item), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", F.pmod(F.xxhash64(F.col(item), F.col("row")), F.lit(width)))
    hits = probes.join(table, ["row", "bucket"], "left")
    return hits.groupBy(item).agg(F.min(F.coalesce(F.col("counter"), F.lit(0))).alias("estimate"))


def _make_summariser(item: str, k: int):
    """Per-task Misra-Gries summary, built in a closure so it ships by value."""

    def cut(counts, k):
        if len(counts) <= k:
            return counts
        top = counts.nlargest(k + 1)
        kept = top.iloc[:-1] - top.iloc[-1]
        return kept[kept > 0]

    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[item].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > 2 * k:
                summary = cut(summary, k)
        summary = cut(summary, k)
        yield pd.DataFrame({item: summary.index.astype(str), "count": summary.values.astype("int64")})

    return summarise


def frequent_items(items: DataFrame, item: str, k: int) -> DataFrame:
    """``item, estimate``: Misra-Gries summary of ``item`` with ``k`` counters.

    Every item with more than ``N / (k + 1)`` occurrences is present, and
    each estimate is at most that much below the true count.
    """
    schema = T.StructType([T.StructField(item, T.StringType()), T.StructField("count", T.LongType())])
    partial = items.select(item).mapInPandas(_make_summariser(item, k), schema)
    merged = partial.groupBy(item).agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged count, from a bounded top-(k+1).
    kth = merged.orderBy(F.col("count").desc()).limit(k + 1)
    floor = kth.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))).scalar()
    return merged.select(item, (F.col("count") - floor).alias("estimate")).where(F.col("estimate") > 0)
