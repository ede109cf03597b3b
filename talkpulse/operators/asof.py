"""Events matched to the version in force when they happened.

An as-of window over a whole key would put a hot talk into one task.  Events
are instead counted per key and time bucket.  Only versions that start inside
an event's own bucket are compared with the event itself; for all others the
bucket decides, through one window over each key's buckets, whose number is
bounded by the span of time and not by the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a bucket.
BUCKET_S = 600


def counts_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, start: str, version: str, bucket_s: int = BUCKET_S) -> DataFrame:
    """``key, version, events``: events per version of their key, for versions that have any.

    An event belongs to the highest version that started no later than ``at``,
    or to the lowest one if it came before all.  ``version`` must rise with
    ``start`` within a key.  Events without a version of their key are left out.
    """
    bucket = lambda time: F.floor(F.unix_micros(time) / (bucket_s * 1_000_000)).cast("long")
    marks = versions.select(F.col(key).alias("key"), F.col(version).alias("v"), F.col(start).alias("start"), bucket(start).alias("bucket"))
    inside = marks.groupBy("key", "bucket").agg(F.collect_list(F.struct("start", "v")).alias("starts"), F.max("v").alias("latest"))
    placed = events.select(F.col(key).alias("key"), F.col(at).alias("at"), bucket(at).alias("bucket"))
    # Equal times are one row from here on.
    placed = placed.groupBy("key", "bucket", "at").agg(F.count(F.lit(1)).alias("n"))
    met = placed.join(inside.select("key", "bucket", "starts"), ["key", "bucket"], "left")
    begun = F.array_max(F.transform(F.filter("starts", lambda s: s["start"] <= F.col("at")), lambda s: s["v"]))
    counted = met.groupBy("key", "bucket", begun.alias("begun")).agg(F.sum("n").alias("n"))
    none = F.lit(None).cast(versions.schema[version].dataType)
    line = counted.select("key", "bucket", "begun", "n", none.alias("latest")).unionByName(
        inside.select("key", "bucket", none.alias("begun"), F.lit(0).cast("long").alias("n"), "latest")
    )
    before = Window.partitionBy("key").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    lowest = F.min("latest").over(Window.partitionBy("key"))
    first = marks.groupBy("key").agg(F.min("v").alias("first"))
    carried = line.select("key", "n", F.coalesce("begun", F.max("latest").over(before)).alias("v"), lowest.alias("known"))
    matched = carried.where((F.col("n") > 0) & F.col("known").isNotNull()).join(first, "key")
    return matched.groupBy(F.col("key").alias(key), F.coalesce("v", "first").alias(version)).agg(F.sum("n").alias("events"))
