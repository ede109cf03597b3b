"""Joins of per-event rows to a per-talk dimension that stay even under a hot talk.

An equi-join sends every row of one key to one task.  When events must stay
individual rows (a running count, an enriched event), the events of a key
are spread over ``salts`` buckets chosen from the message position, and the
dimension rows (one or a few per key) are copied once per bucket.  The join
key becomes ``(key, salt)``; the hot talk's events now land in ``salts``
tasks and the dimension grows by a constant factor only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16
SALT = "_salt"


def salt_events(events: DataFrame, salts: int = SALTS, by: Column | None = None) -> DataFrame:
    """Events with a salt derived from their message position (deterministic)."""
    spread = by if by is not None else F.xxhash64(F.col("partition"), F.col("offset"))
    return events.withColumn(SALT, F.pmod(spread, F.lit(salts)).cast("int"))


def salt_dimension(dim: DataFrame, salts: int = SALTS) -> DataFrame:
    """Each dimension row once per salt."""
    return dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def salted_join(
    events: DataFrame, dim: DataFrame, event_key: str, dim_key: str, salts: int = SALTS
) -> DataFrame:
    """Inner join ``events.event_key = dim.dim_key``, hot keys spread over ``salts`` tasks."""
    e = salt_events(events, salts)
    d = salt_dimension(dim, salts)
    joined = e.join(d, (e[event_key] == d[dim_key]) & (e[SALT] == d[SALT]))
    return joined.drop(e[SALT]).drop(d[SALT])
