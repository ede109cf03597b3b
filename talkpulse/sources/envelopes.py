"""Writing messages to an envelope folder: a topic kept as Parquet files.

An envelope folder has the columns of Spark's Kafka source, so the readers
in :mod:`talkpulse.sources.topics` treat it like a captured topic.  Where a
broker is available, :mod:`talkpulse.sources.kafka` writes the same
``key``/``value`` columns to it instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.sources import fs


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet files below ``path``, or None when nothing was written there yet."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path) if fs.exists(spark, path) else None


def to_envelopes(
    rows: DataFrame,
    topic: str,
    value: Column,
    key: Column | None = None,
    partitions: int = 3,
    partition_by: Column | None = None,
    first_offset: Column | int = 0,
) -> DataFrame:
    """Rows as messages: binary key/value, topic, partition, offset, timestamp.

    Offsets are unique per partition (increasing within a run) but not
    dense; a broker would assign its own.
    """
    part = F.pmod(F.xxhash64(partition_by if partition_by is not None else value), F.lit(partitions))
    base = first_offset if isinstance(first_offset, Column) else F.lit(first_offset)
    return rows.select(
        "*",
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        (base + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
