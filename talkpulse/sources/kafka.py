"""Kafka as a source and sink for the same jobs.

Spark's Kafka source yields the envelope columns the captured tables carry
(``timestampType`` is renamed to ``timestamp_type``), and its sink takes
``key``/``value`` columns, so every job here runs unchanged against a broker; for example
``run_upsert_stream(stream_topic(spark, b, "registrations"),
stream_topic(spark, b, "sessions"), out_dir, unique=False)`` in
:mod:`talkpulse.streaming.popularity`.
The connector jar (``spark-sql-kafka-0-10``) must be on the classpath; this
module only builds the documented options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(bootstrap: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Subscribe to one topic from the earliest (or latest) offsets."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def _as_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def read_topic(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """A bounded read of the whole topic (earliest to latest offsets)."""
    opts = source_options(bootstrap, topic)
    opts["endingOffsets"] = "latest"
    return _as_envelope(spark.read.format("kafka").options(**opts).load())


def stream_topic(spark: SparkSession, bootstrap: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded table from its earliest offsets."""
    reader = spark.readStream.format("kafka").options(**source_options(bootstrap, topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _as_envelope(reader.load())


def write_messages(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Batch write of ``key``/``value`` columns (null key for keyless messages)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())
