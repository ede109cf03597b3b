"""Registrations landed once each, for the jobs that follow.

Dropping a capture's copies in a stream's state costs a write to the state
store for every message.  Here each batch drops its own copies, and compares
itself only with those landed messages whose offsets it reaches back to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.sources import fs, topics
from talkpulse.streaming.runner import BatchTableSink, run_available

#: ``raw`` is the text of a message that holds no JSON object; it has no other values.
ARRIVALS = "topic string, partition int, offset long, timestamp timestamp, session_id string, reg_ts string, raw string"


def unseen(batch: DataFrame, landed: list[str]) -> DataFrame:
    """Messages of ``batch``, each once, that are in none of the ``landed`` folders."""
    once = topics.unique_messages(batch)
    if not landed:
        return once
    first = batch.agg(F.min("offset")).first()[0]
    seen = batch.sparkSession.read.schema("partition int, offset long").parquet(*landed)
    return once.join(seen.where(F.col("offset") >= F.lit(first)), topics.MESSAGE_ID, "left_anti").select(batch.columns)


def land_arrivals(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Lands a stream of registration messages below ``out_dir`` up to its end; returns the stream of what landed."""

    def fresh(batch: DataFrame, batch_id: int) -> DataFrame:
        earlier = [f for f in fs.committed_folders(spark, sink.path) if not f.endswith(f"/batch_id={batch_id}")]
        return unseen(batch, earlier)

    sink = BatchTableSink(f"{out_dir}/arrivals", fresh)
    run_available(topics.arrivals(messages).writeStream.foreachBatch(sink), f"{out_dir}/checkpoint-arrivals")
    return spark.readStream.schema(ARRIVALS).option("recursiveFileLookup", "true").parquet(sink.path)
