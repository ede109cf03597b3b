"""The whole way from catalog files and registrations to the chart, as a chain of jobs.

Each job leaves its result in a folder of its own and carries on from there
when it is started again:

1. catalog records are published to a sessions topic, each of them once;
2. registrations land, each of them once; they are counted per talk and five
   minutes of message time, and each count that changes is written as an upsert
   of a keyed changelog; values that are no JSON object go to a quarantine table;
3. the changelog lands as labelled history entries, partitioned by day;
4. the chart reads that history alone.

Counts belong to message time.  How the input is cut into batches, where a job
stops, and a registration that is read late change nothing in the chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkpulse.functions.json_values import encode_object
from talkpulse.operators.changelog import HISTORY, history_entries
from talkpulse.operators.popularity import catalog_groups
from talkpulse.operators.series import SERIES_LABELS
from talkpulse.plans.catalog import PUBLISHED, publish_catalog
from talkpulse.schemas import ENVELOPE, TOPIC_POPULARITY
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics
from talkpulse.streaming.arrivals import land_arrivals
from talkpulse.streaming.runner import BatchTableSink, prefer_rocksdb, run_available

STEP_S, LOOKBACK_S = 300, 1800
_US = 1_000_000


def count_records(counts: DataFrame, catalog: DataFrame, batch_id: int) -> DataFrame:
    """Changed counts as upsert messages, one for each attribute set of the talk and step of time.

    The message time is the end of the step; the offset is the batch, so that of
    a key's records the newest has the largest.
    """
    groups = catalog_groups(catalog).select("id", "date", "title", "speaker", "k")
    rows = counts.join(groups, counts["session_id"] == groups["id"])
    names = ["session_id", "date", "title", "speaker"]
    return rows.select(
        encode_object([*((n, F.col(n)) for n in names), ("t", F.unix_seconds("t"))]).cast("binary").alias("key"),
        encode_object([*((n, F.col(n)) for n in names), ("registrations", F.col("n") * F.col("k"))]).cast("binary").alias("value"),
        F.lit(TOPIC_POPULARITY).alias("topic"), F.lit(0).alias("partition"), F.lit(batch_id).cast("long").alias("offset"),
        F.col("t").alias("timestamp"), F.lit(0).alias("timestamp_type"),
    )


def run_dashboard_jobs(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None) -> str:
    """Runs all jobs up to the end of their input below ``out_dir``; returns the history's folder."""
    configure(spark)
    prefer_rocksdb(spark)
    publish_catalog(spark, tables.read_table(spark, folder, "talk_catalog_files"), f"{out_dir}/sessions")
    arrivals = land_arrivals(spark, tables.stream_table(spark, folder, "registration_messages", max_files), out_dir)

    bad = arrivals.where("raw is not null").select("topic", "partition", "offset", "timestamp", "raw")
    run_available(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"), f"{out_dir}/checkpoint-quarantine")

    regs = arrivals.where("session_id is not null")
    end = F.timestamp_micros(F.ceil(F.unix_micros("timestamp") / (STEP_S * _US)).cast("long") * (STEP_S * _US))
    counts = regs.groupBy("session_id", end.alias("t")).agg(F.count(F.lit(1)).alias("n"))

    def records(batch: DataFrame, batch_id: int) -> DataFrame:
        published = spark.read.schema(PUBLISHED).parquet(f"{out_dir}/sessions")
        return count_records(batch, topics.catalog_rows(published, unique=False), batch_id)

    sink = BatchTableSink(f"{out_dir}/changelog", records)
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint-counts")

    changelog = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(sink.path)
    entries = history_entries(topics.changelog_records(changelog, unique=False))
    run_available(entries.writeStream.format("parquet").partitionBy("day").option("path", f"{out_dir}/history"), f"{out_dir}/checkpoint-history")
    return f"{out_dir}/history"


def chart(history: DataFrame) -> DataFrame:
    """``t, title, value``: at each step, the summed counts of the talks registered for in the half hour before.

    A talk's counts are few: one for each step in which it had registrations.
    """
    label = F.col("labels")
    newest = history.groupBy(*[label[n].alias(n) for n in SERIES_LABELS], "ts").agg(F.max_by(label["registrations"].cast("long"), "seq").alias("n"))
    series = Window.partitionBy(*SERIES_LABELS).orderBy("ts")
    step = F.expr(f"INTERVAL {STEP_S} SECONDS")
    last = F.least(F.col("ts") + F.expr(f"INTERVAL {LOOKBACK_S - STEP_S} SECONDS"), F.lead("ts").over(series) - step)
    upto = newest.select("title", "ts", last.alias("last"), F.sum("n").over(series).alias("value"))
    points = upto.select(F.explode(F.sequence("ts", "last", step)).alias("t"), "title", "value")
    return points.groupBy("t", "title").agg(F.sum("value").cast("double").alias("value"))


def popularity_dashboard_end_to_end(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The chart's series per title, by way of topic, changelog and history.

    The same ``out_dir`` again carries on from what is there.
    """
    history = run_dashboard_jobs(spark, folder, out_dir or work_dir(spark, "dashboard"))
    return chart(spark.read.schema(HISTORY).parquet(history))
