"""Streams over the registrations topic (and the catalog where joined).

Each job keeps its checkpoint and its table in ``out_dir`` and carries on from
there when it is given the same folder again; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkpulse.functions.times import parse_event_time
from talkpulse.operators.popularity import ARRIVAL
from talkpulse.operators.skew import SALT, salt_dimension, salt_events
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics
from talkpulse.streaming.arrivals import land_arrivals
from talkpulse.streaming.runner import BatchTableSink, latest_per_key, prefer_rocksdb, run_available

#: Every catalog row is kept in state, and looked up, once for each.
STREAM_SALTS = 4
#: Registrations of a talk that are kept in state as one row, at most.
PACK = 1000
PACKS = f"session_id string, {SALT} int, regs array<struct<reg_partition:int,reg_offset:bigint,reg_ts:string>>"


def packs(regs: DataFrame) -> DataFrame:
    """Registrations of a talk together, so that a join's state has few rows.

    Salted, so that those of a hot talk spread over several tasks here and in the join.
    """
    place = Window.partitionBy("session_id", SALT).orderBy("partition", "offset")
    numbered = salt_events(regs, STREAM_SALTS).withColumn("pack", F.floor((F.row_number().over(place) - 1) / PACK))
    reg = F.struct(F.col("partition").alias("reg_partition"), F.col("offset").alias("reg_offset"), "reg_ts")
    return numbered.groupBy("session_id", SALT, "pack").agg(F.collect_list(reg).alias("regs")).drop("pack")


def _registrations(spark: SparkSession, folder: str, unique: bool = True) -> DataFrame:
    configure(spark)
    prefer_rocksdb(spark)
    return topics.registrations(tables.stream_table(spark, folder, "registration_messages"), unique=unique)


def enriched_registrations_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every registration joined to every catalog row of its talk, in either arrival order.

    A stream-stream inner join with no time bound: both sides stay in state,
    so an event that precedes its talk is paired once the talk arrives.
    Registrations land first, each of them once, and enter the join in packs.
    The file sink appends each pair once across restarts.
    """
    configure(spark)
    prefer_rocksdb(spark)
    out = out_dir or work_dir(spark, "enriched-registrations")
    arrivals = land_arrivals(spark, tables.stream_table(spark, folder, "registration_messages"), out)
    sink = BatchTableSink(f"{out}/packs", lambda batch, _: packs(batch))
    run_available(arrivals.where("session_id is not null").writeStream.foreachBatch(sink), f"{out}/checkpoint-packs")
    regs = spark.readStream.schema(PACKS).option("recursiveFileLookup", "true").parquet(sink.path)
    cats = topics.catalog_rows(tables.stream_table(spark, folder, "session_messages")).select(
        "id",
        F.col("partition").alias("cat_partition"),
        F.col("offset").alias("cat_offset"),
        "date",
        "title",
        "speaker",
    )
    c = salt_dimension(cats, STREAM_SALTS)
    joined = regs.join(c, (regs["session_id"] == c["id"]) & (regs[SALT] == c[SALT])).drop("id", SALT)
    pairs = joined.select("*", F.inline("regs")).drop("regs").withColumn("ts", parse_event_time(F.col("reg_ts")))
    writer = pairs.writeStream.format("parquet").option("path", f"{out}/table")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.schema(pairs.schema).parquet(f"{out}/table").select(
        "reg_partition", "reg_offset", "session_id", "reg_ts", "ts",
        "cat_partition", "cat_offset", "date", "title", "speaker",
    )


def streaming_registration_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct ``(session_id, reg_ts)`` once, with its first message in arrival order.

    The state per pair is its earliest message; a pair is written when first
    seen and written again only if an earlier copy turns up later (possible
    when captured files arrive out of order), so the final table is exact.
    """
    # Copies carry the same arrival key, so they cannot change the earliest
    # message of a pair: no per-message state is needed here.
    regs = _registrations(spark, folder, unique=False).where(
        F.col("session_id").isNotNull() & F.col("reg_ts").isNotNull()
    )
    first = F.min_by(F.struct("ts", "partition", "offset", "timestamp"), F.struct(*ARRIVAL))
    state = regs.groupBy("session_id", "reg_ts").agg(first.alias("f"))
    out = out_dir or work_dir(spark, "registration-dedup")
    sink = BatchTableSink(
        f"{out}/table", lambda b, i: b.select("session_id", "reg_ts", "f.*").withColumn("batch_id", F.lit(i))
    )
    run_available(state.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    rows = latest_per_key(sink.read(spark), ["session_id", "reg_ts"])
    return rows.select("session_id", "reg_ts", "ts", "partition", "offset", "timestamp")


def streaming_hourly_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-talk event-time hourly counts kept current; late events update old hours."""
    regs = _registrations(spark, folder).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = regs.groupBy("session_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("registrations")
    )
    out = out_dir or work_dir(spark, "hourly-counts")
    sink = BatchTableSink(f"{out}/table", lambda b, i: b.withColumn("batch_id", F.lit(i)))
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    rows = latest_per_key(sink.read(spark), ["session_id", "hour_start"])
    return rows.select("session_id", "hour_start", "registrations")


def registrations_archive_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land decoded registrations in a day-partitioned table, malformed ones in a quarantine."""
    configure(spark)
    prefer_rocksdb(spark)
    out = out_dir or work_dir(spark, "registrations-archive")
    msgs = tables.stream_table(spark, folder, "registration_messages")
    archive = topics.registrations(msgs).withColumn("day", F.to_date("timestamp"))
    run_available(
        archive.writeStream.format("parquet").partitionBy("day").option("path", f"{out}/archive"),
        f"{out}/checkpoint-archive",
    )
    bad = topics.quarantine(tables.stream_table(spark, folder, "registration_messages"))
    run_available(
        bad.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/checkpoint-quarantine"
    )
    return spark.read.schema(archive.schema).parquet(f"{out}/archive").select(
        "partition", "offset", "timestamp", "session_id", "reg_ts", "ts", "day"
    )


def catalog_upsert_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keyed current-catalog table maintained from the sessions stream."""
    configure(spark)
    prefer_rocksdb(spark)
    cats = topics.catalog_rows(tables.stream_table(spark, folder, "session_messages"), unique=False)
    newest = F.max_by(F.struct("date", "speaker", "title", "timestamp"), F.struct(*ARRIVAL))
    state = cats.where(F.col("id").isNotNull()).groupBy("id").agg(newest.alias("c"))
    out = out_dir or work_dir(spark, "catalog-upsert")
    sink = BatchTableSink(
        f"{out}/table",
        lambda b, i: b.select("id", "c.date", "c.speaker", "c.title", F.col("c.timestamp").alias("last_seen"))
        .withColumn("batch_id", F.lit(i)),
    )
    run_available(state.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    rows = latest_per_key(sink.read(spark), ["id"])
    return rows.select("id", "date", "speaker", "title", "last_seen")


MINUTE_WATERMARK = "5 seconds"


def watermarked_minute_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Registrations per talk per event-time minute, append mode, 5-second watermark.

    A minute is written once the watermark (largest event time seen minus
    five seconds) passes its end; registrations behind the watermark are
    dropped, which is the point of this job, as opposed to the exact hourly
    counts.  Minutes still open at the end of the input are not written.
    """
    regs = _registrations(spark, folder).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = (
        regs.withWatermark("ts", MINUTE_WATERMARK)
        .groupBy("session_id", F.window("ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("registrations"))
        .select("session_id", F.col("w.start").alias("minute_start"), "registrations")
    )
    out = out_dir or work_dir(spark, "minute-counts")
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.schema(counts.schema).parquet(f"{out}/table")


def _sql():
    from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE, with_ctes

    return with_ctes(REGISTRATIONS_CTE), with_ctes(REGISTRATIONS_CTE, CATALOG_CTE)


_REGS_SQL, _BOTH_SQL = _sql()

# First message of each (session_id, reg_ts) pair in arrival order.
STREAMING_REGISTRATION_DEDUP_SQL = _REGS_SQL + """
SELECT session_id, reg_ts, ts, "partition", "offset", "timestamp" FROM registrations
WHERE session_id IS NOT NULL AND reg_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, reg_ts ORDER BY "timestamp", "partition", "offset") = 1"""

# Every registration message paired with every catalog message of its id.
ENRICHED_REGISTRATIONS_STREAM_SQL = _BOTH_SQL + """
SELECT r."partition" AS reg_partition, r."offset" AS reg_offset, r.session_id, r.reg_ts, r.ts,
       c."partition" AS cat_partition, c."offset" AS cat_offset, c."date", c.title, c.speaker
FROM registrations r JOIN catalog c ON r.session_id = c.id"""

# Decoded registrations with the UTC day of arrival.
REGISTRATIONS_ARCHIVE_BY_DAY_SQL = _REGS_SQL + """
SELECT "partition", "offset", "timestamp", session_id, reg_ts, ts, "timestamp"::DATE AS day FROM registrations"""

# Per-talk hourly counts, as the batch job states them.
STREAMING_HOURLY_COUNTS_SQL = _REGS_SQL + """
SELECT session_id, date_trunc('hour', ts) AS hour_start, count(*) AS registrations
FROM registrations WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""


def _cat_sql():
    from talkpulse.plans.sql_views import CATALOG_CTE, with_ctes

    return with_ctes(CATALOG_CTE)


# Current catalog row per id with the time of that message.
CATALOG_UPSERT_STREAM_SQL = _cat_sql() + """
SELECT id, "date", speaker, title, last_ts AS last_seen FROM current_catalog"""
