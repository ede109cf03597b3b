"""Health of the registrations feed: silences, and how late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkpulse.functions.times import seconds_between
from talkpulse.operators import ordered
from talkpulse.operators.quantiles import log_bucket
from talkpulse.plans import inputs
from talkpulse.plans.logs import LOG_LEVEL_COUNTS_SQL, log_lines, parsed_lines
from talkpulse.plans.sql_views import REGISTRATIONS_CTE, with_ctes
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables

PAUSE_S = 20


def silences(times: DataFrame, at: str, pause_s: float) -> DataFrame:
    """``silent_from, silent_to`` of successive values of ``at`` that lie more than ``pause_s`` apart.

    Neighbours are found inside each minute, and across minutes among the first
    and last value of each, so that no task sorts the whole feed.
    """
    seen = times.select(F.col(at).alias("t")).distinct().withColumn("minute", F.date_trunc("minute", "t"))
    inside = seen.select("t", F.lead("t").over(Window.partitionBy("minute").orderBy("t")).alias("next"))
    ends = seen.groupBy("minute").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    # The only window without a key: a row for each minute, whatever the feed holds.
    across = ends.select(F.col("last").alias("t"), F.lead("first").over(Window.orderBy("minute")).alias("next"))
    pairs = inside.unionByName(across).where(seconds_between(F.col("next"), F.col("t")) > pause_s)
    return pairs.select(F.col("t").alias("silent_from"), F.col("next").alias("silent_to"))


def registration_feed_outages(spark: SparkSession, folder: str, pause_s: float = PAUSE_S) -> DataFrame:
    """Every silence of the registrations topic, with the errors that hosts logged meanwhile.

    Silence with errors points to a broken producer or broker, silence without
    any to a quiet hour.  Any message shows that the feed was alive.
    """
    configure(spark)
    quiet = silences(tables.read_table(spark, folder, "registration_messages"), "timestamp", pause_s)
    errors = parsed_lines(log_lines(spark, folder)).where("level = 'ERROR'").select("at", "host")
    # Silences and errors meet by minute.
    minutes = F.sequence(F.date_trunc("minute", "silent_from"), F.date_trunc("minute", "silent_to"), F.expr("INTERVAL 1 MINUTE"))
    met = quiet.withColumn("minute", F.explode(minutes)).join(errors.withColumn("minute", F.date_trunc("minute", "at")), "minute")
    met = met.where((F.col("at") > F.col("silent_from")) & (F.col("at") < F.col("silent_to")))
    counts = met.groupBy("silent_from").agg(F.count(F.lit(1)).alias("error_lines"), F.count_distinct("host").alias("hosts"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return quiet.join(counts, "silent_from", "left").select(
        "silent_from", "silent_to", seconds_between(F.col("silent_to"), F.col("silent_from")).alias("seconds"), none("error_lines"), none("hosts")
    )


# Gaps between distinct message times, with the ERROR lines dated inside them.
REGISTRATION_FEED_OUTAGES_SQL = LOG_LEVEL_COUNTS_SQL[: LOG_LEVEL_COUNTS_SQL.index("\nSELECT CASE WHEN t IS NOT NULL THEN t::DATE")] + """
, times AS (SELECT DISTINCT timezone('UTC', "timestamp") AS a FROM registration_messages),
gaps AS (SELECT a, lead(a) OVER (ORDER BY a) AS b FROM times),
silent AS (SELECT * FROM gaps WHERE epoch_us(b) - epoch_us(a) > 20000000)
SELECT s.a AS silent_from, s.b AS silent_to, (epoch_us(s.b) - epoch_us(s.a)) / 1e6 AS seconds, count(q.t) AS error_lines, count(DISTINCT q.g.host) AS hosts
FROM silent s LEFT JOIN q ON q.t > s.a AND q.t < s.b AND q.g.level = 'ERROR' GROUP BY ALL"""


KEEP = {"keep_99": 0.99, "keep_99_9": 0.999, "keep_99_99": 0.9999}


def store_lateness(spark: SparkSession, folder: str, summary_dir: str) -> DataFrame:
    """Writes a summary of lateness per day: ``day, bucket, n, longest``.

    Lateness is how far an event lies behind the newest one that arrived before
    it.  Buckets are under 2% wide, so a day has a few thousand at most, and
    summaries of several days add up bucket by bucket.
    """
    timed = inputs.registrations(spark, folder, ["timestamp", "ts"]).where("ts is not null")
    before = ordered.prefix_max_before(
        timed, order=["timestamp", "partition", "offset"], fine=F.date_trunc("second", "timestamp"), coarse=F.date_trunc("hour", "timestamp"),
        value=F.unix_micros("ts"), out="newest",
    )
    late = F.greatest(F.lit(0), F.coalesce(F.col("newest") - F.unix_micros("ts"), F.lit(0)))
    rows = before.select(F.to_date("timestamp").alias("day"), late.alias("late"), log_bucket(late).alias("bucket"))
    summary = rows.groupBy("day", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("late").alias("longest"))
    summary.write.parquet(summary_dir)
    return spark.read.schema(summary.schema).parquet(summary_dir)


def watermark_delay_advice(spark: SparkSession, folder: str, summary_dir: str | None = None) -> DataFrame:
    """Per day, and overall in the row without one, the delays that keep 99%, 99.9% and 99.99% of registrations.

    A delay is the longest lateness in the bucket that holds the wanted rank: at
    least the exact answer, and less than 2% above it.
    """
    summary = store_lateness(spark, folder, summary_dir or work_dir(spark, "lateness"))
    overall = summary.groupBy("bucket").agg(F.sum("n").alias("n"), F.max("longest").alias("longest"))
    both = summary.unionByName(overall.withColumn("day", F.lit(None).cast("date")))
    upto = both.withColumn("upto", F.sum("n").over(Window.partitionBy("day").orderBy("bucket"))).withColumn("total", F.sum("n").over(Window.partitionBy("day")))
    enough = lambda share: F.col("upto") >= F.ceil(F.col("total") * F.lit(share).cast("decimal(5,4)"))
    delays = [(F.min(F.when(enough(share), F.col("longest"))) / 1e6).alias(name) for name, share in KEEP.items()]
    return upto.groupBy("day").agg(F.sum("n").alias("registrations"), *delays)


# Lateness of each timed registration, exactly; the advice must lie within 5% above its quantiles.
LATENESS_SQL = with_ctes(REGISTRATIONS_CTE) + """
SELECT "timestamp"::DATE AS day, greatest(0, coalesce(max(epoch_us(ts)) OVER (ORDER BY "timestamp", "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0)) / 1e6 AS late
FROM registrations WHERE ts IS NOT NULL"""
