"""Open-ended analyses of registration behaviour: review samples, audience
profiles and short-term forecasts.  Their output is a model of the data, not
a fixed answer, so each job documents the model it fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkpulse.operators.popularity import current_catalog
from talkpulse.plans import inputs
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def registration_sample_per_title(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """About ``fraction`` of the joined registrations of every title, at least one each.

    Each registration draws a seeded uniform number; it is sampled when the
    draw is below ``fraction``, and the smallest draw of each title is
    always kept, so small titles are represented too.  The draw depends on the
    message's position alone: copies draw alike, and registrations are drawn
    before anything is sorted or joined.
    """
    configure(spark)
    regs = topics.registrations(tables.read_table(spark, folder, "registration_messages"), unique=False)
    drawn = regs.where(F.col("session_id").isNotNull()).withColumn(
        "u", F.xxhash64(F.lit(seed), "partition", "offset").bitwiseAND(2**53 - 1) / F.lit(2.0**53)
    )
    cur = current_catalog(inputs.catalog(spark, folder)).select(F.col("id").alias("session_id"), "title", "speaker")
    least = drawn.groupBy("session_id").agg(F.min("u").alias("u")).join(cur, "session_id")
    of_title = F.min("u").over(Window.partitionBy("title"))
    first = least.select("session_id", "u", of_title.alias("least")).where("u = least").drop("least")
    sampled = drawn.where(F.col("u") < fraction).unionByName(drawn.join(first, ["session_id", "u"]).select(drawn.columns))
    cols = ["title", "session_id", "speaker", "partition", "offset", "timestamp", "reg_ts", "ts"]
    return sampled.dropDuplicates(["partition", "offset"]).join(cur, "session_id").select(*cols)


PROFILE_CLUSTERS = 3
PROFILE_SEED = 7


def talk_hour_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog talk with timed registrations: their count and the share in
    each UTC hour of the day."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    talks = inputs.catalog(spark, folder).where(F.col("id").isNotNull()).select(
        F.col("id").alias("session_id")
    ).distinct()
    per_hour = regs.groupBy("session_id", F.hour("ts").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_hour.join(talks, "session_id", "left_semi")
    per_talk = per_hour.groupBy("session_id").agg(
        F.sum("n").alias("registrations"),
        F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("by_hour"),
    )
    shares = F.array(*[F.coalesce(F.col("by_hour")[h], F.lit(0)) / F.col("registrations") for h in range(24)])
    return per_talk.select("session_id", "registrations", shares.alias("profile"))


def talk_profile_clusters(spark: SparkSession, folder: str, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """K-means over each talk's normalised 24-hour registration profile.

    Columns: ``session_id, registrations, peak_hour, cluster, audience``.
    Each cluster is named by its centre: ``morning`` or ``evening`` when the
    centre's busiest hours fall there, ``all-day`` when no hour stands out.
    Fitting reads the profiles many times, so they are written once.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    found, path = talk_hour_profiles(spark, folder), work_dir(spark, "hour-profiles")
    found.write.parquet(path)
    profiles = spark.read.schema(found.schema).parquet(path).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=PROFILE_SEED, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    morning = F.aggregate(F.slice("centre", 6, 6), F.lit(0.0), lambda a, x: a + x)
    evening = F.aggregate(F.slice("centre", 18, 6), F.lit(0.0), lambda a, x: a + x)
    peak = F.array_max("centre")
    audience = (
        F.when(peak < F.lit(2.0 / 24), "all-day")
        .when(morning >= evening, "morning")
        .otherwise("evening")
    )
    named = centres.select("cluster", audience.alias("audience"))
    assigned = model.transform(profiles)
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    return assigned.join(F.broadcast(named), "cluster").select(
        "session_id", "registrations", peak_hour.cast("int").alias("peak_hour"), "cluster", "audience"
    )


FORECAST_HISTORY_DAYS = 14
FORECAST_HORIZON_DAYS = 7


def registration_forecast(
    spark: SparkSession,
    folder: str,
    history_days: int = FORECAST_HISTORY_DAYS,
    horizon_days: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Per catalog talk, registrations forecast for each of the next seven days.

    A least-squares line through the talk's daily counts over the last
    ``history_days`` days of the input (days without registrations count as
    zero), extended ``horizon_days`` past the last day and floored at zero.
    The fit needs only five sums per talk, so it is one aggregate.
    """
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    last_day = regs.agg(F.max(F.to_date("ts"))).scalar()
    daily = regs.groupBy("session_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("y"))
    x = F.datediff(F.col("day"), last_day) + F.lit(history_days - 1)
    recent = daily.withColumn("x", x).where((F.col("x") >= 0) & (F.col("x") < history_days))
    n = float(history_days)
    sx = sum(range(history_days))
    sxx = sum(i * i for i in range(history_days))
    talks = inputs.catalog(spark, folder).where(F.col("id").isNotNull()).select(
        F.col("id").alias("session_id")
    ).distinct()
    sums = talks.join(
        recent.groupBy("session_id").agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy")),
        "session_id",
        "left",
    ).fillna(0, ["sy", "sxy"])
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(float(sx))) / F.lit(n)
    fit = sums.select("session_id", slope.alias("b"), intercept.alias("a"))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    value = F.col("a") + F.col("b") * (F.lit(history_days - 1) + F.col("step"))
    return ahead.select(
        "session_id",
        F.date_add(last_day, F.col("step")).alias("day"),
        F.greatest(F.lit(0.0), value).alias("forecast"),
    )
