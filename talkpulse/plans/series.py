"""Dashboard series over the labelled changelog history.

The changelog is first landed as history entries (partitioned by day);
range and instant queries then read that history, select the popularity
topic, take the newest count of every series in a 30-minute look-back and
sum by title (or keep each talk apart).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkpulse.operators import series as S
from talkpulse.operators.changelog import HISTORY, history_entries
from talkpulse.plans.sql_views import CHANGELOG_CTE, with_ctes
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics

SERIES_KEY = [*S.SERIES_LABELS, "partition", "message_key"]
#: Messages that a task lands, about. Decoded they take far more memory than moved; larger tasks would spill.
LANDED = 100_000
_CL = with_ctes(CHANGELOG_CTE)


def land_history(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Write the changelog's labelled entries to a day-partitioned table and read it back."""
    target = history_dir or work_dir(spark, "history")
    configure(spark)
    messages = tables.read_table(spark, folder, "popularity_changelog").select("topic", "partition", "offset", "timestamp", "key", "value")
    # Tasks take stretches of time, which brings copies together and leaves few files per day.
    # Messages move once, before decoding widens them.
    tasks = max(spark.sparkContext.defaultParallelism, messages.count() // LANDED)
    unique = topics.unique_messages(messages.repartitionByRange(tasks, "timestamp"))
    entries = history_entries(topics.changelog_records(unique, unique=False))
    # Lines and labels repeat each other, which zstd makes more of than the default.
    entries.write.mode("append").partitionBy("day").option("compression", "zstd").parquet(target)
    return read_history(spark, target)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """A history table written by :func:`land_history` or the history stream."""
    return spark.read.schema(HISTORY).parquet(history_dir)


def title_series(
    entries: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    step_s: int = 300,
    lookback_s: int = 1800,
) -> DataFrame:
    """``t, title, value`` over labelled history entries."""
    pts = S.samples(S.history_window(entries, start, end, lookback_s))
    points = S.last_over_time(pts, SERIES_KEY, step_s, lookback_s, start, end, within=["title"])
    return S.sum_by(points, ["title"]).select("t", "title", "value")


def popularity_over_time(
    spark: SparkSession,
    folder: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    step_s: int = 300,
    lookback_s: int = 1800,
) -> DataFrame:
    """``t, title, value``: summed newest counts per title at each step instant.

    Lands the changelog as history first; defaults cover the whole history
    with a five-minute step.  A dashboard reading a maintained history calls
    :func:`title_series` on :func:`read_history` instead.
    """
    return title_series(land_history(spark, folder), start, end, step_s, lookback_s)


# Grid of 5-minute instants; newest sample per series in (t - 30 min, t]; sum by title.
POPULARITY_OVER_TIME_SQL = _CL + """
, s AS (SELECT * FROM samples WHERE isfinite(v)),
grid AS (SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min("timestamp")),
                                       max("timestamp") + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS t FROM s),
p AS (SELECT g.t, s.l_title AS title, s.v FROM grid g JOIN s
        ON s."timestamp" > g.t - INTERVAL 30 MINUTE AND s."timestamp" <= g.t
      QUALIFY row_number() OVER (PARTITION BY g.t, s.l_session_id, s.l_date, s.l_speaker, s.l_title, s."partition", s.key_text
                                 ORDER BY s."timestamp" DESC, s."offset" DESC) = 1)
SELECT t, title, sum(v)::DOUBLE AS value FROM p GROUP BY 1, 2"""


def popularity_series_by_talk(
    spark: SparkSession,
    folder: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    step_s: int = 300,
    lookback_s: int = 1800,
) -> DataFrame:
    """``t, session_id, date, title, speaker, value``: each talk's newest count per instant."""
    entries = S.history_window(land_history(spark, folder), start, end, lookback_s)
    points = S.last_over_time(S.samples(entries), SERIES_KEY, step_s, lookback_s, start, end, within=S.SERIES_LABELS)
    return S.sum_by(points, ["session_id", "date", "title", "speaker"]).select(
        "t", "session_id", "date", "title", "speaker", "value"
    )


# As the title series, summed by the four talk labels instead.
POPULARITY_SERIES_BY_TALK_SQL = _CL + """
, s AS (SELECT * FROM samples WHERE isfinite(v)),
grid AS (SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min("timestamp")),
                                       max("timestamp") + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS t FROM s),
p AS (SELECT g.t, s.l_session_id, s.l_date, s.l_title, s.l_speaker, s.v FROM grid g JOIN s
        ON s."timestamp" > g.t - INTERVAL 30 MINUTE AND s."timestamp" <= g.t
      QUALIFY row_number() OVER (PARTITION BY g.t, s.l_session_id, s.l_date, s.l_speaker, s.l_title, s."partition", s.key_text
                                 ORDER BY s."timestamp" DESC, s."offset" DESC) = 1)
SELECT t, l_session_id AS session_id, l_date AS "date", l_title AS title, l_speaker AS speaker, sum(v)::DOUBLE AS value
FROM p GROUP BY ALL"""


def title_rank_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's rank at each instant by its summed latest count (ties share a rank)."""
    per_title = popularity_over_time(spark, folder)
    w = Window.partitionBy("t").orderBy(F.col("value").desc())
    return per_title.select("t", "title", "value", F.rank().over(w).cast("int").alias("rank"))


# Rank of titles within each instant of the title series.
TITLE_RANK_OVER_TIME_SQL = POPULARITY_OVER_TIME_SQL.replace(
    'SELECT t, title, sum(v)::DOUBLE AS value FROM p GROUP BY 1, 2',
    '''SELECT t, title, value, rank() OVER (PARTITION BY t ORDER BY value DESC)::INTEGER AS rank
FROM (SELECT t, title, sum(v)::DOUBLE AS value FROM p GROUP BY 1, 2)''',
)


def series_at_instant(
    spark: SparkSession, folder: str, at: datetime | str | None = None, lookback_s: int = 1800
) -> DataFrame:
    """``t, title, value`` at one instant (default: the newest message time)."""
    entries = land_history(spark, folder)
    pts = S.samples(entries)
    instant = F.lit(at).cast("timestamp") if at is not None else entries.agg(F.max("ts")).scalar()
    vec = S.instant_vector(pts, SERIES_KEY, instant, lookback_s)
    return vec.groupBy("t", "title").agg(F.sum("value").alias("value")).select("t", "title", "value")


# Newest sample per series in the 30 minutes up to the newest message time, summed by title.
SERIES_AT_INSTANT_SQL = _CL + """
, s AS (SELECT * FROM samples WHERE isfinite(v)),
tt AS (SELECT max("timestamp") AS t FROM cl_msgs),
p AS (SELECT tt.t, s.l_title AS title, s.v FROM s, tt
      WHERE s."timestamp" > tt.t - INTERVAL 30 MINUTE AND s."timestamp" <= tt.t
      QUALIFY row_number() OVER (PARTITION BY s.l_session_id, s.l_date, s.l_speaker, s.l_title, s."partition", s.key_text
                                 ORDER BY s."timestamp" DESC, s."offset" DESC) = 1)
SELECT t, title, sum(v)::DOUBLE AS value FROM p GROUP BY 1, 2"""
