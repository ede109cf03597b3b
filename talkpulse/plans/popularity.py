"""Popularity of talks: registrations joined to the catalog and counted.

The flagship is :func:`sessions_popularity`, the count per talk and attribute
set of the inner join ``registrations.session_id = catalog.id``.  The other
jobs answer the questions around it: which keys collide in the upsert sink,
which talks or registrations fall out of the join, and the same counts by
speaker, title or talk day using each talk's current catalog row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.functions.text import normalise_id, normalise_text, talk_day
from talkpulse.functions.times import seconds_between
from talkpulse.operators import popularity as P
from talkpulse.operators.asof import counts_as_of
from talkpulse.plans import inputs
from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE, with_ctes

_BOTH = with_ctes(REGISTRATIONS_CTE, CATALOG_CTE)


def sessions_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per talk and attribute set; talks without any are absent."""
    return P.popularity(inputs.registrations(spark, folder, ["session_id"]), inputs.catalog(spark, folder))


# Count of joined pairs per talk and attribute set.
SESSIONS_POPULARITY_SQL = _BOTH + """
SELECT count(*) AS registrations, r.session_id, c."date", c.title, c.speaker
FROM registrations r JOIN catalog c ON r.session_id = c.id
GROUP BY ALL"""


def popularity_with_zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`sessions_popularity`, listing catalog groups with no registrations as 0."""
    n = P.registrations_per_talk(inputs.registrations(spark, folder, ["session_id"]))
    k = P.catalog_groups(inputs.catalog(spark, folder))
    joined = k.join(n, k["id"] == n["session_id"], "left")
    return joined.select(
        (F.coalesce(F.col("n"), F.lit(0)) * F.col("k")).alias("registrations"),
        F.col("id").alias("session_id"),
        "date",
        "title",
        "speaker",
    )


# Every catalog group, with its count of joined pairs or zero.
POPULARITY_WITH_ZERO_COUNTS_SQL = _BOTH + """
, g AS (SELECT id, "date", title, speaker, count(*) AS k FROM catalog WHERE id IS NOT NULL GROUP BY ALL),
n AS (SELECT session_id, count(*) AS n FROM registrations WHERE session_id IS NOT NULL GROUP BY 1)
SELECT coalesce(n.n, 0) * g.k AS registrations, g.id AS session_id, g."date", g.title, g.speaker
FROM g LEFT JOIN n ON n.session_id = g.id"""


def upsert_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Talk ids counted under two or more attribute groups (rival upsert values)."""
    pop = sessions_popularity(spark, folder)
    agg = pop.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("registrations").alias("registrations")
    )
    return agg.where(F.col("groups") >= 2)


# Ids whose joined count is split over several attribute groups.
UPSERT_KEY_COLLISIONS_SQL = _BOTH + """
, pop AS (SELECT count(*) AS registrations, r.session_id, c."date", c.title, c.speaker
          FROM registrations r JOIN catalog c ON r.session_id = c.id GROUP BY ALL)
SELECT session_id, count(*) AS groups, sum(registrations)::BIGINT AS registrations
FROM pop GROUP BY 1 HAVING count(*) >= 2"""


def talks_without_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids no registration names, with their current attributes."""
    cur = P.current_catalog(inputs.catalog(spark, folder))
    named = inputs.registrations(spark, folder, ["session_id"]).where(F.col("session_id").isNotNull())
    ids = named.select(F.col("session_id").alias("id")).distinct()
    return cur.join(ids, "id", "left_anti").select("id", "date", "speaker", "title")


# Current catalog rows of ids that no registration names.
TALKS_WITHOUT_REGISTRATIONS_SQL = _BOTH + """
SELECT id, "date", speaker, title FROM current_catalog c
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.session_id = c.id)"""


def orphan_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose id matches no catalog row, per id as sent.

    They are counted per id before the join, which then sees one row per id.
    """
    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    per_id = regs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    ids = inputs.catalog(spark, folder).where(F.col("id").isNotNull()).select("id").distinct()
    return per_id.join(ids, per_id["session_id"] == ids["id"], "left_anti")


# Registrations with an id no catalog row carries, grouped by that id.
ORPHAN_REGISTRATIONS_SQL = _BOTH + """
SELECT session_id, count(*) AS registrations, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM registrations r
WHERE session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.id = r.session_id)
GROUP BY 1"""


def session_id_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan ids equal to a catalog id once white space and leading zeros are ignored."""
    orphans = orphan_registrations(spark, folder).select("session_id", "registrations")
    ids = inputs.catalog(spark, folder).where(F.col("id").isNotNull()).select("id").distinct()
    o = orphans.withColumn("norm", normalise_id(F.col("session_id")))
    c = ids.withColumn("norm", normalise_id(F.col("id")))
    return o.join(c, "norm").select("session_id", "id", "registrations")


def _nid_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, '0+') THEN '0' ELSE ltrim({trimmed}, '0') END"


# Orphan ids paired with catalog ids of the same normal form.
SESSION_ID_NEAR_MATCHES_SQL = _BOTH + f"""
, o AS (SELECT session_id, count(*) AS registrations FROM registrations r
        WHERE session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.id = r.session_id)
        GROUP BY 1),
ids AS (SELECT DISTINCT id FROM catalog WHERE id IS NOT NULL)
SELECT o.session_id, ids.id, o.registrations FROM o JOIN ids
ON {_nid_sql("o.session_id")} = {_nid_sql("ids.id")}"""


def late_talk_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations that arrived before their talk's first catalog message."""
    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    first = inputs.catalog(spark, folder).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("timestamp").alias("first_published")
    )
    # Before and after the first message are two versions of the talk, so that events are counted before they are joined.
    state = lambda published, since: F.struct(F.lit(published).alias("published"), since.alias("since"))
    states = F.array(state(0, F.lit(0).cast("timestamp")), state(1, F.col("first_published")))
    versions = first.select(F.col("id").alias("session_id"), F.inline(states))
    early = counts_as_of(regs, versions, "session_id", "timestamp", "since", "published").where("published = 0")
    oldest = regs.groupBy("session_id").agg(F.min("timestamp").alias("oldest")).join(first, F.col("session_id") == F.col("id"))
    return early.join(oldest, "session_id").select(
        "session_id", F.col("events").alias("early"), seconds_between(F.col("first_published"), F.col("oldest")).alias("max_wait_s")
    )


# Registrations whose arrival precedes the first catalog message of their id.
LATE_TALK_MATCHES_SQL = _BOTH + """
, f AS (SELECT id, min("timestamp") AS fp FROM catalog WHERE id IS NOT NULL GROUP BY 1)
SELECT session_id, count(*) AS early,
       max(epoch_us(fp) - epoch_us(r."timestamp")) / 1e6 AS max_wait_s
FROM registrations r JOIN f ON r.session_id = f.id
WHERE r."timestamp" < f.fp GROUP BY 1"""


def _per_talk_current(spark: SparkSession, folder: str) -> DataFrame:
    """Joined registrations per id with the id's current catalog row."""
    n = P.registrations_per_talk(inputs.registrations(spark, folder, ["session_id"]))
    cur = P.current_catalog(inputs.catalog(spark, folder))
    return n.join(cur, n["session_id"] == cur["id"]).drop("id")


def top_talks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most registered talks, ties at tenth place kept.

    The tenth-highest count comes from a bounded top-k (per-partition top ten,
    then a merge), so only talks at or above it are ranked together.
    """
    from pyspark.sql import Window

    per = _per_talk_current(spark, folder)
    tenth = per.orderBy(F.col("n").desc()).limit(10).agg(F.min("n")).scalar()
    leaders = per.where(F.col("n") >= tenth)
    ranked = leaders.withColumn("rank", F.rank().over(Window.orderBy(F.col("n").desc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "session_id",
        "title",
        "speaker",
        F.col("n").alias("registrations"),
    )


# Rank of each id by joined registrations against its current row; top ten with ties.
TOP_TALKS_SQL = _BOTH + """
, per AS (SELECT r.session_id, c.title, c.speaker, count(*) AS n
          FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM per)
SELECT rk::INTEGER AS rank, session_id, title, speaker, n AS registrations FROM ranked WHERE rk <= 10"""


def speaker_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and talks per speaker of the current catalog rows."""
    per = _per_talk_current(spark, folder)
    return per.groupBy("speaker").agg(
        F.count(F.lit(1)).alias("talks"), F.sum("n").alias("registrations")
    )


# Joined registrations and distinct talks per current speaker text.
SPEAKER_POPULARITY_SQL = _BOTH + """
SELECT c.speaker, count(DISTINCT r.session_id) AS talks, count(*) AS registrations
FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY 1"""


def title_popularity_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per title, case and white space ignored."""
    per = _per_talk_current(spark, folder)
    return per.groupBy(normalise_text(F.col("title")).alias("title_key")).agg(
        F.sum("n").alias("registrations")
    )


# Joined registrations per normalised current title.
TITLE_POPULARITY_NORMALISED_SQL = _BOTH + r"""
SELECT lower(trim(regexp_replace(c.title, '\s+', ' ', 'g'))) AS title_key, count(*) AS registrations
FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY 1"""


def talk_day_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and talks per scheduled talk day (catalog ``d.M.yy`` text)."""
    per = _per_talk_current(spark, folder)
    return per.groupBy(talk_day(F.col("date")).alias("talk_day")).agg(
        F.count(F.lit(1)).alias("talks"), F.sum("n").alias("registrations")
    )


# Joined registrations per talk day read from the current row's date text.
TALK_DAY_POPULARITY_SQL = _BOTH + r"""
, per AS (SELECT r.session_id, c."date", count(*) AS n
          FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY ALL)
SELECT CASE WHEN regexp_full_match("date", '\d{1,2}\.\d{1,2}\.\d{2}')
            THEN try_strptime('20' || split_part("date", '.', 3) || '-' || split_part("date", '.', 2) || '-' || split_part("date", '.', 1), '%Y-%m-%d')::DATE END AS talk_day,
       count(*) AS talks, sum(n)::BIGINT AS registrations
FROM per GROUP BY 1"""


def _day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with a time, per id and UTC day of event time."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    return regs.groupBy("session_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _day_counts_current(spark: SparkSession, folder: str) -> DataFrame:
    per_day = _day_counts(spark, folder)
    cur = P.current_catalog(inputs.catalog(spark, folder)).select("id", "title", "speaker", "date")
    return per_day.join(cur, per_day["session_id"] == cur["id"]).drop("id")


def daily_registrations_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and contributing talks per current title and event-time day."""
    per = _day_counts_current(spark, folder)
    return per.groupBy("day", "title").agg(
        F.sum("n").alias("registrations"), F.count(F.lit(1)).alias("talks")
    )


# Timed registrations per UTC day and current title.
DAILY_REGISTRATIONS_PER_TITLE_SQL = _BOTH + """
SELECT r.ts::DATE AS day, c.title, count(*) AS registrations, count(DISTINCT r.session_id) AS talks
FROM registrations r JOIN current_catalog c ON r.session_id = c.id
WHERE r.ts IS NOT NULL GROUP BY 1, 2"""


def top_titles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three most registered titles of each event-time day, ties kept."""
    from pyspark.sql import Window

    per = daily_registrations_per_title(spark, folder)
    w = Window.partitionBy("day").orderBy(F.col("registrations").desc())
    ranked = per.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= 3).select(
        "day", F.col("rank").cast("int").alias("rank"), "title", "registrations"
    )


# Rank of titles within each day; top three with ties.
TOP_TITLES_PER_DAY_SQL = _BOTH + """
, per AS (SELECT r.ts::DATE AS day, c.title, count(*) AS registrations
          FROM registrations r JOIN current_catalog c ON r.session_id = c.id
          WHERE r.ts IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY registrations DESC) AS rk FROM per)
SELECT day, rk::INTEGER AS rank, title, registrations FROM ranked WHERE rk <= 3"""


def cumulative_daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Per talk and event-time day: that day's registrations and the running total."""
    from pyspark.sql import Window

    per = _day_counts_current(spark, folder)
    w = Window.partitionBy("session_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.select(
        "session_id",
        "day",
        F.col("n").alias("registrations"),
        F.sum("n").over(w).alias("cumulative"),
    )


# Daily timed registrations of matched ids with their running total.
CUMULATIVE_DAILY_REGISTRATIONS_SQL = _BOTH + """
, per AS (SELECT r.session_id, r.ts::DATE AS day, count(*) AS registrations
          FROM registrations r JOIN current_catalog c ON r.session_id = c.id
          WHERE r.ts IS NOT NULL GROUP BY 1, 2)
SELECT session_id, day, registrations,
       sum(registrations) OVER (PARTITION BY session_id ORDER BY day)::BIGINT AS cumulative
FROM per"""


def registrations_after_talk(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose event day is later than their talk's scheduled day."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    cur = P.current_catalog(inputs.catalog(spark, folder)).select(
        "id", talk_day(F.col("date")).alias("talk_day")
    ).where(F.col("talk_day").isNotNull())
    # A row per talk and day meets the catalog, not the events.
    daily = regs.groupBy("session_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    after = daily.join(cur, daily["session_id"] == cur["id"]).where(F.col("day") > F.col("talk_day"))
    return after.groupBy("session_id", "talk_day").agg(F.sum("n").alias("after"), F.max("last").alias("last_ts"))


# Timed registrations dated after their current talk day.
REGISTRATIONS_AFTER_TALK_SQL = _BOTH + r"""
, cur AS (SELECT id, CASE WHEN regexp_full_match("date", '\d{1,2}\.\d{1,2}\.\d{2}')
            THEN try_strptime('20' || split_part("date", '.', 3) || '-' || split_part("date", '.', 2) || '-' || split_part("date", '.', 1), '%Y-%m-%d')::DATE END AS talk_day
          FROM current_catalog)
SELECT r.session_id, cur.talk_day, count(*) AS "after", max(r.ts) AS last_ts
FROM registrations r JOIN cur ON r.session_id = cur.id
WHERE r.ts IS NOT NULL AND cur.talk_day IS NOT NULL AND r.ts::DATE > cur.talk_day
GROUP BY 1, 2"""


def talk_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each talk's share of the day's joined registrations and its change from the day before.

    Days are UTC event-time days; registrations join the current catalog row
    of their id, and those without a time are left out.  ``share`` is the
    talk's count over all joined registrations of that day; ``change`` is the
    share minus the talk's share on the previous calendar day (null when it
    had none).  Both sides are per-talk-per-day aggregates, so no day or talk
    is ever gathered into one task.
    """
    per = _day_counts_current(spark, folder).select("session_id", "day", "n")
    totals = per.groupBy("day").agg(F.sum("n").alias("total"))
    shares = per.join(totals, "day").select(
        "session_id", "day", F.col("n").alias("registrations"), (F.col("n") / F.col("total")).alias("share")
    )
    prev = shares.select("session_id", F.date_add("day", 1).alias("day"), F.col("share").alias("prev_share"))
    return shares.join(prev, ["session_id", "day"], "left").select(
        "session_id", "day", "registrations", "share", (F.col("share") - F.col("prev_share")).alias("change")
    )


# Share of each day's joined registrations per talk, and change from the previous day.
TALK_SHARE_BY_DAY_SQL = _BOTH + """
, per AS (SELECT r.session_id, r.ts::DATE AS day, count(*) AS n
          FROM registrations r JOIN current_catalog c ON r.session_id = c.id
          WHERE r.ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT session_id, day, n, n / sum(n) OVER (PARTITION BY day) AS share FROM per)
SELECT a.session_id, a.day, a.n AS registrations, a.share, a.share - b.share AS change
FROM s a LEFT JOIN s b ON a.session_id = b.session_id AND b.day = a.day - 1"""
