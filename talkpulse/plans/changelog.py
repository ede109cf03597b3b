"""Jobs over the popularity changelog: the current table, its audits, and the
comparison with a fresh recount from the input topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.operators import ordered
from talkpulse.operators.changelog import current_table, history_entries
from talkpulse.operators.popularity import popularity_upsert_table
from talkpulse.plans import inputs
from talkpulse.plans.sql_views import CHANGELOG_CTE, with_ctes
from talkpulse.sources.topics import whole_number

_CL = with_ctes(CHANGELOG_CTE)


def popularity_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table the changelog stands for: last record per key, tombstones delete."""
    return current_table(inputs.changelog(spark, folder))


# Last record per key by (partition, offset); null values delete the key.
POPULARITY_CURRENT_TABLE_SQL = _CL + """
, last AS (SELECT * FROM changelog WHERE session_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY "partition" DESC, "offset" DESC) = 1),
v AS (SELECT session_id, CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.registrations') END AS rt,
             CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.date') END AS "date",
             CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.title') END AS title,
             CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.speaker') END AS speaker
      FROM last WHERE line IS NOT NULL)
SELECT coalesce(try_cast(rt AS BIGINT),
                CASE WHEN isfinite(try_cast(rt AS DOUBLE)) AND try_cast(rt AS DOUBLE) = floor(try_cast(rt AS DOUBLE))
                     THEN try_cast(rt AS DOUBLE)::BIGINT END) AS registrations,
       session_id, "date", title, speaker
FROM v"""


def changelog_count_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose count is below the key's previous count with no delete between."""
    recs = inputs.changelog(spark, folder).where(F.col("session_id").isNotNull())
    recs = recs.withColumn("n", whole_number(F.col("registrations_text")))
    relevant = recs.where(F.col("line").isNull() | F.col("n").isNotNull())
    order = ["partition", "offset"]
    bucket = F.struct(F.col("partition"), F.floor(F.col("offset") / 65536))
    with_prev = ordered.previous_value(
        relevant, ["session_id"], order, bucket, F.struct(F.col("line").isNull().alias("tomb"), "n"), "prev"
    )
    regress = with_prev.where(
        F.col("n").isNotNull()
        & F.col("prev").isNotNull()
        & ~F.col("prev.tomb")
        & (F.col("n") < F.col("prev.n"))
    )
    return regress.select(
        "session_id", "partition", "offset", "timestamp",
        F.col("prev.n").alias("previous"), F.col("n").alias("registrations"),
    )


def tombstone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys deleted from the changelog: how often, when last, and whether they came back."""
    recs = inputs.changelog(spark, folder).where(F.col("session_id").isNotNull())
    tomb = F.col("line").isNull()
    order = F.struct("partition", "offset")
    agg = recs.groupBy("session_id").agg(
        F.count_if(tomb).alias("tombstones"),
        F.max_by(F.when(tomb, F.col("timestamp")), F.when(tomb, order)).alias("last_tombstone"),
        F.max_by(~tomb, order).alias("alive"),
    )
    return agg.where(F.col("tombstones") > 0)


# Per key with deletes: their number, the time of the last one, and the final state.
TOMBSTONE_AUDIT_SQL = _CL + """
SELECT session_id, count_if(line IS NULL) AS tombstones,
       arg_max(CASE WHEN line IS NULL THEN "timestamp" END, CASE WHEN line IS NULL THEN ("partition", "offset") END) AS last_tombstone,
       arg_max(line IS NOT NULL, ("partition", "offset")) AS alive
FROM changelog WHERE session_id IS NOT NULL GROUP BY 1 HAVING count_if(line IS NULL) > 0"""


def changelog_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Talks on which the compacted changelog and a fresh recount disagree."""
    left = current_table(inputs.changelog(spark, folder)).select(
        "session_id", F.col("registrations").alias("changelog_count")
    )
    right = popularity_upsert_table(
        inputs.registrations(spark, folder, ["session_id"]), inputs.catalog(spark, folder)
    ).select("session_id", F.col("registrations").alias("recount"))
    both = left.withColumn("_l", F.lit(True)).join(
        right.withColumn("_r", F.lit(True)), "session_id", "full"
    )
    status = (
        F.when(F.col("_r").isNull(), "changelog_only")
        .when(F.col("_l").isNull(), "recount_only")
        .when(~F.col("changelog_count").eqNullSafe(F.col("recount")), "differs")
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("session_id", "changelog_count", "recount", "status")


def changelog_history_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled entries of every changelog message, computed in batch."""
    return history_entries(inputs.changelog(spark, folder))


def label_stream_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: history entries and the distinct label sets (log streams) they open."""
    entries = changelog_history_batch(spark, folder)
    as_key = F.array_sort(F.map_entries(F.col("labels")))
    return entries.groupBy("day").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(as_key).alias("streams")
    )


# Numeric counts below the previous numeric count of the key, no tombstone between.
CHANGELOG_COUNT_REGRESSIONS_SQL = _CL + """
, r AS (SELECT session_id, "partition", "offset", "timestamp", line,
               CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.registrations') END AS rt
        FROM changelog WHERE session_id IS NOT NULL),
n AS (SELECT *, coalesce(try_cast(rt AS BIGINT),
                CASE WHEN isfinite(try_cast(rt AS DOUBLE)) AND try_cast(rt AS DOUBLE) = floor(try_cast(rt AS DOUBLE))
                     THEN try_cast(rt AS DOUBLE)::BIGINT END) AS n FROM r),
k AS (SELECT *, lag(n) OVER w AS pn, lag(line IS NULL) OVER w AS pt FROM n
      WHERE line IS NULL OR n IS NOT NULL
      WINDOW w AS (PARTITION BY session_id ORDER BY "partition", "offset"))
SELECT session_id, "partition", "offset", "timestamp", pn AS previous, n AS registrations
FROM k WHERE n IS NOT NULL AND pn IS NOT NULL AND NOT pt AND n < pn"""


def _reconcile_sql() -> str:
    from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE

    return with_ctes(CHANGELOG_CTE, REGISTRATIONS_CTE, CATALOG_CTE) + """
, last AS (SELECT * FROM changelog WHERE session_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY "partition" DESC, "offset" DESC) = 1),
lt AS (SELECT session_id, CASE WHEN obj IS NOT NULL THEN json_extract_string(obj, '$.registrations') END AS rt
       FROM last WHERE line IS NOT NULL),
l AS (SELECT session_id, coalesce(try_cast(rt AS BIGINT),
                CASE WHEN isfinite(try_cast(rt AS DOUBLE)) AND try_cast(rt AS DOUBLE) = floor(try_cast(rt AS DOUBLE))
                     THEN try_cast(rt AS DOUBLE)::BIGINT END) AS c FROM lt),
g AS (SELECT id, "date", title, speaker, count(*) AS k, max(("timestamp", "partition", "offset")) AS latest
      FROM catalog WHERE id IS NOT NULL GROUP BY ALL),
kept AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY id ORDER BY latest DESC) = 1),
n AS (SELECT session_id, count(*) AS n FROM registrations WHERE session_id IS NOT NULL GROUP BY 1),
r AS (SELECT n.session_id, n.n * kept.k AS c FROM n JOIN kept ON n.session_id = kept.id)
SELECT coalesce(l.session_id, r.session_id) AS session_id, l.c AS changelog_count, r.c AS recount,
       CASE WHEN r.session_id IS NULL THEN 'changelog_only' WHEN l.session_id IS NULL THEN 'recount_only'
            ELSE 'differs' END AS status
FROM l FULL OUTER JOIN r ON l.session_id = r.session_id
WHERE l.session_id IS NULL OR r.session_id IS NULL OR l.c IS DISTINCT FROM r.c"""


# Talks where the compacted changelog and a recount from the input topics disagree.
CHANGELOG_RECONCILE_SQL = _reconcile_sql()


def changelog_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far the published changelog trails the registrations, per talk.

    For every catalog talk with registrations: the arrival time of its newest
    registration, the time of the newest changelog record for its key, and
    ``lag_s``, the first minus the second in seconds (positive when the
    changelog has not caught up; null when the key was never published).
    """
    from talkpulse.functions.times import seconds_between

    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    ids = inputs.catalog(spark, folder, ["id"]).where(F.col("id").isNotNull()).select("id").distinct()
    last_reg = regs.groupBy("session_id").agg(F.max("timestamp").alias("last_registration"))
    last_reg = last_reg.join(ids, last_reg["session_id"] == ids["id"], "left_semi")
    last_rec = inputs.changelog(spark, folder).where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.max("timestamp").alias("last_changelog")
    )
    joined = last_reg.join(last_rec, "session_id", "left")
    return joined.select(
        "session_id",
        "last_registration",
        "last_changelog",
        seconds_between(F.col("last_registration"), F.col("last_changelog")).alias("lag_s"),
    )


def _freshness_sql() -> str:
    from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE

    return with_ctes(CHANGELOG_CTE, REGISTRATIONS_CTE, CATALOG_CTE) + """
, lr AS (SELECT session_id, max("timestamp") AS last_registration FROM registrations
         WHERE session_id IN (SELECT id FROM catalog WHERE id IS NOT NULL) GROUP BY 1),
lc AS (SELECT session_id, max("timestamp") AS last_changelog FROM changelog WHERE session_id IS NOT NULL GROUP BY 1)
SELECT lr.session_id, lr.last_registration, lc.last_changelog,
       (epoch_us(lr.last_registration) - epoch_us(lc.last_changelog)) / 1e6 AS lag_s
FROM lr LEFT JOIN lc USING (session_id)"""


# Newest registration arrival against the newest changelog record, per catalog talk.
CHANGELOG_FRESHNESS_SQL = _freshness_sql()


# Entries per day and distinct label sets (the same entries as the history table).
LABEL_STREAM_CARDINALITY_SQL = _CL + """
, e AS (SELECT "timestamp"::DATE AS day,
               list_sort(list_filter([{'k': 'topic', 'v': topic}, {'k': 'partition', 'v': "partition"::VARCHAR},
                   {'k': 'message_key', 'v': key_text}, {'k': 'group', 'v': 'talkpulse-history'},
                   {'k': 'session_id', 'v': json_extract_string(obj, '$.session_id')},
                   {'k': 'date', 'v': json_extract_string(obj, '$.date')},
                   {'k': 'speaker', 'v': json_extract_string(obj, '$.speaker')},
                   {'k': 'title', 'v': json_extract_string(obj, '$.title')},
                   {'k': 'registrations', 'v': json_extract_string(obj, '$.registrations')}],
                   lambda x: x.v IS NOT NULL)) AS labels
        FROM changelog)
SELECT day, count(*) AS entries, count(DISTINCT labels) AS streams FROM e GROUP BY 1"""
