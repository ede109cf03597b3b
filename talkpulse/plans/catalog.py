"""The talk catalog: CSV files, the sessions topic and their reconciliation.

A talk id may be published many times; these jobs decode the topic, pick
each id's current row, keep the history of attribute changes, find ids with
rival attribute sets, compare files with the topic, and group ids that name
the same talk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.functions.json_values import encode_object
from talkpulse.functions.text import normalise_text
from talkpulse.operators import ordered
from talkpulse.operators.asof import counts_as_of
from talkpulse.operators.components import connected_components
from talkpulse.operators.popularity import current_catalog
from talkpulse.plans import inputs
from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE, with_ctes
from talkpulse.schemas import ENVELOPE, TOPIC_SESSIONS
from talkpulse.session import configure, work_dir
from talkpulse.sources import catalog_files, envelopes, tables, topics

_CAT = with_ctes(CATALOG_CTE)
ATTRS = ["date", "speaker", "title"]
#: A published message remembers the record it came from.
PUBLISHED = T.StructType([*ENVELOPE.fields, T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampType()), T.StructField("record_no", T.LongType())])


def csv_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed talk rows of the catalog CSV files, with file and record position."""
    configure(spark)
    files = tables.read_table(spark, folder, "talk_catalog_files")
    return catalog_files.scan(files).drop("modified_at")


def publish_catalog(spark: SparkSession, files: DataFrame, topic_dir: str) -> DataFrame:
    """Publish each CSV record once as a keyless JSON message; return what is new.

    Messages remember the file, its modification time and the record
    position, so a rerun over unchanged files publishes nothing.
    """
    recs = catalog_files.scan(files)
    existing = envelopes.read_if_present(spark, topic_dir, PUBLISHED)
    first = 0
    if existing is not None:
        recs = recs.join(
            existing.select("file_path", "modified_at", "record_no"),
            ["file_path", "modified_at", "record_no"],
            "left_anti",
        )
        first = existing.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).scalar()
    value = encode_object([(f, F.col(f)) for f in ("date", "id", "speaker", "title")])
    msgs = envelopes.to_envelopes(
        recs, TOPIC_SESSIONS, value, partition_by=F.col("file_path"), first_offset=first
    ).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type",
        "file_path", "modified_at", "record_no",
    )
    msgs.write.mode("append").parquet(topic_dir)
    return msgs


def catalog_ingest(spark: SparkSession, folder: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the catalog files to a sessions envelope folder and list its messages.

    With the ``topic_dir`` of an earlier run, records already published are
    left alone; without one the job starts a new topic.
    """
    configure(spark)
    topic_dir = topic_dir or work_dir(spark, "sessions-topic")
    publish_catalog(spark, tables.read_table(spark, folder, "talk_catalog_files"), topic_dir)
    published = spark.read.schema(PUBLISHED).parquet(topic_dir)
    return published.select("file_path", "record_no", F.col("value").cast("string").alias("value"))


def sessions_decode(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed catalog rows of the sessions topic with message metadata; malformed ones go to a quarantine."""
    topics.set_aside(spark, folder, ["session_messages"], quarantine_dir)
    return inputs.catalog(spark, folder)


# Decoded catalog rows, one per message holding a JSON object.
SESSIONS_DECODE_SQL = _CAT + """
SELECT "partition", "offset", "timestamp", id, "date", speaker, title FROM catalog"""


def catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per talk id with its latest attributes, versions and first/last sighting."""
    return current_catalog(inputs.catalog(spark, folder))


# Latest row per id with message count and first and last message time.
CATALOG_CURRENT_SQL = _CAT + """
, s AS (SELECT id, count(*) AS versions, min("timestamp") AS first_seen, max("timestamp") AS last_seen
        FROM catalog WHERE id IS NOT NULL GROUP BY 1)
SELECT c.id, c."date", c.speaker, c.title, s.versions, s.first_seen, s.last_seen
FROM current_catalog c JOIN s USING (id)"""


def talk_versions(catalog: DataFrame) -> DataFrame:
    """``id, version, date, speaker, title, valid_from``: a new version whenever a talk's attributes change."""
    cat = catalog.where(F.col("id").isNotNull())
    order = ["timestamp", "partition", "offset"]
    day = F.date_trunc("day", "timestamp")
    with_prev = ordered.previous_value(
        cat, ["id"], order, day, F.struct(*[F.col(a) for a in ATTRS]), "prev"
    )
    same = F.lit(True)
    for a in ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"prev.{a}"))
    flagged = with_prev.withColumn(
        "starts", F.when(F.col("prev").isNull() | ~same, 1).otherwise(0)
    )
    numbered = ordered.running_count(flagged, ["id"], order, day, "version", F.col("starts"))
    return numbered.where(F.col("starts") == 1).select(
        "id", F.col("version").cast("int").alias("version"), *ATTRS, F.col("timestamp").alias("valid_from")
    )


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each talk, with the time each one held."""
    versions = talk_versions(inputs.catalog(spark, folder))
    nxt = versions.select(
        "id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(nxt, ["id", "version"], "left").select(
        "id", "version", *ATTRS, "valid_from", "valid_to"
    )


# Runs of identical attributes per id in arrival order.
CATALOG_HISTORY_SQL = _CAT + """
, o AS (SELECT *, lag("date") OVER w AS pd, lag(speaker) OVER w AS ps, lag(title) OVER w AS pt,
               row_number() OVER w AS rn
        FROM catalog WHERE id IS NOT NULL
        WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")),
s AS (SELECT * FROM o WHERE rn = 1 OR "date" IS DISTINCT FROM pd OR speaker IS DISTINCT FROM ps
                          OR title IS DISTINCT FROM pt),
v AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS version,
             "date", speaker, title, "timestamp" AS valid_from FROM s)
SELECT id, version::INTEGER AS version, "date", speaker, title, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to FROM v"""


def popularity_by_catalog_version(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per talk version, each counted once under the version in force when it arrived.

    Those that came before the first version count there.  Republishing a talk
    never multiplies counts, and a new title takes over none of the old ones.
    """
    versions = talk_versions(inputs.catalog(spark, folder)).withColumnRenamed("id", "session_id")
    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    counts = counts_as_of(regs, versions, "session_id", "timestamp", "valid_from", "version")
    return versions.join(counts, ["session_id", "version"], "left").select(
        "session_id", "version", *ATTRS, "valid_from", F.coalesce("events", F.lit(0)).alias("registrations")
    )


# Each registration joined to its version through the times from which versions hold.
POPULARITY_BY_CATALOG_VERSION_SQL = with_ctes(REGISTRATIONS_CTE, CATALOG_CTE) + f"""
, h AS ({CATALOG_HISTORY_SQL.replace("WITH " + CATALOG_CTE + chr(10) + ",", "WITH", 1)}),
r AS (SELECT session_id, greatest(1, (SELECT max(version) FROM h WHERE h.id = registrations.session_id AND h.valid_from <= registrations."timestamp")) AS version
      FROM registrations)
SELECT h.id AS session_id, h.version, h."date", h.speaker, h.title, h.valid_from, count(r.session_id) AS registrations
FROM h LEFT JOIN r ON r.session_id = h.id AND r.version = h.version GROUP BY ALL"""


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Talk ids published with two or more distinct attribute sets."""
    cat = inputs.catalog(spark, folder).where(F.col("id").isNotNull())
    per_set = cat.groupBy("id", *ATTRS).agg(F.count(F.lit(1)).alias("m"))
    per_id = per_set.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("m").alias("messages")
    )
    return per_id.where(F.col("variants") >= 2)


# Ids with several distinct (date, speaker, title), nulls equal.
CATALOG_CONFLICTS_SQL = _CAT + """
, s AS (SELECT id, "date", speaker, title, count(*) AS m FROM catalog WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, count(*) AS variants, sum(m)::BIGINT AS messages FROM s GROUP BY 1 HAVING count(*) >= 2"""


def catalog_file_topic_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute sets present in the catalog files or in the topic, not both."""
    cols = ["id", *ATTRS]
    files = csv_catalog_scan(spark, folder).select(*cols).distinct()
    topic = inputs.catalog(spark, folder).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]
    ).distinct()
    file_only = files.join(topic, cols, "left_anti").withColumn("side", F.lit("file_only"))
    topic_only = topic.join(files, cols, "left_anti").withColumn("side", F.lit("topic_only"))
    return file_only.unionByName(topic_only).select("id", "date", "speaker", "title", "side")


def talk_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Ids linked through a shared normalised (title, speaker), closed transitively."""
    cat = inputs.catalog(spark, folder).where(F.col("id").isNotNull())
    ids = cat.select("id").distinct()
    links = cat.where(F.col("title").isNotNull() & F.col("speaker").isNotNull()).select(
        "id",
        F.struct(
            normalise_text(F.col("title")).alias("t"), normalise_text(F.col("speaker")).alias("s")
        ).alias("link"),
    ).distinct()
    comp = connected_components(ids, links, "id", "link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


PUBLISH_GAP_S = 3600


def catalog_publish_gaps(spark: SparkSession, folder: str, gap_s: int = PUBLISH_GAP_S) -> DataFrame:
    """Talks whose first catalog message came long after their first registration.

    Per catalog id: the arrival of the first registration naming it exactly,
    the arrival of its first catalog message, and ``gap_s`` between them;
    rows where the catalog lagged by more than ``gap_s`` seconds (an hour by
    default), which is how long the upsert job has to hold such events.
    """
    from talkpulse.functions.times import seconds_between

    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    first_reg = regs.groupBy(F.col("session_id").alias("id")).agg(F.min("timestamp").alias("first_registration"))
    first_pub = inputs.catalog(spark, folder, ["id", "timestamp"]).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("timestamp").alias("first_published")
    )
    gap = seconds_between(F.col("first_published"), F.col("first_registration"))
    return first_reg.join(first_pub, "id").select(
        "id", "first_registration", "first_published", gap.alias("gap_s")
    ).where(F.col("gap_s") > gap_s)


def _gaps_sql() -> str:
    return with_ctes(REGISTRATIONS_CTE, CATALOG_CTE) + """
, fr AS (SELECT session_id AS id, min("timestamp") AS first_registration FROM registrations
         WHERE session_id IS NOT NULL GROUP BY 1),
fp AS (SELECT id, min("timestamp") AS first_published FROM catalog WHERE id IS NOT NULL GROUP BY 1)
SELECT id, first_registration, first_published,
       (epoch_us(first_published) - epoch_us(first_registration)) / 1e6 AS gap_s
FROM fr JOIN fp USING (id)
WHERE (epoch_us(first_published) - epoch_us(first_registration)) / 1e6 > 3600"""


# Catalog ids first published more than an hour after their first registration.
CATALOG_PUBLISH_GAPS_SQL = _gaps_sql()
