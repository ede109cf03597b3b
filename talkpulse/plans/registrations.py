"""Jobs over the registrations topic alone: decoding, validation, dedup,
time profiles, arrival lag and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse import schemas as S
from talkpulse.functions.json_values import encode_object
from talkpulse.functions.times import format_event_time, parse_event_time_exact
from talkpulse.operators import ordered
from talkpulse.operators.popularity import catalog_groups
from talkpulse.operators.quantiles import exact_quantiles
from talkpulse.operators.skew import salted_join
from talkpulse.plans import inputs
from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE, with_ctes
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics

_REGS = with_ctes(REGISTRATIONS_CTE)
_BOTH = with_ctes(REGISTRATIONS_CTE, CATALOG_CTE)


def registrations_decode(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed registrations with message metadata and the computed event time; malformed ones go to a quarantine."""
    topics.set_aside(spark, folder, ["registration_messages"], quarantine_dir)
    return inputs.registrations(spark, folder)


# Decoded registrations, one per message holding a JSON object.
REGISTRATIONS_DECODE_SQL = _REGS + """
SELECT "partition", "offset", "timestamp", session_id, reg_ts, ts FROM registrations"""


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Input messages of both topics whose value is present but not a JSON object.

    They are written to their own table (with topic, partition and offset,
    enough to find and replay them) and read back from it.
    """
    return topics.set_aside(spark, folder, ["registration_messages", "session_messages"])


# Non-null values of either input topic that are not JSON objects.
MESSAGE_QUARANTINE_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM registration_messages
  UNION ALL
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp"), value FROM session_messages
), d AS (
  SELECT *, decode(value) AS raw FROM m WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
SELECT topic, "partition", "offset", "timestamp", raw FROM d
WHERE NOT coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' END, false)"""


_DECLARED = {
    "registration_messages": (S.REGISTRATION_VALUE, "session_id", S.REGISTRATION_FIELDS),
    "session_messages": (S.SESSION_VALUE, "id", S.SESSION_FIELDS),
}
ISSUES = ["null_value", "malformed", "missing_key", "numeric_key", "bad_time", "extra_fields"]


def _issue_flags(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema, key, declared = _DECLARED[name]
    msgs = tables.read_table(spark, folder, name)
    rows = topics.parsed_once(msgs.select("topic", "partition", "offset", msgs["value"].cast("string").alias("text")), j=(F.col("text"), schema))
    extra = F.size(F.array_except(F.json_object_keys("text"), F.array(*[F.lit(f) for f in declared]))) > 0
    # The JSON type of the top-level key field, read through a VARIANT.
    key_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json("text"), f"$.{key}", "variant"))
    numeric = F.coalesce(key_type.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"), F.lit(False))
    is_object = F.col("j_ok")
    if name == "registration_messages":
        bad_time = is_object & parse_event_time_exact(F.col("j.reg_ts")).isNull()
    else:
        bad_time = F.lit(False)
    flags = rows.select(
        "topic",
        "partition",
        "offset",
        F.col("text").isNull().alias("null_value"),
        (F.col("text").isNotNull() & ~is_object).alias("malformed"),
        (is_object & F.col("j")[key].isNull()).alias("missing_key"),
        (is_object & numeric).alias("numeric_key"),
        bad_time.alias("bad_time"),
        (is_object & extra).alias("extra_fields"),
    )
    # One shuffle both removes capture copies and counts them.
    per_msg = flags.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), *[F.bool_or(i).alias(i) for i in ISSUES]
    )
    ok = ~F.greatest(*[F.col(i) for i in ISSUES])
    return per_msg.groupBy("topic").agg(
        *[F.count_if(F.col(i)).alias(i) for i in ISSUES],
        (F.sum("rows") - F.count(F.lit(1))).alias("capture_copy"),
        F.count_if(ok).alias("ok"),
    )


def message_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per input topic showing each kind of defect, and those with none."""
    configure(spark)
    per_topic = _issue_flags(spark, folder, "registration_messages").unionByName(
        _issue_flags(spark, folder, "session_messages")
    )
    names = ISSUES + ["capture_copy", "ok"]
    long = per_topic.unpivot("topic", names, "issue", "messages")
    return long.where(F.col("messages") >= 1).select(
        "topic", "issue", F.col("messages").cast("bigint").alias("messages")
    )


def registration_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``(session_id, reg_ts)``: retries and copies collapse."""
    regs = inputs.registrations(spark, folder).where(
        F.col("session_id").isNotNull() & F.col("reg_ts").isNotNull()
    )
    return regs.groupBy("session_id", "reg_ts").agg(
        F.first("ts").alias("ts"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_arrival"),
    )


# Distinct (session_id, reg_ts) pairs with their message count and first arrival.
REGISTRATION_DEDUP_SQL = _REGS + """
SELECT session_id, reg_ts, any_value(ts) AS ts, count(*) AS messages, min("timestamp") AS first_arrival
FROM registrations WHERE session_id IS NOT NULL AND reg_ts IS NOT NULL GROUP BY 1, 2"""


def canonical_registrations(regs: DataFrame) -> DataFrame:
    """Valid registrations as canonical keyless messages ``partition, offset, value``."""
    exact = parse_event_time_exact(F.col("reg_ts"))
    kept = regs.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    value = encode_object([("reg_ts", format_event_time(exact)), ("session_id", F.col("session_id"))])
    return kept.select("partition", "offset", value.alias("value"))


def registration_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Valid registrations republished as canonical JSON (full-precision time text).

    The messages are written keyless to a clean ``registrations`` envelope
    folder, keeping each source message's partition and offset so a reader
    can trace it; the folder is read back as the result.
    """
    clean = canonical_registrations(inputs.registrations(spark, folder))
    target = work_dir(spark, "registrations-clean")
    clean.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(S.TOPIC_REGISTRATIONS).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    ).write.mode("append").parquet(target)
    published = spark.read.parquet(target)
    return published.select("partition", "offset", F.col("value").cast("string").alias("value"))


def hourly_registrations_per_talk(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per talk per UTC event-time hour."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    return regs.groupBy("session_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("registrations")
    )


# Timed registrations per id and UTC hour.
HOURLY_REGISTRATIONS_PER_TALK_SQL = _REGS + """
SELECT session_id, date_trunc('hour', ts) AS hour_start, count(*) AS registrations
FROM registrations WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""


def first_last_registration(spark: SparkSession, folder: str) -> DataFrame:
    """First and last registration of each talk by event time and by arrival."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts", "timestamp"]).where(F.col("session_id").isNotNull())
    return regs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


# Per id: count, event-time range and arrival range.
FIRST_LAST_REGISTRATION_SQL = _REGS + """
SELECT session_id, count(*) AS registrations, min(ts) AS first_ts, max(ts) AS last_ts,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM registrations WHERE session_id IS NOT NULL GROUP BY 1"""


def trending_talks(spark: SparkSession, folder: str) -> DataFrame:
    """Talk-days with at least twenty registrations and at least double the day before."""
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    daily = regs.groupBy("session_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("registrations")
    )
    prev = daily.select(
        "session_id",
        F.date_add("day", 1).alias("day"),
        F.col("registrations").alias("previous"),
    )
    joined = daily.join(prev, ["session_id", "day"], "left").withColumn(
        "previous", F.coalesce(F.col("previous"), F.lit(0))
    )
    return joined.where(
        (F.col("registrations") >= 20) & (F.col("registrations") >= 2 * F.col("previous"))
    ).select("session_id", "day", "registrations", F.col("previous").cast("bigint"))


# Daily counts compared with the previous calendar day's.
TRENDING_TALKS_SQL = _REGS + """
, d AS (SELECT session_id, ts::DATE AS day, count(*) AS n FROM registrations
        WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.session_id, a.day, a.n AS registrations, coalesce(b.n, 0) AS previous
FROM d a LEFT JOIN d b ON a.session_id = b.session_id AND b.day = a.day - 1
WHERE a.n >= 20 AND a.n >= 2 * coalesce(b.n, 0)"""


def _lag_us(regs: DataFrame) -> DataFrame:
    timed = regs.where(F.col("ts").isNotNull())
    return timed.select(
        F.to_date("timestamp").alias("day"),
        (F.unix_micros("timestamp") - F.unix_micros("ts")).alias("lag_us"),
    )


def registration_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: count, min, max and exact p50/p95/p99 of arrival lag (s)."""
    lags = _lag_us(inputs.registrations(spark, folder, ["timestamp", "ts"]))
    basic = lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("registrations"),
        (F.min("lag_us") / 1e6).alias("min_lag"),
        (F.max("lag_us") / 1e6).alias("max_lag"),
    )
    q = exact_quantiles(lags, ["day"], "lag_us", [0.5, 0.95, 0.99])
    wide = q.groupBy("day").agg(
        *[
            (F.max(F.when(F.col("q") == F.lit(v), F.col("quantile"))) / 1e6).alias(name)
            for v, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))
        ]
    )
    return basic.join(wide, "day").select(
        "day", "registrations", "min_lag", "p50", "p95", "p99", "max_lag"
    )


# Lag quantiles: the smallest lag with at least q of the day's lags at or below it.
REGISTRATION_LAG_STATS_SQL = _REGS + """
, l AS (SELECT timezone('UTC', "timestamp" AT TIME ZONE 'UTC')::DATE AS day0, "timestamp"::DATE AS day,
               (epoch_us("timestamp") - epoch_us(ts)) AS lag FROM registrations WHERE ts IS NOT NULL)
SELECT day, count(*) AS registrations, min(lag) / 1e6 AS min_lag,
       quantile_disc(lag, 0.5) / 1e6 AS p50, quantile_disc(lag, 0.95) / 1e6 AS p95,
       quantile_disc(lag, 0.99) / 1e6 AS p99, max(lag) / 1e6 AS max_lag
FROM l GROUP BY day"""


WATERMARK_DELAY_US = 5_000_000


def late_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Per talk: registrations a 5-second event-time watermark would call late.

    In arrival order, the watermark before a message is the largest event
    time seen so far minus five seconds; a message with an earlier event time
    is late by the difference.  Late rows stay in ``registrations``.
    """
    regs = inputs.registrations(spark, folder)
    scanned = ordered.prefix_max_before(
        regs,
        order=["timestamp", "partition", "offset"],
        fine=F.date_trunc("second", "timestamp"),
        coarse=F.date_trunc("hour", "timestamp"),
        value=F.unix_micros("ts"),
        out="max_before_us",
    )
    lateness_us = F.col("max_before_us") - F.lit(WATERMARK_DELAY_US) - F.unix_micros("ts")
    flagged = scanned.withColumn("lateness_us", F.when(lateness_us > 0, lateness_us))
    return flagged.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count("lateness_us").alias("late"),
        (F.max("lateness_us") / 1e6).alias("max_lateness_s"),
    )


# Watermark = max event time over earlier arrivals minus 5 s; late rows counted per id.
LATE_REGISTRATIONS_SQL = _REGS + """
, s AS (SELECT session_id, ts,
               max(epoch_us(ts)) OVER (ORDER BY "timestamp", "partition", "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
        FROM registrations),
f AS (SELECT session_id, CASE WHEN mb - 5000000 - epoch_us(ts) > 0 THEN mb - 5000000 - epoch_us(ts) END AS lu FROM s)
SELECT session_id, count(*) AS registrations, count(lu) AS late, max(lu) / 1e6 AS max_lateness_s
FROM f GROUP BY 1"""


BURST_GAP_MINUTES = 10


def registration_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time bursts per talk, closed by ten quiet minutes.

    Two registrations in the same five-minute bucket are less than ten
    minutes apart, so they always share a burst: the scan runs over one
    summary row per talk and bucket instead of over registrations.
    """
    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where(
        F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    )
    bucket = F.window("ts", "5 minutes").start
    per_bucket = regs.groupBy("session_id", bucket.alias("b")).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("session_id").orderBy("b")
    gap = F.col("lo") - F.lag("hi").over(w)
    starts = per_bucket.withColumn(
        "new", F.when(F.lag("hi").over(w).isNull() | (gap >= F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "burst", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("session_id", "burst").agg(
        F.min("lo").alias("burst_start"),
        (F.max("hi") + F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")).alias("burst_end"),
        F.sum("n").alias("registrations"),
    ).drop("burst")


# Gaps of ten minutes or more between consecutive event times start a burst.
REGISTRATION_BURSTS_SQL = _REGS + """
, r AS (SELECT session_id, ts, lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS prev
        FROM registrations WHERE session_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY session_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS b FROM r)
SELECT session_id, min(ts) AS burst_start, max(ts) + INTERVAL 10 MINUTE AS burst_end, count(*) AS registrations
FROM f GROUP BY session_id, b"""


def registration_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Talk-hours far above the talk's previous 24 hourly counts (count >= 10, > mean + 3 sd)."""
    hourly = hourly_registrations_per_talk(spark, folder)
    span = hourly.groupBy("session_id").agg(
        F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")
    )
    grid = span.select(
        "session_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    filled = grid.join(hourly, ["session_id", "hour_start"], "left").withColumn(
        "registrations", F.coalesce(F.col("registrations"), F.lit(0))
    )
    w = Window.partitionBy("session_id").orderBy("hour_start").rowsBetween(-24, -1)
    s1 = F.coalesce(F.sum("registrations").over(w), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("registrations") * F.col("registrations")).over(w), F.lit(0))
    stats = filled.withColumn("s1", s1).withColumn("s2", s2)
    mean = F.col("s1") / 24.0
    var = (F.col("s2") * 24 - F.col("s1") * F.col("s1")) / 576.0
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    out = stats.where((F.col("registrations") >= 10) & (F.col("registrations") > mean + 3 * sd))
    return out.select(
        "session_id", "hour_start", F.col("registrations").cast("bigint"), mean.alias("baseline")
    )


# Zero-filled hourly counts compared with the 24 preceding hours.
REGISTRATION_RATE_ANOMALIES_SQL = _REGS + """
, h AS (SELECT session_id, date_trunc('hour', ts) AS hs, count(*) AS n FROM registrations
        WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT session_id, min(hs) AS lo, max(hs) AS hi FROM h GROUP BY 1),
g AS (SELECT session_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hs FROM sp),
f AS (SELECT g.session_id, g.hs, coalesce(h.n, 0) AS n FROM g LEFT JOIN h USING (session_id, hs)),
st AS (SELECT *, coalesce(sum(n) OVER w, 0) AS s1, coalesce(sum(n * n) OVER w, 0) AS s2 FROM f
       WINDOW w AS (PARTITION BY session_id ORDER BY hs ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT session_id, hs AS hour_start, n AS registrations, s1 / 24.0 AS baseline FROM st
WHERE n >= 10 AND n > s1 / 24.0 + 3 * sqrt(greatest((s2 * 24 - s1 * s1) / 576.0, 0))"""


def running_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per joined pair with the count it brought its group to.

    Registrations of an id are numbered in arrival order by a bucketed scan;
    a group whose attribute set the catalog holds ``k`` times turns the
    ``i``-th registration into the counts ``(i-1)*k+1 .. i*k``.
    """
    regs = inputs.registrations(spark, folder, ["session_id", "timestamp"]).where(F.col("session_id").isNotNull())
    numbered = ordered.running_count(
        regs,
        keys=["session_id"],
        order=["timestamp", "partition", "offset"],
        # A task holds one minute of one talk's arrivals at most.
        bucket=F.date_trunc("minute", "timestamp"),
        out="i",
    )
    groups = catalog_groups(inputs.catalog(spark, folder))
    joined = salted_join(numbered, groups, "session_id", "id")
    pairs = joined.withColumn("j", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))))
    return pairs.select(
        "session_id",
        "date",
        "title",
        "speaker",
        ((F.col("i") - 1) * F.col("k") + F.col("j")).alias("registrations"),
        "partition",
        "offset",
        "timestamp",
    )


# Position of each joined pair within its group, in registration arrival order.
RUNNING_COUNT_CHANGELOG_SQL = _BOTH + """
SELECT r.session_id, c."date", c.title, c.speaker,
       row_number() OVER (PARTITION BY r.session_id, c."date", c.title, c.speaker
                          ORDER BY r."timestamp", r."partition", r."offset") AS registrations,
       r."partition", r."offset", r."timestamp"
FROM registrations r JOIN catalog c ON r.session_id = c.id"""


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and topic partition: rows, messages, offset range, gaps and copies."""
    configure(spark)
    parts = []
    for name in ("session_messages", "registration_messages", "popularity_changelog"):
        msgs = tables.read_table(spark, folder, name)
        per_offset = msgs.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("c"))
        per_part = per_offset.groupBy("partition").agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        parts.append(per_part.withColumn("source", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "source",
        "partition",
        F.col("rows").cast("bigint"),
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("rows") - F.col("messages")).cast("bigint").alias("copies"),
    )


# Offsets and copies per source table and partition.
TOPIC_OFFSET_AUDIT_SQL = """
WITH m AS (
  SELECT 'session_messages' AS source, "partition", "offset" FROM session_messages
  UNION ALL SELECT 'registration_messages', "partition", "offset" FROM registration_messages
  UNION ALL SELECT 'popularity_changelog', "partition", "offset" FROM popularity_changelog
)
SELECT source, "partition", count(*) AS rows, count(DISTINCT "offset") AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM m GROUP BY 1, 2"""


# Defect counts per input topic over messages (copies counted apart).
MESSAGE_VALIDATION_REPORT_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", value, 'session_id' AS k, ['session_id', 'reg_ts'] AS declared, true AS timed
  FROM registration_messages
  UNION ALL
  SELECT topic, "partition", "offset", value, 'id', ['id', 'date', 'speaker', 'title'], false FROM session_messages
), c AS (
  SELECT topic, count(*) - count(DISTINCT ("partition", "offset")) AS copies FROM m GROUP BY 1
), d AS (
  SELECT *, try(decode(value)) AS txt FROM m QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), o AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj FROM d
), f AS (
  SELECT topic,
    value IS NULL AS null_value,
    value IS NOT NULL AND obj IS NULL AS malformed,
    obj IS NOT NULL AND json_extract_string(obj, '$.' || k) IS NULL AS missing_key,
    obj IS NOT NULL AND coalesce(json_type(obj, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS numeric_key,
    obj IS NOT NULL AND timed AND NOT coalesce(
      regexp_full_match(json_extract_string(obj, '$.reg_ts'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND try_strptime(json_extract_string(obj, '$.reg_ts'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL, false) AS bad_time,
    obj IS NOT NULL AND len(list_filter(json_keys(obj), lambda x: NOT list_contains(declared, x))) > 0 AS extra_fields
  FROM o
), t AS (
  SELECT topic, count_if(null_value) AS null_value, count_if(malformed) AS malformed,
         count_if(missing_key) AS missing_key, count_if(numeric_key) AS numeric_key,
         count_if(bad_time) AS bad_time, count_if(extra_fields) AS extra_fields,
         count_if(NOT (null_value OR malformed OR missing_key OR numeric_key OR bad_time OR extra_fields)) AS ok
  FROM f GROUP BY 1
), u AS (
  UNPIVOT (SELECT t.*, c.copies AS capture_copy FROM t JOIN c USING (topic))
  ON null_value, malformed, missing_key, numeric_key, bad_time, extra_fields, capture_copy, ok
  INTO NAME issue VALUE messages
)
SELECT topic, issue, messages::BIGINT AS messages FROM u WHERE messages >= 1"""


# Valid registrations as canonical JSON with the full-precision time text.
REGISTRATION_PUBLISH_SQL = _REGS + r"""
, e AS (SELECT "partition", "offset", session_id,
               strftime(try_strptime(reg_ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), '%Y-%m-%d %H:%M:%S.%f') AS f
        FROM registrations WHERE session_id IS NOT NULL AND ts IS NOT NULL)
SELECT "partition", "offset",
       json_object('reg_ts', regexp_replace(f, '\.000000$', ''), 'session_id', session_id)::VARCHAR AS value
FROM e"""


# The registration payload plus the optional producer ``client`` field.
_CLIENT_VALUE = T.StructType(
    [T.StructField(f, T.StringType()) for f in (*S.REGISTRATION_FIELDS, "client", S.CORRUPT)]
)


def registrations_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per producer client, with their defects, to find misbehaving producers.

    Over registration messages that are JSON objects (copies removed), grouped
    by the optional ``client`` field (messages without one form the null
    group): ``messages``, ``missing_id`` (null or absent ``session_id``),
    ``bad_time`` (``reg_ts`` absent or not parseable), ``first_arrival`` and
    ``last_arrival``.
    """
    configure(spark)
    msgs = tables.read_table(spark, folder, "registration_messages")
    rows = topics.objects(msgs, _CLIENT_VALUE).select(
        "partition",
        "offset",
        "timestamp",
        "j.client",
        F.col("j.session_id").isNull().alias("missing_id"),
        parse_event_time_exact(F.col("j.reg_ts")).isNull().alias("bad_time"),
    ).distinct()
    return rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("missing_id").alias("missing_id"),
        F.count_if("bad_time").alias("bad_time"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


# Registration objects per client field with their defect counts.
REGISTRATIONS_BY_CLIENT_SQL = _REGS + r"""
, c AS (SELECT "timestamp", json_extract_string(txt, '$.client') AS client,
               json_extract_string(txt, '$.session_id') IS NULL AS missing_id,
               json_extract_string(txt, '$.reg_ts') AS reg_ts
        FROM reg_obj WHERE txt IS NOT NULL)
SELECT client, count(*) AS messages, count_if(missing_id) AS missing_id,
       count_if(NOT coalesce(regexp_full_match(reg_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                AND try_strptime(reg_ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL, false)) AS bad_time,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM c GROUP BY 1"""
