"""Maintained tables that save readers of the changelog from reading all of it."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.operators import series as S
from talkpulse.operators.changelog import history_entries
from talkpulse.plans.series import SERIES_KEY
from talkpulse.plans.sql_views import CHANGELOG_CTE, with_ctes
from talkpulse.session import configure, work_dir
from talkpulse.sources import fs, tables, topics
from talkpulse.streaming.runner import BatchTableSink, run_available

BUCKET_S = 300
ROLLUP = (
    "t timestamp, session_id string, date string, speaker string, title string, partition int, message_key string, "
    "ts timestamp, seq long, value double, day date, batch_id long"
)
SNAPSHOT_AGE = "24 hours"
_CL = with_ctes(CHANGELOG_CTE)


def run_rollup_job(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None) -> BatchTableSink:
    """Adds new changelog messages to the rollup in ``out_dir``.

    A batch is reduced to the newest sample of each series and five minutes and
    written as such.  The stream keeps no state: what several batches hold of a
    bucket is settled by readers, so late samples and redelivered ones do no harm.
    """
    configure(spark)
    records = topics.changelog_records(tables.stream_table(spark, folder, "popularity_changelog", max_files), unique=False)
    sink = BatchTableSink(f"{out_dir}/rollup", lambda batch, _: newest_samples(S.samples(history_entries(batch))), partition_by=["day"])
    run_available(records.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def newest_samples(samples: DataFrame) -> DataFrame:
    """The newest sample per series and bucket ``(t - 5 min, t]``, with the ``day`` of ``t``."""
    width = BUCKET_S * S.US
    t = F.timestamp_micros(F.ceil(F.unix_micros("ts") / width).cast("long") * width)
    newest = F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq"))
    return samples.groupBy(t.alias("t"), *SERIES_KEY).agg(newest.alias("s")).select("t", *SERIES_KEY, "s.*", F.to_date("t").alias("day"))


def read_rollup(spark: SparkSession, out_dir: str, start: datetime | str | None = None, end: datetime | str | None = None) -> DataFrame:
    """The rollup as ``t, series, ts, seq, value``, from ``start`` to ``end``; other days are not opened."""
    rows = BatchTableSink(f"{out_dir}/rollup").read(spark, ROLLUP)
    for bound, keeps in ((start, "__ge__"), (end, "__le__")):
        if bound is not None:
            at = F.lit(bound).cast("timestamp")
            rows = rows.where(getattr(F.col("t"), keeps)(at) & getattr(F.col("day"), keeps)(F.to_date(at)))
    newest = F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq"))
    return rows.groupBy("t", *SERIES_KEY).agg(newest.alias("s")).select("t", *SERIES_KEY, "s.*")


def title_series_from_rollup(spark: SparkSession, out_dir: str, start: datetime | str | None = None, end: datetime | str | None = None) -> DataFrame:
    """``t, title, value`` of the chart, from the rollup alone; steps are those of its buckets."""
    from_t = F.lit(start).cast("timestamp") - F.expr("INTERVAL 25 MINUTES") if start is not None else None
    rows = read_rollup(spark, out_dir, from_t, end)
    points = S.last_over_time(rows.drop("t"), SERIES_KEY, BUCKET_S, 1800, start, end, within=["title"])
    return S.sum_by(points, ["title"]).select("t", "title", "value")


def popularity_series_rollup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each series' newest count per five minutes, kept up to date from the changelog stream."""
    out_dir = out_dir or work_dir(spark, "series-rollup")
    run_rollup_job(spark, folder, out_dir)
    names = ["session_id", "date", "speaker", "title", "partition", "message_key"]
    return read_rollup(spark, out_dir).select("t", *names, F.col("ts").alias("sample_ts"), "seq", "value")


# Newest finite sample per series and bucket of five minutes.
POPULARITY_SERIES_ROLLUP_SQL = _CL + """
, b AS (SELECT *, make_timestamp(CAST(ceil(epoch_us("timestamp") / 300000000.0) AS BIGINT) * 300000000) AS t FROM samples WHERE isfinite(v))
SELECT t, l_session_id AS session_id, l_date AS "date", l_speaker AS speaker, l_title AS title, "partition", key_text AS message_key,
       "timestamp" AS sample_ts, "offset" AS seq, v AS value
FROM b QUALIFY row_number() OVER (PARTITION BY t, l_session_id, l_date, l_speaker, l_title, "partition", key_text
                                  ORDER BY "timestamp" DESC, "offset" DESC) = 1"""


_RECORD = ["partition", "offset", "timestamp", "session_id", "value"]


def snapshot_and_tail(records: DataFrame, since) -> DataFrame:
    """Records that readers of a keyed changelog still need, with their ``tier``.

    In each partition the tail starts at the first offset of time ``since`` or
    later.  Of older records each key's last one stays, tombstones too.
    """
    starts = records.groupBy("partition").agg(F.min(F.when(F.col("timestamp") >= since, F.col("offset"))).alias("start"))
    placed = records.join(starts, "partition").withColumn("tier", F.when(F.col("offset") >= F.col("start"), "tail").otherwise("snapshot"))
    old = placed.where("tier = 'snapshot'").groupBy("session_id").agg(F.max_by(F.struct(*[c for c in _RECORD if c != "session_id"]), F.struct("partition", "offset")).alias("r"))
    snapshot = old.select("r.partition", "r.offset", "r.timestamp", "session_id", "r.value", F.lit("snapshot").alias("tier"))
    return placed.where("tier = 'tail'").select(*_RECORD, "tier").unionByName(snapshot)


def merge_snapshot(spark: SparkSession, folder: str, out_dir: str, since: datetime | None = None) -> DataFrame:
    """Merges the changelog into the newest snapshot in ``out_dir`` and returns the new one.

    Each merge writes a version of its own.  Readers open the newest complete
    one, so a merge that stops half-way leaves them what they had.  Of the
    changelog only records behind those already merged are read again.
    """
    configure(spark)
    messages = tables.read_table(spark, folder, "popularity_changelog")
    number = lambda path: int(path.rsplit("/version-", 1)[1].split("-")[0])
    done = sorted(fs.committed_folders(spark, out_dir), key=number)
    before = spark.read.parquet(done[-1]) if done else None
    if before is not None:
        merged = before.groupBy(F.col("partition").alias("p")).agg(F.max("offset").alias("upto"))
        messages = messages.join(merged, messages["partition"] == merged["p"], "left").where("upto is null or offset > upto").drop("p", "upto")
    records = topics.changelog_records(messages).where("session_id is not null").select(*_RECORD[:4], F.col("line").alias("value"))
    if before is not None:
        records = records.unionByName(before.select(*_RECORD))
    at = F.lit(since) if since is not None else records.agg(F.max("timestamp") - F.expr(f"INTERVAL {SNAPSHOT_AGE}")).scalar()
    # A name of its own, so that what a stopped merge left is neither read nor in the way.
    target = f"{out_dir}/version-{number(done[-1]) + 1 if done else 0}-{uuid.uuid4().hex[:8]}"
    rows = snapshot_and_tail(records, at)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def changelog_snapshot_tail(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The last day of the changelog, and of all before it each key's last record."""
    return merge_snapshot(spark, folder, out_dir or work_dir(spark, "changelog-snapshot"))


# Records from each partition's first of the last 24 hours on, and the last older one of each key.
CHANGELOG_SNAPSHOT_TAIL_SQL = _CL + """
, k AS (SELECT * FROM changelog WHERE session_id IS NOT NULL),
s AS (SELECT "partition", min("offset") AS start FROM k WHERE "timestamp" >= (SELECT max("timestamp") - INTERVAL 24 HOUR FROM k) GROUP BY 1),
p AS (SELECT k.*, coalesce(k."offset" >= s.start, false) AS tail FROM k LEFT JOIN s USING ("partition"))
SELECT "partition", "offset", "timestamp", session_id, line AS value, CASE WHEN tail THEN 'tail' ELSE 'snapshot' END AS tier FROM p
QUALIFY tail OR row_number() OVER (PARTITION BY session_id, tail ORDER BY "partition" DESC, "offset" DESC) = 1"""
