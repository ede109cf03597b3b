"""The continuous popularity job: both topics in, a keyed upsert changelog out.

Spark refuses an updating aggregate over a stream-stream join, so the join
and count are restated as one aggregate over the union of both streams:
registrations contribute ``n = 1`` to their id, catalog rows contribute
their attribute set.  Per id the state keeps the registration count and the
id's catalog rows (few per id), never the registrations themselves.  For an
id with ``n`` registrations whose attribute set ``a`` appears ``k`` times
among its catalog rows, the join's count is ``n * k``; the result therefore
does not depend on which side arrives first, on late events, or on how the
input is cut into micro-batches.  No watermark is declared, so nothing is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.functions.json_values import encode_object
from talkpulse.operators.popularity import current_catalog
from talkpulse.schemas import POPULARITY_COLUMNS
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables, topics
from talkpulse.streaming.runner import BatchTableSink, latest_per_key, prefer_rocksdb, read_batches, run_available

_CAT_FIELDS = ["date", "title", "speaker", "timestamp", "partition", "offset"]


def per_talk_state(regs: DataFrame, cats: DataFrame) -> DataFrame:
    """Streaming aggregate per id: ``id, n, cats`` (count and catalog rows)."""
    r = regs.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("id"),
        F.lit(1).cast("long").alias("n"),
        F.lit(None).cast("struct<date:string,title:string,speaker:string,timestamp:timestamp,partition:int,offset:bigint>").alias("cat"),
    )
    c = cats.where(F.col("id").isNotNull()).select(
        "id", F.lit(0).cast("long").alias("n"), F.struct(*_CAT_FIELDS).alias("cat")
    )
    return r.unionByName(c).groupBy("id").agg(
        F.sum("n").alias("n"), F.collect_list("cat").alias("cats")
    )


def _groups(state: DataFrame) -> DataFrame:
    """Per id and attribute group: ``id, n, date, title, speaker, k, latest``."""
    exploded = state.where((F.col("n") > 0) & (F.size("cats") > 0)).select(
        "id", "n", F.explode("cats").alias("c")
    )
    return exploded.groupBy("id", "n", F.col("c.date").alias("date"), F.col("c.title").alias("title"),
                            F.col("c.speaker").alias("speaker")).agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.struct(F.col("c.timestamp"), F.col("c.partition"), F.col("c.offset"))).alias("latest"),
    )


def upsert_records(state: DataFrame) -> DataFrame:
    """Upsert records for changed ids: the newest attribute group keeps the key."""
    g = _groups(state)
    kept = g.groupBy("id", "n").agg(F.max_by(F.struct("date", "title", "speaker", "k"), "latest").alias("g"))
    row = kept.select(
        F.col("id").alias("session_id"),
        F.col("g.date").alias("date"),
        F.col("g.title").alias("title"),
        F.col("g.speaker").alias("speaker"),
        (F.col("n") * F.col("g.k")).alias("registrations"),
    )
    key = encode_object([("session_id", F.col("session_id"))])
    value = encode_object([(c, F.col(c)) for c in ("session_id", "date", "title", "speaker", "registrations")])
    return row.select("*", key.alias("key"), value.alias("value"))


def group_rows(state: DataFrame) -> DataFrame:
    """Every attribute group of each changed id with its joined count."""
    g = _groups(state)
    return g.select(
        (F.col("n") * F.col("k")).alias("registrations"),
        F.col("id").alias("session_id"),
        "date",
        "title",
        "speaker",
    )


def _inputs(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    prefer_rocksdb(spark)
    regs = topics.registrations(tables.stream_table(spark, folder, "registration_messages", max_files))
    cats = topics.catalog_rows(tables.stream_table(spark, folder, "session_messages", max_files))
    return regs, cats


def run_upsert_stream(
    registration_messages: DataFrame,
    session_messages: DataFrame,
    out_dir: str,
    every: str | None = None,
    unique: bool = True,
) -> BatchTableSink:
    """The upsert job over any two envelope streams (file captures or Kafka).

    ``unique`` removes capture copies (rows sharing partition and offset),
    which costs state for every message position; a broker source delivers
    each offset once and can pass ``False``.
    """
    spark = registration_messages.sparkSession
    configure(spark)
    prefer_rocksdb(spark)
    regs = topics.registrations(registration_messages, unique=unique, columns=["session_id"])
    cats = topics.catalog_rows(session_messages, unique=unique)
    sink = BatchTableSink(
        f"{out_dir}/changelog",
        lambda batch, batch_id: upsert_records(batch).withColumn("batch_id", F.lit(batch_id)),
    )
    query = per_talk_state(regs, cats).writeStream.outputMode("update").foreachBatch(sink)
    run_available(query, f"{out_dir}/checkpoint", "popularity-upsert", every)
    return sink


def run_upsert_job(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    max_files: int | None = None,
    every: str | None = None,
) -> BatchTableSink:
    """Run the upsert job on the topic captures in ``folder``.

    The changelog lands in ``<out_dir>/changelog``; reusing ``out_dir``
    resumes from its checkpoint.  By default the job processes what is
    available and stops; with ``every`` it keeps running on that trigger
    (stop it through ``spark.streams``).
    """
    configure(spark)
    return run_upsert_stream(
        tables.stream_table(spark, folder, "registration_messages", max_files),
        tables.stream_table(spark, folder, "session_messages", max_files),
        out_dir,
        every,
    )


def changelog_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The table the written upsert changelog stands for (last record per key)."""
    rows = read_batches(spark, changelog_dir)
    return latest_per_key(rows, ["session_id"]).select(*POPULARITY_COLUMNS)


def popularity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the continuous upsert job to the end of both topics; return its table."""
    out = work_dir(spark, "popularity-upsert")
    sink = run_upsert_job(spark, folder, out)
    return changelog_table(spark, sink.path)


def popularity_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the changelog from the earliest offsets with fresh state, then stop."""
    out = work_dir(spark, "popularity-backfill")
    sink = run_upsert_job(spark, folder, out)
    return changelog_table(spark, sink.path)


def live_popularity_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the per-group counts as a table refreshed every micro-batch.

    Each micro-batch writes the groups of the ids it changed; readers take,
    per id, the rows of the newest committed batch, which is always a
    consistent prefix of both streams.
    """
    regs, cats = _inputs(spark, folder)
    out = out_dir or work_dir(spark, "live-popularity")
    sink = BatchTableSink(
        f"{out}/table", lambda batch, batch_id: group_rows(batch).withColumn("batch_id", F.lit(batch_id))
    )
    query = per_talk_state(regs, cats).writeStream.outputMode("update").foreachBatch(sink)
    run_available(query, f"{out}/checkpoint")
    return read_live_table(spark, sink.path)


LIVE_VIEW = "live_popularity"


def read_live_table(spark: SparkSession, table_dir: str, view: str | None = LIVE_VIEW) -> DataFrame:
    """The live table as of the last committed micro-batch, also registered as a view.

    Other readers of the session can query it by name, e.g.
    ``spark.sql("SELECT * FROM live_popularity ORDER BY registrations DESC")``.
    """
    rows = read_batches(spark, table_dir)
    table = latest_per_key(rows, ["session_id"]).select(*POPULARITY_COLUMNS)
    if view:
        table.createOrReplaceTempView(view)
    return table


def popularity_static_catalog_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Registrations streamed against a fixed catalog (current row per id), counted per talk.

    The stream keeps only a count per id; each micro-batch joins the ids it
    changed to the fixed catalog, so the join sees one row per talk however
    hot a talk is.  Ids without a catalog row are never written.
    """
    configure(spark)
    prefer_rocksdb(spark)
    cur = current_catalog(topics.catalog_rows(tables.read_table(spark, folder, "session_messages")))
    cur = cur.select("id", "date", "title", "speaker")
    regs = topics.registrations(tables.stream_table(spark, folder, "registration_messages"), columns=["session_id"])
    counts = regs.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("registrations")
    )

    def with_talk(batch: DataFrame, batch_id: int) -> DataFrame:
        joined = batch.join(cur, batch["session_id"] == cur["id"])
        return joined.select(*POPULARITY_COLUMNS).withColumn("batch_id", F.lit(batch_id))

    out = out_dir or work_dir(spark, "static-catalog-popularity")
    sink = BatchTableSink(f"{out}/table", with_talk)
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    rows = sink.read(spark)
    return latest_per_key(rows, ["session_id"]).select(*POPULARITY_COLUMNS)


RESUME_SLICES = 4


def popularity_resume(spark: SparkSession, folder: str, slices: int = RESUME_SLICES) -> DataFrame:
    """Stop and restart the upsert job between slices of input; return the final table.

    Both topics are replayed in ``slices`` arrival-ordered slices; after each
    slice lands, the job restarts from its checkpoint and processes what is
    new.  A last restart with nothing new must change nothing.
    """
    from talkpulse.streaming import replay

    configure(spark)
    base = work_dir(spark, "popularity-resume")
    landing, staging, out = f"{base}/landing", f"{base}/staging", f"{base}/job"
    names = ("registration_messages", "session_messages")
    staged = {n: replay.stage_slices(spark, folder, n, staging, slices) for n in names}
    sink = None
    for i in range(slices):
        for n in names:
            if i < len(staged[n]):
                replay.land_slice(spark, n, staged[n][i], landing)
        sink = run_upsert_job(spark, landing, out)
    sink = run_upsert_job(spark, landing, out)
    return changelog_table(spark, sink.path)


def _sql():
    from talkpulse.plans.sql_views import CATALOG_CTE, REGISTRATIONS_CTE, with_ctes

    return with_ctes(REGISTRATIONS_CTE, CATALOG_CTE)


_BOTH_SQL = _sql()

# Per id: the attribute group whose newest catalog message is latest, with its joined count.
POPULARITY_UPSERT_SQL = _BOTH_SQL + """
, g AS (SELECT id, "date", title, speaker, count(*) AS k,
               max(("timestamp", "partition", "offset")) AS latest
        FROM catalog WHERE id IS NOT NULL GROUP BY ALL),
kept AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY id ORDER BY latest DESC) = 1),
n AS (SELECT session_id, count(*) AS n FROM registrations WHERE session_id IS NOT NULL GROUP BY 1)
SELECT n.n * kept.k AS registrations, n.session_id, kept."date", kept.title, kept.speaker
FROM n JOIN kept ON n.session_id = kept.id"""

# Joined registrations per id against the id's current catalog row.
POPULARITY_STATIC_CATALOG_STREAM_SQL = _BOTH_SQL + """
SELECT count(*) AS registrations, r.session_id, c."date", c.title, c.speaker
FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY ALL"""
