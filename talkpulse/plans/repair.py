"""Bringing the popularity changelog back in line with a fresh recount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.functions.json_values import encode_object
from talkpulse.operators.changelog import current_table
from talkpulse.operators.popularity import popularity_upsert_table
from talkpulse.plans import inputs
from talkpulse.schemas import ENVELOPE, TOPIC_POPULARITY
from talkpulse.session import configure, work_dir
from talkpulse.sources import envelopes, tables, topics

VALUES = ["date", "title", "speaker", "registrations"]


def corrections(present: DataFrame, wanted: DataFrame) -> DataFrame:
    """``session_id, op, date, title, speaker, registrations``: what turns one keyed table into the other.

    ``upsert`` carries the wanted values of a row that is missing or differs,
    ``delete`` names a row that should not be there.  Rows that agree give none.
    """
    have = present.select("session_id", F.struct(*VALUES).alias("have"))
    want = wanted.select("session_id", F.struct(*VALUES).alias("want"))
    both = have.join(want, "session_id", "full").where(~F.col("have").eqNullSafe(F.col("want")))
    return both.select("session_id", F.when(F.col("want").isNull(), "delete").otherwise("upsert").alias("op"), *[F.col(f"want.{c}").alias(c) for c in VALUES])


def repair_changelog(spark: SparkSession, folder: str, appended_dir: str) -> DataFrame:
    """Appends to ``appended_dir`` the records that the changelog needs, and returns them.

    The changelog is the captured topic followed by what earlier repairs left
    in ``appended_dir``, so a second run over the same input appends nothing.
    A record goes to the partition that holds its key, behind all offsets there.
    """
    configure(spark)
    messages = tables.read_table(spark, folder, "popularity_changelog")
    earlier = envelopes.read_if_present(spark, appended_dir, ENVELOPE)
    if earlier is not None:
        messages = messages.unionByName(earlier)
    records = topics.changelog_records(messages)
    wanted = popularity_upsert_table(inputs.registrations(spark, folder, ["session_id"]), inputs.catalog(spark, folder))
    missing = corrections(current_table(records), wanted)

    held = messages.groupBy("partition").agg(F.max("offset").alias("last"))  # a row for each partition
    # The table takes a key's newest record by partition, then offset.
    places = records.where("session_id is not null").groupBy("session_id").agg(F.max("partition").alias("partition"))
    partitions = F.coalesce(held.agg(F.max("partition") + 1).scalar(), F.lit(1))
    home = F.coalesce("partition", F.pmod(F.xxhash64("session_id"), partitions).cast("int"))
    placed = missing.join(places, "session_id", "left").withColumn("partition", home).join(held, "partition", "left")
    value = encode_object([(c, F.col(c)) for c in ("session_id", *VALUES)])
    out = placed.select(
        encode_object([("session_id", F.col("session_id"))]).cast("binary").alias("key"),
        F.when(F.col("op") == "upsert", value).cast("binary").alias("value"),
        F.lit(TOPIC_POPULARITY).alias("topic"), "partition",
        (F.coalesce("last", F.lit(-1)) + 1 + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"), "session_id", "op", *VALUES,
    )
    # One write of its own, so that what is returned is what was appended.
    batch = f"{appended_dir}/{work_dir(spark, 'repair').rsplit('/', 1)[1]}"
    out.write.parquet(batch)
    return spark.read.schema(out.schema).parquet(batch).select("session_id", "op", *VALUES)


def changelog_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The upserts and deletes appended by a first repair of the captured changelog."""
    return repair_changelog(spark, folder, work_dir(spark, "changelog-repairs"))


def _sql() -> str:
    from talkpulse.plans.changelog import POPULARITY_CURRENT_TABLE_SQL
    from talkpulse.streaming.popularity import POPULARITY_UPSERT_SQL

    return f"""
WITH have AS ({POPULARITY_CURRENT_TABLE_SQL}), want AS ({POPULARITY_UPSERT_SQL})
SELECT coalesce(w.session_id, h.session_id) AS session_id, CASE WHEN w.session_id IS NULL THEN 'delete' ELSE 'upsert' END AS op,
       w."date", w.title, w.speaker, w.registrations
FROM have h FULL JOIN want w ON h.session_id = w.session_id
WHERE w.session_id IS NULL OR h.session_id IS NULL
   OR (h."date", h.title, h.speaker, h.registrations) IS DISTINCT FROM (w."date", w.title, w.speaker, w.registrations)"""


# Rows on which the changelog's table and the recount differ.
CHANGELOG_REPAIR_SQL = _sql()
