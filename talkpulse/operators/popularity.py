"""Joining registrations to the catalog and counting per talk.

The count per ``(session_id, date, title, speaker)`` of an inner join in which
every catalog row matches separately equals ``n(session_id) * k(group)``,
where ``n`` counts the id's registrations and ``k`` the catalog rows of the
id carrying that attribute set.  Aggregating both sides before the join keeps
the join at one row per talk on each side, however many registrations a hot
talk receives: the registration side is reduced by a partial (map-side)
aggregate before it is shuffled, so a key holding a third of all rows costs
no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.schemas import POPULARITY_COLUMNS

GROUP = ["session_id", "date", "title", "speaker"]
ARRIVAL = ["timestamp", "partition", "offset"]


def arrival_order() -> F.Column:
    """Sort key of a message: broker time, then partition and offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def registrations_per_talk(regs: DataFrame) -> DataFrame:
    """``session_id, n``: registrations per non-null id."""
    return regs.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def catalog_groups(catalog: DataFrame) -> DataFrame:
    """``id, date, title, speaker, k, latest``: catalog rows per attribute set.

    ``latest`` is the arrival key of the newest message of the group.
    """
    return catalog.where(F.col("id").isNotNull()).groupBy("id", "date", "title", "speaker").agg(
        F.count(F.lit(1)).alias("k"), F.max(arrival_order()).alias("latest")
    )


def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per non-null id with the attributes of its latest message.

    Columns: ``id, date, speaker, title, versions, first_seen, last_seen``.
    """
    newest = F.max_by(
        F.struct("date", "speaker", "title", "timestamp"), arrival_order()
    )
    agg = catalog.where(F.col("id").isNotNull()).groupBy("id").agg(
        newest.alias("cur"),
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return agg.select(
        "id",
        F.col("cur.date").alias("date"),
        F.col("cur.speaker").alias("speaker"),
        F.col("cur.title").alias("title"),
        "versions",
        "first_seen",
        "last_seen",
    )


def popularity(regs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Registrations per talk and attribute set (the inner join's count).

    Null ids and unmatched registrations vanish; talks without registrations
    are absent; a talk published k times counts each registration k times.
    """
    n = registrations_per_talk(regs)
    k = catalog_groups(catalog)
    joined = n.join(k, n["session_id"] == k["id"], "inner")
    return joined.select(
        (F.col("n") * F.col("k")).alias("registrations"),
        n["session_id"],
        "date",
        "title",
        "speaker",
    )


def popularity_upsert_table(regs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The table a per-talk upsert changelog of :func:`popularity` stands for.

    The sink is keyed by ``session_id`` alone; of the id's attribute groups
    the one whose latest catalog message is newest is kept.
    """
    n = registrations_per_talk(regs)
    k = catalog_groups(catalog)
    kept = k.groupBy("id").agg(
        F.max_by(F.struct("date", "title", "speaker", "k"), F.col("latest")).alias("g")
    )
    joined = n.join(kept, n["session_id"] == kept["id"], "inner")
    return joined.select(
        (F.col("n") * F.col("g.k")).alias("registrations"),
        n["session_id"],
        F.col("g.date").alias("date"),
        F.col("g.title").alias("title"),
        F.col("g.speaker").alias("speaker"),
    )


def with_current_talk(regs: DataFrame, current: DataFrame) -> DataFrame:
    """Registrations (or per-id aggregates of them) joined to the current catalog row."""
    cur = current.select(
        F.col("id"), F.col("date").alias("talk_date"), "speaker", "title"
    )
    return regs.join(cur, regs["session_id"] == cur["id"], "inner").drop("id")


def select_popularity(df: DataFrame) -> DataFrame:
    return df.select(*POPULARITY_COLUMNS)
