"""Typed views of the three topics.

A capture may repeat a message (at-least-once delivery); rows that share
``(partition, offset)`` are one message, so every reader here removes such
copies.  Payloads are decoded against declared schemas; values that are not a
JSON object are kept out of the typed rows and can be listed with
:func:`quarantine`.  Decoding happens before the de-duplication shuffle so that
only narrow, typed columns cross the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse import schemas as S
from talkpulse.functions.json_values import parse_message, whole_object
from talkpulse.functions.times import parse_event_time
from talkpulse.session import configure, work_dir
from talkpulse.sources import tables

MESSAGE_ID = ["partition", "offset"]
#: A decimal number; a cast alone also takes forms such as "3d".
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message: capture copies share ``(partition, offset)``.

    Copies are identical rows, so after decoding to narrow typed columns a
    plain ``distinct`` removes them: it groups on the columns themselves (a
    hash aggregate without buffers), where ``dropDuplicates`` on the
    position would carry every other column through a sort-based ``first``.
    """
    return df.distinct()


def parsed_once(messages: DataFrame, **texts: tuple[Column, T.StructType]) -> DataFrame:
    """``messages`` plus, for each named ``(text, schema)``, the decoded struct ``name`` and ``name_ok``.

    ``name_ok`` tells whether the text is one JSON object.  The parses sit in a
    generator of one row, so that whatever is computed from them above, each
    text is parsed once.
    """
    raw = F.struct(*[parse_message(text, schema).alias(f"_raw_{name}") for name, (text, schema) in texts.items()])
    rows = messages.select("*", F.inline(F.array(raw)))
    found = {name: whole_object(F.col(f"_raw_{name}")) for name in texts}
    columns = [c for name, (value, ok) in found.items() for c in (value.alias(name), ok.alias(f"{name}_ok"))]
    return rows.select(*messages.columns, *columns)


def objects(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Position, time and decoded value ``j`` of messages that hold a JSON object."""
    present = messages.where(messages["value"].isNotNull()).select("partition", "offset", "timestamp", "value")
    return parsed_once(present, j=(value_text(present), schema)).where("j_ok")


def _narrow(rows: DataFrame, columns, unique: bool) -> DataFrame:
    if columns is not None:
        rows = rows.select(*MESSAGE_ID, *[c for c in columns if c not in MESSAGE_ID])
    return unique_messages(rows) if unique else rows


def value_text(messages: DataFrame) -> Column:
    return messages["value"].cast("string")


def registrations(messages: DataFrame, unique: bool = True, columns=None) -> DataFrame:
    """Registrations: ``partition, offset, timestamp, session_id, reg_ts, ts``.

    ``session_id`` is the field's text (JSON numbers as decimal text, not
    trimmed); ``ts`` is ``reg_ts`` parsed as UTC and truncated to
    milliseconds, null when it is missing or unparseable.  ``columns``
    narrows the rows (the message position is always kept) before copies
    are removed, so the de-duplication shuffle carries only what is used.
    """
    rows = objects(messages, S.REGISTRATION_VALUE).select(
        "partition",
        "offset",
        "timestamp",
        F.col("j.session_id").alias("session_id"),
        F.col("j.reg_ts").alias("reg_ts"),
        parse_event_time(F.col("j.reg_ts")).alias("ts"),
    )
    return _narrow(rows, columns, unique)


def arrivals(messages: DataFrame) -> DataFrame:
    """Registrations and malformed messages from one parse; only the latter have ``raw``, their text."""
    present = messages.where(messages["value"].isNotNull())
    rows = parsed_once(present, j=(value_text(present), S.REGISTRATION_VALUE))
    return rows.select(
        "topic", "partition", "offset", "timestamp", "j.session_id", "j.reg_ts", F.when(~F.col("j_ok"), value_text(rows)).alias("raw")
    )


def catalog_rows(messages: DataFrame, unique: bool = True, columns=None) -> DataFrame:
    """Catalog rows: ``partition, offset, timestamp, id, date, speaker, title``."""
    rows = objects(messages, S.SESSION_VALUE).select(
        "partition",
        "offset",
        "timestamp",
        *[F.col(f"j.{f}").alias(f) for f in S.SESSION_FIELDS],
    )
    return _narrow(rows, columns, unique)


def quarantine(messages: DataFrame, unique: bool = True) -> DataFrame:
    """Messages whose value is present but not a JSON object, raw text kept."""
    present = messages.where(messages["value"].isNotNull())
    rows = parsed_once(present, j=(value_text(present), S.SESSION_VALUE)).where("not j_ok").select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("raw")
    )
    return unique_messages(rows) if unique else rows


def set_aside(spark: SparkSession, folder: str, names: list[str], quarantine_dir: str | None = None) -> DataFrame:
    """Writes the malformed messages of captured topics to a quarantine table and returns it.

    It is a new table: ``quarantine_dir``, where given, must not exist yet.
    """
    configure(spark)
    target = quarantine_dir or work_dir(spark, "quarantine")
    bad = reduce(DataFrame.unionByName, [quarantine(tables.read_table(spark, folder, name)) for name in names])
    bad.write.parquet(target)
    return spark.read.schema(bad.schema).parquet(target)


def room_plans(messages: DataFrame) -> DataFrame:
    """Rooms that talks are planned in: ``partition, offset, timestamp, id, date, room, seats``.

    ``seats`` is null unless the message holds a JSON integer.
    """
    seats = F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$.seats", "variant")
    with_seats = messages.where(messages["value"].isNotNull()).select(
        "partition", "offset", "timestamp", "value",
        F.when(F.schema_of_variant(seats) == "BIGINT", seats.try_cast("bigint")).alias("seats"),
    )
    rows = parsed_once(with_seats, j=(value_text(with_seats), S.ROOM_VALUE)).where("j_ok").select(
        "partition", "offset", "timestamp", "j.id", "j.date", "j.room", "seats"
    )
    return unique_messages(rows)


def changelog_records(messages: DataFrame, unique: bool = True) -> DataFrame:
    """Records of the popularity upsert topic.

    Columns: ``topic, partition, offset, timestamp, key_text, session_id`` (from
    the key JSON), ``line`` (value text, null for a tombstone), ``is_object``
    and the value fields ``date, title, speaker, registrations_text`` plus
    ``value_session_id``.
    """
    texts = messages.select(
        "topic", "partition", "offset", "timestamp", messages["key"].cast("string").alias("key_text"), value_text(messages).alias("line")
    )
    parsed = parsed_once(texts, k=(texts["key_text"], S.POPULARITY_KEY), v=(texts["line"], S.POPULARITY_VALUE))
    rows = parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key_text",
        F.col("k.session_id").alias("session_id"),
        "line",
        F.col("v_ok").alias("is_object"),
        F.col("v.session_id").alias("value_session_id"),
        F.col("v.date").alias("date"),
        F.col("v.title").alias("title"),
        F.col("v.speaker").alias("speaker"),
        F.col("v.registrations").alias("registrations_text"),
    )
    return unique_messages(rows) if unique else rows


def whole_number(text: Column) -> Column:
    """A count held as a JSON number or numeric text, else null."""
    as_long = text.try_cast("bigint")
    as_double = text.try_cast("double")
    integral = (
        as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) < F.lit(9.2e18))
        & (as_double == F.floor(as_double))
    )
    return F.coalesce(as_long, F.when(integral, as_double.cast("bigint")))


def finite_number(text: Column) -> Column:
    """A sample value: the text as a double when it is a finite number."""
    d = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(
        d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d
    )
