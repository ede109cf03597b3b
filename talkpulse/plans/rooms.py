"""Rooms that talks are planned in, against the registrations of those talks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.functions.text import talk_day
from talkpulse.operators.popularity import ARRIVAL
from talkpulse.plans import inputs
from talkpulse.plans.sql_views import REGISTRATIONS_CTE, with_ctes
from talkpulse.session import configure
from talkpulse.sources import tables, topics


def room_capacity_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Per talk and room it was ever planned in: seats, and registrations made before the day of the talk.

    ``current`` marks the room of the talk's latest plan.  ``pressure`` is the
    share of seats taken.  Every talk has its own cut-off, but all of them lie
    between two days: registrations are summed per talk and day first, and only
    those sums meet the cut-offs.
    """
    configure(spark)
    plans = topics.room_plans(tables.read_table(spark, folder, "room_messages")).where("id is not null and room is not null")
    order = F.struct(*ARRIVAL)
    per_room = plans.groupBy("id", "room").agg(F.max_by(F.struct("seats"), order).alias("last"), F.max(order).alias("newest"))
    per_talk = plans.groupBy("id").agg(F.max_by(F.struct("room", talk_day(F.col("date")).alias("talk_day")), order).alias("now"))
    per_talk = per_talk.select("id", "now.talk_day", F.col("now.room").alias("room_now"))

    regs = inputs.registrations(spark, folder, ["session_id", "ts"]).where("session_id is not null")
    daily = regs.groupBy(F.col("session_id").alias("id"), F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    in_time = F.col("talk_day").isNull() | (F.col("day") < F.col("talk_day"))
    counts = daily.join(per_talk, "id").groupBy("id").agg(F.coalesce(F.sum(F.when(in_time, F.col("n"))), F.lit(0)).alias("n"))

    seats, n = F.col("last.seats"), F.coalesce("n", F.lit(0)).cast("bigint")
    return per_room.join(per_talk, "id").join(counts, "id", "left").select(
        F.col("id").alias("session_id"), "room", seats.alias("seats"), (F.col("room") == F.col("room_now")).alias("current"), "talk_day",
        n.alias("registrations"), F.when(seats > 0, n / seats).alias("pressure"),
    )


# Latest plan per talk and room, with the registrations whose time lies before the talk's day.
ROOM_CAPACITY_PRESSURE_SQL = with_ctes(REGISTRATIONS_CTE) + r"""
, room_msgs AS (
  SELECT timezone('UTC', "timestamp") AS "timestamp", "partition", "offset", try(decode(value)) AS txt FROM room_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
plans AS (
  SELECT "timestamp", "partition", "offset", json_extract_string(txt, '$.id') AS id, json_extract_string(txt, '$.room') AS room,
         json_extract_string(txt, '$.date') AS "date",
         CASE WHEN json_type(txt, '$.seats') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(txt, '$.seats')::BIGINT END AS seats
  FROM room_msgs WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END),
named AS (SELECT * FROM plans WHERE id IS NOT NULL AND room IS NOT NULL),
rooms AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY id, room ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
talks AS (
  SELECT id, room, CASE WHEN regexp_full_match("date", '\d{1,2}\.\d{1,2}\.\d{2}')
           THEN try_strptime('20' || split_part("date", '.', 3) || '-' || split_part("date", '.', 2) || '-' || split_part("date", '.', 1), '%Y-%m-%d')::DATE END AS talk_day
  FROM named QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
counts AS (SELECT t.id, count(*) AS n FROM talks t JOIN registrations r ON r.session_id = t.id
           WHERE t.talk_day IS NULL OR r.ts < t.talk_day GROUP BY 1)
SELECT r.id AS session_id, r.room, r.seats, r.room = t.room AS current, t.talk_day, coalesce(c.n, 0) AS registrations,
       CASE WHEN r.seats > 0 THEN coalesce(c.n, 0) / r.seats END AS pressure
FROM rooms r JOIN talks t USING (id) LEFT JOIN counts c USING (id)"""
