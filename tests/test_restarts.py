"""Streaming jobs stopped between parts of their input end where an uninterrupted run ends."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import pytest

from talkpulse.plans import catalog
from talkpulse.plans.repair import repair_changelog
from talkpulse.sources import tables
from talkpulse.streaming import arrivals, dashboard, replay
from talkpulse.streaming import popularity as live
from talkpulse.streaming import registrations as streams
from tests.conftest import data_dir, normalise
from tests.helpers import BASE, envelope, new_folder, registration, session, write_table
TOPICS = ["registration_messages", "session_messages", "popularity_changelog"]


@pytest.fixture(scope="module")
def slices(spark):
    staging = new_folder()
    return {name: replay.stage_slices(spark, data_dir("sf0.001"), name, staging, 2) for name in TOPICS}


def test_fixed_catalog_restart(spark, slices):
    landing, out = new_folder(), new_folder()
    for i in range(2):
        replay.land_slice(spark, "registration_messages", slices["registration_messages"][i], landing)
        if i == 0:
            for part in slices["session_messages"]:
                replay.land_slice(spark, "session_messages", part, landing)
        result = live.popularity_static_catalog_stream(spark, landing, out)
    whole = live.popularity_static_catalog_stream(spark, data_dir("sf0.001"))
    assert normalise(map(tuple, result.collect())) == normalise(map(tuple, whole.collect()))


def test_catalog_is_published_once(spark):
    topic = new_folder() + "/topic"
    first, again = (catalog.catalog_ingest(spark, data_dir("sf0.001"), topic).collect() for _ in range(2))
    assert normalise(map(tuple, first)) == normalise(map(tuple, again))


def test_second_repair_appends_nothing(spark):
    # Made up for the test: a count that is behind, a talk that is gone, one that is missing and one that agrees.
    folder, appended = new_folder(), new_folder() + "/repairs"
    record = lambda sid, title, n, offset: envelope(
        None if n is None else f'{{"session_id":"{sid}","date":"3.3.25","title":"{title}","speaker":"S","registrations":{n}}}',
        key=f'{{"session_id":"{sid}"}}', offset=offset, partition=offset % 2, topic="sessions-popularity")
    write_table(spark, folder, "popularity_changelog", [record("1", "A", 1, 1), record("2", "B", 1, 2), record("9", "Gone", 4, 3), record("8", "Gone", None, 4)])
    write_table(spark, folder, "session_messages", [session(str(i), "3.3.25", "S", "ABC"[i - 1], offset=i) for i in (1, 2, 3)])
    write_table(spark, folder, "registration_messages", [registration(s, "2025-03-01 10:00:00", offset=i) for i, s in enumerate(["1", "1", "2", "3"])])
    found = sorted(map(tuple, repair_changelog(spark, folder, appended).collect()))
    assert found == [("1", "upsert", "3.3.25", "A", "S", 2), ("3", "upsert", "3.3.25", "C", "S", 1), ("9", "delete", None, None, None, None)]
    assert repair_changelog(spark, folder, appended).collect() == []


def chart_by_hand(talks, events):
    """Sums pair by pair: at each step, all earlier pairs of every series with one in the last half hour."""
    pairs = [(t, ts) for talk, ts in events for t in talks if t[0] == talk]
    first = datetime(1970, 1, 1)
    steps = {first + timedelta(seconds=300 * (math.ceil((ts - first).total_seconds() / 300) + i)) for _, ts in events for i in range(6)}
    out = {}
    for t in steps:
        for series in set(talks):
            times = [ts for pair, ts in pairs if pair == series and ts <= t]
            if any(ts > t - timedelta(minutes=30) for ts in times):
                out[t, series[3]] = out.get((t, series[3]), 0) + len(times)
    return sorted((t, title, float(n)) for (t, title), n in out.items())


def test_dashboard_chain_with_restarts(spark):
    # Talks and registrations made up for the test: a repeated record, two talks with one title, late and malformed messages.
    talks = [("1", "3.3.25", "A", "Streams"), ("1", "3.3.25", "A", "Streams"), ("2", "4.3.25", "B", "Streams"), ("3", "5.3.25", "C", "a|b")]
    content = "\r\n".join(",".join([*t[:3], "|" + t[3].replace("|", "||") + "|", ""]) for t in talks)
    minutes = [("1", 0), ("1", 5), ("2", 5.5), ("3", 7), ("4", 8), (None, 9)], [("3", 50), ("1", 61), ("2", 200)], [("1", 2), ("3", 20), ("3", 85)]
    folder, out, offset = new_folder(), new_folder(), 0
    write_table(spark, folder, "talk_catalog_files", [("talks.csv", content, BASE)])
    for part in minutes:
        rows = []
        for talk, minute in part:
            rows += [registration(talk, "junk", offset=offset, ts=BASE + timedelta(minutes=minute))] * (1 + offset % 2)
            offset += 1
        write_table(spark, folder, "registration_messages", [*rows, envelope("{", offset=1000 + offset)])
        result = dashboard.popularity_dashboard_end_to_end(spark, folder, out)
    events = [(talk, BASE + timedelta(minutes=m)) for part in minutes for talk, m in part if talk]
    expected = chart_by_hand(talks, events)
    assert sorted(map(tuple, result.collect())) == expected
    again = dashboard.popularity_dashboard_end_to_end(spark, folder, out)
    assert sorted(map(tuple, again.collect())) == expected
    assert spark.read.parquet(f"{out}/quarantine").count() == 3 and spark.read.parquet(f"{out}/sessions").count() == 4


def test_state_is_written_without_being_read_first(spark):
    from talkpulse.streaming.runner import prefer_rocksdb

    prefer_rocksdb(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_copies_in_later_files_are_dropped_without_state(spark):
    # Registrations made up for the test: one comes again in its own file, one in a later file, one late.
    folder, out = new_folder(), new_folder()
    for offsets in ([5, 5, 6], [6, 7, 4], [5]):
        write_table(spark, folder, "registration_messages", [registration("1", "junk", offset=o) for o in offsets])
        arrivals.land_arrivals(spark, tables.stream_table(spark, folder, "registration_messages"), out)
    landed = spark.read.parquet(f"{out}/arrivals")
    assert sorted(r["offset"] for r in landed.collect()) == [4, 5, 6, 7]
    assert not os.path.exists(f"{out}/checkpoint-arrivals/state")


def test_registrations_of_a_talk_enter_the_join_in_few_rows(spark):
    rows = spark.range(5000).selectExpr("0 as partition", "id as offset", "'1' as session_id", "'junk' as reg_ts")
    packed = streams.packs(rows).selectExpr("size(regs) as n").collect()
    assert sum(r["n"] for r in packed) == 5000 and len(packed) <= 12 and max(r["n"] for r in packed) <= 1000
