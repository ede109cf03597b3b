"""Changelog compaction and the dashboard range query on hand-made records."""

from __future__ import annotations

import json
from datetime import datetime

from talkpulse.plans.changelog import popularity_current_table, tombstone_audit
from talkpulse.plans.series import popularity_over_time, series_at_instant
from tests.conftest import normalise
from tests.helpers import at, envelope, new_folder, write_table


def _record(offset, key, count, minute=0, title=None, partition=0):
    value = None
    if count is not None:
        body = {"session_id": key, "registrations": count}
        if title is not None:
            body["title"] = title
        value = json.dumps(body)
    return envelope(value, partition=partition, offset=offset, ts=at(minute), key=json.dumps({"session_id": key}),
                    topic="sessions-popularity")


def _changelog_folder(spark, rows):
    folder = new_folder()
    write_table(spark, folder, "popularity_changelog", rows)
    return folder


def test_range_query_fixture(spark):
    rows = [
        _record(0, "1", 1, 0, "Streams"),
        _record(1, "1", 2, 5, "Streams"),
        _record(2, "1", 3, 5, "Streams"),
        _record(3, "5", 1, 10, "Streams"),
        _record(4, "1", "oops", 12, "Streams"),
        _record(5, "1", None, 15),
        _record(6, "2", 7, 20, "Tables"),
        _record(7, "2", 4, 25, "Tables"),
    ]
    folder = _changelog_folder(spark, rows)
    got = normalise([tuple(r) for r in popularity_over_time(spark, folder, step_s=600).collect()])
    def t(m):
        return datetime(2025, 3, 1, 10, 0) + (at(m) - at(0))

    assert got == normalise([
        (t(0), "Streams", 1.0), (t(10), "Streams", 4.0), (t(20), "Streams", 4.0), (t(20), "Tables", 7.0),
        (t(30), "Streams", 4.0), (t(30), "Tables", 4.0), (t(40), "Tables", 4.0), (t(50), "Tables", 4.0),
    ])
    inst = normalise([tuple(r) for r in series_at_instant(spark, folder, at=t(30)).collect()])
    assert inst == normalise([(t(30), "Streams", 4.0), (t(30), "Tables", 4.0)])


def test_range_equals_slice_of_full_series_and_prunes_days(spark):
    from tests.conftest import data_dir
    from talkpulse.plans import series

    history = series.land_history(spark, data_dir("sf0.01"))
    full = normalise([tuple(r) for r in series.title_series(history).collect()])
    part = series.title_series(history, "2026-03-01 00:00:00", "2026-03-02 00:00:00")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "GreaterThan(ts," in plan
    want = [r for r in full if datetime(2026, 3, 1) <= r[0] <= datetime(2026, 3, 2)]
    assert normalise([tuple(r) for r in part.collect()]) == want


def test_regressions_reset_after_a_tombstone(spark):
    from talkpulse.plans.changelog import changelog_count_regressions

    rows = [_record(0, "a", 5), _record(1, "a", 3), _record(2, "a", None), _record(3, "a", 1),
            _record(4, "a", "oops"), _record(5, "a", 0), _record(6, "b", 2)]
    folder = _changelog_folder(spark, rows)
    got = sorted((r.offset, r.previous, r.registrations) for r in changelog_count_regressions(spark, folder).collect())
    assert got == [(1, 5, 3), (5, 1, 0)]


def test_catalog_history_versions(spark):
    from talkpulse.plans.catalog import catalog_history
    from tests.helpers import session

    folder = new_folder()
    write_table(spark, folder, "session_messages", [
        session("1", "1.1.26", "A", "T", offset=0, ts=at(0)),
        session("1", "1.1.26", "A", "T", offset=1, ts=at(1)),
        session("1", "1.1.26", "B", "T", offset=2, ts=at(2)),
        session("1", "1.1.26", "A", "T", offset=3, ts=at(3)),
        session("2", "2.1.26", None, "U", offset=4, ts=at(4)),
        session("2", "2.1.26", None, "U", offset=5, ts=at(5)),
    ])
    got = sorted((r.id, r.version, r.speaker, r.valid_from, r.valid_to) for r in catalog_history(spark, folder).collect())
    assert got == [
        ("1", 1, "A", at(0), at(2)),
        ("1", 2, "B", at(2), at(3)),
        ("1", 3, "A", at(3), None),
        ("2", 1, None, at(4), None),
    ]
