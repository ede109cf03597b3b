"""Rollup, snapshot and lateness summaries against the answers they stand for."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from talkpulse.operators.asof import counts_as_of
from talkpulse.plans import feeds, series
from talkpulse.streaming import replay, rollup
from tests.conftest import data_dir, duckdb_rows, normalise
from tests.helpers import BASE, at, new_folder

CHANGELOG = "popularity_changelog"


@pytest.fixture(scope="module")
def slices(spark):
    return replay.stage_slices(spark, data_dir("sf0.001"), CHANGELOG, new_folder(), 3)


def rows(df):
    return normalise(map(tuple, df.collect()))


def test_rollup_answers_the_chart(spark, slices):
    landing, out = new_folder(), new_folder()
    for part in reversed(slices):  # the newest first: late samples still correct their buckets
        replay.land_slice(spark, CHANGELOG, part, landing)
        last = rollup.popularity_series_rollup(spark, landing, out)
    assert rows(last) == rows(rollup.popularity_series_rollup(spark, data_dir("sf0.001")))
    chart = series.popularity_over_time(spark, data_dir("sf0.001"))
    assert rows(rollup.title_series_from_rollup(spark, out)) == rows(chart)
    start, end = "2026-02-20 00:00:00", "2026-02-21 12:00:00"
    assert rows(rollup.title_series_from_rollup(spark, out, start, end)) == rows(chart.where(f"t between '{start}' and '{end}'"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_watermark_delays_are_within_their_error(spark, scale):
    late = defaultdict(list)
    for day, seconds in duckdb_rows(feeds.LATENESS_SQL, data_dir(scale)):
        late[day].append(seconds)
        late[None].append(seconds)
    found = {r["day"]: r for r in feeds.watermark_delay_advice(spark, data_dir(scale)).collect()}
    assert found.keys() == late.keys()
    for day, values in late.items():
        values.sort()
        assert found[day]["registrations"] == len(values)
        for name, per_10000 in (("keep_99", 9900), ("keep_99_9", 9990), ("keep_99_99", 9999)):
            exact = values[math.ceil(len(values) * per_10000 / 10000) - 1]
            assert exact - 1e-6 <= found[day][name] <= 1.05 * exact + 1e-6


def test_events_meet_the_version_in_force(spark):
    # Made up for the test: ties with a version's start, several versions in one bucket, early events, a key without versions.
    versions = [("a", 1, at(30)), ("a", 2, at(31)), ("a", 3, at(31)), ("a", 4, at(500)), ("b", 1, at(5))]
    events = [("a", at(m)) for m in (0, 1, 29, 30, 30.5, 31, 32, 32, 400, 499, 500, 900)] + [("b", at(1)), ("b", at(5)), ("c", at(1)), ("c", BASE)]
    expected = defaultdict(int)
    for key, t in events:
        mine = [v for k, v, start in versions if k == key]
        if mine:
            expected[key, max([v for k, v, start in versions if k == key and start <= t], default=min(mine))] += 1
    found = counts_as_of(
        spark.createDataFrame(events, "k string, at timestamp"), spark.createDataFrame(versions, "k string, v int, start timestamp"), "k", "at", "start", "v"
    )
    assert {(r["k"], r["v"]): r["events"] for r in found.collect()} == expected
