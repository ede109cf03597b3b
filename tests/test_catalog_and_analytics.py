"""Jobs without reference SQL, checked against brute force on the same tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from talkpulse.plans import analytics, catalog, changelog
from talkpulse.plans.sql_views import CATALOG_CTE, CHANGELOG_CTE, REGISTRATIONS_CTE, with_ctes
from talkpulse.session import work_dir
from talkpulse.sources import tables
from tests.conftest import data_dir, duckdb_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _catalog_rows(folder):
    return duckdb_rows(with_ctes(CATALOG_CTE) + " SELECT id, \"date\", speaker, title FROM catalog", folder)


def _norm(t):
    return None if t is None else re.sub(r"\s+", " ", t).strip().lower()


def test_identity_components_match_union_find(spark, folder):
    rows = _catalog_rows(folder)
    ids = {r[0] for r in rows if r[0] is not None}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for i, _, speaker, title in rows:
        if i is not None and title is not None and speaker is not None:
            by_link[(_norm(title), _norm(speaker))].append(i)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[a] = b
    comps = defaultdict(list)
    for i in ids:
        comps[find(i)].append(i)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (smallest, len(members))
    got = {r.id: (r.component, r.size) for r in catalog.talk_identity_components(spark, folder).collect()}
    assert got == want


def test_file_topic_diff_matches_sets(spark, folder):
    files = {tuple(r)[2:] for r in catalog.csv_catalog_scan(spark, folder).collect()}
    topic = {tuple("" if v is None else v for v in r) for r in _catalog_rows(folder)}
    want = {(*t, "file_only") for t in files - topic} | {(*t, "topic_only") for t in topic - files}
    got = {tuple(r) for r in catalog.catalog_file_topic_diff(spark, folder).collect()}
    assert got == want


def test_catalog_ingest_is_idempotent(spark, folder):
    files = tables.read_table(spark, folder, "talk_catalog_files")
    topic_dir = work_dir(spark, "sessions-topic-test")
    catalog.publish_catalog(spark, files, topic_dir)
    n = spark.read.parquet(topic_dir).count()
    catalog.publish_catalog(spark, files, topic_dir)
    assert spark.read.parquet(topic_dir).count() == n
    scanned = {(r.file_path, r.record_no): (r.id, r.date, r.speaker, r.title)
               for r in catalog.csv_catalog_scan(spark, folder).collect()}
    published = spark.read.parquet(topic_dir).collect()
    assert len(published) == len(scanned)
    for r in published:
        value = json.loads(bytes(r.value).decode("utf-8"))
        assert sorted(value) == ["date", "id", "speaker", "title"]
        assert (value["id"], value["date"], value["speaker"], value["title"]) == scanned[(r.file_path, r.record_no)]
        assert r.key is None and r.topic == "sessions"


def test_label_stream_cardinality_brute_force(spark, folder):
    rows = duckdb_rows(with_ctes(CHANGELOG_CTE) + """
        SELECT "timestamp"::DATE, topic, "partition", key_text, obj FROM changelog""", folder)
    per_day = defaultdict(list)
    for day, topic, part, key, obj in rows:
        labels = {"topic": topic, "partition": str(part), "message_key": key, "group": "talkpulse-history"}
        labels = {k: v for k, v in labels.items() if v is not None}
        if obj is not None:
            for k, v in json.loads(obj).items():
                if k in ("session_id", "date", "speaker", "title", "registrations") and v is not None:
                    labels[k] = v if isinstance(v, str) else json.dumps(v)
        per_day[day].append(tuple(sorted(labels.items())))
    want = {d: (len(v), len(set(v))) for d, v in per_day.items()}
    got = {r.day: (r.entries, r.streams) for r in changelog.label_stream_cardinality(spark, folder).collect()}
    assert got == want


def test_sample_per_title(spark, folder):
    joined = duckdb_rows(with_ctes(REGISTRATIONS_CTE, CATALOG_CTE) + """
        SELECT c.title, count(*) FROM registrations r JOIN current_catalog c ON r.session_id = c.id GROUP BY 1""", folder)
    per_title = {t: n for t, n in joined}
    rows = analytics.registration_sample_per_title(spark, folder).collect()
    got = defaultdict(int)
    for r in rows:
        got[r.title] += 1
    assert set(got) == set(per_title)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    total = sum(per_title.values())
    assert 0.005 * total <= len(rows) <= 0.02 * total + len(per_title)


def test_profiles_and_forecast_are_well_formed(spark, folder):
    clusters = analytics.talk_profile_clusters(spark, folder).collect()
    ids = {r[0] for r in _catalog_rows(folder) if r[0] is not None}
    assert {r.session_id for r in clusters} <= ids
    assert all(0 <= r.peak_hour < 24 and r.audience in ("morning", "evening", "all-day") for r in clusters)
    fc = analytics.registration_forecast(spark, folder).collect()
    assert len(fc) == 7 * len(ids)
    assert all(r.forecast >= 0 for r in fc)
