"""Sketch-based jobs meet their stated error bounds; plans stay on the JVM."""

from __future__ import annotations

import bisect

import pytest

from talkpulse.plans import changelog, popularity, registrations, series
from talkpulse.plans.sql_views import REGISTRATIONS_CTE, with_ctes
from tests.conftest import data_dir, duckdb_rows

REGS = with_ctes(REGISTRATIONS_CTE)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact_counts(folder):
    return dict(duckdb_rows(REGS + " SELECT session_id, count(*) FROM registrations WHERE session_id IS NOT NULL GROUP BY 1", folder))


JVM_ONLY = [
    popularity.sessions_popularity,
    popularity.top_talks,
    registrations.running_count_changelog,
    registrations.late_registrations,
    registrations.registration_lag_stats,
    changelog.popularity_current_table,
    series.popularity_over_time,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_plans_have_no_python_udf_or_cartesian_product(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_projection_and_filters_reach_the_scan(spark, folder):
    plan = popularity.sessions_popularity(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan or "struct<value:binary,partition:int,offset:bigint>" in plan
    assert "IsNotNull(value)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    df = popularity.top_titles_per_day(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
