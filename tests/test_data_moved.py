"""Jobs over the whole history or topic move few rows between tasks."""

from pyspark.sql import functions as F

from talkpulse.plans import analytics, series
from tests.conftest import data_dir
from tests.helpers import at, envelope, new_folder, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _above_copies(plan: str) -> str:
    """The steps that follow once samples are copied to their instants."""
    assert "Generate explode" in plan
    return plan.split("Generate explode")[0]


def test_instants_of_title_series_are_only_summed(spark):
    assert "max_by(" not in _above_copies(_plan(series.popularity_over_time(spark, data_dir("sf0.001"))))


def test_instants_of_titles_stay_where_they_are(spark):
    assert "Exchange" not in _above_copies(_plan(series.popularity_over_time(spark, data_dir("sf0.001"))))


def test_ranked_titles_move_once_as_samples_and_once_as_sums(spark):
    assert _plan(series.title_rank_over_time(spark, data_dir("sf0.001"))).count("Exchange ") == 2


def test_instants_of_talks_stay_where_they_are(spark):
    assert "Exchange" not in _above_copies(_plan(series.popularity_series_by_talk(spark, data_dir("sf0.001"))))


def test_instants_of_ranked_titles_are_only_summed(spark):
    assert "max_by(" not in _above_copies(_plan(series.title_rank_over_time(spark, data_dir("sf0.001"))))


def test_registrations_are_drawn_before_they_are_joined_or_sorted(spark):
    assert "min_by(" not in _plan(analytics.registration_sample_per_title(spark, data_dir("sf0.001")))


def _assert_small_tasks(plan: str) -> None:
    """No sort to reduce samples, and parts that aren't merged before samples are copied."""
    assert "SortAggregate" not in plan
    assert "REPARTITION_BY_NUM" in plan.split("Generate explode")[1]


def test_instants_of_talks_are_summed_in_small_tasks(spark):
    _assert_small_tasks(_plan(series.popularity_series_by_talk(spark, data_dir("sf0.001"))))


def test_instants_of_ranked_titles_are_summed_in_small_tasks(spark):
    _assert_small_tasks(_plan(series.title_rank_over_time(spark, data_dir("sf0.001"))))


def test_a_changelog_lands_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(series, "LANDED", 100)
    folder = new_folder()
    rows = [envelope('{"registrations":1}', offset=i, ts=at(seconds=i), key="{}", topic="sessions-popularity") for i in range(1600)]
    write_table(spark, folder, "popularity_changelog", rows)
    files = series.land_history(spark, folder).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 1600
    assert max(f["count"] for f in files) <= 200
