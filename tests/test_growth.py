"""What a task holds, and how often input is read, don't grow with the tables."""

from datetime import timedelta

from talkpulse.plans import analytics
from talkpulse.session import configure
from talkpulse.streaming import replay
from tests.conftest import data_dir
from tests.helpers import BASE, new_folder, registration, write_table


def test_shuffles_start_with_many_partitions(spark):
    configure(spark)
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 200


def test_profiles_are_computed_once(spark):
    clusters = analytics.talk_profile_clusters(spark, data_dir("sf0.001"))
    assert all("hour-profiles" in f for f in clusters.inputFiles())


def test_a_slice_is_written_by_several_tasks_in_arrival_order(spark):
    folder = new_folder()
    rows = [registration(str(i % 7), "2025-03-01 10:00:00", offset=i, ts=BASE + timedelta(seconds=i)) for i in range(400)]
    write_table(spark, folder, "registration_messages", rows)
    parts = [spark.read.parquet(p) for p in replay.stage_slices(spark, folder, "registration_messages", new_folder(), 2)]
    offsets = [sorted(r["offset"] for r in p.select("offset").collect()) for p in parts]
    assert offsets[0] + offsets[1] == list(range(400))
    assert all(len(p.inputFiles()) > 1 for p in parts)
