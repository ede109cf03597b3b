"""Streaming jobs: restarts, late talks and events, idempotent sinks, stream = batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from talkpulse.operators import popularity as P
from talkpulse.plans import inputs
from talkpulse.streaming import popularity as SP
from talkpulse.streaming.runner import BatchTableSink
from tests.conftest import normalise
from tests.helpers import BASE, at, new_folder, registration, session, write_table

# Catalog rows and events of the two-stream count, one list per batch; made up
# for the test, including a bad time ("junk"), a null id and unmatched ids.
BATCHES = [
    (
        [("1", "3.3.25", "A", "Streams"), ("2", "10.3.25", "A", "Tables"), ("3", "17.3.25", "B", "Quiet"), ("5", "7.4.25", None, "Streams")],
        [("1", "10:00:00.123456"), ("1", "10:00:10"), ("2", "10:00:20"), ("4", "10:00:30"), ("5", "10:00:40"), (None, "10:00:50"), ("01", "10:01:00")],
    ),
    ([], [("1", "10:05:00")]),
    ([("4", "24.3.25", "C", "Late")], [("1", "09:00:00"), ("2", "junk")]),
    ([("2", "10.3.25", "A", "Tables")], []),
    ([("1", "3.3.25", "A", "Streams II")], []),
]


def _land(spark, folder, i, cats, events, offsets):
    cat_rows, reg_rows = [], []
    for c in cats:
        offsets["s"] += 1
        cat_rows.append(session(*c, offset=offsets["s"], ts=BASE + timedelta(hours=i, seconds=offsets["s"])))
    for sid, t in events:
        offsets["r"] += 1
        reg_ts = t if t == "junk" else f"2025-03-01 {t}"
        reg_rows.append(registration(sid, reg_ts, offset=offsets["r"], ts=BASE + timedelta(hours=i, seconds=offsets["r"])))
    if cat_rows:
        write_table(spark, folder, "session_messages", cat_rows)
    if reg_rows:
        write_table(spark, folder, "registration_messages", reg_rows)


def test_two_stream_count_with_restarts(spark):
    landing, job = new_folder(), new_folder()
    offsets = {"s": 0, "r": 0}
    sink = None
    for i, (cats, events) in enumerate(BATCHES):
        _land(spark, landing, i, cats, events, offsets)
        sink = SP.run_upsert_job(spark, landing, job)
    final = normalise([tuple(r) for r in SP.changelog_table(spark, sink.path).collect()])
    assert final == normalise([
        (4, "1", "3.3.25", "Streams II", "A"),
        (4, "2", "10.3.25", "Tables", "A"),
        (1, "4", "24.3.25", "Late", "C"),
        (1, "5", "7.4.25", "Streams", None),
    ])
    counts = P.popularity(inputs.registrations(spark, landing), inputs.catalog(spark, landing))
    assert normalise([tuple(r) for r in counts.collect()]) == normalise([
        (4, "1", "3.3.25", "Streams", "A"),
        (4, "1", "3.3.25", "Streams II", "A"),
        (4, "2", "10.3.25", "Tables", "A"),
        (1, "4", "24.3.25", "Late", "C"),
        (1, "5", "7.4.25", "Streams", None),
    ])
    # A restart with nothing new writes nothing and changes nothing.
    before = spark.read.parquet(sink.path).count()
    SP.run_upsert_job(spark, landing, job)
    assert spark.read.parquet(sink.path).count() == before


def test_upsert_stream_equals_batch_for_any_slicing(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    want = normalise([tuple(r) for r in P.popularity_upsert_table(
        inputs.registrations(spark, folder), inputs.catalog(spark, folder)).collect()])
    for slices in (1, 3):
        got = normalise([tuple(r) for r in SP.popularity_resume(spark, folder, slices=slices).collect()])
        assert got == want


def test_replayed_batch_writes_nothing(spark):
    path = new_folder() + "/table"
    sink = BatchTableSink(path, lambda b, i: b.withColumn("batch_id", F.lit(i)))
    batch = spark.createDataFrame([("a", 1)], "k string, v int")
    sink(batch, 0)
    sink(batch.union(batch), 0)  # the same batch id delivered again
    sink(batch, 1)
    assert spark.read.parquet(path).count() == 2


def test_live_table_equals_flagship(spark):
    from talkpulse.plans.popularity import sessions_popularity
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    got = normalise([tuple(r) for r in SP.live_popularity_table(spark, folder).collect()])
    assert got == normalise([tuple(r) for r in sessions_popularity(spark, folder).collect()])


def test_minute_counts_drop_only_rows_behind_the_watermark(spark):
    from talkpulse.streaming.registrations import watermarked_minute_counts

    folder = new_folder()
    write_table(spark, folder, "registration_messages", [
        registration("1", "2025-03-01 10:00:01", offset=1, ts=at(0, 1)),
        registration("1", "2025-03-01 10:02:00", offset=2, ts=at(2)),
    ])
    write_table(spark, folder, "session_messages", [session("1", "1.1.25", "A", "T", offset=1)])
    # Second file: one row far behind the watermark, one that closes minute 10:02.
    write_table(spark, folder, "registration_messages", [
        registration("1", "2025-03-01 10:00:30", offset=3, ts=at(3)),
        registration("1", "2025-03-01 10:05:00", offset=4, ts=at(5)),
    ])
    rows = {(r.minute_start.minute, r.registrations) for r in watermarked_minute_counts(spark, folder).collect()}
    assert (2, 1) in rows
    assert all(m != 5 for m, _ in rows)


def test_continuous_trigger_keeps_running_until_stopped(spark):
    from tests.conftest import data_dir

    job = new_folder()
    sink = SP.run_upsert_job(spark, data_dir("sf0.001"), job, every="1 second")
    query = [q for q in spark.streams.active if q.name == "popularity-upsert"][0]
    query.processAllAvailable()
    query.stop()
    assert spark.read.parquet(sink.path).count() > 0


def test_upsert_stream_is_independent_of_arrival_order(spark):
    from talkpulse.streaming import replay
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    want = normalise([tuple(r) for r in P.popularity_upsert_table(
        inputs.registrations(spark, folder), inputs.catalog(spark, folder)).collect()])
    base = new_folder()
    names = ("registration_messages", "session_messages")
    staged = {n: replay.stage_slices(spark, folder, n, f"{base}/staging", 3) for n in names}
    sink = None
    for i in reversed(range(3)):
        for n in names:
            if i < len(staged[n]):
                replay.land_slice(spark, n, staged[n][i], f"{base}/landing")
        sink = SP.run_upsert_job(spark, f"{base}/landing", f"{base}/job")
    got = normalise([tuple(r) for r in SP.changelog_table(spark, sink.path).collect()])
    assert got == want


def test_live_table_is_queryable_by_name(spark):
    from tests.conftest import data_dir

    SP.live_popularity_table(spark, data_dir("sf0.001"))
    assert spark.sql(f"SELECT count(*) AS n FROM {SP.LIVE_VIEW}").first().n > 0
