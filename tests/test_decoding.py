"""Message decoding, event-time parsing and the catalog CSV dialect."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from pyspark.sql import functions as F
from talkpulse.functions.times import format_event_time, parse_event_time
from talkpulse.sources import catalog_files
from talkpulse.sources.topics import catalog_rows, quarantine, registrations
from tests.helpers import envelope, registration


def test_csv_dialect_fixture(spark):
    text = "\r\n".join(
        [
            "1,3.11.24,A,T,",
            "2,1.1.25,|B, Jr|,|a||b|,",
            '3,1.1.25,,"q",',
            "4,1.1.25,C",
            "6,2.1.25, D ,last,",
        ]
    )
    files = spark.createDataFrame([("f.csv", text, datetime(2026, 1, 1))], "file_path string, content string, modified_at timestamp")
    assert [list(r)[3:] for r in catalog_files.scan(files).orderBy("record_no").collect()] == [
        ["1", "3.11.24", "A", "T"],
        ["2", "1.1.25", "B, Jr", "a|b"],
        ["3", "1.1.25", "", '"q"'],
        ["4", "1.1.25", "C", ""],
        ["6", "2.1.25", " D ", "last"],
    ]


def test_csv_multiline_blank_lines_and_bom(spark):
    text = "\ufeffid,date,speaker,title,\r\n\r\n7,1.2.26,S,|two\r\nlines|,\r\n8,2.2.26,X,Y,extra,more"
    files = spark.createDataFrame([("f.csv", text, datetime(2026, 1, 1))], "file_path string, content string, modified_at timestamp")
    rows = [tuple(r) for r in catalog_files.scan(files).orderBy("record_no").collect()]
    assert [r[2:] for r in rows] == [
        (1, "\ufeffid", "date", "speaker", "title"),
        (2, "7", "1.2.26", "S", "two\r\nlines"),
        (3, "8", "2.2.26", "X", "Y"),
    ]


def test_csv_scan_matches_python_reader_on_every_file(spark, tmp_path):
    from tests.conftest import data_dir
    from talkpulse.plans.catalog import csv_catalog_scan

    folder = data_dir("sf0.01")
    got = sorted(tuple(r) for r in csv_catalog_scan(spark, folder).collect())
    want = []
    for f in spark.read.parquet(f"{folder}/talk_catalog_files.parquet").collect():
        n = 0
        for row in csv.reader(io.StringIO(f.content, newline=""), delimiter=",", quotechar="|"):
            if not row:
                continue
            n += 1
            want.append((f.file_path, n, *(row + ["", "", "", ""])[:4]))
    assert got == sorted(want)


def test_message_values(spark):
    # Made up for the test: well-formed, malformed, empty and non-object values.
    rows = [
        registration("1", "2024-11-03 10:00:00.123456", offset=0),
        envelope('{"session_id":7,"z":1}', offset=1),
        envelope("{bad", offset=2),
        envelope(None, offset=3),
        envelope("", offset=4),
        envelope("[1, 2]", offset=5),
        envelope('"text"', offset=6),
        registration("2", "2024-11-03 10:00:00", offset=7),
        registration("3", "junk", offset=8),
        registration("3", "2024-11-03T10:00:00Z", offset=9),
        registration("3", "2024-02-30 10:00:00", offset=10),
        registration("1", "2024-11-03 10:00:00.123456", offset=0),  # a capture copy
    ]
    from talkpulse.schemas import ENVELOPE

    msgs = spark.createDataFrame(rows, ENVELOPE)
    got = {r.offset: (r.session_id, r.ts) for r in registrations(msgs).collect()}
    assert got == {
        0: ("1", datetime(2024, 11, 3, 10, 0, 0, 123000)),
        1: ("7", None),
        7: ("2", datetime(2024, 11, 3, 10, 0, 0)),
        8: ("3", None),
        9: ("3", None),
        10: ("3", None),
    }
    assert sorted(r.offset for r in quarantine(msgs).collect()) == [2, 4, 5, 6]
    assert catalog_rows(msgs.where("offset = 3")).count() == 0


def test_event_time_round_trip(spark):
    df = spark.createDataFrame(
        [("2024-11-03 10:00:00.120000",), ("2024-11-03 10:00:00",), ("2024-11-03 10:00:00.000001",)], "s string"
    )
    back = df.select(format_event_time(F.try_to_timestamp("s", F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))).alias("f"))
    assert [r.f for r in back.collect()] == ["2024-11-03 10:00:00.120000", "2024-11-03 10:00:00", "2024-11-03 10:00:00.000001"]
    ms = df.select(parse_event_time(F.col("s")).alias("t")).collect()
    assert ms[2].t == datetime(2024, 11, 3, 10, 0, 0)


def test_validation_report_reads_top_level_fields_only(spark):
    from talkpulse.plans.registrations import message_validation_report
    from tests.helpers import new_folder, session, write_table

    folder = new_folder()
    # Made up for the test: a numeric id, a nested id inside an extra field, a bad time.
    write_table(spark, folder, "registration_messages", [
        envelope('{"session_id": 7, "reg_ts": "2026-03-01 10:00:00"}', offset=0),
        envelope('{"client": {"session_id": 5}, "session_id": "5", "reg_ts": "2026-03-01 10:00:00"}', offset=1),
        envelope('{"session_id": "6", "reg_ts": "junk"}', offset=2),
        envelope('{"session_id": "6", "reg_ts": "junk"}', offset=2),
    ])
    write_table(spark, folder, "session_messages", [session("1", "1.1.26", "A", "T", offset=0)])
    got = {(r.topic, r.issue): r.messages for r in message_validation_report(spark, folder).collect()}
    assert got == {
        ("registrations", "numeric_key"): 1,
        ("registrations", "extra_fields"): 1,
        ("registrations", "bad_time"): 1,
        ("registrations", "capture_copy"): 1,
        ("sessions", "ok"): 1,
    }
