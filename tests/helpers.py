"""Builders for small captured tables written by the tests themselves."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from talkpulse.schemas import ENVELOPE, TEXT_FILE

BASE = datetime(2025, 3, 1, 10, 0, 0)


def envelope(value, partition=0, offset=0, ts=BASE, key=None, topic="registrations"):
    enc = (lambda s: None if s is None else s.encode("utf-8"))
    return (enc(key), enc(value), topic, partition, offset, ts, 0)


def registration(session_id, reg_ts, **kw):
    """A registration message in the producer's format (sorted keys, indented)."""
    payload = {"reg_ts": reg_ts, "session_id": session_id}
    return envelope(json.dumps(payload, sort_keys=True, indent=4), topic="registrations", **kw)


def session(id_, date, speaker, title, **kw):
    payload = {"date": date, "id": id_, "speaker": speaker, "title": title}
    return envelope(json.dumps(payload, sort_keys=True, indent=4), topic="sessions", **kw)


def write_table(spark: SparkSession, folder: str, name: str, rows, mode: str = "append") -> None:
    schema = TEXT_FILE if name in ("talk_catalog_files", "host_log_files") else ENVELOPE
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="talkpulse-case-")


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return BASE + timedelta(minutes=minutes, seconds=seconds)
