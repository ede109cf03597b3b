"""Batch and streaming readers for the Parquet tables a deployment lands.

Each table sits in ``<folder>/<name>.parquet`` (a file or a folder of files).
Topic captures carry Spark's Kafka envelope columns, so a Kafka source can
stand in for them; see :mod:`talkpulse.sources.kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from talkpulse.schemas import ENVELOPE, TEXT_FILE
from talkpulse.sources import fs

SCHEMAS = {
    "session_messages": ENVELOPE,
    "registration_messages": ENVELOPE,
    "popularity_changelog": ENVELOPE,
    "room_messages": ENVELOPE,
    "talk_catalog_files": TEXT_FILE,
    "host_log_files": TEXT_FILE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    schema: T.StructType | None = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded read of one table, from its first file onwards.

    ``folder`` may hold ``<name>.parquet`` as one file or as a folder that
    keeps receiving files; each micro-batch picks up files not seen before.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
