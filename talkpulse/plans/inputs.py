"""Typed inputs shared by the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkpulse.session import configure
from talkpulse.sources import tables, topics


def registrations(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Decoded registrations, one per message; ``columns`` narrows them."""
    configure(spark)
    return topics.registrations(tables.read_table(spark, folder, "registration_messages"), columns=columns)


def catalog(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Decoded catalog rows, one per message; ``columns`` narrows them."""
    configure(spark)
    return topics.catalog_rows(tables.read_table(spark, folder, "session_messages"), columns=columns)


def changelog(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return topics.changelog_records(tables.read_table(spark, folder, "popularity_changelog"))
