"""Replaying captured topics into landing folders slice by slice.

A backfill or a recovery drill feeds a streaming job the way a broker would:
the capture is cut into slices in arrival order, and each slice is appended
to a landing folder before the job is started again from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from talkpulse.sources import tables


def stage_slices(spark: SparkSession, folder: str, name: str, staging: str, slices: int) -> list[str]:
    """Write table ``name`` as ``slices`` folders in arrival order; return their paths.

    All cores share the work on a slice, so each folder holds several files.
    """
    df, files = tables.read_table(spark, folder, name), spark.sparkContext.defaultParallelism
    ranges = df.repartitionByRange(slices * files, "timestamp", "partition", "offset")
    of = F.floor(F.spark_partition_id() / files).cast("int")
    ranges.withColumn("slice", of).write.partitionBy("slice").parquet(f"{staging}/{name}")
    found = {f.rsplit("/", 1)[0] for f in spark.read.parquet(f"{staging}/{name}").inputFiles()}
    return sorted(found, key=lambda path: int(path.rsplit("=", 1)[1]))


def land_slice(spark: SparkSession, name: str, staged: str, landing: str) -> None:
    """Append one staged slice to ``<landing>/<name>.parquet``."""
    spark.read.schema(tables.SCHEMAS[name]).parquet(staged).write.mode("append").parquet(
        tables.table_path(landing, name)
    )
