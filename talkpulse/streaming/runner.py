"""Starting queries, and a keyed-table sink for update-mode results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from talkpulse.sources import fs

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Keeping a count of all keys costs a read before each write; a batch's changes are saved, not all state again.
_ROCKSDB_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless the cluster chose a store."""
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    for name, value in _ROCKSDB_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_available(
    writer: DataStreamWriter,
    checkpoint: str,
    name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query on ``checkpoint``.

    By default it processes everything available now (in one or more
    micro-batches) and stops; the same checkpoint resumes from the saved
    offsets and state next time.  With ``every`` (say ``"30 seconds"``) it
    keeps running on that processing-time trigger and the running query is
    returned to the caller.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    if every:
        return query
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


class BatchTableSink:
    """A micro-batch sink writing each batch to ``<path>/batch_id=<n>``.

    A batch that is delivered again after a restart finds its folder already
    committed (``_SUCCESS``) and writes nothing; what an interrupted write left
    is overwritten.  Readers see only committed batches.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None, partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform
        self.partition_by = partition_by or []

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = self.batch_path(batch_id)
        spark = batch.sparkSession
        if fs.exists(spark, f"{target}/_SUCCESS"):
            return
        out = self.transform(batch, batch_id) if self.transform else batch
        out.write.mode("overwrite").partitionBy(*self.partition_by).parquet(target)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return read_batches(spark, self.path, schema)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batches that a :class:`BatchTableSink` wrote to ``path``.

    A partitioned table needs its ``schema`` here: a batch without rows leaves no file to take it from.
    """
    batches = fs.committed_folders(spark, path)
    if not batches:
        raise FileNotFoundError(f"no committed batch in {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", path).parquet(*batches)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the newest batch that emitted each key (update-mode semantics).

    A key may own several rows in one batch (one per attribute group, say).
    """
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*keys, "batch_id"])
