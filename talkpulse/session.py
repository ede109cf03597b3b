"""Session defaults and the shared work folder.

All event times in this library are UTC.  ``configure`` pins the session time
zone and turns on adaptive query execution (runtime coalescing of shuffle
partitions, skew-join splitting and size-checked broadcast of small join
sides).  ``work_dir`` hands out fresh folders below the cluster's shared
checkpoint folder for streaming checkpoints, changelogs and history tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Partitions that batch shuffles start with.  Small ones are merged at run time, large ones
#: can't be divided again, so that with few a task's sorts would grow with the input and spill.
_FINE = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    # A task that writes few days keeps their files open instead of sorting its rows by day.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job of this library relies on."""
    for key, value in _DEFAULTS.items():
        spark.conf.set(key, value)
    for name, value in _FINE.items():
        if spark.conf.get(name, None) in (None, "0"):
            spark.conf.set(name, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; it
    is read from the session and never invented.  In local mode (one machine)
    an unset folder is replaced by a fresh temporary one, which is then set on
    the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for "
            "checkpoints and output tables"
        )
    root = tempfile.mkdtemp(prefix="talkpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/talkpulse/{name}-{uuid.uuid4().hex[:12]}"
