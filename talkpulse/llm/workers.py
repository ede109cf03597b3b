"""What a Python worker holds: one model at a time, and a few megabytes of rows.

Workers outlive the job that started them.  A model left behind by an earlier
step of a pipeline would take memory from all later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

#: Bytes of rows that a worker is sent at once, about.
BATCH_BYTES = 4 << 20

_held: dict[Hashable, Any] = {}


def held(name: Hashable, build: Callable[[], Any]) -> Any:
    """The model called ``name``, built if this worker doesn't have it; any other one goes first."""
    if name not in _held:
        _held.clear()
        _held[name] = build()
    return _held[name]


def let_go() -> None:
    """Frees the model of an earlier job."""
    _held.clear()


def bound_batches(spark: SparkSession) -> None:
    """Batches for Python workers end by size, not only by rows, so that long texts don't pile up.

    A size that the session sets itself stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))
