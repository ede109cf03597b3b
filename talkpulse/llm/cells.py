"""Comparing the members of buckets with each other, whatever the buckets' sizes.

A large bucket is cut into blocks, and each pair of blocks becomes a cell of
its own, so that no task holds more than two blocks of a bucket.  Many small
cells travel together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a block of a bucket, at most, on average, and of the rows that go to one task's call.
BLOCK_BYTES, BYTES_TOGETHER = 4_000_000, 16_000_000


def compare(members: DataFrame, spread: str, work: Callable[[pa.Table, np.ndarray], list[dict]], schema: str, block: int = 1500) -> DataFrame:
    """Runs ``work(rows, second)`` on every cell of ``members``, which has the columns ``bucket`` and ``bytes``, a row's size.

    ``spread`` names the column that deals a large bucket's members to blocks.
    ``second`` marks the rows of the second block, which are to be compared
    with the others only; without any, all rows are compared with each other.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("bytes").alias("weight")).where(F.col("members") > 1)
    blocks = F.ceil(F.greatest(F.col("members") / block, F.col("weight") / BLOCK_BYTES))
    total = sizes.agg(F.coalesce(F.sum(F.col("weight") * blocks), F.lit(0))).first()[0]
    own = F.pmod(F.xxhash64(spread, F.lit("block")), blocks)
    dealt = members.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select("*", cell.alias("cell"), (F.col("own") > F.col("other")).alias("second")).drop("own", "other", "members", "weight", "bytes")
    parts = int(total // BYTES_TOGETHER) + 1

    def each(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell").combine_chunks()
        cells, second = rows["cell"].to_numpy(), rows["second"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        found = [r for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for r in work(rows.slice(a, b - a), second[a:b])]
        return pa.Table.from_pylist(found, schema=_arrow(schema))

    return dealt.withColumn("part", F.pmod("cell", F.lit(parts))).groupBy("part").applyInArrow(each, schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def lists(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Each row's array as numpy, without copies."""
    array = column.combine_chunks()
    array = array.chunk(0) if isinstance(array, pa.ChunkedArray) else array
    values, ends = array.values.to_numpy(zero_copy_only=False), array.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))
