"""Centroid clustering that computes few distances and none of them wrong.

Every vector keeps its distance from each centroid as last computed, with the
round of that.  The centroids of all rounds are kept too, so a stored distance
is loosened by how far its centroid is from where it stood then.  That is
shorter than the way it went from round to round, so bounds hold for longer.
Only where bounds overlap are distances computed again, exactly, in whole
numbers.

Vectors and bounds stay in the same rows of one table, which each round
rewrites without a shuffle.  The driver sees one row of sums per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.frames import Rewritten
from talkpulse.llm.vectors import column, finite, matrix, squares, whole

#: Bounds are widened by this share before they decide, far above what double precision loses.
MARGIN = 1e-9
_STATE = "vec_id long, v array<int>, cluster int, seen array<long>, since array<int>"


def assign(x: np.ndarray, history: np.ndarray, own: np.ndarray, seen: np.ndarray, since: np.ndarray) -> int:
    """Brings ``own``, the nearest centroid of each row of ``x``, up to date with the last of ``history``.

    ``seen`` holds squared distances and ``since`` the rounds they are from, by
    row and centroid; those computed anew are replaced.  Ties go to the centroid
    with the smaller number.  Returns how many distances were computed.
    """
    now, centroids = history[-1], np.arange(history.shape[1])
    moved = np.sqrt(((history - now).astype(float) ** 2).sum(axis=2))
    computed = 0

    def compute(rows: np.ndarray, to: np.ndarray) -> None:
        nonlocal computed
        old = since[rows, to] != len(history) - 1
        rows, to = rows[old], to[old]
        seen[rows, to], since[rows, to] = squares(x, now, rows, to), len(history) - 1
        computed += len(rows)

    def doubtful(rows: np.ndarray) -> np.ndarray:
        """Centroids that may be as near as the own one, which is among them."""
        known, drift, mine = np.sqrt(seen[rows].astype(float)), moved[since[rows], centroids], (np.arange(len(rows)), own[rows])
        return (known - drift) * (1 - MARGIN) <= ((known + drift)[mine] * (1 + MARGIN))[:, None]

    rows = np.arange(len(x))
    rows = rows[doubtful(rows).sum(axis=1) > 1]
    compute(rows, own[rows])
    doubt = doubtful(rows)
    at, to = np.nonzero(doubt)
    compute(rows[at], to)
    own[rows] = np.where(doubt, seen[rows], np.iinfo(np.int64).max).argmin(axis=1)
    return computed


def cluster(vectors: DataFrame, size: int = 64, scale: int = 64, centroids: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each vector, and the final centroids, one per row.

    Vectors that are null, have another length than ``size`` or hold null or
    non-finite components are left out.  Components are scaled and rounded
    down; what lies beyond 2**26 then counts as that.  Centroids start as the
    vectors with the smallest hashes of seed and ``vec_id`` (fewer, if there
    are not so many) and become the rounded-down means of their vectors in each
    round; one without vectors stays.  ``distance`` is squared.
    """
    kept = vectors.where(finite("embedding") & (F.size("embedding") == size)).select("vec_id", whole("embedding", scale).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = [r["v"] for r in kept.orderBy(order.asc_nulls_last(), "v").limit(centroids).select("v").collect()]
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, size), np.int64)
    history, table = np.array([first], np.int64), Rewritten("clusters")
    everywhere = F.array_repeat(F.lit(-1), len(first))
    state = kept.select("vec_id", "v", F.lit(0).alias("cluster"), everywhere.cast("array<long>").alias("seen"), everywhere.alias("since"))
    for _ in range(rounds):
        state = table.write(state.mapInArrow(_round(history), _STATE))
        sums = state.groupBy("cluster").agg(F.count("*"), *[F.sum(F.col("v")[i]) for i in range(size)]).collect()
        means = history[-1].copy()
        for number, n, *total in sums:
            means[number] = [t // n for t in total]
        history = np.concatenate([history, [means]])
    state = table.write(state.mapInArrow(_round(history, final=True), _STATE))
    return state.select("vec_id", "cluster", F.get("seen", "cluster").alias("distance")), history[-1]


def _round(history: np.ndarray, final: bool = False):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch["v"], history.shape[2]), batch["cluster"].to_numpy().copy()
            seen, since = (matrix(batch[c], history.shape[1]).copy() for c in ("seen", "since"))
            if len(history) == 1:
                rows, to = (i.ravel() for i in np.indices(seen.shape))
                seen[rows, to], since[:] = squares(x, history[0], rows, to), 0
                own = seen.argmin(axis=1)
            else:
                assign(x, history, own, seen, since)
            if final:
                rows = np.arange(len(x))
                seen[rows, own] = squares(x, history[-1], rows, own)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["v"], pa.array(own, pa.int32()), column(seen, pa.int64()), column(since, pa.int32())], ["vec_id", "v", "cluster", "seen", "since"]
            )

    return step
