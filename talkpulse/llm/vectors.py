"""Vectors as whole numbers, so that sums and distances are exact at every size of table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this count as it; squared distances of a thousand of them still fit 64 bits.
MOST = 2**26
#: Distances that are computed together.
PAIRS = 50_000


def finite(vector: str) -> Column:
    """Whether a vector is there and holds numbers only, none null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as array<int>."""
    near = lambda x: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double") * scale))
    return F.transform(vector, lambda x: F.floor(near(x)).cast("int"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Arrays of one length as the rows of an int64 matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def column(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def squares(x: np.ndarray, points: np.ndarray, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of ``x[rows]`` from ``points[to]``, pair by pair."""
    found = np.empty(len(rows), np.int64)
    for at in range(0, len(rows), PAIRS):
        some = slice(at, at + PAIRS)
        found[some] = ((x[rows[some]] - points[to[some]]) ** 2).sum(axis=1)
    return found


def nearest(x: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest point, ties to the first, and the squared distance."""
    every = np.repeat(np.arange(len(x)), len(points)), np.tile(np.arange(len(points)), len(x))
    found = squares(x, points, *every).reshape(len(x), len(points))
    best = found.argmin(axis=1)
    return best, found[np.arange(len(x)), best]
