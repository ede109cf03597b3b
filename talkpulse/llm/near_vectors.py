"""Near-duplicate vectors found through binary codes of random rotations.

A rotated vector's signs are its code.  Vectors that agree in a band of signs
are compared: the product of one's code with the other's rotated components,
divided by the code's stored correction factor, estimates their cosine
without bias, and its error has a known bound.  Only pairs whose estimate may
reach the threshold are computed exactly, in double precision.

Equal vectors are one node from the start, and each bucket reports how many
links its members have and how they group, never the pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.llm.cells import compare, lists
from talkpulse.llm.frames import stored
from talkpulse.operators.components import connected_components

#: At a cosine of 0.98 a pair agrees in none of the bands less than once in 10,000 times.
BANDS, BITS = 16, 12
#: Width of the confidence bound in standard errors.
CONFIDENCE = 4.5


@lru_cache(maxsize=4)
def rotations(size: int) -> np.ndarray:
    """As many seeded random rotations as give ``BANDS * BITS`` signs, one below the other."""
    rng = np.random.default_rng(29)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-BANDS * BITS // size))])


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.array(vectors, float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _codes(vectors: pa.Array) -> pa.Array:
    """Each band's signs as a number."""
    found = []
    for v in lists(pa.chunked_array([vectors])):
        signs = (_unit([v])[0] @ rotations(len(v)).T)[: BANDS * BITS] > 0
        found.append(signs.reshape(BANDS, BITS) @ (1 << np.arange(BITS)))
    return pa.array(found, pa.list_(pa.int64()))


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows are linked if their ``label`` is the same and not null and their
    cosine is at least ``cosine``.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do rows without
    ``vec_id`` or vectors of different lengths.
    """
    number = lambda x: x.cast("double")
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(number(x)) < float("inf")))
        & F.exists("embedding", lambda x: number(x) != 0)
    )
    rows = stored(vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable")), "vectors")
    nodes = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("codes", _codes("embedding")), "codes")
    members = nodes.select("id", "copies", "embedding", "codes", F.posexplode("codes").alias("band", "code"), "label", F.size("embedding").alias("size"))
    members = members.select("id", "copies", "embedding", "codes", F.col("band").cast("long").alias("band"), F.xxhash64("label", "size", "band", "code").alias("bucket"), (F.col("size") * 4 + BANDS * 8).alias("bytes"))

    def link(found: pa.Table, second: np.ndarray) -> list[dict]:
        unit = _unit(list(lists(found["embedding"])))
        rotated = unit @ rotations(unit.shape[1]).T
        width = rotated.shape[1] // unit.shape[1]
        rotated /= np.sqrt(width)
        signs = np.sign(rotated) / np.sqrt(rotated.shape[1])
        factor = (signs * rotated).sum(axis=1)
        error = CONFIDENCE * np.sqrt((1 - factor**2).clip(0) / factor**2 / max(1, unit.shape[1] - 1))
        a, b = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(unit)),) * 2
        i, j = np.nonzero((signs[a] @ rotated[b].T) / factor[a, None] + error[a, None] >= cosine)
        i, j = a[i], b[j]
        i, j = (i, j) if second.any() else (i[i < j], j[i < j])
        exact = np.concatenate([np.empty(0), *((unit[i[k : k + 50_000]] * unit[j[k : k + 50_000]]).sum(axis=1) for k in range(0, len(i), 50_000))])
        i, j = i[exact >= cosine], j[exact >= cosine]
        # A pair that agrees in several bands counts in the first of them.
        codes, band = np.array(list(lists(found["codes"]))), found["band"][0].as_py()
        here = np.concatenate([np.empty(0, bool), *((codes[i[k : k + 50_000]] == codes[j[k : k + 50_000]]).argmax(axis=1) == band for k in range(0, len(i), 50_000))]).astype(bool)
        i, j = i[here], j[here]
        copies, ids = found["copies"].to_numpy(), found["id"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        lowest = ids.copy()
        while True:
            before = lowest.copy()
            np.minimum.at(lowest, i, lowest[j])
            np.minimum.at(lowest, j, lowest[i])
            if (before == lowest).all():
                return [{"id": ids[k], "links": int(links[k]), "group": lowest[k]} for k in np.flatnonzero(links)]

    found = stored(compare(members, "id", link, "id long, links long, group long"), "vector_links")
    ties = found.select("id", F.col("group").alias("link")).unionByName(found.select(F.col("group").alias("id"), F.col("group").alias("link"))).distinct()
    groups = connected_components(ties.select("id").distinct(), ties, "id", "link")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = nodes.select("label", "embedding", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    known = known.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    joined = rows.where("usable").select("vec_id", "label", "embedding").join(known, ["label", "embedding"]).select("vec_id", "links", "component")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return joined.unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept")
    )
