"""Exact top-k search by inner product, without sorting or keeping all scores.

Queries and candidates are cut into blocks and every pair of blocks is scored
as one matrix product.  The first passes only count scores in histograms; the
sums over all blocks show which bin holds a query's k-th best score, and the
next pass looks into that bin, until it is one value wide.  The last pass
returns what reaches that value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkpulse.llm.frames import stored

BINS = 256
#: Rows in a block of candidates and of queries; a task holds their product of scores.
BLOCK, QUERY_BLOCK = 8192, 1024


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1)


def _scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Integer scores; a query's own row gets none, which reads as the lowest number."""
    a, b = _matrix(queries), _matrix(candidates)
    small = not a.size or not b.size or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**52
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if small else a @ b.T
    scores[queries["row"].to_numpy()[:, None] == candidates["row"].to_numpy()[None]] = np.iinfo(np.int64).min
    return scores


def _counter(span: int, step: int):
    """Counts each query's scores in bins of ``step`` over the ``span`` from its lower bound on."""

    def count(asked: pa.Table, found: pa.Table) -> pa.Table:
        scores, low = _scores(asked, found), asked["low"].to_numpy()
        inside = (scores >= low[:, None]) & (scores < low[:, None] + span)
        bins = np.where(inside, (scores - low[:, None]) // step + 1, 0)  # bin 0 takes what lies outside
        flat = np.bincount((bins + np.arange(len(low))[:, None] * (BINS + 1)).ravel(), minlength=len(low) * (BINS + 1)).reshape(len(low), -1)
        who, which = np.nonzero(flat[:, 1:])
        return pa.table({"row": asked["row"].to_numpy()[who], "bin": which, "n": flat[who, which + 1]})

    return count


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row where ``is_query`` holds.

    Components become ``floor(scale * x)``.  Ties go to the smaller
    ``vec_id``, null ones last.  Vectors that are null or hold null or
    non-finite components take no part; shorter vectors are filled up with
    zeros.  Repeated rows are candidates for each other.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable).select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("vector"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "vectors")
    n, asking, width, most = rows.agg(
        F.count("*"), F.count(F.when(F.col("asks"), 1)), F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x))
    ).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector")))
    rows = rows.withColumn("vector", padded).withColumn("block", F.col("row").bitwiseXOR(F.shiftright("row", 33)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Aliases keep the two sides apart, which come from the same table.
    candidates = rows.select(F.col("row").alias("row"), F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), F.pmod("block", F.lit(blocks)).cast("int").alias("c"), every(query_blocks).alias("q"))
    queries = rows.where("asks").select("row", F.col("vec_id").alias("query_id"), "vector", F.pmod("block", F.lit(query_blocks)).cast("int").alias("q"))

    def in_blocks(state: DataFrame, work, schema: str) -> DataFrame:
        asked = queries.join(state, "row").withColumn("c", every(blocks))
        return asked.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInArrow(work, schema)

    span = 2 * (most or 0) + 1  # scores lie within the largest squared length, either side of 0
    state = queries.select("row", F.lit(-(most or 0)).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))
    while span > 1:
        step = -(-span // BINS)

        counts = in_blocks(state, _counter(span, step), "row long, bin long, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))
        above = F.coalesce(F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        holding = counts.withColumn("above", above).join(state, "row").where((F.col("above") < F.col("missing")) & (F.col("above") + F.col("n") >= F.col("missing")))
        located = holding.select("row", (F.col("low") + F.col("bin") * step).alias("at"), (F.col("missing") - F.col("above")).alias("left"))
        # A query with fewer than k candidates keeps its lowest bound and gets them all.
        state = stored(state.join(located, "row", "left").select("row", F.coalesce("at", "low").alias("low"), F.coalesce("left", "missing").alias("missing")), "bounds")
        span = step

    def pick(asked: pa.Table, found: pa.Table) -> pa.Table:
        scores, ids = _scores(asked, found), found["vec_id"].combine_chunks()
        order = np.lexsort((ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)))
        parts = []
        for i, low in enumerate(asked["low"].to_numpy()):
            mine = scores[i][order]
            ties = np.flatnonzero(mine == low)[:k]  # the smallest ids come first
            parts.append(np.column_stack([np.full(m := len(at := np.concatenate([np.flatnonzero(mine > low), ties])), i), order[at]]) if len(order) else np.empty((0, 2), int))
        who, which = np.concatenate(parts).T if parts else (np.empty(0, int), np.empty(0, int))
        kept = scores[who, which] > np.iinfo(np.int64).min
        who, which = who[kept], which[kept]
        return pa.table({"row": asked["row"].to_numpy()[who], "query_id": asked["query_id"].take(pa.array(who)), "vec_id": ids.take(pa.array(which)), "score": scores[who, which]})

    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    found = in_blocks(state, pick, "row long, query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
