import math
import random

from pyspark.sql import functions as F

from talkpulse.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, k):
    ok = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for n, (q, a) in enumerate(ok):
        if q is not None and q % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i is None, i or 0) for m, (i, b) in enumerate(ok) if m != n)[:k]
            out[q] = [(r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(best)]
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 100)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 7)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, 0.25, 0.5, 1.0, 3.125]) * rng.choice([1, 1, 7.7]) for _ in range(4)], 0) for i in range(400)]
    rows += [(i, [0.5] * 4, 0) for i in range(400, 500)] + [(501, None, 1), (520, [1.0, None, 1.0, 1.0], 1), (540, [float("nan")] * 4, 1), (None, [3.125] * 4, None)]
    got = {}
    for r in top_k.top_k(spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("x")), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert {q: sorted(v) for q, v in got.items()} == brute(rows, 20)


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0, 2.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 0.0], 0)]
    got = top_k.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got) == [(1, 1, 12288), (2, 2, 0)]
    assert top_k.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
