"""Operators checked against brute-force Python on small generated inputs."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talkpulse.operators import ordered, sketches
from talkpulse.operators.quantiles import exact_quantiles

T0 = datetime(2026, 3, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5000), st.integers(-50, 50)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


def _frame(spark, rows):
    data = [(k, T0 + timedelta(seconds=s), s, v) for k, s, v in rows]
    return spark.createDataFrame(data, "k string, t timestamp, s int, v int")


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_running_count_and_previous(spark, rows):
    df = _frame(spark, rows)
    bucket = F.date_trunc("minute", "t")
    rc = ordered.running_count(df, ["k"], ["t"], bucket, "n", F.col("v"))
    pv = ordered.previous_value(df, ["k"], ["t"], bucket, F.col("v"), "p")
    got_rc = {(r.k, r.s): r.n for r in rc.collect()}
    got_pv = {(r.k, r.s): r.p for r in pv.collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((s, v) for kk, s, v in rows if kk == k)
        total, prev = 0, None
        for s, v in seq:
            total += v
            assert got_rc[(k, s)] == total
            assert got_pv[(k, s)] == prev
            prev = v


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_prefix_max_before(spark, rows):
    df = _frame(spark, rows)
    out = ordered.prefix_max_before(
        df, ["t", "k"], F.date_trunc("second", "t"), F.date_trunc("hour", "t"), F.col("v"), "m"
    )
    got = {(r.k, r.s): r.m for r in out.collect()}
    ordered_rows = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for k, s, v in ordered_rows:
        assert got[(k, s)] == best
        best = v if best is None else max(best, v)


def test_exact_quantiles_match_definition(spark):
    rnd = random.Random(3)
    data = [(g, rnd.choice([rnd.randint(-10, 10), rnd.randint(0, 100000)])) for g in ("x", "y") for _ in range(700)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {(r.g, r.q): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.0, 0.5, 0.95, 1.0], 2).collect()}
    for g in ("x", "y"):
        vals = sorted(v for gg, v in data if gg == g)
        for q in (0.0, 0.5, 0.95, 1.0):
            rank = max(1, math.ceil(q * len(vals)))
            assert got[(g, q)] == vals[rank - 1]


def test_count_min_never_undercounts(spark):
    rnd = random.Random(5)
    items = [f"t{int(rnd.paretovariate(1.2))}" for _ in range(5000)]
    df = spark.createDataFrame([(i,) for i in items], "item string")
    table = sketches.count_min_table(df, "item", 256, 4)
    est = {r.item: r.estimate for r in sketches.count_min_estimates(df.distinct(), "item", table, 256, 4).collect()}
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    assert set(est) == set(exact)
    assert all(est[i] >= exact[i] for i in exact)


def test_frequent_items_bound(spark):
    rnd = random.Random(9)
    items = ["hot"] * 3000 + [f"t{rnd.randint(0, 400)}" for _ in range(7000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(4)
    k = 50
    est = {r.item: r.estimate for r in sketches.frequent_items(df, "item", k).collect()}
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    slack = len(items) / (k + 1)
    assert "hot" in est
    for i, e in est.items():
        assert exact[i] - slack <= e <= exact[i]
    assert all(i in est for i, c in exact.items() if c > slack)


def test_log_bucket_preserves_order(spark):
    from talkpulse.operators.quantiles import log_bucket

    values = sorted({0, 1, -1, 63, 64, 65, 127, 128, -64, -65, 2**20, 2**20 - 1, 2**36, 2**36 + 1, -(2**29), 10**11}
                    | {random.Random(1).randint(-(10**12), 10**12) for _ in range(300)})
    df = spark.createDataFrame([(v,) for v in values], "v long")
    keys = {r.v: r.k for r in df.select("v", log_bucket(F.col("v")).alias("k")).collect()}
    ordered_keys = [keys[v] for v in values]
    assert ordered_keys == sorted(ordered_keys)
    assert len({keys[v] for v in range(-63, 64) if v in keys}) == len([v for v in range(-63, 64) if v in keys])
