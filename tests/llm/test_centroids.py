import hashlib
import math

import numpy as np
import pytest

from talkpulse.llm import centroids

SCHEMA = "vec_id long, label int, embedding array<float>, cluster string"


def brute(rows, k, rounds, size):
    """Every distance in every round, in Python's whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, _, v, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(places)), key=lambda j: (far(v, places[j]), j))
    for _ in range(rounds):
        own = [near(v) for _, v in kept]
        for j in range(len(places)):
            mine = [v for (_, v), o in zip(kept, own) if o == j]
            if mine:
                places[j] = [sum(c) // len(mine) for c in zip(*mine)]
    return sorted((i, near(v), far(v, places[near(v)])) for i, v in kept), places


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_matches_brute_force(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few values, so that ties are common; a third of all vectors are alike.
    rows = [(i, i % 3, ([0.5] * 4 if i % 3 == 0 else (rng.integers(-4, 5, 4) / 8).tolist()), "x") for i in range(400)]
    rows += [(900, 0, None, "x"), (901, 0, [1.0, None, 1.0, 1.0], "x"), (902, 0, [1.0] * 5, "x"), (903, 0, [float("nan")] * 4, "x"), (904, 0, [], "x"), (5, 1, [0.25] * 4, "x")]
    found, final = centroids.cluster(spark.createDataFrame(rows, SCHEMA), size=4, centroids=7, rounds=rounds)
    assert (sorted(map(tuple, found.collect())), final.tolist()) == brute(rows, 7, rounds, 4)


def test_bounds_save_distances_and_change_nothing():
    rng = np.random.default_rng(8)
    middles = rng.integers(-1000, 1000, (12, 16))
    x = middles[rng.integers(0, 12, 2000)] + rng.integers(-60, 60, (2000, 16))
    history = np.array([middles + 30])
    exact = lambda: ((x[:, None] - history[-1]) ** 2).sum(axis=2)
    seen, since = exact(), np.zeros((2000, 12), np.int64)
    own, computed = seen.argmin(axis=1), 0
    for step in range(10):
        # Centroids that go to and fro end near where the distances were taken.
        history = np.concatenate([history, [history[0] + (-1) ** step * rng.integers(0, 40, (12, 16))]])
        computed += centroids.assign(x, history, own, seen, since)
        assert (own == exact().argmin(axis=1)).all()
    assert computed < 10 * 2000 * 12 / 10


def test_few_vast_and_no_vectors(spark):
    vast = spark.createDataFrame([(1, 0, [3e38, -3e38], "x"), (2, 0, [0.0, 0.0], "x")], SCHEMA)
    assert sorted(map(tuple, centroids.cluster(vast, size=2)[0].select("vec_id", "distance").collect())) == [(1, 0), (2, 0)]
    assert centroids.cluster(vast.limit(0), size=2)[0].collect() == []
