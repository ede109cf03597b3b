import math

import numpy as np
import pytest

from talkpulse.llm import codebooks

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def brute(rows, parts, entries, rounds, size):
    """Lloyd's rounds over each part by itself, in Python's whole numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, _, v, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v))
    width = size // parts
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda x, book: min(range(len(book)), key=lambda j: (far(x, book[j]), j))
    for _ in range(rounds):
        for c, book in zip(cut, books):
            own = [near(x, book) for x in c]
            for j in range(len(book)):
                mine = [x for x, o in zip(c, own) if o == j]
                if mine:
                    book[j] = [sum(y) // len(mine) for y in zip(*mine)]
    best = [[near(c[n], book) for c, book in zip(cut, books)] for n in range(len(kept))]
    return [(i, "".join(f"{b:02x}" for b in own), sum(far(c[n], book[b]) for c, book, b in zip(cut, books, own))) for n, ((i, _), own) in enumerate(zip(kept, best))], books


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_matches_brute_force(spark, rounds, monkeypatch):
    monkeypatch.setattr(codebooks, "RESIDENTS", 50)
    rng = np.random.default_rng(rounds)
    # Few values, so that ties are common; a third of all vectors are alike.
    rows = [(i, i % 3, ([0.5] * 6 if i % 3 == 0 else (rng.integers(-4, 5, 6) / 8).tolist()), "x") for i in range(300)]
    rows += [(900, 0, None, "x"), (901, 0, [1.0, None] * 3, "x"), (902, 0, [1.0] * 5, "x"), (903, 0, [float("inf")] * 6, "x"), (904, 0, [], "x"), (905, 0, [1.0] * 3, "x")]
    found, books = codebooks.compress(spark.createDataFrame(rows, SCHEMA), parts=3, entries=5, rounds=rounds)
    assert found.columns == ["vec_id", "label", "embedding", "code", "error"]
    assert (sorted(map(tuple, found.select("vec_id", "code", "error").collect())), books.tolist()) == brute(rows, 3, 5, rounds, 6)


def test_few_vast_and_no_vectors(spark):
    vast = spark.createDataFrame([(1, 0, [3e38, -3e38], "x"), (2, 0, [0.0, 0.0], "x")], SCHEMA)
    assert sorted(map(tuple, codebooks.compress(vast, parts=2)[0].select("vec_id", "code", "error").collect())) == [(1, "0000", 0), (2, "0101", 0)]
    assert codebooks.compress(vast.limit(0), parts=2)[0].collect() == []
