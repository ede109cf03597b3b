import math

import numpy as np

from talkpulse.llm import cells, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    ok = {i: (np.array(v, np.float32).astype(float), l) for i, v, l in rows if v and l is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links, name = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for i, (a, la) in ok.items():
        for j, (b, lb) in ok.items():
            if i < j and la == lb and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i] += 1
                links[j] += 1
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (links[i], name[i]) for i in links}


def test_links_and_components_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 64))
    rows = [(i, (centres[i % 40] + rng.standard_normal(64) * [0.02, 0.08, 0.12][i % 3]).tolist(), i % 2) for i in range(500)]
    rows += [(500 + i, centres[0].tolist(), 0) for i in range(60)]
    rows += [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, centres[0].tolist(), None), (904, [None] * 64, 0), (905, [], 0)]
    want = brute(rows)
    out = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out}
    assert len(out) == len(rows) and all(got[i][0] <= want[i][0] for i in want)
    assert sum(v[0] for v in got.values()) >= 0.995 * sum(v[0] for v in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)


def test_large_buckets_are_cut_into_blocks(spark):
    members = spark.range(95).selectExpr("id", "id % 2 as bucket", "8 as bytes")

    def count(rows, second):
        n, m = int((~second).sum()), int(second.sum())
        return [{"pairs": n * m if m else n * (n - 1) // 2}]

    pairs = cells.compare(members, "id", count, "pairs long", block=10).groupBy().sum("pairs").first()[0]
    assert pairs == 48 * 47 // 2 + 47 * 46 // 2


def test_empty_table(spark):
    assert near_vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
