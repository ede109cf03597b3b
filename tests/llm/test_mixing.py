from collections import defaultdict

from pyspark.sql import functions as F

from talkpulse.llm import mixing


def brute_targets(sizes, weights=(5, 2, 1), epochs=3):
    """Water-filling by hand: clamp, deal the rest out again, repeat."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    free, left, target = set(order), sum(sizes.values()), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > epochs * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    rows = [(i, "w " * (i % 13 + 1), s) for i, s in enumerate(["big"] * 400 + ["B"] * 30 + ["é"] * 60 + [None] * 20 + ["tiny"] * 2)]
    rows += [(9000, None, "big"), (9001, "", "empty"), (None, "a b", "big")]
    docs = documents(rows).withColumn("size", F.lit("clashes")).withColumn("draw", F.lit(1))
    out = mixing.mix(docs, mixing.word_count()).collect()
    assert len(out) == len(rows) and out[0]["draw"] == 1
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["repeats"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["repeats"] <= 3
    for s, t in brute_targets(sizes).items():
        assert abs(targets[s] - t) < 1e-6 and abs(taken[s] - t) <= 7
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    again = mixing.mix(docs.repartition(5), mixing.word_count()).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_empty_table(documents):
    assert mixing.mix(documents([]), mixing.word_count()).collect() == []
