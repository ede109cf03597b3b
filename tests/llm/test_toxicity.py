import random

import pytest

from talkpulse.llm import toxicity

#: Made-up insults and made-up ordinary syllables.
INSULTS, SYLLABLES = ["zork", "blarg", "glorpish"], ["the", "ing", "and", "er", "tion", "on", "re", "ly"]


def text(rng, toxic, words):
    found = ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(words)]
    for _ in range(toxic * max(1, words // 25)):
        found[rng.randrange(len(found))] = rng.choice(INSULTS)
    return " ".join(found)


def test_held_out_documents(spark, documents):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 5 == 0, rng.choice([10, 60, 400]))) for i in range(800)] + [(900, None), (901, ""), (None, "the"), (902, text(rng, False, 20000))]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(600)] + [(None, None, None), (1, None, 0)], "doc_id long, toxic int, quality int")
    out = {r["doc_id"]: r for r in toxicity.score(documents(rows), labels).collect()}
    assert len(out) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in out.values())
    right = sum(out[i]["predicted"] == (i % 5 == 0) for i in range(600, 800))
    assert right >= 190 and not out[900]["predicted"] and not out[902]["predicted"]


def test_a_bound_on_training_keeps_the_share_of_toxic_documents(spark, documents):
    rng = random.Random(6)
    rows = [(i, text(rng, i % 10 == 0, 60)) for i in range(1500)] + [(2000, None), (2001, "12 34")]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1400)], "doc_id long, toxic int")
    out = {r["doc_id"]: r for r in toxicity.score(documents(rows), labels, training_documents=400).collect()}
    assert all(abs(out[i]["score"] - 0.1) < 0.01 and not out[i]["predicted"] for i in (2000, 2001))
    assert sum(out[i]["predicted"] == (i % 10 == 0) for i in range(1400, 1500)) >= 95


def test_rare_insults_are_learnt_from_all_labels(spark, documents):
    rng = random.Random(7)
    insults = ["".join(rng.choices("bdfgjkmpuvwxz", k=8)) for _ in range(60)]
    rows = [(i, text(rng, False, 60) + (" " + rng.choice(insults) if i % 5 == 0 else "")) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1300)], "doc_id long, toxic int")
    out = {r["doc_id"]: r["predicted"] for r in toxicity.score(documents(rows), labels, training_documents=100).collect()}
    assert sum(out[i] for i in range(1300, 1500, 5)) >= 35 and sum(out[i] for i in range(1300, 1500) if i % 5) <= 5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_without_both_classes_nothing_is_toxic(spark, documents, labels):
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity.score(documents([(1, "a b"), (2, None)]), known).collect()] == [0, 0]
    assert toxicity.score(documents([]), known).collect() == []
