import random

import numpy as np
import pytest

from talkpulse.llm import languages

#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["the", "ing", "and", "er", "tion"], "bb": ["der", "ung", "sch", "ö", "lich"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(words))


def test_slopes_equal_small_differences():
    network, rng = languages.Network(3, units=4), np.random.default_rng(0)
    network.enter, network.loop, network.out, network.base = (w.astype(float) for w in network.weights())
    codes, answers = rng.integers(0, 6, (5, 4)), np.array([0, 1, 2, 1])
    codes[3:, 1] = languages.PADDING
    slopes = network.slopes(codes, answers)[1]
    for weights, slope in zip(network.weights(), slopes):
        for place in zip(*(rng.integers(0, n, 12) for n in weights.shape)):
            before, losses = weights[place], []
            for step in (0.01, -0.01):
                weights[place] = before + step
                losses.append(network.slopes(codes, answers)[0])
            weights[place] = before
            if place[-1] != languages.PADDING:
                assert abs((losses[0] - losses[1]) / 0.02 - slope[place]) < 1e-4


def test_padding_changes_nothing():
    network, codes = languages.Network(2), np.random.default_rng(1).integers(0, 256, (7, 3))
    padded = np.concatenate([codes, np.full((5, 3), languages.PADDING)])
    assert np.allclose(network.states(padded)[:7], network.states(codes), atol=1e-6)


def test_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang := ("aa", "bb")[i % 3 == 0], rng.choice([8, 40, 300])), lang, "x") for i in range(500)]
    odd = [(900, None, "aa", "x"), (901, "", "aa", "x"), (902, "12 3.4 !", None, "x"), (903, text(rng, "bb", 60_000), None, "x"), (1, rows[1][1], None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    out = languages.identify(docs, docs.where("doc_id < 400 or doc_id > 899").select("text", "lang"))
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = out.collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    named = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [named[i] for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert sum(named[i] == rows[i][2] for i in range(400, 500)) >= 98


@pytest.mark.parametrize("labelled", [[], [("x", None), (None, "aa"), ("12", "aa")]])
def test_without_labels_nothing_is_known(spark, documents, labelled):
    labels = spark.createDataFrame(labelled, "text string, lang string")
    assert [r["lang_pred"] for r in languages.identify(documents([(1, "a b"), (2, None)]), labels).collect()] == ["und", "und"]
    assert languages.identify(documents([]), labels).collect() == []
