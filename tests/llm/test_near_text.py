import random
import re

import pytest

from talkpulse.llm import near_text


def brute(rows, length):
    """Components over all pairs, by hand."""
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {*zip(*(w[at:] for at in range(min(length, len(w)))))}
    name = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("length", [2, 5])
def test_components_equal_brute_force(documents, length):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE"), (1005, "x y " * 30000), (1006, "é É"), (1007, "é é")]
    base = rng.choices(words, k=80)
    for i in range(250):
        text = list(base) if i % 2 else rng.choices(words, k=rng.randrange(2, 120))
        for _ in range(rng.choice([0, 1, 3, 5, 9]) if i % 2 else 0):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text).upper() if i % 7 == 0 else "\t".join(text)))
    out = near_text.near_duplicates(documents(rows), shingle_words=length).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == brute(rows, length)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)


def test_texts_alike_in_word_pairs_only_both_stay(documents):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    docs = documents([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:-1]))])
    assert sorted(r["doc_id"] for r in near_text.without_copies(docs).collect()) == [1, 2]


def test_rows_without_id_or_text_stay(documents):
    docs = documents([(None, "a b c"), (None, "a b c"), (1, "a b c"), (2, "a b c"), (2, "a b c"), (3, None), (4, None)])
    assert sorted(str(r["doc_id"]) for r in near_text.without_copies(docs).collect()) == ["1", "3", "4", "None", "None"]
    assert near_text.near_duplicates(documents([])).collect() == []
