import random
import tracemalloc

import numpy as np

from talkpulse.llm import frames, repeats


def brute(rows, size=50):
    """Which bytes go, string by string."""
    texts = {i: (t or "").encode() for i, t in rows}
    out, earlier = {}, set()
    for i in sorted(texts):
        t = texts[i]
        own = [t[p : p + size] for p in range(len(t) - size + 1)]
        gone = [False] * len(t)
        for p, s in enumerate(own):
            if s in earlier:
                gone[p : p + size] = [True] * size
        earlier.update(own)
        out[i] = (len(t), bytes(b for b, g in zip(t, gone) if not g), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)))
    return out


def test_same_bytes_as_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randrange(8, 40)) for _ in range(12)]
    rows = [(i, prose(rng.randrange(0, 40)) + "".join(rng.choice(passages)[rng.randrange(5) :] + prose(rng.randrange(3)) for _ in range(rng.randrange(4)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "x" * 49), (403, "x" * 50), (404, "x" * 3000), (405, "ab" * 500), (406, "ab" * 500), (-5, passages[0])]
    rng.shuffle(rows)
    out = repeats.remove_repeats(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["kept"], len(r["removed"])) for r in out} == brute(rows)
    assert all(sum(s["end"] - s["start"] for s in r["removed"]) == r["n_bytes"] - len(r["kept"]) for r in out)


def test_copies_leave_a_part_once():
    text = np.frombuffer(bytes(random.Random(3).choices(range(97, 123), k=200)), np.uint8)
    copies = np.array([[1, doc, doc, 0, 200, at * 200] for at, doc in enumerate([5, 3, *range(6, 500)])]).T
    left, again = repeats.thinned(np.tile(text, copies.shape[1]), copies, 50)
    assert left.T.tolist() == [[1, 3, 3, 0, 200, 200]]
    assert again.T.tolist() == [[doc, 0, 200] for doc in (5, *range(6, 500))]


def test_many_copies_of_one_text(documents, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcde ", k=n))
    copied = prose(400)
    rows = [(i, copied if i % 3 == 0 else prose(100) + copied[100:200] * (i % 3 - 1) + prose(100)) for i in range(1, 600)]
    out = repeats.remove_repeats(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["kept"], len(r["removed"])) for r in out} == brute(rows)


def test_rows_without_id_take_no_part(documents):
    out = repeats.remove_repeats(documents([(None, "a" * 80), (None, "a" * 80), (7, "a" * 80), (7, "a" * 80)])).collect()
    assert len(out) == 4 and all(r["kept"] == b"a" * 80 for r in out)
    assert repeats.remove_repeats(documents([])).collect() == []


def test_comparing_holds_little_beside_the_text():
    text = np.random.default_rng(5).integers(97, 123, 3_000_000, np.uint8)
    stretches = np.array([[token, token % 7, 0, 0, 10_000, token * 10_000] for token in range(300)]).T
    tracemalloc.start()
    left, again = repeats.thinned(text, stretches, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert left.shape[1] == 300 and again.size == 0
    assert peak < 40 * len(text)


def test_texts_are_packed_into_as_many_rows_as_parts(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    written = []
    monkeypatch.setattr(repeats, "stored", lambda df, name, **options: written.append(frames.stored(df, name, **options)) or written[-1])
    repeats.remove_repeats(documents([(i, f"{i:04}" * 250) for i in range(400)]).coalesce(1))
    assert written[0].count() == 20
