"""Languages of texts, read byte by byte by a recurrent network.

A gated recurrent unit runs over the bytes from the left and another from the
right.  Both states at a place tell the language there, and a text has the
average of its places' probabilities, so that a quotation or a table inside it
weighs no more than its length.  Texts are read in full, cut into windows that
run side by side.

The network is trained here by backpropagation through time on windows drawn
from a bounded number of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.frames import packed, stored, text_or_empty, unpacked

#: Size of each direction's state, bytes of a window, and windows that run side by side.
UNITS, WINDOW, LANES = 8, 96, 1024
#: Labelled texts that the network learns from, about, at most, over all languages; each gives one window.
TRAINING_TEXTS = 5_000
#: Windows that an update learns from, and updates. They go round all windows again and again.
BATCH, UPDATES = 64, 400
#: Follows the last byte of a short window. Its update gate stays open, so that states pass unchanged.
PADDING = 256
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """``x`` brought between -1 and 1, in place; its slope is ``(1 - |result|) ** 2``."""
    x /= np.abs(x) + np.float32(1)
    return x


def _both_ways(codes: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    return codes[at], codes[len(codes) - 1 - at]


class Network:
    """Weights, and the two passes over windows of bytes.

    Gates are stacked as reset, update and candidate.  ``enter`` holds what
    each byte adds to them, ``loop`` what the state does, by direction.
    """

    def __init__(self, languages: int, units: int = UNITS, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        self.enter, self.loop = draw(2, 3 * units, PADDING + 1), draw(2, 3 * units, units)
        self.out, self.base = draw(languages, 2 * units), np.zeros((languages, 1), np.float32)
        self.enter[:, :, PADDING] = np.repeat(np.float32([0, 1e9, 0]), units)
        self.units = units

    def weights(self) -> list[np.ndarray]:
        return [self.enter, self.loop, self.out, self.base]

    def states(self, codes: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States of both directions at each place, as ``(place, 2 * units, lane)``."""
        length, lanes = codes.shape
        u = self.units
        found = np.empty((length, 2, u, lanes), np.float32)
        state = np.zeros((2, u, lanes), np.float32)
        for at in range(length):
            gates = np.empty((2, 3 * u, lanes), np.float32)
            for table, seen, out in zip(self.enter, _both_ways(codes, at), gates):
                np.take(table, seen, axis=1, out=out, mode="clip")
            fed = self.loop @ state
            switch, new = gates[:, : 2 * u], gates[:, 2 * u :]
            switch += fed[:, : 2 * u]
            _squash(switch)
            switch += np.float32(1)
            switch *= np.float32(0.5)
            reset, keep = switch[:, :u], switch[:, u:]
            new += reset * fed[:, 2 * u :]
            _squash(new)
            if steps is not None:
                steps.append((state, reset, keep, new, fed[:, 2 * u :]))
            state = new + keep * (state - new)
            found[at, 0], found[length - 1 - at, 1] = state
        return found.reshape(length, 2 * u, lanes)

    def chances(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at each place, as ``(place, language, lane)``."""
        x = self.out @ states + self.base
        x -= x.max(axis=1, keepdims=True)
        np.exp(x, out=x)
        x /= x.sum(axis=1, keepdims=True)
        return x

    def slopes(self, codes: np.ndarray, answers: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean surprise at the right answers, and its derivative by each weight."""
        steps: list = []
        states = self.states(codes, steps)
        chances, real = self.chances(states), codes != PADDING
        lanes, share, u, length = np.arange(len(answers)), np.float32(1 / real.sum()), self.units, len(codes)
        loss = -np.log(chances[:, answers, lanes] + 1e-30)[real].sum() * share
        wrong = chances
        wrong[:, answers, lanes] -= 1
        wrong *= (real * share)[:, None]
        out = np.tensordot(wrong, states, ((0, 2), (0, 2)))
        back = (self.out.T @ wrong).reshape(length, 2, u, -1)
        loop, arriving = np.zeros_like(self.loop), np.zeros((2, u, len(lanes)), np.float32)
        entered = np.empty((2, 3 * u, length, len(lanes)), np.float32)
        for at in range(length - 1, -1, -1):
            state, reset, keep, new, fed = steps[at]
            arriving = arriving + np.stack([back[at, 0], back[length - 1 - at, 1]])
            to_new = arriving * (1 - keep) * (1 - np.abs(new)) ** 2
            to_reset, to_keep = (slope * (1 - np.abs(2 * gate - 1)) ** 2 / 2 for slope, gate in ((to_new * fed, reset), (arriving * (state - new), keep)))
            through = np.concatenate([to_reset, to_keep, to_new * reset], axis=1)
            entered[:, :, at] = np.concatenate([to_reset, to_keep, to_new], axis=1)
            loop += through @ state.transpose(0, 2, 1)
            arriving = arriving * keep + self.loop.transpose(0, 2, 1) @ through
        seen = codes.ravel(), codes[::-1].ravel()
        enter = np.array([[np.bincount(s, row, PADDING + 1) for row in side.reshape(3 * u, -1)] for s, side in zip(seen, entered)])
        enter[:, :, PADDING] = 0
        return float(loss), [enter, loop, out, wrong.sum(axis=(0, 2))[:, None]]


def train(codes: np.ndarray, answers: np.ndarray, languages: int, updates: int = UPDATES, seed: int = 3) -> Network:
    """A network fitted to windows ``codes`` (place, window) and the language of each, by Adam's steps."""
    network, rng = Network(languages, seed=seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    order = np.empty(0, int)
    for done in range(1, updates + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(answers))])
        chosen, order = order[:BATCH], order[BATCH:]
        _, slopes = network.slopes(codes[:, chosen], answers[chosen])
        steepness = np.sqrt(sum(float((s**2).sum()) for s in slopes))
        rate = 0.01 * min(1, done / 20) * (1 - done / (updates + 1))
        for weight, slope, (mean, spread) in zip(network.weights(), slopes, moments):
            slope = slope / max(1.0, steepness)
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            weight -= (rate * mean / (1 - 0.9**done) / (np.sqrt(spread / (1 - 0.99**done)) + 1e-8)).astype(np.float32)
    return network


def _windows(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes of windows as ``(place, window)``, padded to the longest."""
    places = np.arange(sizes.max(initial=1))[:, None]
    codes = letters[np.minimum(starts + places, len(letters) - 1)].astype(np.int64)
    codes[places >= sizes] = PADDING
    return codes


def pooled(network: Network, texts: pa.Array) -> np.ndarray:
    """Each text's average of its places' probabilities, as ``(text, language)``; texts are not null nor empty."""
    raw = [t.as_py().encode() for t in texts]
    lengths = np.array([len(r) for r in raw])
    letters, begins = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum(lengths)])
    pieces = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(raw)), pieces)
    starts = begins[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    sizes = np.minimum(WINDOW, begins[owner + 1] - starts)
    total = np.zeros((len(raw), len(network.out)))
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), LANES):
        mine = order[at : at + LANES]
        codes = _windows(letters, starts[mine], sizes[mine])
        chances = network.chances(network.states(codes))
        np.add.at(total, owner[mine], np.einsum("plw,pw->wl", chances, (codes != PADDING).astype(np.float32)))
    return total / lengths[:, None]


def learn(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> tuple[list[str], Network | None]:
    """Languages and a network from ``text`` and ``lang`` of labelled documents.

    About ``training_texts`` of them are drawn by a hash of the text, the same
    number for each language as far as it has them; each gives one window from
    a seeded place.  Rows without language, or whose text has no letter, teach
    nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    drawn = F.xxhash64("text", F.lit("draw")).bitwiseAND(F.lit(2**40 - 1))
    counts = stored(usable.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    share = F.lit(float(training_texts)) / counts.count() / F.col("n") if counts.take(1) else F.lit(0.0)
    start = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.lit(1), F.octet_length("text") - WINDOW + 1)).cast("int")
    window = F.substring(F.col("text").cast("binary"), start + 1, F.lit(WINDOW))
    chosen = usable.join(counts, "lang").where(drawn < share * float(2**40)).select("lang", window.alias("window")).toArrow()
    languages = sorted(set(chosen["lang"].to_pylist()))
    if not languages:
        return [], None
    rows = sorted(zip(chosen["lang"].to_pylist(), chosen["window"].to_pylist()))
    sizes = np.array([len(w) for _, w in rows])
    codes = _windows(np.frombuffer(b"".join(w for _, w in rows), np.uint8), np.cumsum(sizes) - sizes, sizes)
    return languages, train(codes, np.array([languages.index(name) for name, _ in rows]), len(languages))


def identify(docs: DataFrame, labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.

    ``labelled`` holds ``text`` and ``lang`` to learn from (see :func:`learn`).
    Null texts and those without a letter are ``und`` with score 0, and so is
    everything if no language could be learnt.  Only texts are read; columns
    named like the new ones are replaced.
    """
    languages, network = learn(labelled, training_texts)
    rows = packed(docs, text=text_or_empty())
    if network is None:
        return unpacked(rows, lang_pred=F.lit(UNKNOWN), score=F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast((languages, network))  # some 100 KB

    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, net = shared.value
        for texts in batches:
            chances = pooled(net, texts) if len(texts) else np.zeros((0, len(names)))
            best = chances.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(chances[np.arange(len(best)), best].clip(0, 1))], ["lang", "score"])

    name.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    lettered = F.col("text").rlike(r"\p{L}")
    # Texts without a letter are read as one, so that none is empty; what is found in it is not used.
    rows = rows.select("row", lettered.alias("lettered"), F.arrow_udf(name, "lang string, score double")(F.when(lettered, F.col("text")).otherwise("x")).alias("found"))
    known = lambda field, otherwise: F.when(F.col("lettered"), F.col("found")[field]).otherwise(otherwise)
    return unpacked(rows, lang_pred=known("lang", UNKNOWN), score=known("score", 0.0))
