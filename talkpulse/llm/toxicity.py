"""Toxic documents told apart by two language models of the same kind.

One Kneser-Ney model learns the words of labelled toxic documents, the other
those of ordinary ones.  Both spell words by character: a letter is predicted
from the letters before it in its class, and where those are rare from
shorter contexts, whose counts come from the words of all documents, labelled
or not.  Made-up and inflected words thus get a fair probability from their
parts.

A word's evidence is the difference of its log-likelihoods.  A document is
described by how many of its distinct words lie above a few levels of
evidence, as such and as a share of all its words, so that neither long texts
nor repeated lines score by their length.  A logistic curve over these, fitted
on labelled documents the models have not seen, gives the score.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.bpe import Recent
from talkpulse.llm.frames import packed, stored, text_or_empty, unpacked
from talkpulse.llm.workers import bound_batches, held

#: Letters of context, and what Kneser-Ney takes off each count for letters not seen there.
ORDER, DISCOUNT = 5, 0.75
#: Levels of evidence at which a document's words are counted.
LEVELS = (1, 2, 3, 4, 5, 7)
#: The curve before it has seen an example: base, counts and shares at each level, average. Few examples move it little.
START = np.array([-5.0, 0, 0, 0, 1.5, 0, 0, 0, 0, 15, 0, 0, 0, 0])
#: Labelled documents that the curve is fitted on, about, at most; all others teach the models.
TRAINING_DOCUMENTS = 40_000
#: Steps in which the rate of drawing them is set.
DRAWS = 1 << 30
#: Bits that tell most texts without a label apart.
PLACES = 1 << 23
#: Longer runs of letters are read as several words of this length.
LONGEST = 40
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")


def _after(seen: np.ndarray, context: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """Chance of each letter behind its context, with ``otherwise`` for what the counts leave open."""
    total, kinds = np.bincount(context, seen)[context], np.bincount(context, seen > 0)[context]
    return np.where(total > 0, (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * otherwise) / np.maximum(total, 1), otherwise)


def spelling(grams: np.ndarray, words: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters behind their longest contexts, and their log-likelihood in toxic documents less that in ordinary ones.

    ``grams`` lists such letters, each with its number of distinct words and of
    uses in toxic and in ordinary documents.  Those whose context neither class
    has tell nothing and are left out.
    """
    sizes, counted = np.char.str_len(grams), {}
    longer, times = np.empty(0, f"U{ORDER + 1}"), np.empty(0)
    for size in range(ORDER + 1, 0, -1):
        names, place = np.unique(np.concatenate([grams[sizes == size].astype(f"U{size}"), longer]), return_inverse=True)
        seen = np.bincount(place, np.concatenate([words[sizes == size], times]), len(names))
        counted[size] = names, seen
        if size > 1:
            longer, times = _without_first(names), seen
    found, chance = [], np.empty(0)
    for size in range(1, ORDER + 2):
        names, seen = counted[size]
        if not len(names):
            continue
        if size == 1:
            chance = _after(seen, np.zeros(len(names), int), 1 / (len(names) + 1))
            continue
        shorter = chance[np.searchsorted(counted[size - 1][0], _without_first(names))]
        chance = _after(seen, np.unique(names.astype(f"U{size - 1}"), return_inverse=True)[1], shorter)
        mine = np.flatnonzero(sizes == size)
        own = grams[mine].astype(f"U{size}")
        context, otherwise = np.unique(own.astype(f"U{size - 1}"), return_inverse=True)[1], chance[np.searchsorted(names, own)]
        evidence = np.log(_after(toxic[mine], context, otherwise)) - np.log(_after(ordinary[mine], context, otherwise))
        found.append((mine[evidence != 0], evidence[evidence != 0]))
    if not found:
        return grams[:0], np.empty(0)
    return grams[np.concatenate([f[0] for f in found])], np.concatenate([f[1] for f in found])


def _without_first(names: np.ndarray) -> np.ndarray:
    """Strings of one length, each without its first letter."""
    size = names.dtype.itemsize // 4
    return np.ascontiguousarray(names.view("U1").reshape(-1, size)[:, 1:]).view(f"U{size - 1}").ravel()


class Reader:
    """Turns texts into the features that the curve weighs."""

    def __init__(self, grams: np.ndarray, evidence: np.ndarray):
        self.steps, self.known = dict(zip(grams.tolist(), evidence.tolist())), Recent(self.difference)

    def difference(self, word: str) -> float:
        """Log-likelihood of a word in toxic documents less that in ordinary ones."""
        spelled = f" {word} "
        return sum([self.steps.get(spelled[max(0, at - ORDER) : at + 1], 0.0) for at in range(1, len(spelled))])

    def features(self, text: str) -> list[float] | None:
        evidence = np.fromiter(map(self.known.__getitem__, set(WORD.findall(text.lower()))), float)
        if not len(evidence):
            return None
        above = np.array([np.count_nonzero(evidence > level) for level in LEVELS])
        return [1.0, *np.log1p(above), *np.sqrt(above / len(evidence)), evidence.mean()]


def _with_features(docs: DataFrame, name: str, grams: Broadcast) -> DataFrame:
    """``name`` tells models apart, so that a worker builds each of them once."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = held(name, lambda: Reader(*grams.value))
        for texts in batches:
            yield pa.array([reader.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    measure.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("features", F.arrow_udf(measure, "array<double>")("text"))


def _among(known: DataFrame) -> Column:
    """Whether ``id`` may be a ``doc_id`` of ``known``: never wrong about one that is, and of fixed size."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(PLACES)) + 1
    bits = known.select(place("doc_id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    marks = np.zeros((PLACES // 32768 + 2, 4096), np.uint8)
    for part, found in bits.collect():
        marks[part] = np.frombuffer(found, np.uint8)
    shared = known.sparkSession.sparkContext.broadcast(marks.ravel())

    def marked(at: pa.Array) -> pa.Array:
        at = at.to_numpy() + 32767  # the first part holds place 0 only
        return pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0)

    marked.__annotations__ = {"at": pa.Array, "return": pa.Array}
    return F.arrow_udf(marked, "boolean")(place("id"))


def _fit(x: np.ndarray, y: np.ndarray, pull: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's steps, pulled towards ``START``."""
    weights = START.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights)), x.T @ (y - p) - pull * (weights - START))
    return weights


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents to
    learn from; null labels are left out, and a document with both labels is
    toxic.  A quarter of them, but about ``training_documents`` at most, fit the
    curve; a hash draws them at one rate for both classes, so that scores keep
    to the share of toxic documents however long the table is.  All others
    teach the models.  Only texts are scored; a text without words gets the
    share of toxic documents among all labelled ones.  If a class has no
    labelled document every score is 0.
    """
    bound_batches(docs.sparkSession)
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = stored(labelled, "labelled")
    n_labelled, toxic_share = labelled.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    fits = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(DRAWS)) < int(DRAWS * min(0.25, training_documents / max(1, n_labelled)))
    texts = docs.select(F.col("doc_id").alias("id"), text_or_empty().alias("text"))
    word = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST}}}"), F.lit(0)))
    # Labels grow with the texts, so both are dealt out by document; most texts have none and needn't be.
    teachers, maybe = labelled.where(~fits), _among(labelled.where(~fits))
    met = texts.where(maybe).select("id", word.alias("words")).join(teachers.hint("shuffle_hash"), F.col("id") == F.col("doc_id"), "left").select("toxic", "words")
    teaching = texts.where(~maybe).select(F.lit(None).cast("int").alias("toxic"), word.alias("words")).unionByName(met)
    count = lambda kind: F.count(F.when(F.col("toxic") == kind, 1)).cast("double")
    words = teaching.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(count(1).alias("toxic"), count(0).alias("ordinary"))
    spelled = words.select(F.concat(F.lit(" "), "word", F.lit(" ")).alias("s"), "toxic", "ordinary")
    gram = F.expr(f"explode(transform(sequence(2, length(s)), at -> substring(s, greatest(1, at - {ORDER}), least(at, {ORDER + 1}))))")
    taught = spelled.select(gram.alias("gram"), "toxic", "ordinary").groupBy("gram")
    taught = stored(taught.agg(F.count("*").cast("double").alias("words"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "grams")
    counts = taught.toArrow()
    grams = np.array(counts["gram"].to_pylist(), f"U{ORDER + 1}")
    grams = docs.sparkSession.sparkContext.broadcast(spelling(grams, *(counts[c].to_numpy() for c in ("words", "toxic", "ordinary"))))
    name = uuid.uuid4().hex
    known = texts.join(F.broadcast(labelled.where(fits)), F.col("id") == F.col("doc_id")).select("text", "toxic")
    seen = _with_features(known, name, grams).select("features", "toxic").collect()
    answers = np.array([float(r["toxic"]) for r in seen])
    rows = packed(docs, text=text_or_empty())
    if not taught.where(F.col("toxic") > 0).take(1) or not taught.where(F.col("ordinary") > 0).take(1):
        return unpacked(rows, score=F.lit(0.0), predicted=F.lit(0))
    read = [i for i, r in enumerate(seen) if r["features"]]
    weights = _fit(np.array([seen[i]["features"] for i in read]).reshape(-1, len(START)), answers[read])
    weighed = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda f, w: f * w)
    chance = 1 / (1 + F.exp(-F.aggregate(weighed, F.lit(0.0), lambda total, x: total + x)))
    rows = _with_features(rows, name, grams)
    chance = F.coalesce(chance, F.lit(float(toxic_share)))
    return unpacked(rows, score=chance, predicted=(chance >= threshold).cast("int"))
