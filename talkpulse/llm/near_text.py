"""Near-duplicate documents by circulant MinHash, confirmed on full sets.

A document is the set of its shingles, runs of a few words.  One permutation scatters the
shingles, a second one, shifted by one place for each coordinate, gives all
coordinates of the signature.  Documents that agree in a band of coordinates
are candidates.  Equal sets are one node from the start.

Candidates are first compared with one leader of their band only, which joins
up groups of copies without listing their pairs.  What a band's comparison
leaves apart is then compared in full, in blocks, against everything it has
not been joined with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.llm.cells import compare, lists
from talkpulse.llm.frames import stored, text_or_empty
from talkpulse.llm.rolling import Rolling, mixed
from talkpulse.llm.workers import bound_batches, let_go
from talkpulse.operators.components import connected_components

#: At a similarity of 0.8 a pair misses all bands once in 17,000 times.
BANDS, ROWS = 32, 6
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct runs of ``length`` words; a shorter text is one run."""
    letters = _LOWER[np.frombuffer(text.encode(), np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[letters], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return np.empty(0, np.uint64)
    words = Rolling(letters).between(starts, ends)
    length = min(length, len(words))
    runs = words[: len(words) - length + 1]
    for at in range(1, length):
        runs = mixed(runs * np.uint64(3) + words[at : at + len(runs)])
    return np.unique(runs)


def bands(found: np.ndarray) -> np.ndarray:
    """Keys of the signature's bands."""
    scattered, lowest = (found >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(scattered), 2048):
        x = scattered[None, at : at + 2048] + _SHIFTS
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        lowest = np.minimum(lowest, x.min(axis=1))
    keys = np.zeros(BANDS, np.uint64)
    for row in lowest.reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ row.astype(np.uint64))
    return keys.view(np.int64)


_SKETCH = T.StructType().add("n", "long").add("set_id", "binary").add("bands", T.ArrayType(T.LongType()))


def _sketch(text: Column, length: int) -> Column:
    def sketch(texts: pa.Array) -> pa.Array:
        let_go()
        rows = []
        for t in texts:
            found = shingles(t.as_py(), length)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bands(found) if len(found) else np.empty(0, np.int64)))
        ends = np.cumsum([0, *(len(r[2]) for r in rows)], dtype=np.int32)
        keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *(r[2] for r in rows)])))
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), keys], ["n", "set_id", "bands"])

    sketch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketch, _SKETCH)(text)


def _shingles(text: Column, length: int) -> Column:
    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), length).view(np.int64) for t in texts], pa.list_(pa.int64()))

    listed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(listed, T.ArrayType(T.LongType()))(text)


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents whose sets of ``shingle_words``-word shingles share at least
    ``percent`` of their union are linked;
    a component is named by its smallest ``doc_id``, which is the one kept.
    Null, empty and blank texts have no set and link with nothing, nor do rows
    without ``doc_id``; those are kept, with a null component.
    """
    return _compared(docs, percent, shingle_words).drop("text_key")


def _compared(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """As :func:`near_duplicates`, with a hash of the text: rows may share a ``doc_id`` and differ in text."""
    bound_batches(docs.sparkSession)
    sketched = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), _sketch(text_or_empty(), shingle_words).alias("s"))
    sketched = stored(sketched.select("doc_id", "text_key", "s.*"), "sketches")
    first = F.min(F.struct("doc_id", "text_key", "n", "bands"))
    nodes = stored(sketched.where("n > 0 and doc_id is not null").groupBy("set_id").agg(first.alias("f")).select("set_id", "f.*"), "sets")
    members = nodes.select("set_id", "doc_id", "n", F.posexplode("bands").alias("band", "key")).select("set_id", "doc_id", "n", F.xxhash64("band", "key").alias("bucket"))
    leads = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "set_id", "n")).alias("lead"), F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(leads, "bucket"), "shared")

    wanted = nodes.join(shared.select("set_id").distinct(), "set_id", "left_semi").select("set_id", F.col("doc_id").alias("of"), F.col("text_key").alias("wording"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    held = texts.join(wanted, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("wording"))).select("set_id", _shingles(F.col("text"), shingle_words).alias("shingles"))
    held = stored(held.dropDuplicates(["set_id"]), "shingles")

    # With the leader of each band.
    alike = lambda common, a, b: common * 100 >= (a + b - common) * percent
    pairs = shared.where((F.col("set_id") != F.col("lead.set_id")) & alike(F.least("n", "lead.n"), F.col("n"), F.col("lead.n")))
    pairs = pairs.select("set_id", F.col("lead.set_id").alias("with")).distinct()
    others = held.select(F.col("set_id").alias("with"), F.col("shingles").alias("theirs"))
    common = F.size(F.array_intersect("shingles", "theirs"))
    links = pairs.join(held, "set_id").join(others, "with").where(alike(common, F.size("shingles"), F.size("theirs"))).select("set_id", "with")
    links = stored(links, "links")
    groups = stored(_grouped(nodes, links), "groups")

    # Bands of three or more that still hold several groups.
    labelled = shared.where("size > 2").select("bucket", "set_id").join(groups, "set_id")
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    left = labelled.join(apart, "bucket").join(held, "set_id").withColumn("bytes", F.size("shingles") * 8)

    def rest(rows: pa.Table, second: np.ndarray) -> list[dict]:
        sets, ids = list(lists(rows["shingles"])), rows["set_id"].to_pylist()
        names = np.unique(np.array([c.hex() for c in rows["component"].to_pylist()]), return_inverse=True)[1]
        sizes, usual = np.array([len(s) for s in sets]), np.bincount(names).argmax()
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner, found = flat[order], owner[order], []
        for i in np.flatnonzero(names != usual):
            low, high = np.searchsorted(flat, sets[i]), np.searchsorted(flat, sets[i], "right")
            at = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = alike(common, sizes[i], sizes) & (names != names[i]) & (~second.any() | (second != second[i]))
            for j in np.flatnonzero(near):
                if names[j] != names[i]:
                    found.append({"set_id": ids[i], "with": ids[j]})
                    names[names == names[j]] = names[i]
        return found

    more = stored(compare(left, "set_id", rest, "set_id binary, with binary"), "more_links")
    if not more.isEmpty():
        groups = _grouped(nodes, links.unionByName(more))
    named = groups.join(nodes, "set_id")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(smallest, "component").select("set_id", "component_id"), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketched.join(named, "set_id", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``set_id, component`` with each linked pair in one component."""
    linked = links.select("set_id", F.col("with").alias("link")).unionByName(links.select(F.col("with").alias("set_id"), F.col("with").alias("link"))).distinct()
    joined = connected_components(linked.select("set_id").distinct(), linked, "set_id", "link")
    return nodes.select("set_id").join(joined, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"))


def without_copies(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and one row of those that repeat with ``doc_id`` and text."""
    found = stored(_compared(docs, percent, shingle_words).where(F.col("doc_id").isNotNull()), "compared")
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    left = docs.join(stored(gone, "gone"), docs["doc_id"] == F.col("gone"), "left_anti")
    again = found.where("kept").groupBy("doc_id", "text_key").count().where("count > 1").select(F.col("doc_id").alias("again")).distinct()
    again = stored(again, "repeated_rows")
    if again.isEmpty():
        return left
    once = left.join(again, left["doc_id"] == F.col("again"), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, left["doc_id"] == F.col("again"), "left_anti").unionByName(once)
