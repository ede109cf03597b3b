"""Removing passages that an earlier document already has, by fingerprints of suffixes.

A suffix matters only through its first 50 bytes.  Its leading token is the
16-byte string with the smallest fingerprint among those, which neighbouring
suffixes mostly share, so that a whole stretch of them travels together.

1. Documents are packed into parts of a few megabytes.  Each part lists its
   leading tokens once, and tokens that several documents have come back to it.
2. Each part compares the suffixes of stretches whose leading token is shared:
   all but those of the part's smallest ``doc_id`` are repeats.  Only the others
   go to the group that the token belongs to, which compares them once more.  A
   text with any number of copies thus reaches a group once for each part.
3. Parts drop the bytes that repeats cover.

Equal suffixes have equal leading tokens, so none lie in two groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.frames import stored, text_or_empty
from talkpulse.llm.rolling import fingerprints
from talkpulse.llm.workers import bound_batches

TOKEN = 16
#: Bytes of text in one part of the documents, about.
PART_BYTES = 4 << 20
#: Suffixes that are sorted at once, about; more take turns by fingerprint.
AT_ONCE = 1 << 19
#: Suffixes whose leading tokens are found at once.
_BLOCK = 1 << 18

_KINDS = {"part": ("long", pa.int64()), "sender": ("long", pa.int64()), "blob": ("binary", pa.binary()), "ids": ("array<long>", pa.list_(pa.int64()))}


def _schema(names: str) -> tuple[str, pa.Schema]:
    """Spark's and Arrow's schema of a packed table, most columns of which are arrays of integers."""
    kinds = [(c, *_KINDS.get(c, ("array<int>", pa.list_(pa.int32())))) for c in names.split()]
    return ", ".join(f"{c} {spark}" for c, spark, _ in kinds), pa.schema([(c, arrow) for c, _, arrow in kinds])


def _deal(parts: np.ndarray, columns: dict[str, np.ndarray], schema: pa.Schema, sender: int = 0) -> pa.Table:
    """One row for each part, holding what belongs to it of every column, in the given order."""
    order = np.argsort(parts, kind="stable")
    edges = np.append(_heads(parts[order]), len(parts))
    arrays = {"part": pa.array(parts[order][edges[:-1]], pa.int64()), "sender": pa.array(np.full(len(edges) - 1, sender), pa.int64())}
    for name, column in columns.items():
        arrays[name] = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(column[order].astype(np.int32)))
    return pa.Table.from_arrays([arrays[name] for name in schema.names], schema=schema)


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table[name]
    return np.concatenate([np.empty(0, np.int64), *(c.flatten().to_numpy() for c in getattr(column, "chunks", [column]))], dtype=np.int64)


def _sender(table: pa.Table, name: str) -> np.ndarray:
    """Who sent each value of the arrays called ``name``."""
    return np.repeat(table["sender"].to_numpy(), pc.list_value_length(table[name]).to_numpy())


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)


def leading_tokens(text: np.ndarray, sizes: np.ndarray, known: np.ndarray, size: int) -> np.ndarray:
    """Runs of suffixes with one leading token, as columns of ``token, document, first, end``.

    ``text`` joins documents of ``sizes`` bytes; those not ``known`` have no
    runs.  ``document`` is a number, ``first`` and ``end`` are places in ``text``.
    """
    ends = np.cumsum(sizes)
    takes = (known > 0) & (sizes >= size)
    # Between the suffixes of two documents lie the ends of the first one, too short for a string.
    steps = np.zeros(len(text) + 1, np.int8)
    steps[(ends - sizes)[takes]] = 1
    steps[ends[takes] - size + 1] = -1
    whole = np.cumsum(steps, dtype=np.int8).astype(bool)
    found = [np.empty((3, 0), np.int64)]
    for at in range(0, len(text) - size + 1, _BLOCK):
        lowest, span, wanted = fingerprints(text[at : at + _BLOCK + size - 1], TOKEN), 1, size - TOKEN + 1
        while span < wanted:
            step = min(span, wanted - span)
            lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
        inside = whole[at : at + len(lowest)]
        change = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1]), [True]])
        edges = np.flatnonzero(change)
        first, end = edges[:-1], edges[1:]
        mine = inside[first]
        first, end = first[mine], end[mine]
        found.append(np.stack([(lowest[first] >> np.uint64(1)).astype(np.int64), first + at, end + at]))
    led, first, end = np.concatenate(found, axis=1)
    return np.stack([led, np.searchsorted(ends, first, "right"), first, end])


def _bytes_at(blob: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several stretches of ``blob``, joined."""
    return blob[np.repeat(places - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]


def _compared(blob: np.ndarray, places: np.ndarray, ids: np.ndarray, sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of stretches at ``places``: its stretch, and whether a smaller document has it."""
    suffixes = sizes - size + 1
    owner, spelled = np.repeat(np.arange(len(ids), dtype=np.int32), suffixes), [np.empty(0, np.uint64)]
    for some in np.split(np.arange(len(ids)), _heads(np.cumsum(suffixes) // _BLOCK)[1:]):
        text, n = _bytes_at(blob, places[some], sizes[some]), suffixes[some]
        # Between two stretches lie the ends of the first one, too short for a string.
        spelled.append(fingerprints(text, size)[np.arange(int(n.sum())) + np.repeat(np.arange(len(some)) * (size - 1), n)])
    spelled, again = np.concatenate(spelled), np.zeros(len(owner), bool)
    turns = np.uint64(len(owner) // AT_ONCE + 1)
    for turn in range(int(turns)):
        mine = np.flatnonzero(spelled % turns == turn)
        # Quicksort by string; among equal ones only the smallest document matters.
        mine = mine[np.argsort(spelled[mine])]
        heads, docs = _heads(spelled[mine]), ids[owner[mine]]
        if len(mine):
            again[mine] = docs > np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(mine))))
    return owner, again


def _runs(marked: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of neighbouring marked suffixes of one stretch."""
    apart = np.concatenate([[True], owner[1:] != owner[:-1], [True]]) if len(owner) else np.ones(1, bool)
    edge = np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))
    return np.flatnonzero(marked & ((edge[:-1] == 1) | apart[:-1])), np.flatnonzero(marked & ((edge[1:] == -1) | apart[1:]))


def thinned(blob: np.ndarray, stretches: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What of ``stretches`` the smallest document among them has, and the repeats in the others.

    Stretches are columns of ``token, doc_id, key, start, size, place in blob``,
    repeats are columns of ``key, start, end``.
    """
    led, ids, keys, starts, sizes, places = stretches
    owner, again = _compared(blob, places, ids, sizes, size)
    begins = np.cumsum(sizes - size + 1) - (sizes - size + 1)
    first, last = _runs(~again, owner)
    of = owner[first]
    shift = first - begins[of]
    left = np.stack([led[of], ids[of], keys[of], starts[of] + shift, last - first + size, places[of] + shift])
    first, last = _runs(again, owner)
    of = owner[first]
    return left, np.stack([keys[of], starts[of] + first - begins[of], starts[of] + last - begins[of] + size])


def _text(blob: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob.as_py()), np.uint8)


def without(text: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each document in ``text``: the runs that stretches from ``starts`` to ``ends`` cover, and the bytes that remain."""
    covered = np.zeros(len(text) + 1, np.int32)
    np.add.at(covered, starts, 1)
    np.add.at(covered, ends, -1)
    gone = np.cumsum(covered[:-1], dtype=np.int32) > 0
    border = np.zeros(len(text) + 1, bool)
    borders = np.concatenate([[0], np.cumsum(sizes)])
    border[borders] = True
    first, last = (np.flatnonzero(gone & e) for e in (border[:-1] | ~np.concatenate([[False], gone[:-1]]), border[1:] | ~np.concatenate([gone[1:], [False]])))
    document = np.searchsorted(borders, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - borders[document]), pa.array(last + 1 - borders[document])], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, borders), pa.int32()), spans)
    upto = np.concatenate([[0], np.cumsum(~gone)])[borders].astype(np.int32)
    return removed, pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(upto), pa.py_buffer(text[~gone].tobytes())])


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``size`` bytes covers it that
    also starts in a document with a smaller ``doc_id``.  ``removed`` lists the
    runs as ``start, end`` in bytes, ``kept`` is what remains, which may cut
    characters.  Null texts are empty.  Rows without ``doc_id`` are neither
    changed nor compared with; rows alike in ``doc_id`` don't count as earlier.
    """
    if size < TOKEN:
        raise ValueError(f"strings of fewer than {TOKEN} bytes have no leading token")
    bound_batches(docs.sparkSession)
    text_spark, text_arrow = _schema("part ids known sizes blob")
    token_spark, token_arrow = _schema("part sender tokens")
    stretch_spark, stretch_arrow = _schema("part sender ids starts sizes blob known_starts known_ends")
    repeat_spark, repeat_arrow = _schema("part starts ends")
    part_bytes = PART_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, ids, texts, held = itertools.count(TaskContext.get().partitionId() << 32), [], [], 0

        def part() -> pa.RecordBatch:
            row = [next(numbers), [i or 0 for i in ids], [int(i is not None) for i in ids], list(map(len, texts)), zstandard.compress(b"".join(texts), 6)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, text_arrow.types)], schema=text_arrow)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= part_bytes:
                    yield part()
                    ids, texts, held = [], [], 0
        if ids:
            yield part()

    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    # Files of few parts, since a scan holds many rows of a file at once.
    packed = stored(rows.mapInArrow(pack, text_spark), "packed-texts", rows_per_file=4)
    n_bytes = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    groups = int(n_bytes // part_bytes) + 1

    # Within a group 32 bits tell tokens apart; two that they don't only cost a comparison.
    short = lambda led: (led // groups).astype(np.int32)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                led, document, _, _ = leading_tokens(_text(row["blob"][0]), _flat(row, "sizes"), _flat(row, "known"), size)
                order = np.argsort(led, kind="stable")
                led, document = led[order], document[order]
                heads = _heads(led)
                # A token that several documents have is listed twice.
                several = document[heads] != document[np.append(heads[1:], len(led)) - 1] if len(led) else heads
                led = np.repeat(led[heads], 1 + several)
                yield from _deal(led % groups, {"tokens": short(led)}, token_arrow, row["part"][0].as_py()).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        found, parts = _flat(table, "tokens"), _sender(table, "tokens")
        order = np.argsort(found)
        found, parts = found[order], parts[order]
        alike = np.concatenate([[False], found[1:] == found[:-1], [False]])
        kept = alike[1:] | alike[:-1] if len(found) else np.empty(0, bool)
        return _deal(parts[kept], {"tokens": found[kept]}, token_arrow, table["part"][0].as_py())

    def stretches(texts: pa.Table, known: pa.Table) -> pa.Table:
        part, text, sizes = texts["part"][0].as_py(), _text(texts["blob"][0]), _flat(texts, "sizes")
        runs = leading_tokens(text, sizes, _flat(texts, "known"), size)
        in_group = lambda group, token: (group << 32) + token
        mine = np.isin(in_group(runs[0] % groups, short(runs[0])), in_group(_sender(known, "tokens"), _flat(known, "tokens")))
        led, document, first, end = runs[:, mine]
        (led, ids, _, starts, sizes, places), (_, *again) = thinned(
            text, np.stack([led, _flat(texts, "ids")[document], np.full(len(led), part), first, end - first + size - 1, first]), size
        )
        none, squeeze = np.empty(0, np.int64), zstandard.ZstdCompressor().compress
        # Repeats found here pass through one of the groups, a different one for each part.
        rows = [[hash(part) % groups, part, none, none, none, squeeze(b""), *again]] if again[0].size else []
        order = np.argsort(led % groups, kind="stable")
        for mine in np.split(order, _heads(led[order] % groups)[1:]) if len(led) else []:
            rows.append([led[mine[0]] % groups, part, ids[mine], starts[mine], sizes[mine], squeeze(_bytes_at(text, places[mine], sizes[mine]).tobytes()), none, none])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, stretch_arrow.types)], schema=stretch_arrow)

    def compared(table: pa.Table) -> pa.Table:
        ids, starts, sizes = (_flat(table, c) for c in ("ids", "starts", "sizes"))
        blob = np.concatenate([_text(b) for b in table["blob"]])
        repeats = thinned(blob, np.stack([ids, ids, _sender(table, "ids"), starts, sizes, np.cumsum(sizes) - sizes]), size)[1]
        known = np.stack([_sender(table, "known_starts"), _flat(table, "known_starts"), _flat(table, "known_ends")])
        parts, starts, ends = np.concatenate([repeats, known], axis=1)
        return _deal(parts, {"starts": starts, "ends": ends}, repeat_arrow)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        sizes, known = _flat(texts, "sizes"), _flat(texts, "known") > 0
        removed, kept = without(_text(texts["blob"][0]), sizes, _flat(repeats, "starts"), _flat(repeats, "ends"))
        return pa.Table.from_arrays([pa.array(_flat(texts, "ids"), mask=~known), pa.array(sizes), removed, kept], ["doc_id", "n_bytes", "removed", "kept"])

    by_part = lambda table: table.groupBy("part")
    common = by_part(packed.mapInArrow(tokens, token_spark)).applyInArrow(shared, token_spark)
    sent = by_part(packed).cogroup(by_part(common)).applyInArrow(stretches, stretch_spark)
    repeats = stored(by_part(sent).applyInArrow(compared, repeat_spark), "repeats")
    return by_part(packed).cogroup(by_part(repeats)).applyInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
