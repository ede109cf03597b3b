"""Codes for vectors: each part is named by the nearest entry of its own codebook.

Codebooks are found by Lloyd's rounds over parts that stay where they are.
The table of parts is dealt out by position, entry and a salt.  An entry is
updated from the parts that lie with it, then every part looks up its nearest
entry in place.  Only those that change entry go through a shuffle to join the
parts of the new one; rounds end early once none does.  The salt splits the
parts of an entry, however many vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkpulse.llm.frames import Rewritten, packed, unpacked
from talkpulse.llm.vectors import column, finite, matrix, nearest, whole

#: Parts of one position and entry that lie together, at most, about.
RESIDENTS = 1000
_PLACES = ["position", "entry", "salt"]
_PARTS = "position int, entry int, salt int, part array<int>"


def learn(vectors: DataFrame, width: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as ``(part, entry, component)`` for ``vec_id`` and ``v``, whole numbers, ``width`` of them in each part.

    They start as the parts of the vectors with the smallest ``vec_id``.  An
    entry becomes the rounded-down mean of its parts; an unused one stays.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    salts = vectors.count() // RESIDENTS + 1
    salt = F.pmod(F.xxhash64("vec_id", "v"), F.lit(salts)).cast("int")
    residents, table = vectors.select(salt.alias("salt"), "v").mapInArrow(_cut(books), _PARTS).repartition(*_PLACES), Rewritten("parts")
    residents = table.write(residents)
    for done in range(1, rounds + 1):
        sums = residents.groupBy("position", "entry").agg(F.count("*"), *[F.sum(F.col("part")[i]) for i in range(width)]).collect()
        books = books.copy()
        for position, entry, n, *total in sums:
            books[position, entry] = [t // n for t in total]
        if done == rounds:
            break
        looked = residents.mapInArrow(_look_up(books), _PARTS + ", moves boolean")
        residents, moved = table.write_moves(looked, "moves", _PLACES)
        if not moved:
            break
    table.remove()
    return books


def _cut(books: np.ndarray):
    """Vectors to parts, each with its nearest entry."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"], books.shape[0] * books.shape[2]).reshape(-1, books.shape[0], books.shape[2])
            for position, book in enumerate(books):
                part = x[:, position]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), position), pa.int32()), pa.array(nearest(part, book)[0], pa.int32()), batch["salt"], column(part, pa.int32())], [*_PLACES, "part"]
                )

    return cut


def _look_up(books: np.ndarray):
    """Parts with their nearest entry now, and whether that is another one."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, before, x = batch["position"].to_numpy(), batch["entry"].to_numpy(), matrix(batch["part"], books.shape[2])
            now = before.copy()
            for position in np.unique(positions):
                here = positions == position
                now[here] = nearest(x[here], books[position])[0]
            yield pa.RecordBatch.from_arrays(
                [batch["position"], pa.array(now, pa.int32()), batch["salt"], batch["part"], pa.array(now != before)], [*_PLACES, "part", "moves"]
            )

    return look_up


def compress(vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error``, and the codebooks (see :func:`learn`).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance from what the code stands for.  Components are scaled and rounded
    down; what lies beyond 2**26 then counts as that.  Vectors that are null or
    hold null or non-finite components are left out, and so are those of
    another length than most (of equally common lengths the shortest counts)
    or of a length that ``parts`` does not divide.
    """
    if entries > 256:
        raise ValueError("an entry's number has two hexadecimal digits")
    kept = vectors.where(finite("embedding") & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    usual = kept.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    width = usual["size"] // parts if usual else 1
    kept = kept.where(F.size("embedding") == width * parts)
    books = learn(kept.select("vec_id", whole("embedding", scale).alias("v")), width, parts, entries, rounds) if usual else np.empty((parts, 0, width), np.int64)

    def name(found: pa.Array) -> pa.Array:
        x = matrix(found, parts * width).reshape(-1, parts, width)
        best = [nearest(x[:, position], book) for position, book in enumerate(books)] if len(x) else []
        codes = np.array([b[0] for b in best], np.uint8).reshape(parts, -1).T
        errors = np.array([b[1] for b in best], np.int64).reshape(parts, -1).sum(axis=0)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])

    name.__annotations__ = {"found": pa.Array, "return": pa.Array}
    found = F.arrow_udf(name, T.StructType().add("code", "string").add("error", "long"))
    rows = packed(kept, found=found(whole("embedding", scale)))
    return unpacked(rows, code=F.col("found.code"), error=F.col("found.error")), books
