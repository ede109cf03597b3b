"""Chat transcripts rebuilt from event logs and rendered for training.

A chat service logs streamed pieces of text, edits and regenerations.  Events
of a conversation are put in order and folded into its final messages, which
are then rendered with marks around each turn.  Strings in a message that
look like marks are escaped, reversibly, and the text a model should learn is
listed as a mask.  Messages stay rows of their own throughout, so a very long
conversation is never gathered into one.

Events: ``conv_id, turn, seq, kind, role, text``, in order of ``seq``.
``delta`` adds text to its turn, ``edit`` replaces the turn's text, and
``regenerate`` drops the turn's text and all later turns logged before it;
an ``edit`` or ``regenerate`` may carry the first piece of the new text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What may follow "<" or "[" in a mark; backslashes between the two escape it.
_MARK = r"(\||/?s>|/?INST\])"
_PIECE = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n(.*)</s>\n", re.S)
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_MARK}")


def fold(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id, turn, role, text``.

    Null texts are empty; the role is that of the turn's last event.  Events
    with a null ``conv_id`` form one conversation, those with a null ``turn``
    one message before all others.  Events alike in ``turn`` and ``seq`` are
    taken in order of their text.
    """
    turn = Window.partitionBy("conv_id", "turn")
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    own = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(turn)
    above = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier)
    alive = events.select("conv_id", "turn", "seq", "kind", "role", "text", own.alias("own"), above.alias("above")).where(
        (F.col("own").isNull() | (F.col("seq") >= F.col("own"))) & (F.col("above").isNull() | (F.col("seq") > F.col("above")))
    )
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), "role")))
    return alive.groupBy("conv_id", "turn").agg(pieces.alias("pieces")).select(
        "conv_id", "turn", F.element_at("pieces", -1)["role"].alias("role"), F.array_join("pieces.text", "").alias("text")
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: DataFrame, learnt: str = "assistant") -> DataFrame:
    """``conv_id, turn, piece, loss_from, loss_to``: a conversation is its pieces in order of ``turn``.

    The mask is given in characters of the piece and covers the text of
    messages whose role is ``learnt``; it is null for others.
    """
    name = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p"))
    head, body = F.concat(F.lit("<|"), name, F.lit("|>\n")), escaped(F.coalesce("text", F.lit("")))
    is_learnt = F.col("role") == learnt
    parts = messages.select("conv_id", "turn", is_learnt.alias("learnt"), head.alias("head"), body.alias("body"))
    start = F.when(F.col("learnt"), F.length("head"))
    return parts.select(
        "conv_id", "turn", F.concat("head", "body", F.lit("</s>\n")).alias("piece"), start.alias("loss_from"), (start + F.length("body")).alias("loss_to")
    )


def read_back(piece: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, text = _PIECE.fullmatch(piece).groups()
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], role), unescape(text)


def digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its rendered pieces say.

    Conversations stream through their task piece by piece.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        row = lambda: (current, turns, said.hexdigest(), n_learnt, learnt.hexdigest(), chars)
        current, turns = None, 0
        for batch in batches:
            done = []
            for conv, _, piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if not turns or conv != current:
                    if turns:
                        done.append(row())
                    current, turns, n_learnt, chars = conv, 0, 0, 0
                    said, learnt = hashlib.sha256(), hashlib.sha256()
                role, text = read_back(piece)
                said.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    masked = unescape(piece[start:end])
                    learnt.update(masked.encode())
                    n_learnt += len(masked)
                turns, chars = turns + 1, chars + len(piece)
            if done:
                yield as_batch(done)
        if turns:
            yield as_batch([row()])

    ordered = rendered.select(F.col("conv_id").cast("long"), "turn", "piece", "loss_from", "loss_to").repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(walk, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Stored conversations, one message a row, replayed as events, rendered, and read back as digests."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select("conv_id", place.alias("turn"), place.alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    return digests(render(fold(events)))
