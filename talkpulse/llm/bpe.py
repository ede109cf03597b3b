"""Byte-pair encoding in linear time, and decoding through an offset table.

A merge-based encoder joins the pair of neighbours with the lowest rank again
and again.  The same tokens come out of one pass from left to right: an
Aho-Corasick automaton lists the vocabulary entries that start at each place,
the longest is tried first, and it is kept if merging the last two tokens'
characters would leave a boundary between them.  Where nothing fits, the
encoder steps back and tries the next shorter token.  Whether a pair is
compatible depends on the two tokens alone, so answers are kept in a table.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing word BPE with
``</w>`` word ends.  It is read where the job is planned and sent to the
tasks; its size is that of the file, whatever the corpus.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.workers import bound_batches, held

END = "</w>"
#: Latin text and common punctuation; other texts are split by the tokenizers library, whose tables of characters decide there.
UNUSUAL = re.compile("[^\0-\x1b\x20-\u024f\u2010-\u2027]")
LETTERS, DIGITS = ("".join(re.escape(chr(i)) for i in range(0x250) if unicodedata.category(chr(i))[0] == kind) for kind in "LN")
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\t-\r \x85\xa0{LETTERS}{DIGITS}]+")
#: Stands for the end of a word while it is encoded; no vocabulary entry spells it.
STOP = "\n"


class Recent(dict):
    """A memo of ``work(key)`` holding the keys used last, between one and two times ``size`` of them."""

    def __init__(self, work, size: int = 200_000):
        super().__init__()
        self.work, self.size, self.old = work, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.work(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordCodec:
    """Encodes texts to ids, for one vocabulary."""

    def __init__(self, definition: str):
        import ahocorasick
        from tokenizers import Tokenizer

        model = json.loads(definition)
        # Only its rules for splitting texts are used, so it goes without tokens of its own.
        self.library = Tokenizer.from_str(json.dumps(model | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        vocabulary: dict[str, int] = model["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self.letters = dict(enumerate(byte_letters()))
        marked = lambda token: token[: -len(END)] + STOP if token.endswith(END) and token != END else token
        self.ids = {marked(token): i.to_bytes(4, sys.byteorder) for token, i in vocabulary.items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            left, right = marked(left), marked(right)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        whole = {t for t in self.ids if t not in self.parts or self._boundary_holds(*self.parts[t][1:], before=self.parts[t][0])}
        self.automaton = ahocorasick.Automaton()
        for token in whole:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        #: The longest token that each one starts with, itself apart.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in whole), "") for t in whole}
        self.compatible = Recent(lambda pair: self._boundary_holds(*pair))
        self.words = Recent(self.encode_word, 150_000)

    def _boundary_holds(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart until merge number ``before``.

        Goes back in time: the piece at the boundary that was merged last is
        taken apart, and the older neighbours must not have been joined before
        that merge.  Of equal merges the one further left comes first.
        """
        while True:
            joined = self.rank.get((left, right))
            if joined is not None and joined < before:
                return False
            made_left, made_right = (self.parts[p][0] if p in self.parts else -1 for p in (left, right))
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self.parts[left][2]
            else:
                before, right = made_right + 1, self.parts[right][1]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, each as four bytes."""
        plain = word.isascii() and word.isprintable()  # then each letter stands for itself
        text = (word if plain else "".join(map(self.letters.__getitem__, word.encode()))) + STOP
        # Mostly the longest tokens one after another fit together, and then they are the answer.
        tokens = [token for _, token in self.automaton.iter_long(text)]
        fits = [*map(self.compatible.__getitem__, zip(tokens, tokens[1:]))]
        if not all(fits) or sum(map(len, tokens)) < len(text):
            tokens = self._backtrack(text, tokens[: [*fits, False].index(False) + 1])
        return b"".join(map(self.ids.__getitem__, tokens))

    def _longest(self, text: str, at: int) -> str:
        """The longest token that starts at a place, or nothing."""
        start = text[at : at + self.automaton.longest_prefix(text[at:])]
        while start and start not in self.shorter:
            start = start[:-1]
        return start

    def _backtrack(self, text: str, path: list[str]) -> list[str]:
        """Carries on from tokens that fit together, stepping back where nothing follows them."""
        compatible, shorter, longest, end = self.compatible, self.shorter, self._longest, len(text)
        dead: set[int] = set()
        at = sum(map(len, path))
        token = longest(text, at)
        while at < end:
            while token and (at + len(token) in dead or (path and not compatible[path[-1], token])):
                token = shorter[token]
            if token:
                path.append(token)
                at += len(token)
                token = longest(text, at)
            else:
                dead.add(at)
                last = path.pop()
                at, token = at - len(last), shorter[last]
        return path

    def _words(self, text: str) -> bytes:
        """Ids of an ordinary stretch of text."""
        if UNUSUAL.search(text):
            text = self.library.normalizer.normalize_str(text)
            return b"".join([self.words[text[a:b]] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)])
        # By word, not by stretch between spaces: then a word is encoded once, whatever comma or bracket follows it.
        return b"".join(map(self.words.__getitem__, WORD.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text:
            pieces = self.special_split.split(text)
            return np.frombuffer(b"".join(self.specials[p].to_bytes(4, sys.byteorder) if p in self.specials else self._words(p) for p in pieces), np.int32)
        return np.frombuffer(self._words(text), np.int32)


class Speller:
    """Decodes ids; it needs the vocabulary's spellings only, so it takes little memory beside an encoder."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        names = {i: t for t, i in (*model["model"]["vocab"].items(), *specials.items())}
        spelled = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.arena = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def decode(self, ids: np.ndarray) -> str:
        """Spellings of the tokens, joined by spaces, gathered from one arena by offset."""
        if not len(ids):
            return ""
        begins, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return self.arena[shift + np.arange(len(shift))][:-1].tobytes().decode()


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array<int>), the tokens of the whole text.

    A null text counts as empty and gets no tokens.  Other columns pass
    through, a column ``ids`` is replaced.  Strings of special tokens inside a
    text become those tokens, as the vocabulary's own library has it.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(texts: pa.Array) -> pa.Array:
        codec = held(("tokens", vocabulary_file), lambda: WordCodec(shared.value))
        found = [codec.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Marked so, tokens are computed once, however many columns are made of them.
    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text)))


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the spelling of its ``ids``; null ids give an empty text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        speller = held(("spelling", vocabulary_file), lambda: Speller(shared.value))
        return pa.array([speller.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists], pa.string())

    return encoded.withColumn("decoded", decode(F.col("ids")))
