"""Licence texts found through a positional index of their rarest words.

Each template is a run of words.  How many documents hold each template word
decides which of them are rare; a template is looked up by its rarest words
only.  Every place of such a word proposes where the template would start,
and the template's other words are compared there, weighted by rarity.  A
place counts if enough weight agrees and the template's key phrase stands
exactly where it should.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.frames import ascii_lower, packed, text_or_empty, unpacked

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``text`` identifies ``label``; ``key`` is the part that must stand in it word for word."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        size = len(self.key.split())
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.key.split())


#: Names of licences, which count wherever they stand.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Opening words of common licences and notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Template("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "required by applicable law"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "free software you can redistribute it"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("cc-by", "licensed under cc by", "cc by"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
)


def _quoted(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """Documents in all, and by vocabulary word; the answer has one row per word of the templates."""
    held = words.select(F.explode(F.array_intersect("words", F.expr(_quoted(vocabulary)))).alias("word"))
    return words.count(), {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES, agreement: float = 0.75, rare_words: int = 3) -> DataFrame:
    """``docs`` with ``n_words`` and ``licences``, an array of ``template, label, start, score``.

    ``template`` is the place in ``templates``, ``start`` counts words from 0
    and ``score`` is the agreeing share of the template's weight.  A null
    ``text`` is empty: no words, no licences.  Only A to Z are lower-cased.
    """
    rows = packed(docs, words=F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD), F.lit(0)))
    vocabulary = sorted({w for t in templates for w in t.words})
    n_docs, counts = document_frequencies(rows, vocabulary)
    weight = {w: math.log((n_docs + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}
    looked_up = {t: sorted(set(t.words), key=lambda w: (-weight[w], w))[:rare_words] for t in templates}
    index = sorted({w for words in looked_up.values() for w in words})

    def places(number: int, t: Template) -> str:
        """SQL: where template ``t`` stands, proposed by its rarest words."""
        total = sum(weight[w] for w in t.words)
        proposals = [f"if(x.word = '{w}', x.at - {i}, null)" for i, w in enumerate(t.words) if w in looked_up[t]]
        starts = f"array_distinct(filter(flatten(transform(rare, x -> array({', '.join(proposals)}))), s -> s is not null))"
        agree = " + ".join(f"if(get(words, s + {i}) = '{w}', {weight[w] / total!r}D, 0D)" for i, w in enumerate(t.words))
        key = " and ".join(f"get(words, s + {t.key_at + i}) = '{w}'" for i, w in enumerate(t.key.split()))
        scored = f"transform(filter({starts}, s -> {key}), s -> named_struct('template', {number}, 'label', '{t.label}', 'start', cast(s as bigint), 'score', least(1D, {agree})))"
        return f"filter({scored}, m -> m.score >= {agreement})"

    some = F.arrays_overlap("words", F.expr(_quoted(index)))
    rare = F.expr(f"filter(transform(words, (w, i) -> named_struct('word', w, 'at', i)), x -> array_contains({_quoted(index)}, x.word))")
    rows = rows.withColumn("rare", F.when(some, rare))
    found = F.expr("flatten(array(" + ", ".join(places(i, t) for i, t in enumerate(templates)) + "))")
    nothing = F.expr("cast(array() as array<struct<template: int, label: string, start: bigint, score: double>>)")
    return unpacked(
        rows, n_words=F.size("words").cast("long"),
        licences=F.when(F.col("rare").isNotNull(), found).otherwise(nothing),
    )
