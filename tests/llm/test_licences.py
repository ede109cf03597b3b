import re

from pyspark.sql import functions as F

from talkpulse.llm import licences

#: Made-up texts around licence names.
TEXTS = [
    None, "", "plain words only", "Released under the MIT License.", "MIT\n\nlicense mit LICENSE, the mit licenses",
    "the Apache-License; gnu general public license general public license", "apaché license", "apache " * 5 + "license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of THAT software",
    "permission is granted free of charge to any person", "Licensed under CC BY-NC 4.0.", "x " * 30000 + "mit license",
]
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def brute_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_names_stand_where_brute_force_finds_them(documents):
    docs = documents(list(enumerate(TEXTS))).withColumn("words", F.lit("kept"))
    for r in licences.find_licences(docs).collect():
        named = sorted((m["start"], m["label"]) for m in r["licences"] if m["template"] < 3)
        assert (r["n_words"], named) == brute_places(r["text"]) and r["words"] == "kept"


def test_notices_need_their_key_phrase(documents):
    found = {r["doc_id"]: {m["label"] for m in r["licences"]} for r in licences.find_licences(documents(list(enumerate(TEXTS)))).collect()}
    assert found[8] == {"mit"} and found[9] == set() and found[10] == {"cc-by"}


def test_empty_table(documents):
    assert licences.find_licences(documents([])).collect() == []
