import os
import random

import pytest
from tokenizers import Tokenizer

from talkpulse.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no vocabulary")


def odd_texts():
    """Random strings over letters that make splitting, case and normal forms matter."""
    rng = random.Random(3)
    letters = "aehnrtsio" * 3 + "AEIOU019'\"!?.,#ΣσİßéñÅ漢字ก้😀 \t\n\x0b\x1c\x85\xa0 ſ"
    fixed = [None, "", "  ", "<|endoftext|>x<|startoftext|>", "it's 12", "a" * 3000, "!?" * 2000, "café"]
    return fixed + ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]


def test_same_tokens_and_text_as_the_library(spark, documents):
    library = Tokenizer.from_file(FILE)
    docs = documents(list(enumerate(odd_texts())))
    for r in bpe.decode_ids(bpe.encode_texts(docs, FILE), FILE).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False)), r["text"]


def test_empty_table(documents):
    assert bpe.decode_ids(bpe.encode_texts(documents([]), FILE), FILE).collect() == []


def test_a_word_is_encoded_once_whatever_follows_it():
    with open(FILE, encoding="utf-8") as f:
        codec = bpe.WordCodec(f.read())
    done, work = [], codec.words.work
    codec.words.work = lambda word: done.append(word) or work(word)
    codec.encode("stream, stream. (stream) stream")
    assert done.count("stream") == 1
