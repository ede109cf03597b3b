"""From raw documents to training tokens.

Each stage takes the documents its predecessor kept, with their columns
``doc_id, text, lang, source, n_chars``, and the folder of the other tables.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.llm import bpe, mixing, near_text, secret_scan, toxicity
from talkpulse.llm.frames import read, stored

VOCABULARY = "word_bpe_49k.json"
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Further columns of the documents pass through a stage, whatever names its operator works with."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).toDF(*docs.columns)

    return run_stage


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents scored as toxic."""
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.score(docs, labels).where("predicted = 0").select(*docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return near_text.without_copies(docs)


@keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets inside texts."""
    return secret_scan.redact(secret_scan.scan(docs)).select(*docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for."""
    mixed = mixing.mix(docs, mixing.word_count())
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the tokens of each text as ``ids``."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
