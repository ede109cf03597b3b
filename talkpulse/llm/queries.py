"""Jobs over the tables of a corpus folder: ``documents``, ``labels``, ``embeddings``, ``conversations``.

Each takes ``(spark, folder)`` and returns a DataFrame with one row per input
row, or per query for searches.  They apply the operators of this package with
production settings and add digests, so that results can be compared without
moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.llm import bpe, centroids, codebooks, languages, licences, mixing, near_text, near_vectors, repeats, secret_scan, top_k, toxicity
from talkpulse.llm.frames import read, stored

VOCABULARY = "word_bpe_49k.json"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = bpe.decode_ids(bpe.encode_texts(read(spark, folder, "documents").select("doc_id", "text"), file), file)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sizes = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("words"))
    return mixing.mix(sizes, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = licences.find_licences(read(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("licences", lambda m: m["template"] < len(licences.NAMES))
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda m: m["label"]))), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.transform("named", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("named", lambda m: m["start"])).alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, and the places of all."""
    found = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text"))
    spell = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    known = F.filter("secrets", lambda m: m["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.FORMS), F.sha2(spell(known).cast("binary"), 256).alias("base_sha256"), spell(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out to measure it."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read(spark, folder, "labels").where(~held_out())
    scored = toxicity.score(read(spark, folder, "documents").select("doc_id", "text"), labels.select("doc_id", "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    return top_k.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier ones are gone."""
    cut = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return cut.select("doc_id", "n_bytes", removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label."""
    return near_vectors.near_duplicates(read(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_text.near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labelled ones is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, folder, "documents")
    found = languages.identify(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and squared distance, with the sums of those and a digest of the centroid."""
    found, final = centroids.cluster(read(spark, folder, "embeddings"))
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    by_cluster = lambda values: F.get(F.array(*map(F.lit, values)), "cluster")
    spelled = [",".join(map(str, c)) for c in final.tolist()] or [""]
    fits = lambda total: F.lit(str(total)).try_cast("long")  # null where even 64 bits do not hold a sum
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(F.array(*[fits(sums.get(i, 0)) for i in range(len(spelled))]), "cluster").alias("cluster_inertia"),
        fits(sum(sums.values())).alias("inertia"), F.sha2(by_cluster(spelled).cast("binary"), 256).alias("centroid_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    found, books = codebooks.compress(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    found = stored(found.select("vec_id", "label", "code", "error"), "codes")
    total = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long")
    labels = found.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))).cast("binary"), 256)
    return found.join(labels, found["label"].eqNullSafe(labels["of"])).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
