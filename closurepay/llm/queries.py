"""The corpus operators applied to the tables of a folder, with the settings used in production.

Every function takes (spark, folder) and works on all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closurepay.llm import (bit_sliced_search, credential_scan, host_quality, jaccard_join, language_crf, line_overlap,
                            packing, pair_index_bpe, perspectives, token_alignment, toxicity, unigram_counts, vector_clusters)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(folds: int) -> Column:
    """Part of the documents that a row belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into pieces that fill training sequences of 2,048 tokens."""
    return packing.pack_by_mixture(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether it is good enough to keep."""
    return host_quality.judge_documents(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return bit_sliced_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each participant."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learned from."""
    documents = _table(spark, folder, "documents")
    held_out = fold(5) == 0
    model = toxicity.fit(documents.filter(~held_out), _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return line_overlap.remove_repeated_passages(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return pair_index_bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_components(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    documents = _table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = language_crf.fit(documents.filter(~held_out))
    return language_crf.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    vocabulary = unigram_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual each link is in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and the places of all."""
    words = credential_scan.ranked_words(tokenizer_file("word_bpe_49k.json"))
    found = credential_scan.find_secrets(_table(spark, folder, "documents"), words)
    known = F.filter("secrets", lambda s: s["kind"] != "password")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written("secrets").alias("spans"),
                        number("password"), F.transform("secrets", lambda s: s["guesses"]).alias("guesses"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, with the inertia of its cluster and of all."""
    found = vector_clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    inertia = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    centroids = spark.createDataFrame(list(enumerate(found.centroids)), "cluster int, centroid array<long>").select(
        "cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    # One row for each cluster.
    clusters = inertia.join(F.broadcast(centroids), "cluster").crossJoin(F.broadcast(total))
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
