"""A corpus of raw documents turned into training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. ``run`` applies them to the table ``documents`` of a folder; every stage's
result is written to the shared folder and read again by the next. Rows without an
id pass the first three stages and end at the near-duplicate join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closurepay.llm import host_quality, jaccard_join, language_crf, line_overlap, packing
from closurepay.llm.queries import tokenizer_file
from closurepay.llm.storage import stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: those without text or letters."""
    return language_crf.in_a_language(docs, language_crf.fit(docs))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly fails them."""
    return host_quality.keep_good_documents(docs)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds; drop documents of which nothing is left."""
    cleaned = line_overlap.remove_repeated_passages(docs)
    left = (F.col("lines_removed") == 0) | F.rlike("text", F.lit(host_quality.NOT_SPACE))
    return cleaned.filter(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat this id, the one whose other columns sort first is kept.
    """
    groups = jaccard_join.near_duplicate_components(docs)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    others = F.struct(*(c for c in docs.columns if c != "doc_id"))
    return kept.groupBy("doc_id").agg(F.min(others).alias("row")).select("doc_id", "row.*").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences, each with the mixture of the whole corpus."""
    return packing.pack_by_mixture(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("quality rules", keep_good_documents),
    ("line deduplication", remove_shared_passages),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
