"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last one encodes them.  :func:`run` writes
every stage's result to the shared folder, so that a lost executor or a failed
stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm import decontamination, jaccard, language, secrets, sentencepiece_codec
from trip_analytics.llm.links import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language.in_known_languages(docs, docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentencepiece_codec.encode_documents(docs, sentencepiece_codec.default_model())


STAGES = [
    ("identify_language", identify_language),
    ("join_near_duplicates", join_near_duplicates),
    ("remove_benchmark_leaks", remove_benchmark_leaks),
    ("mask_secrets", mask_secrets),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the encoded ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
