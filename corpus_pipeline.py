"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, packing, quality_classifier, secrets, simhash_dedup
from strata.llm.jobs import LEAST_QUALITY, MOST_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, SOURCE_WEIGHTS
from strata.llm.staging import read_table, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    weights = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"), "quality")
    return docs.where(quality_classifier.score(docs, weights) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.without_duplicates(docs, SHINGLE_WORDS, MOST_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with secrets masked in their texts."""
    return secrets.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix by source weights takes, as often as it takes them."""
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("words"), F.struct("*").alias("doc"))
    weighted = mixing.cycled_weights(sized, "source", "words", SOURCE_WEIGHTS)
    return mixing.mixed_documents(mixing.mix(sized, weighted, "words")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their tokens, placed in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each result written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_function in STAGES:
        docs = stage(stage_function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
