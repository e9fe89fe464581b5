"""The text and vector operators applied to whole stored tables.

Each function takes a session and the folder that holds the tables
``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_model, licences, line_dedup, mixing, packing, quality_classifier, quality_rules, secrets
from strata.llm import simhash_dedup, source_divergence, url_filter, vector_codes, vector_dedup
from strata.llm.staging import read_table, stage

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MOST_BITS = 4, 4
LEAST_QUALITY = 0.3
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    sized = stage(docs, "document-sizes")
    weighted = mixing.cycled_weights(sized, "source", "size", SOURCE_WEIGHTS)
    return mixing.mix(sized, weighted, "size").select(
        "doc_id", "source", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors with their near-duplicates' number and group; one of each group is kept."""
    linked = vector_dedup.link_vectors(read_table(spark, base_dir, "embeddings"), threshold=0.9)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its words."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences."""
    return packing.pack(read_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","),
                          F.lit(""))

    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    found = found.withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256)
                        .alias("base_sha256"), listed(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether its quality is good enough."""
    trusted = quality_rules.trusted_ids(read_table(spark, base_dir, "labels"))
    return quality_rules.judge(read_table(spark, base_dir, "documents"), trusted)


def text_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality by a classifier that has not seen a fifth of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    weights = quality_classifier.train(docs, labels.where(_fold(5) != 0), "quality")
    return (docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                        quality_classifier.score(docs, weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log10 probability under a language model of six sevenths of them."""
    scored = language_model.score_documents(read_table(spark, base_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def vector_code_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's code, its error, and the error of all vectors of its label."""
    coded, books = vector_codes.encode(read_table(spark, base_dir, "embeddings"))
    coded = stage(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart."""
    return source_divergence.audit(read_table(spark, base_dir, "documents"), least_documents=30, top_terms=50)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of lines, how many of them other documents repeat, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents")
    index = line_dedup.build_index(docs, least_documents=10, least_chars=1)
    return line_dedup.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
