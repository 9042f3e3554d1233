"""The operations of this package applied to the stored tables.

Every function takes a session and the folder of the tables, reads whole
tables and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (
    license_scan,
    line_dedup,
    neighbours,
    ngram_join,
    personal_data,
    quality,
    ranked_search,
    secret_scan,
    segmentations,
    sequence_packing,
    token_counts,
    toxicity,
)
from matchcast.llm.shared import read_table, whole_text


def tokenizer_file(name: str) -> bytes:
    """Contents of a vocabulary file in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sequence_packing_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token pieces of at most 1,024 tokens, packed into full training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 75 % common five-word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def is_held_out() -> Column:
    """Every fifth document by checksum of its id is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    models = toxicity.train_toxicity_model(docs, labels)
    score = toxicity.toxicity(whole_text(), models)
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; equal texts are scanned once."""
    findings, _ = secret_scan.scan_history(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return findings.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, votes and the decision to keep or drop, for every document."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "quality", *quality.VOTES)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans to redact."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda span: span["kind"].isin(*personal_data.BASE_PATTERNS))
    kinds = F.transform("spans", lambda span: span["kind"])
    return found.select(
        "doc_id",
        *[
            (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
            for kind in personal_data.BASE_PATTERNS
        ],
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])


def segmentations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document as token ids, with the text decoded from each."""
    model = tokenizer_file("piece_bpe_32k.model")
    return segmentations.encode(read_table(spark, tables_dir, "documents"), model, with_text=True)


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License that every document states itself; without paths, none is inherited."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_scan.stated_license(whole_text()).alias("stated")).select("doc_id", "stated.*")


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with every benchmark item, by the terms in them."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped because an earlier document holds them, and a checksum of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
