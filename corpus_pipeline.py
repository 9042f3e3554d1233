"""Turn raw documents into packed training sequences.

Low-quality and toxic documents are dropped, one document of each group of
near duplicates stays, personal data is redacted, and what is left is packed
into token sequences.  Every stage takes the documents its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import ngram_join, personal_data, quality, sequence_packing, toxicity
from matchcast.llm.queries import is_held_out, tokenizer_file
from matchcast.llm.shared import read_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labelled ones."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams."""
    return ngram_join.one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into token sequences of one length."""
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
