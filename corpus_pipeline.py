"""Prepares a training corpus from the table ``documents``, stage by stage.

Each stage reads what the one before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm import language, minhash, packing, toxicity
from strider.llm.common import read_table, stage

SHINGLE_WORDS = 5  # shorter runs would also drop documents that differ in many scattered words


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language, such as empty or garbled ones.

    Documents stay if none of them declares a language to learn from.
    """
    return language.identify_documents(docs).where(language.in_a_language()).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    return toxicity.with_toxicity(docs, read_table(spark, tables_dir, "labels")).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each document."""
    kept = minhash.near_duplicates(docs, SHINGLE_WORDS).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", keep_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each stage returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
