"""Prepares a document table for training: toxic documents, copies and near copies go, secrets are redacted, the rest is packed.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of tables (for labels), and returns the
documents it keeps; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.llm.clause_grammar import drop_toxic
from adfunnel.llm.content_sort import drop_copies
from adfunnel.llm.cutting_stock import default_tokenizer, pack_documents, packed_sequences
from adfunnel.llm.prefix_join import drop_near_copies
from adfunnel.llm.secret_forest import redact_secrets
from adfunnel.llm.text import read_documents, written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts redacted."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096 ids, each with the documents in it."""
    return packed_sequences(*pack_documents(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
