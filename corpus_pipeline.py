"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.exact_duplicates import drop_exact_duplicates
from basketlens.llm.near_duplicates import drop_near_duplicates
from basketlens.llm.packing import pack_documents
from basketlens.llm.quality import fit_quality, held_out, keep_good_documents
from basketlens.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of low quality, as learned from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_good_documents(docs, fit_quality(docs, labels.filter(~held_out())))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of a fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
