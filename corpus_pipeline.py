"""Prepares a corpus for training a language model: five stages from raw documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.llm.columns import store
from keepwise.llm.decontamination import remove_passages
from keepwise.llm.language_id import UNKNOWN, fit_languages, identify_languages
from keepwise.llm.secrets import redact_secrets
from keepwise.llm.sequences import pack_in_order
from keepwise.llm.simhash import drop_near_duplicates

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, lang = (f"c{docs.columns.index(c)}" for c in ("text", "lang"))
    found = identify_languages(plain, fit_languages(plain, text, lang), text)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)) \
        .select(*plain.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of documents, and drop documents that mostly consist of them."""
    return remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text, encoded ones too."""
    return redact_secrets(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of at most 2048 tokens."""
    return pack_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
