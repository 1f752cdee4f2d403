"""Corpus jobs over the tables of a data folder: each takes (session, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.llm import (bin_packing, decontamination, katz, language_id, perspectives, pivot_search, prefix_trie,
                          ranked_search, secrets, sequences, simhash, token_counts, toxicity)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents", DOCUMENTS)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    return language_id.identify_languages(docs, model, keep=["doc_id"]) \
        .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a back-off model of four fifths of them, beside a word-count base."""
    docs = _documents(spark, data_dir)
    model = katz.fit_katz(docs.where(_fold(5) != 1))
    return katz.score_texts(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.value.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of 2048-token training sequences, with a checksum of each piece's ids."""
    pieces = sequences.pack_in_order(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.find_passages(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"),
                                          keep=["doc_id"])
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["after"] - p["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def render_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return perspectives.rotate_perspectives(_table(spark, data_dir, "conversations"))


def pack_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of a 2048-wide token-id matrix."""
    return bin_packing.pack_matrix(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), limit=1024,
                                     keep=["doc_id"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of largest inner product with each vector whose id is divisible by 50."""
    vectors = pivot_search.quantize(_table(spark, data_dir, "embeddings"))
    return pivot_search.largest_products(vectors.where(F.col("id") % 50 == 0), vectors, k=5) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind stand in plain sight, and where all of them are."""
    found = secrets.find_secrets(_documents(spark, data_dir), keep=["doc_id"])
    plain = F.filter("secrets", lambda s: s["plain"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return ranked_search.rank_documents(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"), k=20)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def map_shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings that conversations share once each is rebuilt on the first of its group of five ids."""
    conv = F.col("conv_id")
    return prefix_trie.prefix_tree(_table(spark, data_dir, "conversations"), base=conv - conv % 5,
                                   head=F.crc32(conv.cast("string").cast("binary")) % 9)
