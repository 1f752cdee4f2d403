"""Continuous answers to scoring requests and customer lookups.

Requests and lookups are de-duplicated on their id by Structured Streaming's
state store, so an id answered in an earlier micro-batch is dropped, and a
restart resumes from the checkpointed state and offsets.  The stored model
parameters, trees, LTV median and decision matrix are loaded once per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keepwise.operators.trees import TreeEnsemble
from keepwise.sources import schemas
from keepwise.streaming.common import read_output, read_stream, run_available, write_batch

SCORE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("error", T.StringType()),
    T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DoubleType()),
    T.StructField("predicted_ltv", T.DoubleType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("action_code", T.StringType()), T.StructField("action_label", T.StringType())])
LOOKUP_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("error", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("predicted_ltv", T.DoubleType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("action", T.StringType()), T.StructField("action_code", T.StringType())])


def run_request_stream(spark: SparkSession, source: str, out_dir: str, bg, gg, trees: TreeEnsemble,
                       median: float, as_of: str, base_path: str | None = None,
                       files_per_batch: int | None = None) -> None:
    from keepwise.plans.requests import score_frame
    stream = read_stream(spark, source, schemas.SCORING_REQUESTS, base_path, files_per_batch)
    once = stream.dropDuplicates(["request_id"])
    path = os.path.join(out_dir, "answers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_frame(batch, bg, gg, trees, median, as_of), path, batch_id)

    run_available(once, handle, os.path.join(out_dir, "_checkpoint"), None)


def request_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, "answers"), SCORE_SCHEMA)


def run_lookup_stream(spark: SparkSession, source: str, out_dir: str, matrix: DataFrame, trees: TreeEnsemble,
                      base_path: str | None = None, files_per_batch: int | None = None) -> None:
    from keepwise.plans.fixed import answer_lookups
    stream = read_stream(spark, source, schemas.CUSTOMER_LOOKUPS, base_path, files_per_batch)
    once = stream.dropDuplicates(["lookup_id"])
    path = os.path.join(out_dir, "answers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_lookups(batch, matrix, trees), path, batch_id)

    run_available(once, handle, os.path.join(out_dir, "_checkpoint"), None)


def lookup_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, "answers"), LOOKUP_SCHEMA)
