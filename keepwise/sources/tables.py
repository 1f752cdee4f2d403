"""Readers of the input tables, each with its declared schema."""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.sources import schemas

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "customer_lookups": schemas.CUSTOMER_LOOKUPS,
    "model_params": schemas.MODEL_PARAMS,
    "tree_nodes": schemas.TREE_NODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def files_version(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short text that changes whenever a file of the named tables is added, removed or rewritten.

    Only names, sizes and times of the files are looked at.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .load([table_path(data_dir, name) for name in names])
    count, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def read_customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_lookups")


def read_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_params")


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def read_transactions_csv(spark: SparkSession, path: str,
                          encoding: str = "ISO-8859-1", multi_line: bool = True) -> DataFrame:
    """Read a raw invoice CSV export (header row, Latin-1 by default).

    Columns other than the price are read as text so that the cleaning rules,
    not the reader, decide what a number is; an empty field is null.  With
    ``multi_line`` a quoted field may hold line breaks, so each file is read by
    one task; turn it off for exports without such fields, and large files are
    split over tasks.  A header with other names fails.  Doubled quotes inside
    quoted fields are unescaped (``"café 7"" x"`` reads as ``café 7" x``).
    """
    return (spark.read.schema(schemas.INVOICE_EXPORT)
            .option("header", True)
            .option("encoding", encoding)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("enforceSchema", False)
            .csv(path))
