"""Writers of job tables, and the reader of the stored decision matrix."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepwise.sources import schemas


class NotReadyError(RuntimeError):
    """The stored table is missing or empty, so queries over it cannot run yet."""


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``: Parquet by default, or CSV with a header.

    Text is written as UTF-8 in both formats, so labels with symbols survive.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read what :func:`write_table` wrote."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    return reader.parquet(path)


def publish(df: DataFrame, path: str, fmt: str = "parquet", built_from: str = "") -> DataFrame:
    """Store ``df`` as the current version of the job table at ``path`` and return the stored copy.

    Each call writes a version folder of its own and then points
    ``path/current`` to it, so results read from earlier versions stay valid.
    ``built_from`` names the state of the input, by which a later reader can
    tell whether the table is still up to date.
    """
    spark, version = df.sparkSession, f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    write_table(df, f"{path}/{version}", fmt)
    spark.createDataFrame([(f"{version} {built_from}",)], "version string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/current")
    return read_table(spark, f"{path}/{version}", df.schema, fmt)


def current_version(spark: SparkSession, path: str, built_from: str | None = None) -> str:
    """Folder of the version that :func:`publish` stored last.

    :class:`NotReadyError` if there is none, or if it wasn't built from ``built_from``.
    """
    try:
        version, _, source = spark.read.text(f"{path}/current").first()[0].partition(" ")
        if built_from not in (None, source):
            raise NotReadyError(f"the table at {path} was built from other input")
        return f"{path}/{version}"
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise NotReadyError(f"no stored table at {path}") from exc
        raise


def write_clean_transactions(lines: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(lines, path, fmt)


def write_rfm_segments(cust: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(cust, path, fmt)


def write_decision_matrix(matrix: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(matrix, path, fmt)


def read_decision_matrix(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the stored decision matrix; raise :class:`NotReadyError` if missing or empty."""
    try:
        matrix = read_table(spark, path, schemas.DECISION_MATRIX, fmt)
        empty = matrix.isEmpty()
    except Exception as exc:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NotReadyError(f"decision matrix not ready: {path} is missing") from exc
        raise
    if empty:
        raise NotReadyError(f"decision matrix not ready: {path} is empty")
    return matrix
