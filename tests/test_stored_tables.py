"""Stored job tables: earlier results stay readable, copies agree, and scoring works from a saved bundle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keepwise.plans import fixed
from keepwise.session import work_path
from keepwise.sources import sinks


def test_earlier_result_survives_a_new_version(spark, tmp_path):
    path = str(tmp_path / "numbers")
    first, second = sinks.publish(spark.range(3), path), sinks.publish(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(sinks.current_version(spark, path)).count() == 5
    with pytest.raises(sinks.NotReadyError):
        sinks.current_version(spark, str(tmp_path / "nothing"))


def test_work_path_outlives_the_session_and_tells_folders_apart(spark):
    session_folder = os.path.basename(spark.sparkContext.getCheckpointDir())
    path = work_path(spark, "matrix", "/data/a")
    assert session_folder not in path and path != work_path(spark, "matrix", "/data/b")


def test_exported_matrix_copies_are_equal(spark, sf_small):
    both = fixed.write_decision_matrix(spark, sf_small)
    text, binary = (both.where(both.format == f).drop("format") for f in ("csv", "parquet"))
    assert text.count() == binary.count() > 0
    assert text.exceptAll(binary).isEmpty() and binary.exceptAll(fixed.stored_matrix(spark, sf_small)).isEmpty()


def test_segment_table_has_every_customer(spark, sf_small):
    got = fixed.rfm_segment_table(spark, sf_small)
    want = fixed.stored_matrix(spark, sf_small).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_dashboard_jobs_share_one_matrix_until_lines_arrive(spark, sf_small, tmp_path, monkeypatch):
    for name in fixed.MATRIX_INPUTS:
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    built, build = [], fixed.decision_matrix_plan
    monkeypatch.setattr(fixed, "decision_matrix_plan", lambda *args: built.append(args) or build(*args))
    data_dir = str(tmp_path)
    before = fixed.retention_kpis(spark, data_dir).first()["total_customers"]
    assert fixed.segment_counts(spark, data_dir).agg({"customers": "sum"}).first()[0] == before
    assert len(built) == 1
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    known = fixed.stored_matrix(spark, data_dir).first()["customer_id"]
    # A made-up customer who buys what a known one bought.
    lines.where(lines.customer_id.cast("double") == known).withColumn("customer_id", F.lit("999999999.0")) \
        .write.mode("append").parquet(f"{data_dir}/invoice_lines.parquet")
    assert fixed.retention_kpis(spark, data_dir).first()["total_customers"] == before + 1
    assert len(built) == 2


def test_an_earlier_export_stays_readable(spark, sf_small):
    first = fixed.write_decision_matrix(spark, sf_small)
    second = fixed.write_decision_matrix(spark, sf_small)
    assert first.count() == second.count() > 0


def test_lines_are_cleaned_in_as_many_tasks_as_the_table_needs(spark, tmp_path, monkeypatch):
    """A task holds its lines in memory, so their number must not follow the table's; the invoices are made up."""
    spark.range(2000).selectExpr(
        "CAST(id % 500 AS STRING) AS invoice", "CAST(id AS STRING) AS stock_code", "'MUG' AS description",
        "'2' AS quantity", "'2024-03-01 10:00:00' AS invoice_date", "1.5D AS price",
        "CAST(id % 100 AS STRING) AS customer_id", "'France' AS country", "TIMESTAMP '2024-03-02 00:00:00' AS loaded_at") \
        .write.parquet(str(tmp_path / "invoice_lines.parquet"))
    monkeypatch.setattr(fixed, "TASK_LINES", 100, raising=False)
    totals = fixed.customer_invoices(spark, str(tmp_path))
    assert totals.count() == 500 and totals.agg(F.sum("total_price")).first()[0] == 6000
    assert len(totals.inputFiles()) == 20
