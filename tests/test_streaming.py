"""Streaming jobs fed in several micro-batches, stopped and restarted, equal the batch SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keepwise.plans import fixed
from keepwise.plans.fixed import decision_matrix_fixed, stored_trees
from keepwise.sources import tables
from keepwise.streaming import scoring
from tests.compare import assert_same_rows

PIECES = 6


def land_in_pieces(spark, data_dir: str, name: str, order_col: str) -> str:
    """Write a table into a fresh landing folder as PIECES files in arrival order."""
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-", dir="/tmp")
    df = tables.read_table(spark, data_dir, name)
    # Small test tables: one ordered window is fine here.
    ranked = df.withColumn("_piece", F.ntile(PIECES).over(Window.orderBy(order_col)))
    for piece in range(1, PIECES + 1):
        (ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1)
         .write.parquet(os.path.join(landing, f"piece_{piece:02d}")))
    return landing


def _stage(landing: str, upto: int) -> str:
    """A source folder holding the first ``upto`` pieces (links to the landed files)."""
    return os.path.join(landing, "piece_{" + ",".join(f"{p:02d}" for p in range(1, upto + 1)) + "}")


@pytest.fixture(scope="module")
def invoice_landing(spark, odd_dir):
    return land_in_pieces(spark, odd_dir, "invoice_lines", "loaded_at")


def test_lookup_stream_restart(spark, odd_dir):
    landing = land_in_pieces(spark, odd_dir, "customer_lookups", "requested_at")
    matrix = decision_matrix_fixed(spark, odd_dir)
    trees = stored_trees(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for upto in (3, PIECES):
        scoring.run_lookup_stream(spark, _stage(landing, upto), out, matrix, trees, files_per_batch=2)
    assert_same_rows(scoring.lookup_answers(spark, out), fixed.LOOKUP_CUSTOMERS_SQL, odd_dir, key=["lookup_id"])
