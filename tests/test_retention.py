"""Jobs that look back in time, against the same figures worked out in pandas from simpler jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from keepwise.plans import cleaning
from keepwise.sources import tables


@pytest.fixture(scope="module")
def lines(spark, sf_small):
    return cleaning.clean_lines(spark, sf_small).toPandas()


def share_lower(churned: pd.Series, active: pd.Series) -> float:
    """Share of all (churned, active) pairs in which the churned value is lower, ties counting one half."""
    a, b = churned.to_numpy()[:, None], active.to_numpy()[None, :]
    return float(((a < b) + 0.5 * (a == b)).mean())


def test_csv_export_keeps_text_as_it_is(spark, tmp_path):
    # Made-up lines with accents, quotes, line breaks, backslashes and outer blanks.
    texts = ['caf\u00e9 7"" x"', ' two\nlines, one field ', 'back\\slash\\"', "NA", ""]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    head = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    rows = [f"{i},A{i},{t},2,2024-01-02 10:00:00,0.1,17850.0,France" for i, t in enumerate(quoted)]
    (tmp_path / "export.csv").write_bytes("\n".join([head, *rows, ""]).encode("latin-1"))
    got = cleaning.ingest_export(spark, str(tmp_path / "export.csv")).orderBy("invoice").collect()
    assert [r.description for r in got] == [*texts[:-1], None]
    assert {(r.price, r.customer_id, r.total_price) for r in got} == {(0.1, 17850, 0.2)}


def test_large_csv_export_is_split(spark, tmp_path):
    head = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    rows = [f'{i},A{i},"café, 7"" x",2,2024-01-02 10:00:00,0.1,17850.0,France' for i in range(500)]
    (tmp_path / "export.csv").write_bytes("\r\n".join([head, *rows, ""]).encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        whole, split = (tables.read_transactions_csv(spark, str(tmp_path / "export.csv"), multi_line=m)
                        for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == 500 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
