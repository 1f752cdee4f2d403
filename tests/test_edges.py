"""Hand-made rows for the cleaning, scoring and decision edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from keepwise.operators import churn, cleaning, decisions, reports, rfm

RAW = "invoice string, stock_code string, description string, quantity string, invoice_date string, " \
      "price double, customer_id string, country string"
BASE = ("1001", "85123A", "MUG", "2", "12/1/10 8:26", 2.50, "17850.0", "France")


def _with(**change):
    fields = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
    row = list(BASE)
    for k, v in change.items():
        row[fields.index(k)] = v
    return tuple(row)


def test_cleaning_edges(spark):
    rows = [BASE, BASE, _with(customer_id=None), _with(customer_id=""), _with(quantity="-1"), _with(quantity="0"),
            _with(quantity="abc"), _with(quantity="NaN"), _with(price=0.0), _with(price=-3.0),
            _with(stock_code="POST"), _with(stock_code="post"), _with(stock_code="m"),
            _with(stock_code="BANK CHARGES"), _with(stock_code="gift_0001"),
            _with(stock_code="GIFT_0001", invoice="k1"), _with(stock_code="giftX1", invoice="k2"),
            _with(stock_code="POSTER", invoice="k3"), _with(stock_code=None, invoice="k4"),
            _with(invoice="C1001"), _with(description='café 7" x', invoice="k5"), _with(quantity="2.0")]
    raw = spark.createDataFrame(rows, RAW)
    got = cleaning.clean_transactions(raw).collect()
    by_invoice = {}
    for r in got:
        by_invoice.setdefault(r.invoice, []).append(r)
    # BASE twice, and '2.0' equal to '2' numerically: one line
    assert len(by_invoice["1001"]) == 1
    assert by_invoice["1001"][0].customer_id == 17850 and by_invoice["1001"][0].total_price == 5.0
    assert set(by_invoice) == {"1001", "k1", "k2", "k3", "k4", "C1001", "k5"}
    assert by_invoice["k5"][0].description == 'café 7" x'
    assert str(by_invoice["1001"][0].invoice_ts) == "2010-12-01 08:26:00"


def test_recency_rounds_down_on_elapsed_time(spark):
    lines = spark.createDataFrame(
        [(1, "2011-12-09 12:00:00", "a", 1.0), (2, "2011-09-09 12:01:00", "b", 1.0), (3, "2011-09-09 12:00:00", "c", 1.0)],
        "customer_id long, ts string, invoice string, total_price double").select(
        "customer_id", F.to_timestamp_ntz("ts").alias("invoice_ts"), "invoice", "total_price")
    m = {r.customer_id: r.recency_days for r in rfm.rfm_metrics(lines).collect()}
    c = {r.customer_id: r.churned for r in churn.churn_labels(lines).collect()}
    assert (m[2], c[2]) == (91, 0)
    assert (m[3], c[3]) == (92, 1)


def test_quintile_scores(spark):
    cust = spark.createDataFrame([(i, 10, 3, float(v)) for i, v in zip(range(1, 7), [1, 2, 4, 8, 16, 32])],
                                 "customer_id long, recency_days long, frequency long, monetary double")
    assert [r.m_score for r in rfm.rfm_scores(cust).orderBy("customer_id").collect()] == [1, 1, 2, 3, 4, 5]
    seven = spark.createDataFrame([(i, 10, 4, 1.0) for i in range(1, 8)],
                                  "customer_id long, recency_days long, frequency long, monetary double")
    assert [r.f_score for r in rfm.rfm_scores(seven).orderBy("customer_id").collect()] == [1, 1, 2, 3, 4, 5, 5]


def test_empty_months_are_zero(spark):
    lines = spark.createDataFrame([("2024-01-15 10:00:00", 3.0), ("2024-03-02 10:00:00", 4.0)],
                                  "ts string, total_price double").select(
        F.to_timestamp_ntz("ts").alias("invoice_ts"), "total_price")
    got = [(str(r.month_end), r.revenue) for r in reports.monthly_revenue(lines).orderBy("month_end").collect()]
    assert got == [("2024-01-31", 3.0), ("2024-02-29", 0.0), ("2024-03-31", 4.0)]


def test_threshold_ties_are_monitor(spark):
    cust = spark.createDataFrame([(1, 0.5, 10.0), (2, 0.51, 10.0), (3, 0.5, 10.01), (4, 0.9, 11.0)],
                                 "customer_id long, churn_probability double, predicted_ltv double")
    got = {r.customer_id: r.action_code for r in decisions.recommend_actions(cust, 10.0).collect()}
    assert got == {1: "monitor", 2: "let_go", 3: "nurture", 4: "retain"}
    labels = spark.createDataFrame([("🔴 Retain Immediately",), ("🔴 retain immediately",), ("⚪ Let Go ",)], "action string")
    codes = [r.c for r in labels.select(decisions.code_of_label(F.col("action")).alias("c")).collect()]
    assert codes == ["retain", None, None]


def test_invoice_totals_equal_those_of_the_clean_lines(spark):
    """Made-up lines of one invoice that differ only in where a text or a null stands, some repeated."""
    rows = [("1", *texts, q, "2024-03-01 10:00:00", 0.1, "7", country)
            for texts in (("A", None), (None, "A"), (None, None), ("A", ""), ("", "A"), ("AB", "C"), ("A", "BC"))
            for q in ("1", "1.0", "2") for country in ("France", "")]
    rows += [(invoice, "A", None, "1", "3/1/24 10:00", 0.1, "7", "France") for invoice in "12"]
    raw = spark.createDataFrame(rows * 2, RAW)
    want = rfm.invoice_totals(cleaning.clean_transactions(raw))
    totals = rfm.invoice_totals(cleaning.clean_amounts(raw))
    # Lines are sent between tasks once; the plan is read before it runs, when it stands there once.
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, want.collect())) and totals.count() == 2
