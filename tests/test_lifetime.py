"""Lifetime-value jobs under stored parameters against SQL of the same formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keepwise.operators import lifetime
from keepwise.plans import lifetime as jobs
from keepwise.sources.params import BgNbdParams, GammaGammaParams
from tests.compare import assert_same_rows

CASES = [
    (jobs.purchase_summary, jobs.PURCHASE_SUMMARY_SQL, ["customer_id"]),
    (jobs.bgnbd_log_likelihood, jobs.BGNBD_LOG_LIKELIHOOD_SQL, ["customer_id"]),
    (jobs.gamma_gamma_log_likelihood, jobs.GAMMA_GAMMA_LOG_LIKELIHOOD_SQL, ["customer_id"]),
    (jobs.expected_purchases, jobs.EXPECTED_PURCHASES_SQL, ["customer_id"]),
    (jobs.top_expected_purchasers, jobs.TOP_EXPECTED_PURCHASERS_SQL, ["rank"]),
    (jobs.expected_order_value, jobs.EXPECTED_ORDER_VALUE_SQL, ["customer_id"]),
    (jobs.customer_ltv, jobs.CUSTOMER_LTV_SQL, ["customer_id"]),
    (jobs.top_ltv_customers, jobs.TOP_LTV_CUSTOMERS_SQL, ["rank"]),
    (jobs.attach_ltv, jobs.ATTACH_LTV_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql, key):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, key=key, rel=1e-9, abs_tol=1e-9)


BG = BgNbdParams(0.243, 30.898, 0.793, 2.426)
GG = GammaGammaParams(6.25, 3.74, 15.44)


def test_published_examples(spark):
    rows = spark.createDataFrame(
        [(2.0, 213.0, 272.0, 22.35), (4.0, 1461.0, 1613.0, 50.0), (0.0, 0.0, 100.0, 0.0)],
        "x double, tx double, big_t double, m double")
    valued = lifetime.with_discounted_ltv(rows, "x", "tx", "big_t", "m", BG, GG, "ltv")
    got = lifetime.with_expected_purchases(valued, "x", "tx", "big_t", {"e": 90.0}, BG).withColumn(
        "eov", lifetime.expected_order_value(F.col("x"), F.col("m"), GG)).collect()
    assert [round(r.e, 6) for r in got] == [0.452536, 0.187387, 0.152478]
    assert [round(r.eov, 6) for r in got[:2]] == [24.663714, 48.540014]
    assert [round(r.ltv, 6) for r in got[:2]] == [10.944867, 8.917441]
    weeks = BgNbdParams(0.243, 4.414, 0.793, 2.426)
    paper = lifetime.with_expected_purchases(
        spark.createDataFrame([(2.0, 30.43, 38.86)], "x double, tx double, big_t double"),
        "x", "tx", "big_t", {"e": 39.0}, weeks)
    assert round(paper.first().e, 3) == 1.226


def test_purchase_summary_example(spark):
    lines = spark.createDataFrame(
        [(1, "2024-01-01 09:00:00", 10.0), (1, "2024-01-01 15:00:00", 5.0),
         (1, "2024-01-11 10:00:00", 20.0), (1, "2024-01-31 10:00:00", 40.0),
         (2, "2024-02-20 08:00:00", 7.0)],
        "customer_id long, ts string, total_price double").select(
        "customer_id", F.to_timestamp_ntz("ts").alias("invoice_ts"), "total_price")
    got = {r.customer_id: r for r in lifetime.purchase_summary(lines).collect()}
    assert (got[1].repeat_count, got[1].last_purchase_age, got[1].customer_age, got[1].avg_repeat_value) == (2, 30, 50, 30.0)
    assert (got[2].repeat_count, got[2].avg_repeat_value) == (0, 0.0)


@pytest.mark.parametrize("A, B", [(0.7, -0.4), (1.976, -0.207), (2.5, 1.5)])
def test_hypergeometric_function_up_to_one(spark, A, B):
    rows = [(c, rest) for c in (4.5, 7.0, 40.0) for rest in (0.999, 0.7, 0.6, 0.3, 0.05, 1e-3, 1e-5, 1e-13)]
    got = spark.createDataFrame(rows, "c double, rest double").select(
        "c", "rest", F.expr(lifetime.hyp2f1_sql(A, B, "c", "(1.0D - rest)", "rest")).alias("f")).collect()
    for r in got:
        if r.rest > 1e-4:
            term, terms = 1.0, [1.0]
            for j in range(int(45 / r.rest) + 60):
                term *= (A + j) * (B + j) / ((r.c + j) * (j + 1)) * (1 - r.rest)
                terms.append(term)
            assert r.f == pytest.approx(math.fsum(terms), rel=1e-11), r
        elif r.c - A - B > 1:  # nearly what Gauss's theorem gives at 1
            limit = math.gamma(r.c) * math.gamma(r.c - A - B) / math.gamma(r.c - A) / math.gamma(r.c - B)
            slope = abs(A * B / r.c) * 20
            assert r.f == pytest.approx(limit, rel=1e-11, abs=slope * r.rest), r


def test_expected_purchases_right_after_the_first(spark):
    """A rate that is nearly unbounded: alpha and the customer's age are tiny against the horizon."""
    params = BgNbdParams(0.3, 1e-6, 0.8, 2.5)
    got = lifetime.with_expected_purchases(spark.createDataFrame([(0.0, 0.0, 0.0)], "x double, tx double, age double"),
                                           "x", "tx", "age", {"e": 90.0, "longer": 91.0}, params).first()
    assert 0 < got.e < got.longer and math.isfinite(got.longer)
