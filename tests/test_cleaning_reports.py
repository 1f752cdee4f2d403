"""Cleaning, reports and RFM jobs against SQL statements of the same rules."""

from __future__ import annotations

import pytest

from keepwise.plans import cleaning as cleaning_jobs
from keepwise.plans import customers, reports
from tests.compare import assert_same_rows

CASES = [
    (cleaning_jobs.clean_transactions, cleaning_jobs.CLEAN_TRANSACTIONS_SQL, None),
    (cleaning_jobs.cleaning_funnel, cleaning_jobs.CLEANING_FUNNEL_SQL, ["stage_no"]),
    (cleaning_jobs.combine_exports, cleaning_jobs.COMBINE_EXPORTS_SQL, None),
    (reports.dataset_overview, reports.DATASET_OVERVIEW_SQL, None),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL, ["month_end"]),
    (reports.cohort_retention, reports.COHORT_RETENTION_SQL, ["cohort_month", "month_no"]),
    (reports.top_products, reports.TOP_PRODUCTS_SQL, ["rank"]),
    (reports.top_countries, reports.TOP_COUNTRIES_SQL, ["rank"]),
    (reports.orders_per_customer, reports.ORDERS_PER_CUSTOMER_SQL, ["customer_id"]),
    (reports.order_count_histogram, reports.ORDER_COUNT_HISTOGRAM_SQL, ["bin"]),
    (reports.order_count_stats, reports.ORDER_COUNT_STATS_SQL, None),
    (customers.rfm_metrics, customers.RFM_METRICS_SQL, ["customer_id"]),
    (customers.rfm_scores, customers.RFM_SCORES_SQL, ["customer_id"]),
    (customers.churn_labels, customers.CHURN_LABELS_SQL, ["customer_id"]),
    (customers.churn_rate, customers.CHURN_RATE_SQL, ["churned"]),
    (customers.lapsed_top_spenders, customers.LAPSED_TOP_SPENDERS_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, key):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql, key):
    assert_same_rows(job(spark, sf_small), sql, sf_small, key=key)
