"""Sales report jobs over the clean lines of the current export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepwise.operators import reports
from keepwise.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_lines

_CLEAN = f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})"
_EXACT_SUM = "CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE)"

# Date range, distinct counts and revenue of the clean lines.
DATASET_OVERVIEW_SQL = f"""{_CLEAN}
SELECT min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS stock_codes,
       count(DISTINCT country) AS countries, coalesce({_EXACT_SUM}, 0.0) AS revenue
FROM clean"""

# Customers of each first-purchase month who bought in each month since.
COHORT_RETENTION_SQL = f"""{_CLEAN},
months AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS month FROM clean),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
spine AS (SELECT cohort, cohort_size, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS no
          FROM sizes),
active AS (SELECT cohort, date_diff('month', cohort, month) AS no, count(*) AS n
           FROM months JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT last_day(cohort) AS cohort_month, CAST(no AS INTEGER) AS month_no, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM spine LEFT JOIN active USING (cohort, no)"""

# Revenue per month end, every month of the range present.
MONTHLY_REVENUE_SQL = f"""{_CLEAN},
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)),
                                      date_trunc('month', max(invoice_ts)), INTERVAL 1 MONTH)) AS m
        FROM clean HAVING count(*) > 0)
), per_month AS (
  SELECT CAST(last_day(invoice_ts) AS DATE) AS month_end, {_EXACT_SUM} AS revenue FROM clean GROUP BY 1
)
SELECT months.month_end, coalesce(per_month.revenue, 0.0) AS revenue
FROM months LEFT JOIN per_month USING (month_end)"""

# Ten highest-revenue descriptions.
TOP_PRODUCTS_SQL = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description ASC) AS INTEGER) AS rank, description, revenue
FROM (SELECT description, {_EXACT_SUM} AS revenue FROM clean WHERE description IS NOT NULL GROUP BY description)
ORDER BY revenue DESC, description ASC LIMIT 10"""

# Ten highest-revenue countries.
TOP_COUNTRIES_SQL = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC) AS INTEGER) AS rank, country, revenue
FROM (SELECT country, {_EXACT_SUM} AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country)
ORDER BY revenue DESC, country ASC LIMIT 10"""

# Distinct invoices per customer.
ORDERS_PER_CUSTOMER_SQL = f"""{_CLEAN}
SELECT customer_id, count(DISTINCT invoice) AS orders FROM clean GROUP BY customer_id"""

# Fifty equal-width bins of orders per customer.
ORDER_COUNT_HISTOGRAM_SQL = f"""{_CLEAN},
orders AS (SELECT customer_id, count(DISTINCT invoice) AS orders FROM clean GROUP BY customer_id),
rng0 AS (SELECT CAST(min(orders) AS DOUBLE) AS lo0, CAST(max(orders) AS DOUBLE) AS hi0 FROM orders),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0),
rngw AS (SELECT lo, hi, (hi - lo) / 50.0 AS w FROM rng WHERE lo IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + CAST(b - 1 AS DOUBLE) * w AS lower, lo + CAST(b AS DOUBLE) * w AS upper
         FROM rngw, range(1, 51) t(b)),
placed AS (
  SELECT o.orders, CAST(o.orders AS DOUBLE) AS v,
         CAST(floor((CAST(o.orders AS DOUBLE) - lo) / w) AS BIGINT) + 1 AS b0, lo, w
  FROM orders o, rngw
),
assigned AS (
  SELECT least(greatest(CASE WHEN v < lo + CAST(b0 - 1 AS DOUBLE) * w THEN b0 - 1
                             WHEN v >= lo + CAST(b0 AS DOUBLE) * w THEN b0 + 1 ELSE b0 END, 1), 50) AS bin
  FROM placed
)
SELECT bins.bin, bins.lower, bins.upper, coalesce(c.customers, 0) AS customers
FROM bins LEFT JOIN (SELECT bin, count(*) AS customers FROM assigned GROUP BY bin) c ON c.bin = bins.bin"""

# Median orders, one-order customers and all customers.
ORDER_COUNT_STATS_SQL = f"""{_CLEAN},
orders AS (SELECT customer_id, count(DISTINCT invoice) AS orders FROM clean GROUP BY customer_id)
SELECT CAST(quantile_cont(orders, 0.5) AS DOUBLE) AS median_orders,
       count(*) FILTER (WHERE orders = 1) AS one_order_customers, count(*) AS customers
FROM orders"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(clean_lines(spark, data_dir), n=10)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(clean_lines(spark, data_dir), n=10)


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_per_customer(clean_lines(spark, data_dir))


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_count_histogram(clean_lines(spark, data_dir), bins=50)


def order_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_count_stats(clean_lines(spark, data_dir))
