"""Jobs on how customers move: revenue bridge, overdue customers, matched returns, drift of scored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.operators import movements
from keepwise.operators.churn import label_churn
from keepwise.operators.rfm import latest_invoice_ts
from keepwise.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_lines
from keepwise.plans.customers import CHURN_LABELS_SQL
from keepwise.plans.fixed import DECISION_MATRIX_FIXED_SQL, stored_matrix
from keepwise.plans.requests import REQUEST_LTV_SQL, SCORE_REQUESTS_SQL, score_requests
from keepwise.session import materialize
from keepwise.sources import tables

SCORED = ("frequency", "monetary", "predicted_ltv", "churn_probability")


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's revenue, explained by new, returning, growing, shrinking and lost customers."""
    return movements.revenue_bridge(clean_lines(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers silent for longer than ever before, whether or not they count as churned yet."""
    lines = materialize(clean_lines(spark, data_dir).select("customer_id", "invoice_ts"))
    return label_churn(movements.overdue_customers(lines), latest_invoice_ts(lines)).select(
        "customer_id", "purchase_days", "median_gap", "longest_gap", "silent_days", "churned")


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the purchase that it reverses."""
    return movements.match_returns(tables.read_invoice_lines(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new customers being scored differ from those that the models know, feature by feature."""
    scored = materialize(score_requests(spark, data_dir, digits=None).where(F.col("error").isNull()).select(*SCORED))
    return movements.distribution_drift(stored_matrix(spark, data_dir), scored, SCORED, ("customer", "request"))


# Revenue by month and what changed it.
REVENUE_BRIDGE_SQL = f"""
WITH lines AS ({CLEAN_TRANSACTIONS_SQL}),
spent AS (SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS m, sum(total_price) AS r
          FROM lines GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM spent),
firsts AS (SELECT customer_id, min(m) AS first FROM spent GROUP BY customer_id),
grid AS (
  SELECT months.m, first, now.r AS now, before.r AS before
  FROM months CROSS JOIN firsts
  LEFT JOIN spent now ON now.m = months.m AND now.customer_id = firsts.customer_id
  LEFT JOIN spent before ON before.m = months.m - INTERVAL 1 MONTH AND before.customer_id = firsts.customer_id)
SELECT last_day(m) AS month_end, coalesce(sum(now), 0) AS revenue,
       coalesce(sum(now) FILTER (WHERE m = first), 0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE m > first AND before IS NULL), 0) AS returning_revenue,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS expansion,
       coalesce(sum(before - now) FILTER (WHERE now < before), 0) AS contraction,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS lost_revenue
FROM grid GROUP BY m"""

# Customers whose silence exceeds their longest gap between purchase days.
OVERDUE_CUSTOMERS_SQL = f"""
WITH lines AS ({CLEAN_TRANSACTIONS_SQL}),
labels AS ({CHURN_LABELS_SQL}),
days AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM lines),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days),
rhythm AS (SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap) AS longest_gap,
                  (SELECT max(CAST(invoice_ts AS DATE)) FROM lines) - max(day) AS silent_days
           FROM gaps GROUP BY customer_id)
SELECT customer_id, purchase_days, median_gap, longest_gap, silent_days, churned
FROM rhythm JOIN labels USING (customer_id) WHERE silent_days > longest_gap"""

# Returned lines: the cleaning rules with the sign of the quantity turned, then the latest purchase before each.
MATCH_RETURNS_SQL = f"""
WITH bought AS ({CLEAN_TRANSACTIONS_SQL}),
returned AS ({CLEAN_TRANSACTIONS_SQL.replace("quantity > 0", "quantity < 0")}),
latest AS (
  SELECT r.*, (SELECT max(b.invoice_ts) FROM bought b WHERE b.customer_id = r.customer_id
               AND b.stock_code = r.stock_code AND b.invoice_ts <= r.invoice_ts) AS purchased_at
  FROM returned r)
SELECT invoice, stock_code, description, customer_id, quantity, invoice_ts AS returned_at,
       -quantity * price AS refund,
       (SELECT min(b.invoice) FROM bought b WHERE b.customer_id = l.customer_id AND b.stock_code = l.stock_code
        AND b.invoice_ts = l.purchased_at) AS purchase_invoice, purchased_at
FROM latest l"""

# Sizes, means and largest distance of cumulative shares, per feature.
SCORE_DRIFT_SQL = f"""
WITH matrix AS ({DECISION_MATRIX_FIXED_SQL}), scored AS ({SCORE_REQUESTS_SQL}), priced AS ({REQUEST_LTV_SQL}),
new AS (SELECT scored.* REPLACE (priced.predicted_ltv AS predicted_ltv) FROM scored JOIN priced USING (request_id)
        WHERE error IS NULL),
both_groups AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, {known} AS known FROM {table}"
                      for f in SCORED for table, known in (("matrix", "true"), ("new", "false")))}),
steps AS (SELECT feature, round(v, 6) AS v, count(*) FILTER (WHERE known) AS c, count(*) FILTER (WHERE NOT known) AS r
          FROM both_groups WHERE v IS NOT NULL GROUP BY ALL),
shares AS (SELECT feature, sum(c) OVER w / (SELECT count(*) FROM matrix) - sum(r) OVER w / (SELECT count(*) FROM new) AS d
           FROM steps WINDOW w AS (PARTITION BY feature ORDER BY v)),
apart AS (SELECT feature, max(abs(d)) AS distance FROM shares GROUP BY feature)
SELECT feature, count(*) FILTER (WHERE known) AS customers, count(*) FILTER (WHERE NOT known) AS requests,
       avg(v) FILTER (WHERE known) AS customer_mean, avg(v) FILTER (WHERE NOT known) AS request_mean,
       any_value(distance) AS distance
FROM both_groups LEFT JOIN apart USING (feature) GROUP BY feature"""
