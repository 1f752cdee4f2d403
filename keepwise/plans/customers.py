"""Per-customer jobs: RFM metrics and scores, churn labels and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.operators import churn, rfm
from keepwise.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_lines

# Per-customer RFM metrics as SQL (a CTE body named rfm_metrics).
RFM_BODY_CTE = """
snapshot AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS snapshot, max(invoice_ts) AS latest FROM clean),
activity AS (
  SELECT customer_id, max(invoice_ts) AS last_purchase_date, count(DISTINCT invoice) AS frequency,
         CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) AS monetary
  FROM clean GROUP BY customer_id
),
rfm_metrics AS (
  SELECT customer_id, (epoch_us(snapshot) - epoch_us(last_purchase_date)) // 86400000000 AS recency_days,
         frequency, monetary, last_purchase_date,
         CAST(CASE WHEN (epoch_us(latest) - epoch_us(last_purchase_date)) // 86400000000 > 90 THEN 1 ELSE 0 END
              AS INTEGER) AS churned
  FROM activity, snapshot
),
edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m, count(*) AS n
  FROM rfm_metrics
),
rfm_scores AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(5 - (CAST(r[1] < recency_days AS INTEGER) + CAST(r[2] < recency_days AS INTEGER)
                 + CAST(r[3] < recency_days AS INTEGER) + CAST(r[4] < recency_days AS INTEGER)) AS INTEGER) AS r_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (f_rank - 1) / (n - 1))) END AS INTEGER) AS f_score,
         CAST(1 + (CAST(m[1] < monetary AS INTEGER) + CAST(m[2] < monetary AS INTEGER)
                 + CAST(m[3] < monetary AS INTEGER) + CAST(m[4] < monetary AS INTEGER)) AS INTEGER) AS m_score,
         last_purchase_date, churned
  FROM (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS f_rank FROM rfm_metrics), edges
),
rfm_scored AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
  FROM rfm_scores
)"""
RFM_METRICS_CTE = f"""
clean AS ({CLEAN_TRANSACTIONS_SQL}),{RFM_BODY_CTE}"""

# Whole days since last purchase, distinct invoices and spend per customer.
RFM_METRICS_SQL = f"""WITH {RFM_METRICS_CTE}
SELECT customer_id, recency_days, frequency, monetary FROM rfm_metrics"""

# Quintile scores per customer.
RFM_SCORES_SQL = f"""WITH {RFM_METRICS_CTE}
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score FROM rfm_scored"""

# Last purchase and churn flag per customer.
CHURN_LABELS_SQL = f"""WITH {RFM_METRICS_CTE}
SELECT customer_id, last_purchase_date, churned FROM rfm_metrics"""

# Count and share per churn class, both classes always present.
CHURN_RATE_SQL = f"""WITH {RFM_METRICS_CTE},
classes AS (SELECT CAST(c AS INTEGER) AS churned FROM range(2) t(c)),
counts AS (SELECT churned, count(*) AS customers FROM rfm_metrics GROUP BY churned)
SELECT classes.churned, coalesce(counts.customers, 0) AS customers,
       coalesce(counts.customers, 0) / (SELECT CAST(count(*) AS DOUBLE) FROM rfm_metrics) AS share
FROM classes LEFT JOIN counts USING (churned)"""

# Top spend quintile customers who have churned.
LAPSED_TOP_SPENDERS_SQL = f"""WITH {RFM_METRICS_CTE}
SELECT customer_id, monetary, recency_days, last_purchase_date FROM rfm_scored
WHERE m_score = 5 AND churned = 1"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics with the last purchase kept, from the current export."""
    return rfm.rfm_metrics(clean_lines(spark, data_dir), keep_last=True)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_metrics(spark, data_dir).drop("last_purchase_date")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores with approximate edges (rank error ≤ 0.1%) for very large customer tables."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir), approx=True)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_labels(clean_lines(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_rate(churn_labels(spark, data_dir))


def lapsed_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-quintile spenders (m_score 5) who have churned; no model needed."""
    scored = rfm.rfm_scores(customer_metrics(spark, data_dir))
    # The latest line of all is the latest of the customers' last purchases: no second pass over the lines.
    latest = scored.agg(F.max("last_purchase_date").alias("latest"))
    labelled = churn.label_churn(scored, latest)
    return (labelled.where((F.col("m_score") == 5) & (F.col("churned") == 1))
            .select("customer_id", "monetary", "recency_days", "last_purchase_date"))
