"""Churn labels and the class balance of the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.operators.rfm import customer_activity, whole_days

CHURN_DAYS = 90


def label_churn(cust: DataFrame, latest: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Adds ``churned``: 1 when more than ``days`` whole days separate the
    customer's last purchase from the latest purchase in the data."""
    with_latest = cust.crossJoin(F.broadcast(latest.select("latest")))  # one row
    gap = whole_days(F.col("last_purchase_date"), F.col("latest"))
    return with_latest.withColumn("churned", F.when(gap > days, 1).otherwise(0).cast("int")).drop("latest")


def churn_labels(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """customer_id, last_purchase_date, churned."""
    last = lines.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_purchase_date"))
    # The latest purchase of all is the latest of the customers' last purchases; the per-customer
    # shuffle is shared, so the lines are read once.
    latest = last.agg(F.max("last_purchase_date").alias("latest"))
    return label_churn(last, latest, days).select(
        "customer_id", "last_purchase_date", "churned")


def churn_rate(labels: DataFrame) -> DataFrame:
    """Two rows (churned 0 and 1, even when empty): customers and share."""
    counts = labels.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"))
    total = labels.agg(F.count(F.lit(1)).alias("_total"))
    spine = labels.sparkSession.range(2).select(F.col("id").cast("int").alias("churned"))
    out = spine.join(counts, "churned", "left").crossJoin(F.broadcast(total))
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    return out.select("churned", customers.alias("customers"),
                      F.try_divide(customers.cast("double"), F.col("_total").cast("double")).alias("share"))


__all__ = ["label_churn", "churn_labels", "churn_rate", "customer_activity"]
