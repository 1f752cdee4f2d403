"""Recency, frequency and monetary (RFM) metrics and quintile scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.numeric import exact_sum
from keepwise.functions.ranking import exact_quantiles, global_row_number
from keepwise.session import materialize, run_together

QUINTILE_PROBABILITIES = (0.2, 0.4, 0.6, 0.8)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from start to end, rounded down on elapsed time."""
    return F.timestamp_diff("DAY", start, end)


def customer_activity(lines: DataFrame) -> DataFrame:
    """One row per customer: last purchase, distinct invoices, total spend.

    Spark aggregates partially before the shuffle on customer_id, so a
    customer holding a large share of the lines is reduced map-side.
    """
    return lines.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_date"),
        F.countDistinct("invoice").alias("frequency"),
        exact_sum("total_price").alias("monetary"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per customer invoice and time, with its exact line total.

    Every per-customer figure (recency, frequency, spend, purchase days, the
    latest invoice time) depends on the lines only through these totals, so
    jobs that need several of them read this much smaller table instead of
    the lines.  The total stays a ten-place decimal, so sums over it equal
    sums over the lines exactly.
    """
    return lines.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.sum(F.col("total_price").cast("decimal(38,10)")).alias("total_price"))


def latest_invoice_ts(lines: DataFrame) -> DataFrame:
    """One row, ``latest``: the latest invoice time over all lines."""
    return lines.agg(F.max("invoice_ts").alias("latest"))


def rfm_metrics(lines: DataFrame, snapshot: str | None = None, keep_last: bool = False) -> DataFrame:
    """Recency (whole days to snapshot), frequency (invoices) and monetary (spend).

    The snapshot defaults to the latest invoice time plus one day, so recency
    is at least 1.  ``keep_last`` keeps ``last_purchase_date`` for later steps.
    """
    activity = customer_activity(lines)
    if snapshot is None:
        snap = latest_invoice_ts(lines).select((F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
        activity = activity.crossJoin(F.broadcast(snap))  # one row
    else:
        activity = activity.withColumn("_snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    out = activity.withColumn("recency_days", whole_days(F.col("last_purchase_date"), F.col("_snapshot")).cast("long"))
    cols = ["customer_id", "recency_days", "frequency", "monetary"]
    if keep_last:
        cols.append("last_purchase_date")
    return out.select(*cols)


def _edges_below(value: Column, edges: list[Column]) -> Column:
    total = F.lit(0)
    for edge in edges:
        total = total + F.when(edge < value, 1).otherwise(0)
    return total


def quantile_edges(cust: DataFrame, column: str, approx: bool = False,
                   accuracy: int = 1000) -> DataFrame:
    """Inner quintile edges of a column, one row ``e0..e3``.

    Exact edges interpolate at p·(n−1) (distributed ranks); approximate edges
    use ``percentile_approx`` with rank error at most 1/accuracy.
    """
    if approx:
        arr = F.percentile_approx(F.col(column).cast("double"), list(QUINTILE_PROBABILITIES), accuracy)
        return cust.agg(arr.alias("_e")).select(*[F.col("_e")[i].alias(f"e{i}") for i in range(4)])
    q = exact_quantiles(cust, column, QUINTILE_PROBABILITIES)
    return q.select(*[F.col(f"q{i}").alias(f"e{i}") for i in range(4)])


def rfm_scores(cust: DataFrame, approx: bool = False) -> DataFrame:
    """Adds r_score, f_score, m_score (1..5) and the three-digit rfm_score.

    Recency and spend are scored by the quintile edges of their values (ties
    share a score; repeated edges each count, leaving some scores unused).
    Frequency is scored by the quintile of its rank, ties broken by ascending
    customer id: max(1, ceil(5·(rank−1)/(n−1))), and 1 when n = 1.
    """
    cust = materialize(cust)  # read four times below
    r_edges, m_edges, ranked = run_together(
        cust.sparkSession, lambda: quantile_edges(cust, "recency_days", approx),
        lambda: quantile_edges(cust, "monetary", approx),
        lambda: global_row_number(cust, ["frequency", "customer_id"], name="_f_rank"))
    r_edges, m_edges = (edges.select(*[F.col(f"e{i}").alias(f"_{name}{i}") for i in range(4)])
                        for name, edges in (("r", r_edges), ("m", m_edges)))
    n = cust.agg(F.count(F.lit(1)).alias("_n"))
    # Three one-row frames of edges and counts, broadcast to every task.
    scored = ranked.crossJoin(F.broadcast(r_edges.crossJoin(m_edges).crossJoin(n)))
    r_score = F.lit(5) - _edges_below(F.col("recency_days"), [F.col(f"_r{i}") for i in range(4)])
    m_score = F.lit(1) + _edges_below(F.col("monetary"), [F.col(f"_m{i}") for i in range(4)])
    f_score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5) * (F.col("_f_rank") - 1) / (F.col("_n") - 1))))
    scored = (scored.withColumn("r_score", r_score.cast("int"))
              .withColumn("f_score", f_score.cast("int"))
              .withColumn("m_score", m_score.cast("int")))
    scored = scored.withColumn("rfm_score", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))
    keep = [c for c in cust.columns] + ["r_score", "f_score", "m_score", "rfm_score"]
    return scored.select(*keep)
