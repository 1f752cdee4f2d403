"""Value and risk bands, the recommended action, and dashboard queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions.ranking import exact_quantiles, global_row_number

RISK_THRESHOLD = 0.5
# Action code and dashboard label of each (risk, value) combination.
ACTIONS = {
    "retain": "🔴 Retain Immediately",
    "let_go": "⚪ Let Go",
    "nurture": "🟢 Nurture",
    "monitor": "🔵 Monitor",
}
RETAIN_MARKER = "Retain"
RETAIN_LIST_SIZE = 20


def ltv_median(cust: DataFrame, approx: bool = False, accuracy: int = 100_000) -> DataFrame:
    """One row ``_median``: the median LTV of all customers, zeros included.

    Exact by default (distributed ranks); ``approx`` uses percentile_approx
    with rank error 1/accuracy, for very large customer tables.
    """
    if approx:
        return cust.agg(F.percentile_approx("predicted_ltv", 0.5, accuracy).cast("double").alias("_median"))
    return exact_quantiles(cust, "predicted_ltv", [0.5]).select(F.col("q0").alias("_median"))


def with_median(cust: DataFrame, median: DataFrame | float) -> DataFrame:
    if isinstance(median, DataFrame):
        return cust.crossJoin(F.broadcast(median.select("_median")))  # one row
    return cust.withColumn("_median", F.lit(float(median)))


def high_value(ltv: Column, median: Column) -> Column:
    return F.coalesce(ltv > median, F.lit(False))


def high_risk(probability: Column, threshold: float = RISK_THRESHOLD) -> Column:
    return F.coalesce(probability > F.lit(threshold), F.lit(False))


def value_risk_bands(cust: DataFrame, median: DataFrame | float, risk: float = RISK_THRESHOLD) -> DataFrame:
    """ltv_band 'High LTV' when LTV > median; risk_band 'High Risk' when probability > risk (strict)."""
    out = with_median(cust, median)
    return out.select(
        "customer_id",
        F.when(high_value(F.col("predicted_ltv"), F.col("_median")), "High LTV").otherwise("Low LTV").alias("ltv_band"),
        F.when(high_risk(F.col("churn_probability"), risk), "High Risk").otherwise("Low Risk").alias("risk_band"))


def action_struct(ltv: Column, probability: Column, median: Column, risk: float = RISK_THRESHOLD) -> Column:
    """struct(code, label) for the action of a (probability, LTV) pair."""
    hv, hr = high_value(ltv, median), high_risk(probability, risk)

    def act(code):
        return F.struct(F.lit(code).alias("code"), F.lit(ACTIONS[code]).alias("label"))
    return (F.when(hr & hv, act("retain")).when(hr, act("let_go"))
            .when(hv, act("nurture")).otherwise(act("monitor")))


def recommend_actions(cust: DataFrame, median: DataFrame | float, risk: float = RISK_THRESHOLD) -> DataFrame:
    """Adds action_code, action_label and action (which repeats the label)."""
    out = with_median(cust, median)
    out = out.withColumn("_action", action_struct(F.col("predicted_ltv"), F.col("churn_probability"),
                                                  F.col("_median"), risk))
    return (out.withColumn("action_code", F.col("_action.code"))
            .withColumn("action_label", F.col("_action.label"))
            .withColumn("action", F.col("_action.label"))
            .drop("_action", "_median"))


def code_of_label(label: Column) -> Column:
    """Action code from its exact label text; any other text gives NULL."""
    m = F.create_map(*[x for code, lab in ACTIONS.items() for x in (F.lit(lab), F.lit(code))])
    return F.try_element_at(m, label)


def action_codes(matrix: DataFrame) -> DataFrame:
    return matrix.select("customer_id", "action", code_of_label(F.col("action")).alias("action_code"))


def segment_counts(matrix: DataFrame) -> DataFrame:
    """(segment, customers) for non-null segments, largest first."""
    return (matrix.where(F.col("segment").isNotNull()).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), F.asc("segment")))


def action_counts(matrix: DataFrame) -> DataFrame:
    """(action label, customers), largest first."""
    return (matrix.groupBy("action").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), F.asc("action")))


RETAIN_COLUMNS = ("customer_id", "frequency", "monetary", "predicted_ltv", "churn_probability",
                  "segment", "action", "action_code")


def _retain_rows(matrix: DataFrame) -> DataFrame:
    return (matrix.where(F.coalesce(F.col("action").contains(RETAIN_MARKER), F.lit(False)))
            .withColumn("action_code", code_of_label(F.col("action"))))


def retain_list(matrix: DataFrame, n: int | None = RETAIN_LIST_SIZE) -> DataFrame:
    """Customers to retain immediately, by LTV descending (ties by id), capped at n.

    ``n=None`` ranks all of them with distributed ranks; a cap uses Spark's
    top-k, which never sorts the full table.
    """
    rows = _retain_rows(matrix)
    if n is None:
        ranked = global_row_number(rows, [F.desc("predicted_ltv"), F.asc("customer_id")], name="rank")
        return ranked.select(F.col("rank").cast("int").alias("rank"), *RETAIN_COLUMNS)
    top = rows.orderBy(F.desc("predicted_ltv"), F.asc("customer_id")).limit(n)
    order = Window.orderBy(F.desc("predicted_ltv"), F.asc("customer_id"))  # at most n rows
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *RETAIN_COLUMNS)


def retention_kpis(matrix: DataFrame, n: int | None = RETAIN_LIST_SIZE) -> DataFrame:
    """total_customers, retain_count, revenue_at_risk and mean_risk_pct over the capped list."""
    total = segment_counts(matrix).agg(F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("total_customers"))
    listed = retain_list(matrix, n).agg(
        F.count(F.lit(1)).alias("retain_count"),
        F.coalesce(F.sum("predicted_ltv"), F.lit(0.0)).alias("revenue_at_risk"),
        F.coalesce(F.avg(F.col("churn_probability") * 100.0), F.lit(0.0)).alias("mean_risk_pct"))
    return total.crossJoin(listed)  # two one-row frames


def risk_tiers(matrix: DataFrame) -> DataFrame:
    """risk_pct = probability × 100 within [0, 100] (NULL as 0); ≥ 66 high, ≥ 33 medium, else low."""
    pct = F.least(F.greatest(F.coalesce(F.col("churn_probability"), F.lit(0.0)) * 100.0, F.lit(0.0)), F.lit(100.0))
    return matrix.select("customer_id", pct.alias("risk_pct")).withColumn(
        "tier", F.when(F.col("risk_pct") >= 66, "high").when(F.col("risk_pct") >= 33, "medium").otherwise("low"))
