"""Quality of churn scores: exact AUC and per-class precision / recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.ranking import global_running_total


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "churn_probability",
            by: str | None = None) -> DataFrame:
    """Exact ROC AUC with half credit for tied scores (Mann-Whitney U).

    Rows are first collapsed to one row per tied score (count and positives,
    combined map-side, so a score shared by many rows is one row); a
    distributed running count over the scores, range-partitioned, gives each
    tie group its lowest rank, and its mean rank is that plus half its size
    minus one.  With ``by``, one AUC per group value.  NULL when a class is
    empty.
    """
    group = [by] if by else []
    rows = scored.select(*group, label, score).where(F.col(score).isNotNull())
    ties = rows.groupBy(*group, score).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("long")).alias("_pos"))
    order = ([F.col(by)] if by else []) + [F.col(score)]
    ties = global_running_total(ties, order, "_n", name="_upto")
    ties = ties.withColumn("_lo", F.col("_upto") - F.col("_n") + 1)
    if by:
        start = ties.groupBy(by).agg(F.min("_lo").alias("_start"))
        ties = ties.join(F.broadcast(start), by)  # one row per group
        ties = ties.withColumn("_lo", F.col("_lo") - F.col("_start") + 1)
    mean_rank = F.col("_lo") + (F.col("_n") - F.lit(1)) / F.lit(2.0)
    totals = ties.groupBy(*group).agg(
        F.sum(F.col("_pos") * mean_rank).alias("_rank_sum"),
        F.sum("_pos").alias("_p"), F.sum(F.col("_n") - F.col("_pos")).alias("_q"))
    p, q = F.col("_p").cast("double"), F.col("_q").cast("double")
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                 (F.col("_rank_sum") - p * (p + F.lit(1.0)) / F.lit(2.0)) / (p * q))
    return totals.select(*group, auc.alias("auc"))


def confusion_counts(scored: DataFrame, label: str = "churned", prediction: str = "predicted") -> DataFrame:
    """One row: tp, fp, fn, tn for class 1, and n."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
                      F.count(F.lit(1)).alias("n"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "churned", prediction: str = "predicted") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'; zero denominators give 0."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _ratio(s1, n), _ratio(s0, n)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n))
    return c.select(F.explode(rows).alias("r")).select("r.*")


def model_quality(scored: DataFrame, model: str, label: str = "churned",
                  prediction: str = "predicted", score: str = "churn_probability") -> DataFrame:
    """One row: model, auc, accuracy, churn_recall, churn_precision."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    auc = roc_auc(scored, label, score)
    return auc.crossJoin(c).select(
        F.lit(model).alias("model"), "auc", _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fn).alias("churn_recall"), _ratio(tp, tp + fp).alias("churn_precision"))
