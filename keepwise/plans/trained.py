"""Jobs that train the segment and churn models, and the flagship build.

Every fit reads a customer table that is checkpointed first, so the many
passes an iterative fit makes never recompute the cleaning.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.operators import decisions, lifetime, metrics, models, requests, rfm, segments
from keepwise.operators.churn import label_churn
from keepwise.operators.trees import TreeEnsemble
from keepwise.plans.fitted import fit_lifetime_models, fitted_ltv, lifetime_param_values
from keepwise.plans.fixed import MATRIX_COLUMNS, customer_invoices, customers_with_ltv, predicted_class
from keepwise.plans.requests import score_frame
from keepwise.session import materialize, run_together, work_path
from keepwise.sources import bundle as model_bundle_io
from keepwise.sources import params as stored
from keepwise.sources import schemas, sinks, tables

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = rfm.rfm_metrics(customer_invoices(spark, data_dir))
    return materialize(segments.rfm_z_scores(cust))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters of z-scored RFM figures, best of ten seeded starts, with their cost."""
    return models.kmeans_assign(_points(spark, data_dir), k=4, n_init=10, seed=SEED)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest within-cluster cost over ten starts for k = 2..10."""
    rows = models.elbow_curve(_points(spark, data_dir), range(2, 11), n_init=10, seed=SEED)
    return spark.createDataFrame(rows, "k int, wcss double")


def segment_customers(cust: DataFrame, n_init: int = 10, seed: int = SEED) -> tuple[DataFrame, list]:
    """Adds RFM scores, cluster (fitted K-Means on z-scores) and segment; returns the centres too."""
    cust = materialize(cust)
    # The fit needs the RFM figures only; the scores are read by the cluster means and the rows.
    fits, scored = run_together(
        cust.sparkSession, lambda: models.kmeans_fits(segments.rfm_z_scores(cust), [4], n_init, seed),
        lambda: materialize(rfm.rfm_scores(cust)))
    centres, _ = fits[4]
    clustered = segments.assign_clusters(scored, list(enumerate(centres)))
    return segments.label_segments(clustered), centres.tolist()


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores plus fitted clusters and names; writes the score and segment table."""
    named, _ = segment_customers(rfm.rfm_metrics(customer_invoices(spark, data_dir)))
    out = named.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                       "rfm_score", "cluster", "segment")
    return sinks.publish(out, work_path(spark, "rfm_segments", data_dir))


def _labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features (stored lifetime parameters) and churn label of every customer."""
    pm = stored.load_param_map(spark, data_dir)
    cust, lines = customers_with_ltv(spark, data_dir, pm)
    labelled = label_churn(cust, rfm.latest_invoice_ts(lines))
    return materialize(labelled.select("customer_id", "frequency", "monetary", "predicted_ltv", "churned"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stratified_split(_labelled_customers(spark, data_dir), TEST_SHARE, SEED)


def _balanced(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    split = stratified_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    return models.smote(train, k=5, seed=SEED, exact=exact)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balanced(spark, data_dir, exact=True)


def smote_balance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE with neighbours from a window in spend order only: linear, approximate."""
    return _balanced(spark, data_dir, exact=False)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    balanced = materialize(smote_balance(spark, data_dir))
    model, stats = models.fit_logistic(balanced)
    return spark.createDataFrame(models.logistic_terms(model, stats),
                                 "term string, coefficient double, feature_mean double, feature_std double")


def cross_validated_auc(cust: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """fold, customers, auc of the logistic model fitted on the other folds."""
    with_folds = materialize(models.stratified_folds(cust, folds, seed))

    def fit(fold: int) -> tuple:
        return models.fit_logistic(with_folds.where(F.col("fold") != fold))

    fits = run_together(cust.sparkSession, *[partial(fit, fold) for fold in range(1, folds + 1)])
    parts = []
    for fold, (model, stats) in enumerate(fits, 1):
        held = with_folds.where(F.col("fold") == fold).withColumn(
            "churn_probability", models.logistic_probability_column(model, stats))
        auc = metrics.roc_auc(held)
        size = held.agg(F.count(F.lit(1)).alias("customers"))
        parts.append(auc.crossJoin(size).select(F.lit(fold).cast("int").alias("fold"), "customers", "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validated_auc(_labelled_customers(spark, data_dir))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted ensemble as a node table (the same form as stored ensembles)."""
    balanced = materialize(smote_balance(spark, data_dir))
    model = models.fit_boosted_trees(balanced)
    return spark.createDataFrame(models.gbt_tree_rows(model), schemas.TREE_NODES)


def _quality(scored: DataFrame) -> DataFrame:
    return metrics.model_quality(scored.withColumn("predicted", predicted_class(F.col("churn_probability"))), "m")


def train_churn_models(cust: DataFrame):
    """Split, balance, fit both models; returns (split, logistic model, stats, tree ensemble)."""
    split = materialize(models.stratified_split(cust, TEST_SHARE, SEED))
    train = split.where(F.col("split") == "train")
    balanced = materialize(models.smote(train, k=5, seed=SEED, exact=True))
    (logit, stats), gbt = run_together(cust.sparkSession, lambda: models.fit_logistic(balanced),
                                       lambda: models.fit_boosted_trees(balanced))
    return split, logit, stats, gbt


def churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of both churn models (fitted lifetime values as a feature)."""
    lines = customer_invoices(spark, data_dir)
    summary = materialize(lifetime.purchase_summary(lines))
    bg, gg = fit_lifetime_models(summary)
    cust = rfm.rfm_metrics(lines, keep_last=True).join(fitted_ltv(summary, bg, gg).drop("repeat_count"), "customer_id")
    cust = materialize(label_churn(cust, rfm.latest_invoice_ts(lines))
                       .select("customer_id", "frequency", "monetary", "predicted_ltv", "churned"))
    split, logit, stats, gbt = train_churn_models(cust)
    test = split.where(F.col("split") == "test")
    logit_q = _quality(test.withColumn("churn_probability", models.logistic_probability_column(logit, stats)))
    trees_q = _quality(materialize(models.gbt_probability(gbt, test)))
    cv = cross_validated_auc(cust).agg(F.avg("auc").alias("cv_auc"))
    path = work_path(spark, "churn_models", data_dir)
    logit.write().overwrite().save(os.path.join(path, "logistic"))
    sinks.write_table(spark.createDataFrame(models.gbt_tree_rows(gbt), schemas.TREE_NODES),
                      os.path.join(path, "boosted_trees"))
    rows = (logit_q.crossJoin(cv).select(F.lit("logistic").alias("model"), F.col("auc").alias("test_auc"),
                                         "accuracy", "churn_recall", "cv_auc")
            .unionByName(trees_q.select(F.lit("boosted_trees").alias("model"), F.col("auc").alias("test_auc"),
                                        "accuracy", "churn_recall", F.lit(None).cast("double").alias("cv_auc"))))
    return rows


def build(spark: SparkSession, data_dir: str, bundle_path: str, matrix_path: str) -> DataFrame:
    """Raw lines to the decision matrix and the model bundle, every model fitted here."""
    lines = customer_invoices(spark, data_dir)
    cust = materialize(rfm.rfm_metrics(lines, keep_last=True))

    def train() -> tuple:
        summary = materialize(lifetime.purchase_summary(lines))
        bg, gg = fit_lifetime_models(summary)
        with_ltv = cust.join(fitted_ltv(summary, bg, gg).drop("repeat_count"), "customer_id")
        labelled = materialize(label_churn(with_ltv, rfm.latest_invoice_ts(lines))
                               .select("customer_id", "frequency", "monetary", "predicted_ltv", "churned"))
        _, logit, stats, gbt = train_churn_models(labelled)
        scores = models.gbt_probability(gbt, labelled).drop("frequency", "monetary")
        return bg, gg, logit, stats, gbt, materialize(scores)

    # The churn models don't look at the segments.
    (named, centres), (bg, gg, logit, stats, gbt, scores) = run_together(
        spark, lambda: segment_customers(cust), train)
    probs = materialize(named.join(scores, "customer_id"))
    median = decisions.ltv_median(probs)
    matrix = decisions.recommend_actions(probs, median).select(*MATRIX_COLUMNS)
    stored_rows = sinks.publish(matrix, matrix_path)
    median_value = float(median.first()["_median"] or 0.0)
    values = lifetime_param_values(bg, gg)
    coef = logit.coefficients.toArray()
    values[("logistic", "intercept")] = float(logit.intercept)
    for i, f in enumerate(models.FEATURES):
        values[("logistic", f"coef_{f}")] = float(coef[i])
        values[("logistic", f"mean_{f}")] = stats[f][0]
        values[("logistic", f"std_{f}")] = stats[f][1]
    for k, c in enumerate(centres):
        for f, v in zip(("recency", "frequency", "monetary"), c):
            values[("kmeans", f"c{k}_{f}")] = v
    values[("trees", "base_margin")] = 0.0
    values[("decision", "ltv_median")] = median_value
    model_bundle_io.save(spark, bundle_path, values, models.gbt_tree_rows(gbt), {"logistic": logit})
    return stored_rows


def build_decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the decision matrix of every customer plus the saved model bundle."""
    return build(spark, data_dir, work_path(spark, "model_bundle", data_dir), work_path(spark, "decision_matrix", data_dir))


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the bundle, load it back and report each artefact."""
    path = work_path(spark, "model_bundle", data_dir)
    build(spark, data_dir, path, work_path(spark, "decision_matrix", data_dir))
    return model_bundle_io.report_frame(spark, model_bundle_io.load(spark, path))


def score_from_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bundle, load it back and score new-customer requests with what was loaded."""
    path = work_path(spark, "model_bundle", data_dir)
    build(spark, data_dir, path, work_path(spark, "decision_matrix", data_dir))
    return score_with_bundle(requests.distinct_requests(tables.read_scoring_requests(spark, data_dir)),
                             model_bundle_io.load(spark, path))


def score_with_bundle(req: DataFrame, bundle: model_bundle_io.Bundle) -> DataFrame:
    """Score requests with loaded models; without lifetime parameters by the heuristic value.

    Raises :class:`~keepwise.sources.sinks.NotReadyError`, naming what failed
    to load, when the churn trees are missing.
    """
    if not bundle.ready:
        raise sinks.NotReadyError("; ".join(f"{name}: {detail}" for name, status, detail in bundle.report
                                            if status != "ok"))
    have = {name for name, status, _ in bundle.report if status == "ok"}
    values, median = bundle.params, stored.ltv_median(bundle.params)
    scored = score_frame(req, stored.bgnbd(values) if "bgnbd" in have else None,
                         stored.gamma_gamma(values) if "gamma_gamma" in have else None,
                         TreeEnsemble(bundle.tree_rows, stored.base_margin(values)), median, digits=None)
    return scored.select("request_id", "error", "frequency", "monetary", "predicted_ltv", "churn_probability",
                         F.when(F.col("error").isNull(), F.lit(median)).alias("ltv_median"), "action_code",
                         "action_label")
