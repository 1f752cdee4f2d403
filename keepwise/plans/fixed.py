"""Jobs under the stored models: segments, churn scores, explanations and the
decision matrix with everything the dashboard reads from it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwise.functions.numeric import sigmoid
from keepwise.operators import cleaning, decisions, lifetime, metrics, rfm, segments
from keepwise.operators.churn import label_churn
from keepwise.operators.trees import TreeEnsemble
from keepwise.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_lines
from keepwise.plans.customers import RFM_BODY_CTE
from keepwise.plans.lifetime import LTV_BODY_CTE, SUMMARY_BODY_CTE, expected_cte
from keepwise.session import materialize, work_path
from keepwise.sources import params as stored
from keepwise.sources import schemas, sinks, tables

FEATURES = ("frequency", "monetary", "predicted_ltv")
MATRIX_COLUMNS = [f.name for f in schemas.DECISION_MATRIX.fields]


def stored_trees(spark: SparkSession, data_dir: str, pm: dict | None = None) -> TreeEnsemble:
    pm = stored.load_param_map(spark, data_dir) if pm is None else pm
    return TreeEnsemble(stored.load_tree_rows(spark, data_dir), stored.base_margin(pm))


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds the threshold, else 0 (also for NULL)."""
    return F.when(probability > F.lit(threshold), 1).otherwise(0).cast("int")


def logistic_probability(lp: stored.LogisticParams) -> Column:
    margin = F.lit(lp.intercept)
    for f in FEATURES:
        z = (F.col(f).cast("double") - F.lit(lp.mean[f])) / F.lit(lp.std[f])
        margin = margin + F.lit(lp.coef[f]) * z
    return sigmoid(margin)


TASK_LINES = 500_000
"""Invoice lines that a task cleans of repeats, about: so many fit its memory, however large the table."""


def customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines collapsed to invoice totals, written once and reused by every per-customer step."""
    raw = tables.read_invoice_lines(spark, data_dir)
    # The count comes from the footers of the Parquet files.
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(raw.count() / TASK_LINES))
    return materialize(rfm.invoice_totals(cleaning.clean_amounts(raw, partitions)))


def customers_with_ltv(spark: SparkSession, data_dir: str, pm: dict,
                       lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(customer table with recency, frequency, monetary, last purchase and stored-model LTV, invoice totals).

    ``lines`` are the invoice totals to use, all by default.
    """
    lines = customer_invoices(spark, data_dir) if lines is None else lines
    cust = rfm.rfm_metrics(lines, keep_last=True)
    ltv = lifetime.customer_ltv(lifetime.purchase_summary(lines), stored.bgnbd(pm), stored.gamma_gamma(pm))
    return lifetime.attach_ltv(cust, ltv), lines


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = rfm.rfm_metrics(clean_lines(spark, data_dir))
    return segments.rfm_z_scores(cust).select("customer_id", "recency_z", "frequency_z", "monetary_z")


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    pm = stored.load_param_map(spark, data_dir)
    cust = rfm.rfm_metrics(clean_lines(spark, data_dir))
    return segments.assign_clusters(cust, stored.kmeans_centres(pm))


def assign_segments_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.label_segments(_clustered(spark, data_dir)).select("customer_id", "cluster", "segment")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cluster_profile(_clustered(spark, data_dir))


def map_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.map_segments(_clustered(spark, data_dir)).select("customer_id", "cluster", "segment")


def _scored_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    pm = stored.load_param_map(spark, data_dir)
    cust, lines = customers_with_ltv(spark, data_dir, pm)
    return materialize(label_churn(cust, rfm.latest_invoice_ts(lines))), pm


def score_churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, pm = _scored_features(spark, data_dir)
    p = logistic_probability(stored.logistic(pm))
    return cust.select("customer_id", p.alias("churn_probability")).withColumn(
        "predicted", predicted_class(F.col("churn_probability")))


def _tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, pm = _scored_features(spark, data_dir)
    trees = stored_trees(spark, data_dir, pm)
    margin = trees.margin()
    out = cust.withColumn("margin", margin).withColumn("churn_probability", sigmoid(F.col("margin")))
    return out.withColumn("predicted", predicted_class(F.col("churn_probability")))


def score_churn_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_scores(spark, data_dir).select("customer_id", "margin", "churn_probability", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_tree_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    auc = metrics.roc_auc(_tree_scores(spark, data_dir))
    return auc.select("auc", F.round("auc", 4).alias("auc_4"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, pm = _scored_features(spark, data_dir)
    trees = stored_trees(spark, data_dir, pm)
    logit = cust.withColumn("churn_probability", logistic_probability(stored.logistic(pm)))
    boosted = cust.withColumn("churn_probability", trees.probability())
    parts = []
    for name, scored in (("logistic", logit), ("boosted_trees", boosted)):
        scored = scored.withColumn("predicted", predicted_class(F.col("churn_probability")))
        parts.append(metrics.model_quality(scored, name))
    return parts[0].unionByName(parts[1])


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, pm = _scored_features(spark, data_dir)
    trees = stored_trees(spark, data_dir, pm)
    return trees.with_shap(cust, FEATURES) \
        .select("customer_id", "expected_value", *[f"shap_{f}" for f in FEATURES])


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    values = shap_values(spark, data_dir)
    return explain_importance(values)


def explain_importance(values: DataFrame) -> DataFrame:
    """Mean absolute SHAP per feature, ranked descending (ties by name)."""
    long = values.unpivot("customer_id", [f"shap_{f}" for f in FEATURES], "feature", "shap")
    means = (long.withColumn("feature", F.regexp_replace("feature", "^shap_", ""))
             .groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap")))
    order = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))  # three rows
    return means.select("feature", "mean_abs_shap", F.row_number().over(order).cast("int").alias("rank"))


MATRIX_TABLE = "decision_matrix_fixed"
MATRIX_INPUTS = ("invoice_lines", "model_params", "tree_nodes")
SEGMENT_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                   "rfm_score", "cluster", "segment")


def decision_matrix_plan(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The 17-column matrix as a lazy plan, under the stored models; ``lines``: the invoice totals to use, if not all."""
    pm = stored.load_param_map(spark, data_dir)
    cust, lines = customers_with_ltv(spark, data_dir, pm, lines)
    scored = materialize(rfm.rfm_scores(cust))  # read by the z-scores, the cluster means and the rows
    clustered = segments.assign_clusters(scored, stored.kmeans_centres(pm))
    named = segments.label_segments(clustered)
    labelled = label_churn(named, rfm.latest_invoice_ts(lines))
    trees = stored_trees(spark, data_dir, pm)
    probs = materialize(labelled.withColumn("churn_probability", trees.probability()))
    acted = decisions.recommend_actions(probs, decisions.ltv_median(probs))
    return acted.select(*MATRIX_COLUMNS)


def decision_matrix_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix, replace the stored copy and return the stored rows."""
    inputs = tables.files_version(spark, data_dir, MATRIX_INPUTS)  # before reading: later changes call for a new matrix
    return sinks.publish(decision_matrix_plan(spark, data_dir), work_path(spark, MATRIX_TABLE, data_dir),
                         built_from=inputs)


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix as last stored for this data folder, built anew if its input files have changed since."""
    try:
        path = sinks.current_version(spark, work_path(spark, MATRIX_TABLE, data_dir),
                                     built_from=tables.files_version(spark, data_dir, MATRIX_INPUTS))
        return sinks.read_decision_matrix(spark, path)
    except sinks.NotReadyError:
        return decision_matrix_fixed(spark, data_dir)


def rfm_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every customer's RFM scores with the segment of the nearest stored centre, and return the stored rows."""
    matrix = stored_matrix(spark, data_dir)
    return sinks.publish(matrix.select(*SEGMENT_COLUMNS), work_path(spark, "rfm_segment_table", data_dir))


def write_decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix as CSV and as Parquet and return both copies as read back, told apart by ``format``."""
    matrix = stored_matrix(spark, data_dir)
    copies = []
    for fmt in ("csv", "parquet"):
        path = f'{work_path(spark, "decision_matrix_export", data_dir)}/{fmt}'
        sinks.publish(matrix, path, fmt)
        stored_copy = sinks.read_decision_matrix(spark, sinks.current_version(spark, path), fmt)
        copies.append(stored_copy.select(F.lit(fmt).alias("format"), "*"))
    return copies[0].unionByName(copies[1])


def value_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = stored_matrix(spark, data_dir)
    return decisions.value_risk_bands(dm, decisions.ltv_median(dm))


def value_risk_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = stored_matrix(spark, data_dir)
    return decisions.value_risk_bands(dm, decisions.ltv_median(dm, approx=True, accuracy=10_000))


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = stored_matrix(spark, data_dir).drop("action_code", "action_label", "action")
    return decisions.recommend_actions(dm, decisions.ltv_median(dm)).select(
        "customer_id", "action_code", "action_label")


def action_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.action_codes(stored_matrix(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.segment_counts(stored_matrix(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.action_counts(stored_matrix(spark, data_dir))


def retain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.retain_list(stored_matrix(spark, data_dir), n=20)


def retain_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.retain_list(stored_matrix(spark, data_dir), n=None)


def retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.retention_kpis(stored_matrix(spark, data_dir), n=20)


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.risk_tiers(stored_matrix(spark, data_dir))


def answer_lookups(lookups: DataFrame, matrix: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Stored row, fresh churn probability, or 'Customer not found', per lookup.

    A left join on customer_id; adaptive execution splits a customer looked
    up very often (a skewed key) across tasks.
    """
    m = matrix.select("customer_id", "segment", "predicted_ltv", "action",
                      F.col("frequency").alias("_f"), F.col("monetary").alias("_m"), F.lit(True).alias("_hit"))
    joined = lookups.select("lookup_id", "customer_id").join(m, "customer_id", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    prob = trees.probability({"frequency": "_f", "monetary": "_m"})
    return joined.select(
        "lookup_id", "customer_id",
        F.when(found, F.lit(None).cast("string")).otherwise(F.lit("Customer not found")).alias("error"),
        "segment", "predicted_ltv",
        F.when(found, prob).alias("churn_probability"),
        "action", decisions.code_of_label(F.col("action")).alias("action_code"))


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = stored_matrix(spark, data_dir)
    trees = stored_trees(spark, data_dir)
    return answer_lookups(tables.read_customer_lookups(spark, data_dir), dm, trees)


# ---------------------------------------------------------------- SQL checks

_KMEANS_CTE = """
z_stats AS (SELECT avg(CAST(recency_days AS DOUBLE)) AS mr, stddev_pop(CAST(recency_days AS DOUBLE)) AS sr,
                   avg(CAST(frequency AS DOUBLE)) AS mf, stddev_pop(CAST(frequency AS DOUBLE)) AS sf,
                   avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM rfm_metrics),
z AS (SELECT customer_id,
             CASE WHEN sr = 0 OR sr IS NULL THEN 0.0 ELSE (recency_days - mr) / sr END AS rz,
             CASE WHEN sf = 0 OR sf IS NULL THEN 0.0 ELSE (frequency - mf) / sf END AS fz,
             CASE WHEN sm = 0 OR sm IS NULL THEN 0.0 ELSE (monetary - mm) / sm END AS mz
      FROM rfm_metrics, z_stats),
centres AS (
  SELECT k, max(value) FILTER (WHERE f = 'recency') AS cr, max(value) FILTER (WHERE f = 'frequency') AS cf,
         max(value) FILTER (WHERE f = 'monetary') AS cm
  FROM (SELECT CAST(regexp_extract(param, '^c([0-9]+)_', 1) AS INTEGER) AS k,
               regexp_extract(param, '^c[0-9]+_(.*)$', 1) AS f, value
        FROM model_params WHERE model = 'kmeans')
  GROUP BY k),
assigned AS (
  SELECT customer_id, CAST(k AS INTEGER) AS cluster FROM (
    SELECT z.customer_id, c.k, row_number() OVER (PARTITION BY z.customer_id
        ORDER BY (z.rz - c.cr) * (z.rz - c.cr) + (z.fz - c.cf) * (z.fz - c.cf) + (z.mz - c.cm) * (z.mz - c.cm), c.k) AS pick
    FROM z, centres c) WHERE pick = 1),
cmeans AS (
  SELECT a.cluster, count(*) AS customers, avg(CAST(m.recency_days AS DOUBLE)) AS mean_recency_days,
         avg(CAST(m.frequency AS DOUBLE)) AS mean_frequency, avg(m.monetary) AS mean_monetary
  FROM assigned a JOIN rfm_metrics m USING (customer_id) GROUP BY a.cluster),
cranks AS (
  SELECT cluster,
         (rank() OVER (ORDER BY mean_frequency) + (count(*) OVER (PARTITION BY mean_frequency) - 1) / 2.0)
       + (rank() OVER (ORDER BY mean_monetary) + (count(*) OVER (PARTITION BY mean_monetary) - 1) / 2.0)
       - (rank() OVER (ORDER BY mean_recency_days) + (count(*) OVER (PARTITION BY mean_recency_days) - 1) / 2.0)
         AS score
  FROM cmeans),
cnames AS (
  SELECT cluster, CASE row_number() OVER (ORDER BY score DESC, cluster) WHEN 1 THEN 'Champions'
                  WHEN 2 THEN 'Loyal Customers' WHEN 3 THEN 'At Risk' WHEN 4 THEN 'Hibernating'
                  ELSE 'Unclassified' END AS segment
  FROM cranks),
segmented AS (SELECT a.customer_id, a.cluster, n.segment FROM assigned a JOIN cnames n USING (cluster))"""

# Tree-ensemble and logistic scores of a CTE named feats
# (customer_id, frequency, monetary, predicted_ltv, ...).
TREE_SCORES_CTE = """
base_margin AS (SELECT coalesce(max(value), 0.0) AS bm FROM model_params WHERE model = 'trees' AND param = 'base_margin'),
nodes AS (SELECT DISTINCT * FROM tree_nodes),
walk(customer_id, tree_id, node_id) AS (
  SELECT f.customer_id, t.tree_id, 0 FROM feats f, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.customer_id, w.tree_id,
         CASE WHEN v.val IS NULL THEN n.missing_id WHEN v.val < n.threshold THEN n.yes_id ELSE n.no_id END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN (SELECT customer_id, 'frequency' AS feature, frequency AS val FROM feats
        UNION ALL SELECT customer_id, 'monetary', monetary FROM feats
        UNION ALL SELECT customer_id, 'predicted_ltv', predicted_ltv FROM feats) v
    ON v.customer_id = w.customer_id AND v.feature = n.feature
  WHERE n.feature IS NOT NULL),
tree_margin AS (
  SELECT w.customer_id,
         CASE WHEN count(n.leaf_value) = (SELECT count(DISTINCT tree_id) FROM nodes)
              THEN any_value(bm) + sum(n.leaf_value) END AS margin
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id, base_margin
  WHERE n.feature IS NULL GROUP BY w.customer_id),
tree_scores AS (
  SELECT f.*, t.margin, 1 / (1 + exp(-t.margin)) AS churn_probability,
         CAST(CASE WHEN 1 / (1 + exp(-t.margin)) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
  FROM feats f LEFT JOIN tree_margin t USING (customer_id)),
lp AS (SELECT max(value) FILTER (WHERE param = 'intercept') AS b0,
              max(value) FILTER (WHERE param = 'coef_frequency') AS cf, max(value) FILTER (WHERE param = 'coef_monetary') AS cm,
              max(value) FILTER (WHERE param = 'coef_predicted_ltv') AS cl,
              max(value) FILTER (WHERE param = 'mean_frequency') AS mf, max(value) FILTER (WHERE param = 'std_frequency') AS sf,
              max(value) FILTER (WHERE param = 'mean_monetary') AS mm, max(value) FILTER (WHERE param = 'std_monetary') AS sm,
              max(value) FILTER (WHERE param = 'mean_predicted_ltv') AS ml,
              max(value) FILTER (WHERE param = 'std_predicted_ltv') AS sl
       FROM model_params WHERE model = 'logistic'),
logit_scores AS (
  SELECT f.*, 1 / (1 + exp(-(b0 + cf * (frequency - mf) / sf + cm * (monetary - mm) / sm
                                 + cl * (predicted_ltv - ml) / sl))) AS churn_probability
  FROM feats f, lp)"""

_FEATURES_CTE = """
feats AS (
  SELECT m.customer_id, CAST(m.frequency AS DOUBLE) AS frequency, m.monetary,
         coalesce(l.predicted_ltv, 0.0) AS predicted_ltv, m.churned
  FROM rfm_metrics m LEFT JOIN ltv l USING (customer_id)),""" + TREE_SCORES_CTE

MATRIX_CTE = f"""
clean AS ({CLEAN_TRANSACTIONS_SQL}),{RFM_BODY_CTE},{SUMMARY_BODY_CTE}, {expected_cte("[30.0, 60.0, 90.0]")},
{LTV_BODY_CTE},{_KMEANS_CTE},{_FEATURES_CTE},
scored_matrix AS (
  SELECT s.customer_id, s.recency_days, s.frequency, s.monetary, s.r_score, s.f_score, s.m_score, s.rfm_score,
         g.cluster, g.segment, t.predicted_ltv, s.last_purchase_date, s.churned, t.churn_probability
  FROM rfm_scored s JOIN segmented g USING (customer_id) JOIN tree_scores t USING (customer_id)),
ltv_median AS (SELECT quantile_cont(predicted_ltv, 0.5) AS med FROM scored_matrix),
matrix AS (
  SELECT m.*,
         CASE WHEN churn_probability > 0.5 AND predicted_ltv > med THEN 'retain'
              WHEN churn_probability > 0.5 THEN 'let_go' WHEN predicted_ltv > med THEN 'nurture'
              ELSE 'monitor' END AS action_code,
         CASE WHEN churn_probability > 0.5 AND predicted_ltv > med THEN '🔴 Retain Immediately'
              WHEN churn_probability > 0.5 THEN '⚪ Let Go' WHEN predicted_ltv > med THEN '🟢 Nurture'
              ELSE '🔵 Monitor' END AS action_label,
         med
  FROM scored_matrix m, ltv_median)"""

_W = "WITH RECURSIVE " + MATRIX_CTE

# Z-scores of recency, frequency and spend.
STANDARDIZE_FEATURES_SQL = f"""{_W}
SELECT customer_id, rz AS recency_z, fz AS frequency_z, mz AS monetary_z FROM z"""

# Nearest stored centre and the cluster's name.
ASSIGN_SEGMENTS_FIXED_SQL = f"""{_W}
SELECT customer_id, cluster, segment FROM segmented"""

# Size and mean unscaled figures per cluster.
CLUSTER_PROFILE_SQL = f"""{_W}
SELECT c.cluster, n.segment, c.customers, c.mean_recency_days, c.mean_frequency, c.mean_monetary
FROM cmeans c JOIN cnames n USING (cluster)"""

# Cluster names from the notebook's fixed map.
MAP_SEGMENTS_SQL = f"""{_W}
SELECT customer_id, cluster, CASE cluster WHEN 2 THEN 'Champions' WHEN 3 THEN 'Loyal Customers'
                                          WHEN 0 THEN 'At Risk' WHEN 1 THEN 'Hibernating' END AS segment
FROM assigned"""

# Logistic churn probability per customer.
SCORE_CHURN_LOGISTIC_SQL = f"""{_W}
SELECT customer_id, churn_probability, CAST(CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM logit_scores"""

# Tree-ensemble margin and probability per customer.
SCORE_CHURN_TREES_SQL = f"""{_W}
SELECT customer_id, margin, churn_probability, predicted FROM tree_scores"""

_REPORT_COUNTS = """
cm AS (SELECT count(*) FILTER (WHERE churned = 1 AND predicted = 1) AS tp,
              count(*) FILTER (WHERE churned = 0 AND predicted = 1) AS fp,
              count(*) FILTER (WHERE churned = 1 AND predicted = 0) AS fn,
              count(*) FILTER (WHERE churned = 0 AND predicted = 0) AS tn, count(*) AS n FROM tree_scores),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
              CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
       FROM cm),
f1s AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
               CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
               CASE WHEN n > 0 THEN (tp + fn) / n ELSE 0 END AS w1, CASE WHEN n > 0 THEN (tn + fp) / n ELSE 0 END AS w0
        FROM pr)"""

# Per-class precision, recall, F1 and support of the tree model.
CLASSIFICATION_REPORT_SQL = f"""{_W},{_REPORT_COUNTS}
SELECT '0' AS row, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f1_0 AS DOUBLE) AS f1, tn + fp AS support FROM f1s
UNION ALL SELECT '1', p1, r1, f1_1, tp + fn FROM f1s
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM f1s
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f1s
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n FROM f1s"""


def _auc_sql(scores: str) -> str:
    return f"""(SELECT CASE WHEN sum(churned) > 0 AND sum(1 - churned) > 0 THEN
       (sum(CASE WHEN churned = 1 THEN avg_rank ELSE 0 END) - sum(churned) * (sum(churned) + 1) / 2.0)
       / (sum(churned) * CAST(sum(1 - churned) AS DOUBLE)) END
     FROM (SELECT churned, rank() OVER (ORDER BY churn_probability)
                  + (count(*) OVER (PARTITION BY churn_probability) - 1) / 2.0 AS avg_rank
           FROM {scores} WHERE churn_probability IS NOT NULL))"""


# Exact AUC of the tree model.
ROC_AUC_SQL = f"""{_W}
SELECT auc, round(auc, 4) AS auc_4 FROM (SELECT {_auc_sql("tree_scores")} AS auc)"""

# AUC, accuracy, recall and precision of both stored churn models.
MODEL_COMPARISON_SQL = f"""{_W},
both_models AS (
  SELECT 'logistic' AS model, churned, churn_probability, CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM logit_scores
  UNION ALL
  SELECT 'boosted_trees', churned, churn_probability, predicted FROM tree_scores)
SELECT model, CASE model WHEN 'logistic' THEN {_auc_sql("logit_scores")} ELSE {_auc_sql("tree_scores")} END AS auc,
       count(*) FILTER (WHERE predicted = churned) / CAST(count(*) AS DOUBLE) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE churned = 1) > 0
            THEN count(*) FILTER (WHERE churned = 1 AND predicted = 1) / CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE)
            ELSE 0.0 END AS churn_recall,
       CASE WHEN count(*) FILTER (WHERE predicted = 1) > 0
            THEN count(*) FILTER (WHERE churned = 1 AND predicted = 1) / CAST(count(*) FILTER (WHERE predicted = 1) AS DOUBLE)
            ELSE 0.0 END AS churn_precision
FROM both_models GROUP BY model"""

# Per-feature SHAP contributions (log-odds) of the tree model.
SHAP_VALUES_SQL = f"""{_W},
tree_edges(tree_id, parent_id, child_id, feature, threshold, dir, frac, missing_here) AS (
  SELECT n.tree_id, n.node_id, c.node_id, n.feature, n.threshold,
         CASE WHEN c.node_id = n.yes_id THEN 'yes' ELSE 'no' END,
         c.cover / (cy.cover + cn.cover), c.node_id = n.missing_id
  FROM nodes n JOIN nodes cy ON cy.tree_id = n.tree_id AND cy.node_id = n.yes_id
  JOIN nodes cn ON cn.tree_id = n.tree_id AND cn.node_id = n.no_id
  JOIN nodes c ON c.tree_id = n.tree_id AND c.node_id IN (n.yes_id, n.no_id)
  WHERE n.feature IS NOT NULL),
descend(tree_id, leaf_id, path_id, depth) AS (
  SELECT tree_id, node_id, node_id, 0 FROM nodes WHERE feature IS NULL
  UNION ALL
  SELECT d.tree_id, e.parent_id, d.path_id, d.depth + 1
  FROM descend d JOIN tree_edges e ON e.tree_id = d.tree_id AND e.child_id = d.leaf_id),
steps AS (
  SELECT d.tree_id, d.path_id, e.feature, e.threshold, e.dir, e.frac, e.missing_here
  FROM descend d JOIN tree_edges e ON e.tree_id = d.tree_id AND e.parent_id = d.leaf_id
  JOIN descend d2 ON d2.tree_id = d.tree_id AND d2.path_id = d.path_id AND d2.leaf_id = e.child_id),
masks AS (SELECT CAST(m AS INTEGER) AS mask FROM range(8) t(m)),
fvals AS (SELECT customer_id, 'frequency' AS feature, frequency AS val FROM feats
          UNION ALL SELECT customer_id, 'monetary', monetary FROM feats
          UNION ALL SELECT customer_id, 'predicted_ltv', predicted_ltv FROM feats),
step_factor AS (
  SELECT f.customer_id, k.mask, s.tree_id, s.path_id,
         CASE WHEN (k.mask >> (CASE s.feature WHEN 'frequency' THEN 0 WHEN 'monetary' THEN 1 ELSE 2 END)) & 1 = 1
              THEN CASE WHEN v.val IS NULL THEN (CASE WHEN s.missing_here THEN 1.0 ELSE 0.0 END)
                        WHEN s.dir = 'yes' AND v.val < s.threshold THEN 1.0
                        WHEN s.dir = 'no' AND v.val >= s.threshold THEN 1.0 ELSE 0.0 END
              ELSE s.frac END AS factor
  FROM feats f, masks k, steps s JOIN fvals v ON v.feature = s.feature
  WHERE v.customer_id = f.customer_id),
path_weight AS (
  SELECT customer_id, mask, tree_id, path_id, product(factor) AS w FROM step_factor
  GROUP BY customer_id, mask, tree_id, path_id),
f_of_s AS (
  SELECT w.customer_id, w.mask, any_value(bm) + sum(w.w * n.leaf_value) AS f
  FROM path_weight w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.path_id, base_margin
  GROUP BY w.customer_id, w.mask),
pivoted AS (
  SELECT customer_id, max(f) FILTER (WHERE mask = 0) AS f0, max(f) FILTER (WHERE mask = 1) AS f1,
         max(f) FILTER (WHERE mask = 2) AS f2, max(f) FILTER (WHERE mask = 3) AS f3,
         max(f) FILTER (WHERE mask = 4) AS f4, max(f) FILTER (WHERE mask = 5) AS f5,
         max(f) FILTER (WHERE mask = 6) AS f6, max(f) FILTER (WHERE mask = 7) AS f7
  FROM f_of_s GROUP BY customer_id),
broken AS (
  SELECT count(*) AS defects FROM nodes n
  WHERE (n.feature IS NULL AND n.leaf_value IS NULL)
     OR (n.feature IS NOT NULL AND (
          NOT EXISTS (SELECT 1 FROM nodes c WHERE c.tree_id = n.tree_id AND c.node_id = n.yes_id)
          OR NOT EXISTS (SELECT 1 FROM nodes c WHERE c.tree_id = n.tree_id AND c.node_id = n.no_id)))),
pivoted_checked AS (
  SELECT customer_id, CASE WHEN defects = 0 THEN f0 END AS f0, f1, f2, f3, f4, f5, f6, f7
  FROM pivoted, broken),
shap AS (
  SELECT customer_id, f0 AS expected_value,
         (f1 - f0) / 3 + (f3 - f2) / 6 + (f5 - f4) / 6 + (f7 - f6) / 3 AS shap_frequency,
         (f2 - f0) / 3 + (f3 - f1) / 6 + (f6 - f4) / 6 + (f7 - f5) / 3 AS shap_monetary,
         (f4 - f0) / 3 + (f5 - f1) / 6 + (f6 - f2) / 6 + (f7 - f3) / 3 AS shap_predicted_ltv
  FROM pivoted_checked)
SELECT * FROM shap"""

# Mean absolute SHAP per feature, ranked.
SHAP_IMPORTANCE_SQL = SHAP_VALUES_SQL.replace("SELECT * FROM shap", """,
imp AS (SELECT 'frequency' AS feature, avg(abs(shap_frequency)) AS mean_abs_shap FROM shap
        UNION ALL SELECT 'monetary', avg(abs(shap_monetary)) FROM shap
        UNION ALL SELECT 'predicted_ltv', avg(abs(shap_predicted_ltv)) FROM shap)
SELECT feature, mean_abs_shap, CAST(row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS INTEGER) AS rank FROM imp""")

# The 17-column decision matrix.
DECISION_MATRIX_FIXED_SQL = f"""{_W}
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score, cluster, segment,
       predicted_ltv, last_purchase_date, churned, churn_probability, action_code, action_label,
       action_label AS action FROM matrix"""

# Value and risk bands of each customer.
VALUE_RISK_BANDS_SQL = f"""{_W}
SELECT customer_id, CASE WHEN predicted_ltv > med THEN 'High LTV' ELSE 'Low LTV' END AS ltv_band,
       CASE WHEN churn_probability > 0.5 THEN 'High Risk' ELSE 'Low Risk' END AS risk_band FROM matrix"""

# The action of each customer.
RECOMMEND_ACTIONS_SQL = f"""{_W}
SELECT customer_id, action_code, action_label FROM matrix"""

# Action code recovered from the stored label.
ACTION_CODES_SQL = f"""{_W}
SELECT customer_id, action_label AS action, action_code FROM matrix"""

# Customers per named segment.
SEGMENT_COUNTS_SQL = f"""{_W}
SELECT segment, count(*) AS customers FROM matrix WHERE segment IS NOT NULL GROUP BY segment
ORDER BY customers DESC, segment"""

# Customers per action label.
ACTION_COUNTS_SQL = f"""{_W}
SELECT action_label AS action, count(*) AS customers FROM matrix GROUP BY action_label
ORDER BY customers DESC, action"""

_RETAIN_SELECT = """SELECT CAST(row_number() OVER (ORDER BY predicted_ltv DESC, customer_id) AS INTEGER) AS rank,
       customer_id, frequency, monetary, predicted_ltv, churn_probability, segment, action_label AS action,
       action_code FROM matrix WHERE action_label LIKE '%Retain%' ORDER BY predicted_ltv DESC, customer_id"""

# Twenty most valuable customers to retain.
RETAIN_LIST_SQL = f"""{_W}
{_RETAIN_SELECT} LIMIT 20"""

# Every customer to retain, ranked.
RETAIN_ALL_SQL = f"""{_W}
{_RETAIN_SELECT}"""

# Dashboard headline figures over the capped retain list.
RETENTION_KPIS_SQL = f"""{_W},
listed AS ({_RETAIN_SELECT} LIMIT 20)
SELECT (SELECT count(*) FROM matrix WHERE segment IS NOT NULL) AS total_customers,
       count(*) AS retain_count, coalesce(sum(predicted_ltv), 0.0) AS revenue_at_risk,
       coalesce(avg(churn_probability * 100.0), 0.0) AS mean_risk_pct FROM listed"""

# Risk percentage and gauge tier.
RISK_TIERS_SQL = f"""{_W}
SELECT customer_id, least(greatest(coalesce(churn_probability, 0.0) * 100.0, 0.0), 100.0) AS risk_pct,
       CASE WHEN least(greatest(coalesce(churn_probability, 0.0) * 100.0, 0.0), 100.0) >= 66 THEN 'high'
            WHEN least(greatest(coalesce(churn_probability, 0.0) * 100.0, 0.0), 100.0) >= 33 THEN 'medium'
            ELSE 'low' END AS tier FROM matrix"""

# Answers to customer lookups.
LOOKUP_CUSTOMERS_SQL = f"""{_W}
SELECT l.lookup_id, l.customer_id,
       CASE WHEN m.customer_id IS NULL THEN 'Customer not found' END AS error,
       m.segment, m.predicted_ltv, m.churn_probability, m.action_label AS action, m.action_code
FROM customer_lookups l LEFT JOIN matrix m ON m.customer_id = l.customer_id"""
