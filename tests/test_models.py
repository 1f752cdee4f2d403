"""Fitted models and sampling steps, checked by their laws and brute force on small data."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keepwise.functions.ranking import exact_quantiles, global_row_number, global_running_total
from keepwise.operators import metrics, segments
from keepwise.plans import trained
from keepwise.plans.lifetime import summary as purchase_summary


def test_global_row_number_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id"))
    a = {r.id: r.row_number for r in global_row_number(df.repartition(7), ["k", "id"]).collect()}
    b = {r.id: r.row_number for r in global_row_number(df.repartition(3), ["k", "id"], partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))


def test_few_rows_are_ranked_in_few_files(spark):
    df = spark.range(500).withColumn("one", F.lit(1))
    for ranked in (global_row_number(df, ["id"], "rank"), global_running_total(df, ["id"], "one", "rank")):
        assert ranked.where("rank <> id + 1").isEmpty()
        assert len(ranked.inputFiles()) == 1


def test_exact_quantiles_match_numpy(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.2, 0.5, 0.8]).first()
    assert [got.q0, got.q1, got.q2] == pytest.approx(list(np.quantile(values, [0.2, 0.5, 0.8])))


def test_exact_quantiles_with_a_dominant_value(spark):
    rng = np.random.default_rng(5)
    # made up for the test: a third of the values are exactly zero, plus one missing value
    values = [0.0] * 400 + [float(v) for v in rng.uniform(1, 500, 800).round(2)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(6)
    probs = [0.0, 0.2, 1 / 3, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs).first()
    assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(values, probs)))


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first().q0 is None


def test_kmeans_is_a_local_optimum(spark, sf_small):
    out = trained.kmeans_clusters(spark, sf_small)
    points = trained._points(spark, sf_small)
    rows = points.join(out, "customer_id").collect()
    x = np.array([[r.recency_z, r.frequency_z, r.monetary_z] for r in rows])
    c = np.array([r.cluster for r in rows])
    assert set(c) == {0, 1, 2, 3}
    centres = np.array([x[c == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(c)), c] <= d.min(axis=1) + 1e-9)
    assert rows[0].cost == pytest.approx(d[np.arange(len(c)), c].sum(), rel=1e-9)


def _brute_neighbours(rows, k):
    out = set()
    for i, a in enumerate(rows):
        ranked = sorted((math.dist(a[1:], b[1:]), b[0]) for j, b in enumerate(rows) if j != i)
        out |= {(a[0], nid, rank) for rank, (_, nid) in enumerate(ranked[:k], start=1)}
    return out


def test_auc_against_all_pairs(spark):
    scores = [0.1, 0.4, 0.4, 0.35, 0.8, 0.8, 0.2, 0.9, 0.4, 0.05]
    labels = [0, 1, 0, 1, 1, 0, 0, 1, 1, 0]
    df = spark.createDataFrame([(i, labels[i], scores[i]) for i in range(10)],
                               "customer_id long, churned int, churn_probability double")
    got = metrics.roc_auc(df).first().auc
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_auc_with_heavy_ties_and_groups(spark):
    rng = np.random.default_rng(8)
    # made up for the test: a third of the rows share one score, and two models are scored at once
    rows = []
    for model in ("a", "b"):
        for i in range(300):
            score = 0.5 if i % 3 == 0 else float(rng.integers(0, 20)) / 20
            rows.append((model, i, int(rng.uniform() < 0.3 + 0.4 * score), score))
    df = spark.createDataFrame(rows, "model string, customer_id long, churned int, churn_probability double")
    got = {r.model: r.auc for r in metrics.roc_auc(df, by="model").collect()}
    for model in ("a", "b"):
        pos = [r[3] for r in rows if r[0] == model and r[2] == 1]
        neg = [r[3] for r in rows if r[0] == model and r[2] == 0]
        want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
        assert got[model] == pytest.approx(want)


def test_shap_values_add_up_to_margin(spark, sf_small):
    from keepwise.plans import fixed
    shap = fixed.shap_values(spark, sf_small)
    margins = fixed.score_churn_trees(spark, sf_small)
    rows = shap.join(margins, "customer_id").collect()
    for r in rows:
        total = r.expected_value + r.shap_frequency + r.shap_monetary + r.shap_predicted_ltv
        assert total == pytest.approx(r.margin, abs=1e-9)


def test_segment_names_use_average_ranks(spark):
    means = spark.createDataFrame(
        [(0, 10, 50.0, 2.0, 100.0), (1, 10, 300.0, 1.0, 20.0), (2, 10, 5.0, 9.0, 900.0), (3, 10, 50.0, 2.0, 100.0)],
        "cluster int, customers long, mean_recency_days double, mean_frequency double, mean_monetary double")
    names = {r.cluster: r.segment for r in segments.segment_names(means).collect()}
    assert names[2] == "Champions" and names[1] == "Hibernating"
    assert {names[0], names[3]} == {"Loyal Customers", "At Risk"} and names[0] == "Loyal Customers"


def test_ranks_and_totals_beyond_the_range_sample(spark):
    """Row numbers and running totals equal a plain window on a table larger than Spark samples, extra columns included."""
    df = spark.range(0, 400_000, 1, 16).select(
        F.xxhash64("id").alias("key"), "id", (F.col("id") % 7).alias("weight"), F.lit("x").alias("extra"))
    order = Window.orderBy("key")
    want = df.select("id", F.row_number().over(order).alias("n"), F.sum("weight").over(order).alias("total"))
    ranked = global_row_number(df, ["key"], "got", partitions=16)
    assert ranked.select("id", "got").join(want, "id").where("got <> n").count() == 0
    totals = global_running_total(df, ["key"], "weight", "got", partitions=16)
    assert totals.select("id", "got").join(want, "id").where("got <> total").count() == 0
    assert totals.count() == 400_000
