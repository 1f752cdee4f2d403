"""Jobs that fit their own models, checked by what must hold whatever the fit finds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepwise.operators import decisions
from keepwise.plans import customers, fixed, trained

SHORT_RFM = ("customer_id", "r_score", "f_score", "m_score")


def test_folds_cover_all_customers_and_tell_signal_from_noise(spark):
    draw = np.random.default_rng(1)
    rows = [(i, float(draw.normal()), float(draw.normal()), float(draw.normal())) for i in range(600)]
    cust = spark.createDataFrame(rows, "customer_id long, frequency double, monetary double, predicted_ltv double")
    clear = trained.cross_validated_auc(cust.withColumn("churned", (F.col("monetary") > 0.5).cast("int"))).toPandas()
    noise = trained.cross_validated_auc(cust.withColumn("churned", (F.xxhash64("customer_id") % 3 == 0).cast("int"))) \
        .toPandas()
    assert list(clear.fold) == [1, 2, 3, 4, 5] and clear.customers.sum() == noise.customers.sum() == 600
    assert clear.customers.max() - clear.customers.min() <= 2
    assert clear.auc.min() > 0.98 and 0.35 < noise.auc.mean() < 0.65


def test_built_matrix_follows_its_own_scores(spark, sf_small):
    matrix = trained.build_decision_matrix(spark, sf_small)
    table = matrix.toPandas()
    assert list(table.columns) == fixed.MATRIX_COLUMNS
    assert table.customer_id.is_unique and len(table) == customers.rfm_metrics(spark, sf_small).count()
    assert table.churn_probability.between(0, 1).all() and (table.predicted_ltv >= 0).all()
    assert table.segment.nunique() == table.cluster.nunique() == 4
    again = decisions.recommend_actions(matrix.drop("action_code", "action_label", "action"), decisions.ltv_median(matrix))
    assert again.select("customer_id", "action_code").exceptAll(matrix.select("customer_id", "action_code")).isEmpty()
    assert table.churn_probability[table.churned == 1].mean() > table.churn_probability[table.churned == 0].mean()


def test_segmentation_keeps_every_score(spark, sf_small):
    found = trained.rfm_segmentation(spark, sf_small)
    scores = customers.rfm_scores(spark, sf_small).select(*SHORT_RFM)
    assert found.select(*SHORT_RFM).exceptAll(scores).isEmpty() and found.count() == scores.count()
    assert found.select("cluster", "segment").distinct().count() == found.select("cluster").distinct().count() == 4


def test_approximate_scores_and_bands_are_close(spark, sf_medium):
    pairs = [(customers.rfm_scores_approx, customers.rfm_scores, SHORT_RFM),
             (fixed.value_risk_bands_approx, fixed.value_risk_bands, None)]
    for rough, exact, columns in pairs:
        rough, exact = rough(spark, sf_medium), exact(spark, sf_medium)
        columns = columns or exact.columns
        same = rough.select(*columns).intersect(exact.select(*columns)).count()
        assert rough.count() == exact.count() and same > 0.97 * exact.count()
