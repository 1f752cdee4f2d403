"""Jobs under the stored models against SQL of the same rules."""

from __future__ import annotations

import pytest

from keepwise.plans import fixed
from tests.compare import assert_same_rows

CASES = [
    (fixed.standardize_features, fixed.STANDARDIZE_FEATURES_SQL, ["customer_id"]),
    (fixed.assign_segments_fixed, fixed.ASSIGN_SEGMENTS_FIXED_SQL, ["customer_id"]),
    (fixed.cluster_profile, fixed.CLUSTER_PROFILE_SQL, ["cluster"]),
    (fixed.map_segments, fixed.MAP_SEGMENTS_SQL, ["customer_id"]),
    (fixed.score_churn_logistic, fixed.SCORE_CHURN_LOGISTIC_SQL, ["customer_id"]),
    (fixed.score_churn_trees, fixed.SCORE_CHURN_TREES_SQL, ["customer_id"]),
    (fixed.classification_report, fixed.CLASSIFICATION_REPORT_SQL, ["row"]),
    (fixed.roc_auc, fixed.ROC_AUC_SQL, None),
    (fixed.model_comparison, fixed.MODEL_COMPARISON_SQL, ["model"]),
    (fixed.shap_values, fixed.SHAP_VALUES_SQL, ["customer_id"]),
    (fixed.shap_importance, fixed.SHAP_IMPORTANCE_SQL, ["feature"]),
    (fixed.decision_matrix_fixed, fixed.DECISION_MATRIX_FIXED_SQL, ["customer_id"]),
    (fixed.value_risk_bands, fixed.VALUE_RISK_BANDS_SQL, ["customer_id"]),
    (fixed.recommend_actions, fixed.RECOMMEND_ACTIONS_SQL, ["customer_id"]),
    (fixed.action_codes, fixed.ACTION_CODES_SQL, ["customer_id"]),
    (fixed.segment_counts, fixed.SEGMENT_COUNTS_SQL, ["segment"]),
    (fixed.action_counts, fixed.ACTION_COUNTS_SQL, ["action"]),
    (fixed.retain_list, fixed.RETAIN_LIST_SQL, ["rank"]),
    (fixed.retain_all, fixed.RETAIN_ALL_SQL, ["rank"]),
    (fixed.retention_kpis, fixed.RETENTION_KPIS_SQL, None),
    (fixed.risk_tiers, fixed.RISK_TIERS_SQL, ["customer_id"]),
    (fixed.lookup_customers, fixed.LOOKUP_CUSTOMERS_SQL, ["lookup_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql, key):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, key=key, rel=1e-9, abs_tol=1e-9)
