"""Jobs on customer movements against SQL of the same rules, and what must always add up."""

from __future__ import annotations

import pytest

from keepwise.operators.movements import distribution_drift
from keepwise.plans import movements
from tests.compare import assert_same_rows

CASES = [(movements.revenue_bridge, movements.REVENUE_BRIDGE_SQL, ["month_end"]),
         (movements.overdue_customers, movements.OVERDUE_CUSTOMERS_SQL, ["customer_id"]),
         (movements.match_returns, movements.MATCH_RETURNS_SQL, None),
         (movements.score_drift, movements.SCORE_DRIFT_SQL, ["feature"])]


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, key=key, rel=1e-9, abs_tol=1e-6)


def test_bridge_explains_every_change(spark, sf_medium):
    months = movements.revenue_bridge(spark, sf_medium).orderBy("month_end").toPandas()
    change = months.new_revenue + months.returning_revenue + months.expansion - months.contraction - months.lost_revenue
    assert (months.revenue - months.revenue.shift(fill_value=0) - change).abs().max() < 1e-4
    assert (months.drop(columns="month_end") >= 0).all().all()


def test_drift_of_equal_and_of_missing_tables(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, None), (2.0, 7.0)], "a double, b double")
    same = distribution_drift(rows, rows.union(rows), ["a", "b"], ("old", "new")).collect()
    assert [(r["distance"], r["olds"], r["news"]) for r in same] == [(0.0, 3, 6)] * 2
    apart = distribution_drift(rows, rows.selectExpr("a + 10 as a", "b"), ["a", "b"], ("old", "new")).collect()
    assert {r["feature"]: r["distance"] for r in apart} == {"a": 1.0, "b": 0.0}
    none = distribution_drift(rows, rows.limit(0), ["a"], ("old", "new")).first()
    assert none["distance"] is None and none["new_mean"] is None and none["old_mean"] == pytest.approx(5 / 3)
