"""Plan checks: relational jobs stay in built-in expressions and form no cartesian products."""

from __future__ import annotations

import pytest

from curbside.plans import churn, churn_reports, members, sales

JOBS = [
    churn.churn_features,
    members.order_running_features,
    members.rfm_segments,
    churn_reports.monthly_churn_report,
    churn_reports.sales_kpi_report,
    sales.daily_activity,
    sales.weather_sales_correlation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, bad


def test_same_result_after_repartition(spark, sf001):
    a = churn.churn_features(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = churn.churn_features(spark, sf001)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_member_scans_prune_columns(spark, sf001):
    plan = _plan(churn.churn_features(spark, sf001))
    assert "order_currency" not in plan
