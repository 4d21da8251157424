"""Jobs compared with their reference SQL on DuckDB, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from sparkcheck import assert_same_rows, duck_rows

from curbside.plans import churn_reports, feed_audit, members, sales
from curbside.sources import storage, tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_summary_with_lower_threshold(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    sql = sales.LOCATION_SALES_SUMMARY_SQL.replace("sales > 50000", "sales > 1000")
    assert_same_rows(sales.location_sales_summary(spark, data_dir, min_sales=1000), duck_rows(data_dir, sql))


def test_kpi_report_by_month(spark, sf001):
    out = churn_reports.sales_kpi_report(spark, sf001, grain="month")
    assert_same_rows(out, duck_rows(sf001, churn_reports.SALES_KPI_REPORT_MONTH_SQL))


def test_audit_deals_every_landed_order_to_one_table(spark, sf001):
    problems = feed_audit.order_feed_audit(spark, sf001)
    accepted, held = (storage.latest_table(spark, name).select("order_id") for name in ("accepted_orders", "quarantined_orders"))
    landed = tables.read_table(spark, sf001, "order_header").select("order_id").distinct()
    assert accepted.count() and held.count()
    assert sorted(accepted.union(held).collect()) == sorted(landed.collect())
    assert accepted.join(problems, "order_id").isEmpty()
