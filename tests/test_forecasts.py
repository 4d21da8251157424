"""Forecast models: exact least squares, scenario laws, forecast shapes and planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.plans import forecasts


def test_city_model_is_least_squares(spark, sf001):
    model, panel = forecasts.fit_city_sales_model(spark, sf001)
    rows = panel.na.drop(subset=[*forecasts.CITY_FEATURES, "sales"]).collect()
    x = np.array([[1.0] + [float(r[c]) for c in forecasts.CITY_FEATURES] for r in rows])
    y = np.array([float(r.sales) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    lr = model.stages[-1]
    np.testing.assert_allclose([lr.intercept, *lr.coefficients.toArray()], beta, rtol=1e-6, atol=1e-6)


def test_scenarios_laws(spark, sf001):
    base = {r.city: r.predicted_sales for r in forecasts.city_sales_forecast(spark, sf001).collect()}
    sc = forecasts.sales_scenarios(spark, sf001).collect()
    by = {(r.city, r.scenario): r.predicted_sales for r in sc}
    for city, v in base.items():
        assert (city, "base") in by
        assert by[(city, "base")] == pytest.approx(v)
    diffs = {round(by[(c, "lower_churn")] - by[(c, "base")], 6) for c, _ in by if (c, "lower_churn") in by}
    assert len(diffs) == 1


def test_truck_forecast_laws(spark, sf001):
    out = forecasts.truck_sales_forecast(spark, sf001).collect()
    assert out
    for r in out:
        assert np.isfinite(r.predicted_sales)
        assert r.yearly_estimate == pytest.approx(12 * r.predicted_sales)
        if r.last_month_sales == 0:
            assert r.growth_pct is None and r.direction is None
        else:
            assert r.direction == int(np.sign(r.predicted_sales - r.last_month_sales))


def test_item_forecast_and_cv(spark, sf001):
    f = forecasts.item_demand_forecast(spark, sf001)
    assert f.count() > 0
    assert f.filter(F.col("predicted_quantity").isNull()).count() == 0
    cv = {r.fold: r for r in forecasts.item_demand_cross_validation(spark, sf001).collect()}
    assert set(cv) == {0, 1, 2, 3, 4, 5}
    totals = {cv[k].train_rows + cv[k].test_rows for k in range(1, 6)}
    assert len(totals) == 1
    assert cv[0].test_rmse == pytest.approx(np.mean([cv[k].test_rmse for k in range(1, 6)]))


def test_member_spend_beats_mean(spark, sf001):
    out = forecasts.member_spend_forecast(spark, sf001)
    rows = out.collect()
    train_mean = np.mean([r.actual_spend for r in rows if r.split == "train"])
    test = [r for r in rows if r.split == "test"]
    rmse = np.sqrt(np.mean([(r.actual_spend - r.predicted_spend) ** 2 for r in test]))
    base = np.sqrt(np.mean([(r.actual_spend - train_mean) ** 2 for r in test]))
    assert all(np.isfinite(r.predicted_spend) for r in rows)
    assert rmse < base


def test_spend_regressor_comparison_laws(spark, sf001):
    rows = forecasts.spend_regressor_comparison(spark, sf001).collect()
    per_split = {}
    for r in rows:
        per_split.setdefault(r.split, set()).add(r.rows)
        assert r.rmse == pytest.approx(np.sqrt(r.mse))
    assert all(len(v) == 1 for v in per_split.values())
    lin = [r for r in rows if r.model == "linear" and r.split == "train"][0]
    assert lin.r2 >= 0


def test_feature_selection_laws(spark, sf001):
    rows = sorted(forecasts.spend_feature_selection(spark, sf001).collect(), key=lambda r: r.threshold)
    kept = [r.kept for r in rows]
    assert kept == sorted(kept, reverse=True)
    assert min(kept) >= 1


def test_year_end_projection(spark, sf001):
    r = forecasts.year_end_projection(spark, sf001).first()
    assert r.projected_sales == pytest.approx(r.ytd_sales + r.next_month_forecast * r.months_left)
    assert 0 <= r.months_left <= 11


def test_cities_without_an_input_keep_their_row(spark, sf001, monkeypatch):
    whole = forecasts.churn_reports.city_month_panel
    before = {r.city for r in forecasts.city_sales_forecast(spark, sf001).collect()}
    city = min(before)

    def missing(*args):
        return whole(*args).withColumn("mean_age", F.when(F.col("city") != city, F.col("mean_age")))

    monkeypatch.setattr(forecasts.churn_reports, "city_month_panel", missing)
    after = {r.city: r.predicted_sales for r in forecasts.city_sales_forecast(spark, sf001).collect()}
    assert after.keys() == before
    assert [name for name, sales in after.items() if sales is None] == [city]
    assert {r.city for r in forecasts.sales_scenarios(spark, sf001).collect()} == before


def test_every_segment_and_city_is_forecast(spark, sf001):
    members = spark.read.parquet(f"{sf001}/customer_loyalty.parquet")
    segments = members.select("customer_id", (F.col("customer_id") % 4).cast("int").alias("segment"))
    out = forecasts.segment_sales_forecast(spark, sf001, segments)
    pairs = forecasts.sales.segment_month_sales(segments, spark, sf001).filter("city is not null").select("segment", "city").distinct()
    assert out.select("segment", "city", "horizon_months").distinct().count() == out.count() == 3 * pairs.count()
    assert out.filter("forecast is null").isEmpty()
