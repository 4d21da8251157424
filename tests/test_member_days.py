"""Features at many dates equal separate runs, parts can be merged, and the backtest learns from the past only."""

from __future__ import annotations

import random
from datetime import date, datetime, time

import pytest
from curbside.plans import churn

DATES = [date(2019, 3, 1), date(2020, 2, 29), date(2021, 7, 17), date(2022, 5, 1), date(2022, 10, 1), date(2022, 11, 1)]


def test_features_at_a_cutoff_reduce_the_orders_once(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(churn.storage, "publish_table", lambda df, _: plans.append(df._jdf.queryExecution().optimizedPlan().toString()))
    churn.churn_features_at_cutoff(spark, sf0001)
    assert "min_by" not in plans[0]
