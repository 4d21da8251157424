"""Relational helpers on small rows built here, with odd values."""

from __future__ import annotations

import numpy as np
import pytest

from curbside.operators import relational


def test_drop_null_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 3, None), (3, 4, "c")], "a int, b int, c string")
    assert relational.drop_null_columns(df).columns == ["a"]


def test_join_resolved_keeps_one_side(spark):
    left = spark.createDataFrame([(1, "L", 10)], "k int, name string, x int")
    right = spark.createDataFrame([(1, "R", 20)], "k int, name string, y int")
    out = relational.join_resolved(left, right, ["k"], prefer="right").collect()[0]
    assert out.name == "R" and out.x == 10 and out.y == 20


def test_pivot_measures_names_and_fill(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 2020, 5), (1, 2021, 7), (2, 2021, 1)], "item int, year int, qty int")
    out = relational.pivot_measures(df, ["item"], "year", [2020, 2021], {"qty": F.sum}, fill=0)
    got = {r.item: (r["2020_qty"], r["2021_qty"]) for r in out.collect()}
    assert got == {1: (5, 7), 2: (0, 1)}


def test_correlation_matrix_against_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    rows = [(float(a), float(b), 1.0, None if i % 7 == 0 else float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, k double, z double")
    got = {(r.column_a, r.column_b): r for r in relational.correlation_matrix(df, ["x", "y", "k", "z"]).collect()}
    assert got[("x", "y")].correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[("y", "x")].correlation == got[("x", "y")].correlation
    assert got[("x", "k")].correlation is None
    keep = [i for i in range(50) if i % 7 != 0]
    assert got[("x", "z")].pairs == len(keep)
    assert got[("x", "z")].correlation == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1])


def test_period_change(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 15.0), ("a", 3, 0.0), ("a", 4, 5.0)], "k string, p int, v double")
    got = [r.change_in_v for r in relational.period_change(df, ["k"], ["p"], ["v"]).orderBy("p").collect()]
    assert got[0] is None and got[1] == pytest.approx(50.0) and got[2] == pytest.approx(-100.0) and got[3] is None
