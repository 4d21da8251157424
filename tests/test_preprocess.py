"""Preprocessing stages against hand-computed values and a NumPy likelihood search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.ml.preprocess import MinMax, OneHot, Winsorizer, YeoJohnson, fit_yeo_johnson
from curbside.plans import models, preprocessing


def _yj(x, lam):
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    neg = ~pos
    out[neg] = -np.log1p(-x[neg]) if abs(lam - 2) < 1e-12 else -((1 - x[neg]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x, lam):
    x = np.asarray(x, dtype=float)
    return -len(x) / 2 * math.log(np.var(_yj(x, lam))) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def _numpy_mle(x):
    grid = np.linspace(-5, 5, 20001)
    return float(grid[np.argmax([_loglik(x, g) for g in grid])])


def test_iqr_cap_hand_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")
    m = Winsorizer(iqr_cols=["x"], fold=3.0).fit(df)
    got = [r.x for r in m.transform(df).collect()]
    assert got[:5] == [1.0, 2.0, 3.0, 4.0, 10.0]
    assert got[5] is None


def test_gaussian_cap(spark):
    vals = [0.0] * 50 + [1000.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    m = Winsorizer(gaussian_cols=["x"], fold=3.0).fit(df)
    hi = np.mean(vals) + 3 * np.std(vals)
    assert max(r.x for r in m.transform(df).collect()) == pytest.approx(hi)


def test_yeo_johnson_lambda_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.exponential(20, 300), -rng.exponential(2, 20)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam = fit_yeo_johnson(df, ["x"])["x"]
    assert lam == pytest.approx(_numpy_mle(x), abs=1e-3)
    out = np.array([r.x for r in YeoJohnson(cols=["x"]).fit(df).transform(df).collect()])
    np.testing.assert_allclose(out, _yj(x, lam), rtol=1e-9)


def test_minmax_constant_and_unclipped(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    other = spark.createDataFrame([(5.0, 7.0), (None, 5.0)], "a double, b double")
    m = MinMax(cols=["a", "b"]).fit(train)
    got = [(r.a, r.b) for r in m.transform(other).collect()]
    assert got == [(2.0, 0.0), (None, 0.0)]


def test_one_hot_unseen_and_names(spark):
    train = spark.createDataFrame([("Married",), ("Divorced/Separated",), ("Single",), (None,)], "m string")
    m = OneHot(cols=["m"]).fit(train)
    assert m.output_columns() == ["m_Divorced_Separated", "m_Married"]
    test = spark.createDataFrame([("Widowed",), ("Married",)], "m string")
    rows = m.transform(test).collect()
    assert (rows[0].m_Divorced_Separated, rows[0].m_Married) == (0, 0)
    assert (rows[1].m_Divorced_Separated, rows[1].m_Married) == (0, 1)


def test_yeo_johnson_job_lambdas(spark, sf001):
    out = preprocessing.yeo_johnson_member_features(spark, sf001)
    row = out.first()
    s = models.member_splits(spark, sf001)
    train = s.filter(F.col("split") == "train")
    capped = Winsorizer(iqr_cols=models.IQR_CAPPED, gaussian_cols=models.GAUSS_CAPPED).fit(train).transform(train)
    for c in ("recency", "monetary"):
        x = np.array([r[0] for r in capped.select(c).collect() if r[0] is not None], dtype=float)
        assert row[f"lambda_{c}"] == pytest.approx(_numpy_mle(x), abs=2e-3)


def test_scaling_jobs_shapes(spark, sf001):
    n = models.member_split_assignment(spark, sf001).count()
    mm = preprocessing.minmax_scaled_features(spark, sf001)
    assert mm.count() == n * len(preprocessing.SCALED)
    train_ids = models.member_split_assignment(spark, sf001).filter("split = 'train'")
    tr = mm.join(train_ids, "customer_id").filter(F.col("scaled").isNotNull())
    lo, hi = tr.agg(F.min("scaled"), F.max("scaled")).first()
    assert lo >= 0 and hi <= 1
    st = preprocessing.standard_scaled_features(spark, sf001)
    z = st.filter("method = 'standard' AND feature = 'recency'").agg(F.avg("scaled"), F.stddev_pop("scaled")).first()
    assert z[0] == pytest.approx(0, abs=1e-9) and z[1] == pytest.approx(1, abs=1e-9)
    oh = preprocessing.one_hot_member_attributes(spark, sf001)
    assert oh.filter(~F.col("indicator").isin(0, 1)).count() == 0


def test_one_hot_keeps_values_with_clashing_names_apart(spark):
    rows = spark.createDataFrame([("male",), ("Male",), ("New York",), ("New_York",), ("z",)], "v string")
    model = OneHot(cols=["v"]).fit(rows)
    names = model.names()
    assert len({name.lower() for name in names.values()}) == 4
    for row in model.transform(rows).collect():
        assert {value for (_, value), name in names.items() if row[name]} == {row.v} - {"z"}


def test_yeo_johnson_looks_beyond_its_first_range(spark):
    rows = spark.createDataFrame([(float(20 - 1.0 / (k + 1)),) for k in range(200)] + [(0.0,)], "x double").withColumn("same", F.lit(1.0))
    wide = fit_yeo_johnson(rows, ["x", "same"])
    assert wide == pytest.approx(fit_yeo_johnson(rows, ["x", "same"], lo=-60.0, hi=60.0, points=241), abs=0.01)
    assert wide["same"] == 1.0
