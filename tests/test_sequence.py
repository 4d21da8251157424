"""Order sequence operators on a hot member, against a pandas brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from curbside.operators.sequence import with_order_gaps, with_running_features


@pytest.fixture(scope="module")
def orders(spark):
    rng = np.random.default_rng(11)
    rows = []
    oid = 0
    base = dt.datetime(2021, 1, 1)
    # Member 1 holds most orders; several orders share a day and some share a timestamp.
    for cust, n in ((1, 600), (2, 150), (3, 40), (None, 60)):
        for _ in range(n):
            oid += 1
            ts = base + dt.timedelta(days=int(rng.integers(0, 120)), hours=int(rng.integers(0, 3)) * 5)
            total = None if rng.random() < 0.05 else float(rng.integers(1, 50))
            rows.append((oid, cust, ts, total))
    pdf = pd.DataFrame(rows, columns=["order_id", "customer_id", "order_ts", "order_total"])
    df = spark.createDataFrame(
        [tuple(None if pd.isna(v) else v for v in r) for r in rows],
        "order_id long, customer_id long, order_ts timestamp_ntz, order_total double",
    )
    return df, pdf


def test_gaps_match_brute_force(orders):
    df, pdf = orders
    got = {r.order_id: (r.days_to_next, r.days_since_prior) for r in with_order_gaps(df.repartition(5)).collect()}
    m = pdf[pdf.customer_id.notna()].sort_values(["customer_id", "order_ts", "order_id"])
    for _, g in m.groupby("customer_id"):
        d = g.order_ts.dt.normalize()
        nxt = (d.shift(-1) - d).dt.days
        prv = (d - d.shift(1)).dt.days
        for oid, a, b in zip(g.order_id, nxt, prv):
            exp = (None if pd.isna(a) else int(a), None if pd.isna(b) else int(b))
            assert got[oid] == exp
    for oid in pdf[pdf.customer_id.isna()].order_id:
        assert got[oid] == (None, None)


def test_running_features_match_brute_force(orders):
    df, pdf = orders
    m = df.filter("customer_id IS NOT NULL")
    got = {r.order_id: r for r in with_running_features(m.repartition(3)).collect()}
    p = pdf[pdf.customer_id.notna()].sort_values(["customer_id", "order_ts", "order_id"])
    for _, g in p.groupby("customer_id"):
        g = g.reset_index(drop=True)
        d = g.order_ts.dt.normalize()
        gap = (d - d.shift(1)).dt.days.fillna(0).astype(int)
        for i, row in g.iterrows():
            mask = g.order_ts <= row.order_ts
            r = got[row.order_id]
            assert r.order_seq == i + 1
            assert r.gap == gap[i]
            tot = g.order_total[mask]
            exp_sum = None if tot.isna().all() else float(tot.sum())
            assert (r.cumulative_spend is None and exp_sum is None) or float(r.cumulative_spend) == pytest.approx(exp_sum)
            assert r.running_max_gap == gap[mask].max()
            assert r.running_min_gap == gap[mask].min()
            mean = gap[mask].mean()
            assert r.running_mean_gap == float(np.floor(mean + 0.5))


@pytest.mark.parametrize("operator", [with_order_gaps, with_running_features])
def test_a_busy_member_is_dealt_out_by_day(spark, orders, operator):
    """Also after a join that has put all of a member's rows together."""
    df, _ = orders
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        members = df.select("customer_id").distinct()
        plan = operator(df.join(members, "customer_id", "left_semi"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.split("\n")
    for at, line in enumerate(lines):
        if "Window" in line and "_d#" in line.partition("], [")[2].partition("]")[0]:
            below = next(x for x in lines[at + 1 :] if "Exchange" in x or "Join" in x)
            assert "Exchange hashpartitioning(customer_id" in below and "_d#" in below
