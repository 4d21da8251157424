"""Member feature table: reference SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sparkcheck import assert_same_rows, duck_rows

from curbside.plans import churn
from curbside.sources import storage


def test_feature_table_matches_reference_sql(spark, sf001):
    out = churn.churn_feature_table(spark, sf001)
    assert_same_rows(out, duck_rows(sf001, churn.CHURN_FEATURE_TABLE_SQL))
    assert out.count() == out.select("customer_id").distinct().count()


def test_feature_table_on_odd_rows(spark, odd_dir):
    out = churn.churn_features(spark, odd_dir)
    assert_same_rows(out, duck_rows(odd_dir, churn.CHURN_FEATURE_TABLE_SQL))


def _write_case(spark, tmp_path, orders, members):
    header = spark.createDataFrame(
        orders,
        "order_id long, customer_id long, truck_id long, location_id long, order_ts timestamp_ntz, "
        "order_currency string, order_total decimal(18,4), loaded_ts timestamp_ntz",
    )
    loyal = spark.createDataFrame(
        members,
        "customer_id long, first_name string, last_name string, city string, country string, gender string, "
        "marital_status string, children_count string, birthday_date date, sign_up_date date",
    )
    header.write.parquet(str(tmp_path / "order_header.parquet"))
    loyal.write.parquet(str(tmp_path / "customer_loyalty.parquet"))
    return str(tmp_path)


def _ts(d, h=12, m=0):
    return dt.datetime(2022, 1, 1, h, m) + dt.timedelta(days=d)


def test_hand_computed_member(spark, tmp_path):
    # One member ordering on Jan 1, 5, 11 and 31 for 10, 20, 30 and 40, a tie
    # for the last order, a repeated row, guest orders and a short history.
    loaded = dt.datetime(2023, 1, 1)
    rows = [
        (1, 7, 1, 1, _ts(0), "USD", Decimal("10"), loaded),
        (2, 7, 1, 2, _ts(4), "USD", Decimal("20"), loaded),
        (2, 7, 1, 2, _ts(4), "USD", Decimal("20"), loaded),
        (3, 7, 1, 1, _ts(10), "USD", Decimal("30"), loaded),
        (4, 7, 1, 1, _ts(30), "USD", Decimal("40"), loaded),
        (5, 7, 1, 1, _ts(30), "USD", Decimal("5"), loaded),
        (6, None, 1, 1, _ts(31), "USD", Decimal("5"), loaded),
        (7, 8, 1, 1, _ts(1), "USD", Decimal("5"), loaded),
        (8, 8, 1, 1, _ts(2), "USD", Decimal("5"), loaded),
    ]
    members = [
        (7, "A", "B", "X", "United States", "Male", "Single", "0", dt.date(1990, 5, 5), dt.date(2020, 1, 1)),
        (8, "C", "D", "X", "United States", "Male", "Single", "0", dt.date(1990, 5, 5), dt.date(2020, 1, 1)),
    ]
    folder = _write_case(spark, tmp_path, rows, members)
    out = churn.churn_features(spark, folder).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert r["customer_id"] == 7
    assert r["frequency"] == 3
    assert r["monetary"] == Decimal("60")
    assert r["recency"] == 0
    assert r["avg_days_between_purchase"] == 5.0
    assert r["max_days_without_purchase"] == 6
    assert r["min_days_without_purchase"] == 4
    assert r["length_of_relationship"] == 30
    assert r["days_to_next_order"] == 20
    assert r["churned"] == 1
    assert r["num_of_locations_visited"] == 2
    assert r["age"] == 2022 - 1990


def test_churn_threshold_boundary(spark, tmp_path):
    loaded = dt.datetime(2023, 1, 1)
    rows = []
    oid = 0
    for cust, final_gap in ((1, 14), (2, 15)):
        for d in (0, 1, 2, 2 + final_gap):
            oid += 1
            rows.append((oid, cust, 1, 1, _ts(d), "USD", Decimal("1"), loaded))
    members = [
        (c, "A", "B", "X", "United States", "Male", "Single", "0", dt.date(1990, 5, 5), dt.date(2020, 1, 1))
        for c in (1, 2)
    ]
    folder = _write_case(spark, tmp_path, rows, members)
    got = {r.customer_id: r.churned for r in churn.churn_features(spark, folder).collect()}
    assert got == {1: 0, 2: 1}


def test_features_before_a_cutoff_ignore_later_orders(spark, sf001, tmp_path):
    cutoff = dt.datetime(2022, 3, 1)
    header = spark.read.parquet(f"{sf001}/order_header.parquet")
    header.filter(header.order_ts < cutoff).write.parquet(f"{tmp_path}/order_header.parquet")
    spark.read.parquet(f"{sf001}/customer_loyalty.parquet").write.parquet(f"{tmp_path}/customer_loyalty.parquet")
    whole = churn.churn_features_at_cutoff(spark, sf001, cutoff)
    features = whole.drop("churned")
    early = churn.churn_features_at_cutoff(spark, str(tmp_path), cutoff).select(features.columns)
    assert sorted(map(str, features.collect())) == sorted(map(str, early.collect()))
    assert whole.filter("churned = 0").count() > 0


def test_written_tables_are_found_by_name(spark, sf0001):
    for job, name in ((churn.churn_feature_table, "churn_feature_table"), (churn.churn_features_at_cutoff, "churn_features_at_cutoff")):
        written = job(spark, sf0001)
        found = storage.latest_table(spark.newSession(), name)
        assert sorted(map(str, found.collect())) == sorted(map(str, written.collect()))
