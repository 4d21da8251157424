"""Helpers shared by the tests: a DuckDB runner for the reference SQL and an order-insensitive comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "order_header",
    "order_detail",
    "customer_loyalty",
    "menu",
    "truck",
    "locations",
    "truck_survey",
    "weather_daily",
    "member_profiles",
    "segment_titles",
)


def duck_rows(data_dir: str, sql: str):
    """Run ``sql`` on DuckDB with every source table registered as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_result, rel=1e-6):
    """Compare a Spark result with a DuckDB result, ignoring row order."""
    dcols, drows = duck_result
    assert list(spark_df.columns) == dcols, (spark_df.columns, dcols)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    assert len(srows) > 0, "empty result does not count as a match"
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
