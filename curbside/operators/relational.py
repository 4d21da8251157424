"""Relational helpers that are more than one Spark call: null-column pruning, clash-free joins,
named pivots, correlation matrices and period-over-period change.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import pct_change


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column holding at least one null, found with one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first().asDict()
    return df.select(*[c for c in df.columns if counts[c] == 0])


def join_resolved(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", prefer: str = "left"):
    """Join on ``on`` keeping one copy of each clashing column, from the ``prefer`` side."""
    on = list(on)
    clash = [c for c in left.columns if c in right.columns and c not in on]
    if prefer == "left":
        right = right.drop(*clash)
    else:
        left = left.drop(*clash)
    return left.join(right, on, how)


def pivot_measures(
    df: DataFrame, index: Sequence[str], col: str, values: Sequence, measures: dict, fill=None
) -> DataFrame:
    """Long to wide with one column ``<value>_<measure>`` per pivot value and measure.

    ``measures`` maps a measure name to an aggregate function of a column
    (for example ``{"qty": lambda c: F.sum(c)}`` applied to the measure's own
    column of the same name). The pivot values are given, so no extra pass
    collects them; ``fill`` replaces missing cells.
    """
    aggs = []
    for v in values:
        for name, fn in measures.items():
            cell = fn(F.when(F.col(col) == F.lit(v), F.col(name)))
            if fill is not None:
                cell = F.coalesce(cell, F.lit(fill))
            aggs.append(cell.alias(f"{v}_{name}"))
    return df.groupBy(*index).agg(*aggs)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct columns, over rows where both are present.

    All pairs come from one aggregation; fewer than two pairs or a constant
    column give null.
    """
    pairs = list(itertools.combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{i}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        for x, y in ((a, b), (b, a)):
            rows.append(
                F.struct(
                    F.lit(x).alias("column_a"),
                    F.lit(y).alias("column_b"),
                    F.col(f"n{i}").cast("bigint").alias("pairs"),
                    F.when(F.col(f"n{i}") >= 2, F.col(f"r{i}")).alias("correlation"),
                )
            )
    return one.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def period_change(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``change_in_<col>`` = (x - previous) / previous x 100 against the previous row per key.

    Meant for aggregated tables (one row per key and period), so each window
    partition holds one key's periods.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumns({f"change_in_{c}": pct_change(c, F.lag(c).over(w)) for c in cols})
