"""Per-member order sequences without one task per member.

A member's orders form a sequence by ``(order_ts, order_id)``. The usual way
to get the gap to the next order is ``lead`` over a window partitioned by
member, which sorts every order of a member in a single task. One account can
hold a third of all orders, so these operators work on (member, day) buckets
instead:

* Inside one calendar day the gap to the next order is 0 unless the order is
  the day's last, so only the day's first and last orders need their
  neighbours.
* The neighbouring order days come from a window over the member-day table,
  which has at most one row per member and calendar day, whatever the order
  volume.

Rows are dealt out by (member, day) before these windows run. Without that step
Spark would keep a partitioning by member that an earlier join left behind, and
a busy member's orders would stay together in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import null_safe_add


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_order_gaps(
    orders: DataFrame,
    key: str | Sequence[str] = "customer_id",
    ts: str = "order_ts",
    tie: str = "order_id",
) -> DataFrame:
    """Add ``days_to_next`` and ``days_since_prior`` (calendar days).

    ``days_to_next`` is null for the key's last order and ``days_since_prior``
    null for its first, in ``(ts, tie)`` order. Rows with a null key are kept
    with null gaps.
    """
    keys = _keys(key)
    o = orders.withColumn("_d", F.to_date(ts)).repartition(*keys, "_d").withColumn("_k", F.struct(F.col(ts), F.col(tie)))
    day_w = Window.partitionBy(*keys, "_d")
    o = o.withColumn("_is_last", F.col("_k") == F.max("_k").over(day_w)).withColumn(
        "_is_first", F.col("_k") == F.min("_k").over(day_w)
    )
    days = o.groupBy(*keys, "_d").agg(F.count(F.lit(1)).alias("_n"))
    member_w = Window.partitionBy(*keys).orderBy("_d")
    days = days.select(
        *keys,
        "_d",
        F.lead("_d").over(member_w).alias("_next_d"),
        F.lag("_d").over(member_w).alias("_prev_d"),
    )
    out = o.join(days, [*keys, "_d"], "left")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return out.select(
        *[c for c in orders.columns],
        F.when(has_key, F.when(~F.col("_is_last"), F.lit(0)).otherwise(F.datediff("_next_d", "_d")))
        .cast("int")
        .alias("days_to_next"),
        F.when(has_key, F.when(~F.col("_is_first"), F.lit(0)).otherwise(F.datediff("_d", "_prev_d")))
        .cast("int")
        .alias("days_since_prior"),
    )


def with_running_features(
    orders: DataFrame,
    key: str = "customer_id",
    ts: str = "order_ts",
    tie: str = "order_id",
    amount: str = "order_total",
) -> DataFrame:
    """Add sequence number, gap since the previous order and running measures.

    ``order_seq`` counts from 1 by ``(ts, tie)``. ``gap`` is the calendar days
    since the previous order, 0 for the first. The running measures cover all
    of the key's orders with ``ts`` at most this order's (orders with equal
    ``ts`` share them): ``cumulative_spend`` (nulls ignored),
    ``running_mean_gap`` (rounded half up), ``running_max_gap`` and
    ``running_min_gap``.

    Work is split in two levels: windows inside each (key, day) and prefix
    sums over the member-day table, which stays small for any member.
    """
    o = orders.withColumn("_d", F.to_date(ts)).repartition(key, "_d")
    in_day = Window.partitionBy(key, "_d").orderBy(F.col(ts), F.col(tie))
    in_day_range = (
        Window.partitionBy(key, "_d").orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    o = (
        o.withColumn("_rn", F.row_number().over(in_day))
        .withColumn("_cnt_le", F.count(F.lit(1)).over(in_day_range))
        .withColumn("_spend_le", F.sum(amount).over(in_day_range))
    )
    days = o.groupBy(key, "_d").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_spend"))
    member_w = Window.partitionBy(key).orderBy("_d")
    before = member_w.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn(
        "_gap_in", F.coalesce(F.datediff(F.col("_d"), F.lag("_d").over(member_w)), F.lit(0))
    )
    days = days.withColumn("_day_min", F.when(F.col("_n") > 1, F.lit(0)).otherwise(F.col("_gap_in")))
    days = days.select(
        key,
        "_d",
        "_gap_in",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior_n"),
        F.sum("_spend").over(before).alias("_prior_spend"),
        F.coalesce(F.sum("_gap_in").over(before), F.lit(0)).alias("_prior_gap_sum"),
        F.max("_gap_in").over(before).alias("_prior_gap_max"),
        F.min("_day_min").over(before).alias("_prior_gap_min"),
    )
    out = o.join(days, [key, "_d"], "inner")
    within_min = F.when(F.col("_cnt_le") > 1, F.lit(0)).otherwise(F.col("_gap_in"))
    return out.select(
        *orders.columns,
        (F.col("_prior_n") + F.col("_rn")).cast("int").alias("order_seq"),
        F.when(F.col("_rn") == 1, F.col("_gap_in")).otherwise(F.lit(0)).cast("int").alias("gap"),
        null_safe_add("_prior_spend", "_spend_le").cast("decimal(28,4)").alias("cumulative_spend"),
        F.round(
            (F.col("_prior_gap_sum") + F.col("_gap_in")) / (F.col("_prior_n") + F.col("_cnt_le")), 0
        ).alias("running_mean_gap"),
        F.greatest(F.coalesce("_prior_gap_max", "_gap_in"), F.col("_gap_in")).cast("int").alias("running_max_gap"),
        F.least(F.coalesce("_prior_gap_min", within_min), within_min).cast("int").alias("running_min_gap"),
    )


def latest_per_key(df: DataFrame, key: str, ts: str = "order_ts") -> DataFrame:
    """All rows of each key at its greatest ``ts`` (ties kept).

    The per-key maximum is an aggregate joined back, so a busy key is reduced
    map-side instead of being sorted in one task.
    """
    last = df.groupBy(key).agg(F.max(ts).alias("_max_ts"))
    return df.join(last, key).filter(F.col(ts) == F.col("_max_ts")).drop("_max_ts")


def last_by_order(df: DataFrame, key: str, cols: Sequence[str], ts: str = "order_ts", tie: str = "order_id"):
    """Per key, the named columns of the row with the greatest ``(ts, tie)``."""
    return df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(ts), F.col(tie))).alias("_r")
    ).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def last_times(df: DataFrame, n: int, key: str = "customer_id", ts: str = "order_ts", tie: str = "order_id") -> DataFrame:
    """Per key an array ``last_times`` with the ``ts`` of its last ``n`` rows by ``(ts, tie)``, latest first.

    Rows are dealt out by key and day first, and each of those tasks passes on
    at most ``n`` rows of a key.
    """
    latest = Window.partitionBy(key).orderBy(F.desc(ts), F.desc(tie))
    dealt = df.select(key, ts, tie).repartition(key, F.to_date(ts))
    top = dealt.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n)
    return top.groupBy(key).agg(F.sort_array(F.collect_list(ts), asc=False).alias("last_times"))
