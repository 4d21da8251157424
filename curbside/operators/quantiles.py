"""Exact, linearly interpolated quantiles computed as distributed jobs.

Spark's ``percentile`` is exact but merges every distinct value of a group in
one task. Here the work is spread out:

1. count each distinct (group, value) pair (map-side partial aggregation);
2. range-partition those pairs and rank them with a running count inside
   each partition plus a per-partition offset (a table of one row per
   partition);
3. look up, per group and probability, the two order statistics at 0-based
   positions ``floor(p (n - 1))`` and ``ceil(p (n - 1))`` and interpolate.

Only the small per-partition and per-target tables are broadcast. Groups are
meant to be few (columns of a report, classes, countries).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(df: DataFrame, value: str, group: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Distinct (group, value) pairs with ``cnt`` and 0-based ``rank_lo`` within the group.

    ``rank_lo`` is the number of smaller values in the group; the pair covers
    positions ``rank_lo`` to ``rank_lo + cnt - 1`` of the group's sorted values.
    Nulls are left out.

    Distinct values are cut into value buckets at sampled cut points (a few
    numbers collected as parameters), ranked with a running count inside each
    (group, bucket) and offset by the counts of the group's earlier buckets,
    taken from a table of one row per (group, bucket). Every step is
    deterministic, so a plan that uses the ranks twice reuses one computation.
    """
    group = list(group)
    spark = df.sparkSession
    parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("cnt"))
    v = F.col(value).cast("double")
    if parts > 1:
        probs = [i / parts for i in range(1, parts)]
        cuts = counts.select(F.percentile_approx(v, probs, 10000)).first()[0] or []
        cuts = sorted(set(float(c) for c in cuts))
    else:
        cuts = []
    if cuts:
        bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < v))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_b", bucket.cast("int"))
    in_bucket = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("cnt").over(in_bucket), F.lit(0)))
    totals = counts.groupBy(*group, "_b").agg(F.sum("cnt").alias("_bucket_total"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in [*group, "_b"]],
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in [*group, "_b"]]
    ranked = local.join(F.broadcast(offsets), cond).select(
        *group, value, "cnt", (F.col("_offset") + F.col("_local")).alias("rank_lo")
    )
    return ranked


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = ()
) -> DataFrame:
    """Per group and probability: ``n`` (non-null values) and the interpolated ``quantile``.

    The quantile sits at 0-based position ``p (n - 1)`` of the sorted values,
    interpolated linearly between the neighbouring order statistics. The
    ranked distinct values meet a broadcast table of target positions (groups
    x probabilities) in one join, and one aggregation picks the two order
    statistics per target.
    """
    group = list(group)
    ranked = ranked_values(df, value, group)
    sizes = ranked.groupBy(*group).agg(F.sum("cnt").alias("n"))
    targets = (
        sizes.withColumn("probability", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_h", F.col("probability") * (F.col("n") - 1))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.ceil("_h"))
        .select(*[F.col(g).alias(f"_t_{g}") for g in group], "probability", "n", "_h", "_lo", "_hi")
    )
    top = F.col("rank_lo") + F.col("cnt")
    lo_in = (F.col("_lo") >= F.col("rank_lo")) & (F.col("_lo") < top)
    hi_in = (F.col("_hi") >= F.col("rank_lo")) & (F.col("_hi") < top)
    cond = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group] + [lo_in | hi_in]
    found = ranked.join(F.broadcast(targets), cond, "inner")
    v = F.col(value).cast("double")
    out = found.groupBy(*[f"_t_{g}" for g in group], "probability").agg(
        F.first("n").alias("n"),
        F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"),
        F.max(F.when(lo_in, v)).alias("_v_lo"),
        F.max(F.when(hi_in, v)).alias("_v_hi"),
    )
    q = F.col("_v_lo") + (F.col("_h") - F.col("_lo")) * (F.col("_v_hi") - F.col("_v_lo"))
    return out.select(*[F.col(f"_t_{g}").alias(g) for g in group], "probability", "n", q.alias("quantile"))


def quantile_values(df: DataFrame, value: str, probs: Sequence[float]) -> list:
    """The exact quantiles of ``value`` as Python floats (model parameters), in ``probs`` order."""
    got = {r.probability: r.quantile for r in exact_quantiles(df, value, probs).collect()}
    return [got.get(float(p)) for p in probs]


def wide_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Quantiles as one row per group with one column per probability (``names``)."""
    q = exact_quantiles(df, value, probs, group)
    aggs = [F.max(F.when(F.col("probability") == float(p), F.col("quantile"))).alias(nm) for p, nm in zip(probs, names)]
    if group:
        return q.groupBy(*group).agg(F.max("n").alias("n"), *aggs)
    return q.agg(F.max("n").alias("n"), *aggs)


def long_form(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` into (column_name, value double) rows."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "column_name", "value"
    )
