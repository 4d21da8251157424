"""Repeatable splits and samples decided by a hash of the key and a seed.

Assignments never depend on partitioning or on other rows' order. Exact
shares come from the distributed rank of each key's hash (see
``operators.quantiles.ranked_values``) instead of a window over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.quantiles import ranked_values


def key_hash(key: str, seed: int) -> F.Column:
    """A 64-bit hash of the key and the seed."""
    return F.xxhash64(F.col(key), F.lit(seed))


def hash_rank(df: DataFrame, key: str, seed: int, group: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``_rank`` (0-based position of the key's hash within its group) and ``_n``."""
    group = list(group)
    h = df.withColumn("_h", key_hash(key, seed))
    ranks = ranked_values(h, "_h", group)
    sizes = ranks.groupBy(*group).agg(F.sum("cnt").alias("_n")) if group else None
    out = h.join(ranks.select(*group, "_h", F.col("rank_lo").alias("_rank")), [*group, "_h"])
    if group:
        out = out.join(F.broadcast(sizes), group)
    else:
        out = out.withColumn("_n", F.lit(ranks.select(F.sum("cnt")).scalar()))
    return out.drop("_h")


def split_assignment(
    df: DataFrame,
    key: str = "customer_id",
    shares: Sequence[float] = (0.4, 0.3, 0.3),
    names: Sequence[str] = ("train", "test", "holdout"),
    seed: int = 42,
    stratify: str | None = None,
) -> DataFrame:
    """Add ``split``: the first round(share x n) hash-ranked keys go to the first split, and so on.

    With ``stratify``, shares hold within each value of that column.
    """
    ranked = hash_rank(df, key, seed, [stratify] if stratify else [])
    total = float(sum(shares))
    expr = None
    cum = 0.0
    for share, name in zip(list(shares)[:-1], list(names)[:-1]):
        cum += share / total
        cond = F.col("_rank") < F.round(F.col("_n") * cum)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = F.lit(names[len(shares) - 1]) if expr is None else expr.otherwise(names[len(shares) - 1])
    return ranked.withColumn("split", expr).drop("_rank", "_n")


def undersample(df: DataFrame, label: str, key: str = "customer_id", seed: int = 42) -> DataFrame:
    """All rows of the smaller class and exactly as many of each larger class, by lowest key hash."""
    ranked = hash_rank(df, key, seed, [label])
    n = ranked.select(F.min("_n")).scalar()
    return ranked.filter(F.col("_rank") < n).drop("_rank", "_n")
