"""K-modes clustering of categorical rows (Huang, 1998) as a Spark job.

Members are first reduced to weighted distinct attribute combinations with
one aggregation; their number is bounded by the attributes' domains, not by
the member count. Every (k, restart) run is one pandas group over that table,
so runs proceed in parallel tasks. Members are then assigned to the winning
run's modes with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _encode(pdf: pd.DataFrame, attrs: Sequence[str]):
    codes, vocab = [], []
    for a in attrs:
        values = sorted(pdf[a].unique())
        index = {v: i for i, v in enumerate(values)}
        codes.append(pdf[a].map(index).to_numpy())
        vocab.append(values)
    return np.stack(codes, axis=1), vocab


def kmodes_numpy(x: np.ndarray, w: np.ndarray, k: int, seed: int, max_iter: int = 100):
    """Weighted k-modes on integer codes; returns (modes, cost). Ties go to the lower cluster or code."""
    rng = np.random.default_rng(seed)
    m = len(x)
    if k >= m:
        init = np.concatenate([np.arange(m), rng.integers(0, m, k - m)]) if k > m else np.arange(m)
    else:
        init = rng.choice(m, size=k, replace=False, p=w / w.sum())
    modes = x[init].copy()
    assign = None
    n_codes = x.max(axis=0) + 1
    for _ in range(max_iter):
        dist = (x[:, None, :] != modes[None, :, :]).sum(axis=2)
        new_assign = dist.argmin(axis=1)
        if assign is not None and np.array_equal(new_assign, assign):
            break
        assign = new_assign
        for j in range(k):
            members = assign == j
            if not members.any():
                far = int(np.argmax(dist[np.arange(m), assign]))
                modes[j] = x[far]
                continue
            for a in range(x.shape[1]):
                counts = np.bincount(x[members, a], weights=w[members], minlength=n_codes[a])
                modes[j, a] = int(np.argmax(counts))
    dist = (x[:, None, :] != modes[None, :, :]).sum(axis=2)
    cost = float((w * dist.min(axis=1)).sum())
    return modes, cost


def weighted_combinations(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct attribute combinations with their row counts."""
    return df.groupBy(*attrs).agg(F.count(F.lit(1)).alias("weight"))


def fit_runs(combos: DataFrame, attrs: Sequence[str], ks: Sequence[int], restarts: int, seed: int = 0):
    """Run k-modes for every k and restart; returns one row per run with cost and modes (as text arrays)."""
    runs = [(k, r) for k in ks for r in range(restarts)]
    rep = combos.withColumn(
        "run", F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(r).alias("r")) for k, r in runs]))
    ).select("run.k", "run.r", *attrs, "weight")

    def one_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(attrs)).reset_index(drop=True)
        k, r = int(pdf["k"].iloc[0]), int(pdf["r"].iloc[0])
        x, vocab = _encode(pdf, attrs)
        modes, cost = kmodes_numpy(x, pdf["weight"].to_numpy(dtype=float), k, seed * 1000 + k * 100 + r)
        mode_text = [[vocab[a][modes[j, a]] for a in range(len(attrs))] for j in range(k)]
        return pd.DataFrame({"k": [k], "r": [r], "cost": [cost], "modes": [mode_text]})

    return rep.groupBy("k", "r").applyInPandas(one_run, "k int, r int, cost double, modes array<array<string>>")


def best_runs(runs: DataFrame) -> DataFrame:
    """The lowest-cost run per k (ties to the lower restart)."""
    return runs.groupBy("k").agg(F.min_by(F.struct("cost", "modes", "r"), F.struct("cost", "r")).alias("b")).select(
        "k", "b.cost", "b.modes"
    )


def mismatch_columns(attrs: Sequence[str], modes: list[list[str]]):
    """Per mode, the expression counting attributes that differ from it."""
    return [
        sum((F.when(F.col(a) == F.lit(v), F.lit(0)).otherwise(F.lit(1)) for a, v in zip(attrs, mode)), F.lit(0))
        for mode in modes
    ]


def assign(df: DataFrame, attrs: Sequence[str], modes: list[list[str]]) -> DataFrame:
    """Nearest mode per row (ties to the lower cluster): ``cluster`` and ``distance``."""
    d = mismatch_columns(attrs, modes)
    best, best_d = F.lit(0), d[0]
    for j in range(1, len(d)):
        best = F.when(d[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d[j])
    return df.withColumn("cluster", best.cast("int")).withColumn("distance", best_d.cast("int"))
