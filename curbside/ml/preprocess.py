"""Preprocessing stages as Spark ML estimators whose fits are DataFrame aggregations.

Every estimator learns a few numbers per column (bounds, a lambda, a
vocabulary) with one or a few aggregation jobs and returns a model that
applies them as built-in column expressions, so scoring stays in whole-stage
code generation. Fitted values live in a JSON ``state`` param, which makes
the models saveable inside a ``PipelineModel``.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import dummy_name
from curbside.operators.quantiles import exact_quantiles, long_form


class _Configured(Params):
    config = Param(Params._dummy(), "config", "settings as JSON text", typeConverter=TypeConverters.toString)

    def _cfg(self) -> dict:
        return json.loads(self.getOrDefault(self.config))


class _FittedModel(Model, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted values as JSON text", typeConverter=TypeConverters.toString)

    def __init__(self, config: str = "{}", state: str = "{}"):
        super().__init__()
        self._setDefault(config="{}", state="{}")
        self._set(config=config, state=state)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


def _quartiles(df: DataFrame, cols) -> dict:
    q = exact_quantiles(long_form(df, cols), "value", [0.25, 0.75], ["column_name"]).collect()
    out: dict = {c: [None, None] for c in cols}
    for r in q:
        out[r.column_name][0 if r.probability == 0.25 else 1] = r.quantile
    return out


def iqr_bounds(df: DataFrame, cols, fold: float = 3.0) -> dict:
    """Q1 - fold IQR and Q3 + fold IQR per column (exact interpolated quartiles)."""
    out = {}
    for c, (q1, q3) in _quartiles(df, cols).items():
        if q1 is None:
            out[c] = [None, None]
        else:
            out[c] = [q1 - fold * (q3 - q1), q3 + fold * (q3 - q1)]
    return out


def gaussian_bounds(df: DataFrame, cols, fold: float = 3.0) -> dict:
    """Mean -/+ fold population standard deviations per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
    r = df.agg(*aggs).first().asDict()
    out = {}
    for c in cols:
        m, s = r[f"{c}__m"], r[f"{c}__s"]
        out[c] = [None, None] if m is None else [m - fold * s, m + fold * s]
    return out


def clip_expr(c: str, lo, hi):
    v = F.col(c).cast("double")
    if lo is not None:
        v = F.when(v.isNull(), v).otherwise(F.greatest(v, F.lit(float(lo))))
    if hi is not None:
        v = F.when(v.isNull(), v).otherwise(F.least(v, F.lit(float(hi))))
    return v


class WinsorizerModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        bounds = self._state()
        return df.withColumns({c: clip_expr(c, lo, hi) for c, (lo, hi) in bounds.items()})


class Winsorizer(Estimator, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """Caps columns at quartile fences (``iqr_cols``) or at mean +/- fold std (``gaussian_cols``)."""

    @keyword_only
    def __init__(self, iqr_cols=(), gaussian_cols=(), fold: float = 3.0):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"iqr": list(iqr_cols), "gauss": list(gaussian_cols), "fold": fold}))

    def _fit(self, df: DataFrame) -> WinsorizerModel:
        cfg = self._cfg()
        bounds = {}
        if cfg["iqr"]:
            bounds.update(iqr_bounds(df, cfg["iqr"], cfg["fold"]))
        if cfg["gauss"]:
            bounds.update(gaussian_bounds(df, cfg["gauss"], cfg["fold"]))
        return WinsorizerModel(config=json.dumps(cfg), state=json.dumps(bounds))


def yeo_johnson_expr(c: str, lam: float):
    """The Yeo-Johnson transform of column ``c`` with parameter ``lam``."""
    x = F.col(c).cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1, F.lit(lam)) - 1) / lam
    if abs(lam - 2) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1 - x, F.lit(2 - lam)) - 1) / (2 - lam)
    return F.when(x.isNull(), x).when(x >= 0, pos).otherwise(neg)


def yeo_johnson_col(x, lam):
    """Yeo-Johnson of column ``x`` with a per-row parameter column ``lam``."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_loglik_grid(df: DataFrame, cols, grid_by_col: dict) -> dict:
    """Log-likelihood of every candidate lambda per column.

    Each row is unpivoted to (column, value) and paired with the column's
    candidate lambdas by an ``explode``; one grouped aggregation gives the
    population variance of the transformed values per (column, lambda), with
    map-side partial aggregation.
    """
    long = long_form(df, cols).filter(F.col("value").isNotNull())
    grid = F.create_map(*[x for c in cols for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in grid_by_col[c]]))])
    cand = long.select("column_name", "value", F.explode(grid[F.col("column_name")]).alias("lam"))
    per = cand.groupBy("column_name", "lam").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.signum("value") * F.log1p(F.abs("value"))).alias("j"),
        F.var_pop(yeo_johnson_col(F.col("value"), F.col("lam"))).alias("v"),
        (F.min("value") < F.max("value")).alias("spread"),
    ).collect()
    found = {(r.column_name, r.lam): r for r in per}
    out = {}
    for c in cols:
        scores = []
        for lam in grid_by_col[c]:
            r = found.get((c, float(lam)))
            if r is None or not r.spread or r.v is None or r.v <= 0 or not math.isfinite(r.v):
                scores.append(-math.inf)
            else:
                scores.append(-r.n / 2 * math.log(r.v) + (lam - 1) * r.j)
        out[c] = scores
    return out


def fit_yeo_johnson(df: DataFrame, cols, lo: float = -5.0, hi: float = 5.0, points: int = 41, rounds: int = 4):
    """Maximum-likelihood Yeo-Johnson lambda per column by successively finer grids.

    Each pass scores ``points`` candidates per column in one aggregation and
    narrows the search to the neighbourhood of the best one. While the best one
    lies on the edge of the range, the range moves on instead. A column without
    spread keeps 1.
    """
    span = {c: (lo, hi) for c in cols}
    best = {c: 1.0 for c in cols}
    left = {c: rounds for c in cols}
    while cols := [c for c in cols if left[c] > 0]:
        grids = {}
        for c in cols:
            a, b = span[c]
            step = (b - a) / (points - 1)
            grids[c] = [a + i * step for i in range(points)]
        scores = _yj_loglik_grid(df, cols, grids)
        for c in cols:
            i = max(range(points), key=lambda k: scores[c][k])
            if scores[c][i] == -math.inf:
                left[c] = 0
                continue
            best[c] = grids[c][i]
            width = (hi - lo) / 2 if left[c] == rounds and i in (0, points - 1) else grids[c][1] - grids[c][0]
            left[c] -= width < (hi - lo) / 2
            span[c] = (best[c] - width, best[c] + width)
    return best


class YeoJohnsonModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        lams = self._state()
        return df.withColumns({c: yeo_johnson_expr(c, lam) for c, lam in lams.items()})


class YeoJohnson(Estimator, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """Yeo-Johnson power transform with a maximum-likelihood lambda per column."""

    @keyword_only
    def __init__(self, cols=()):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"cols": list(cols)}))

    def _fit(self, df: DataFrame) -> YeoJohnsonModel:
        cfg = self._cfg()
        return YeoJohnsonModel(config=json.dumps(cfg), state=json.dumps(fit_yeo_johnson(df, cfg["cols"])))


def fit_vocabulary(df: DataFrame, cols, drop_last: bool = True) -> dict:
    """Sorted distinct non-null values per column (binary order), the last one dropped."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).cast("string").alias("v")) for c in cols])).alias(
            "x"
        )
    ).select("x.a", "x.v").filter(F.col("v").isNotNull()).distinct()
    rows = long.groupBy("a").agg(F.array_sort(F.collect_list("v")).alias("vs")).collect()
    vocab = {c: [] for c in cols}
    for r in rows:
        vocab[r.a] = list(r.vs[:-1]) if drop_last else list(r.vs)
    return vocab


class OneHotModel(_FittedModel):
    def names(self) -> dict[tuple[str, str], str]:
        """The indicator column of each (column, value).

        Values that differ only in case or in replaced characters would share a
        name; all but the first get a number at the end.
        """
        names, taken = {}, set()
        for c, vs in self._state().items():
            for v in vs:
                base = name = dummy_name(c, v)
                number = 1
                while name.lower() in taken:
                    number += 1
                    name = f"{base}_{number}"
                taken.add(name.lower())
                names[c, v] = name
        return names

    def output_columns(self) -> list[str]:
        return list(self.names().values())

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)) for (c, v), name in self.names().items()}
        )


class OneHot(Estimator, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """k - 1 indicator columns ``<col>_<value>`` per text column; unseen and null values give zeros.

    The vocabulary (distinct values per column) is bounded by the columns'
    domains, so it is collected to the driver as model state.
    """

    @keyword_only
    def __init__(self, cols=(), drop_last: bool = True):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"cols": list(cols), "drop_last": drop_last}))

    def _fit(self, df: DataFrame) -> OneHotModel:
        cfg = self._cfg()
        return OneHotModel(config=json.dumps(cfg), state=json.dumps(fit_vocabulary(df, cfg["cols"], cfg["drop_last"])))


def minmax_expr(c: str, lo, hi):
    x = F.col(c).cast("double")
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNull(), x).otherwise(F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


class MinMaxModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: minmax_expr(c, lo, hi) for c, (lo, hi) in self._state().items()})


class MinMax(Estimator, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """Scale to (x - min) / (max - min) with train limits, unclipped; constant columns give 0.

    With no ``cols``, every numeric column except ``exclude`` is scaled.
    """

    @keyword_only
    def __init__(self, cols=(), exclude=()):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"cols": list(cols), "exclude": list(exclude)}))

    def _fit(self, df: DataFrame) -> MinMaxModel:
        cfg = self._cfg()
        cols = cfg["cols"] or [
            f.name
            for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "decimal", "short")
            and f.name not in cfg["exclude"]
        ]
        aggs = []
        for c in cols:
            aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
        r = df.agg(*aggs).first().asDict()
        state = {c: [r[f"{c}__lo"], r[f"{c}__hi"]] for c in cols}
        return MinMaxModel(config=json.dumps(cfg), state=json.dumps(state))


class FeatureAssembler(Estimator, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles every numeric column except ``exclude`` into ``outputCol``, null as 0.

    The columns are fixed at fit time, so indicator columns created by an
    earlier stage are picked up; the fitted stage is a plain
    ``VectorAssembler``.
    """

    @keyword_only
    def __init__(self, exclude=(), outputCol: str = "features"):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"exclude": list(exclude), "out": outputCol}))

    def _fit(self, df: DataFrame):
        cfg = self._cfg()
        cols = [
            f.name
            for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short")
            and f.name not in cfg["exclude"]
        ]
        return VectorAssembler(inputCols=cols, outputCol=cfg["out"], handleInvalid="keep")


def fill_null_features(df: DataFrame, cols, value: float = 0.0) -> DataFrame:
    """Replace nulls in the given columns by ``value``."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(value)) for c in cols})


def standard_scale(df: DataFrame, cols) -> DataFrame:
    """Z-scores with population mean and standard deviation; a constant column gives 0; nulls stay null."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
    stats = df.agg(F.struct(*aggs).alias("s")).scalar()
    out = {}
    for c in cols:
        v = F.col(c).cast("double")
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        out[c] = F.when(v.isNull(), v).when(s == 0, F.lit(0.0)).otherwise((v - m) / s)
    return df.withColumns(out)


class NullFiller(Model, _Configured, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls in every numeric column except ``exclude`` by 0 (after scaling)."""

    def __init__(self, exclude=()):
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps({"exclude": list(exclude)}))

    def _transform(self, df: DataFrame) -> DataFrame:
        excl = set(self._cfg()["exclude"])
        cols = [
            f.name
            for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short") and f.name not in excl
        ]
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
