"""Member feature preprocessing as reports: caps, power transform, dummies and scaling.

Each job fits its stage on the train split of the member feature table and
applies it to every member, so the fitted limits never see test or holdout.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.ml.preprocess import MinMax, OneHot, Winsorizer, YeoJohnson
from curbside.operators.quantiles import wide_quantiles, long_form
from curbside.plans import churn, models
from curbside.sources import storage

SCALED = (
    "recency",
    "frequency",
    "monetary",
    "avg_days_between_purchase",
    "max_days_without_purchase",
    "min_days_without_purchase",
    "num_of_locations_visited",
    "length_of_relationship",
    "relative_purchase_frequency",
    "relative_purchase_monetary",
    "age",
)


def _train(spark: SparkSession, data_dir: str):
    s = models.member_splits(spark, data_dir)
    return s, s.filter(F.col("split") == "train")


def winsorized_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and gaps capped at train quartile fences (fold 3); frequency and spend at 3 train sigmas."""
    s, train = _train(spark, data_dir)
    model = Winsorizer(iqr_cols=models.IQR_CAPPED, gaussian_cols=models.GAUSS_CAPPED, fold=3.0).fit(train)
    cols = ["recency", "avg_days_between_purchase", "max_days_without_purchase", "frequency", "monetary"]
    return model.transform(s).select("customer_id", *cols)


def yeo_johnson_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped features power-transformed with train maximum-likelihood lambdas, lambdas repeated per row."""
    s, train = _train(spark, data_dir)
    caps = Winsorizer(iqr_cols=models.IQR_CAPPED, gaussian_cols=models.GAUSS_CAPPED, fold=3.0).fit(train)
    capped = caps.transform(s)
    yj = YeoJohnson(cols=models.POWER_TRANSFORMED).fit(caps.transform(train))
    lams = json.loads(yj.getOrDefault(yj.state))
    out = yj.transform(capped).select("customer_id", *models.POWER_TRANSFORMED)
    return out.withColumns({f"lambda_{c}": F.lit(float(lams[c])) for c in models.POWER_TRANSFORMED})


def one_hot_member_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """k - 1 dummies per text attribute, vocabulary from train, in long form."""
    s, train = _train(spark, data_dir)
    model = OneHot(cols=churn.TEXT_COLUMNS).fit(train)
    wide = model.transform(s)
    entries = [
        F.struct(F.lit(c).alias("attribute"), F.lit(name).alias("dummy_name"), F.col(name).cast("int").alias("indicator"))
        for (c, _), name in model.names().items()
    ]
    return wide.select("customer_id", F.explode(F.array(*entries)).alias("x")).select("customer_id", "x.*")


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features scaled with train min and max, unclipped, in long form."""
    s, train = _train(spark, data_dir)
    model = MinMax(cols=SCALED).fit(train)
    return long_form(model.transform(s), SCALED, ["customer_id"]).select(
        "customer_id", F.col("column_name").alias("feature"), F.col("value").alias("scaled")
    )


def standard_scaled_features(
    spark: SparkSession, data_dir: str, columns=("recency", "frequency", "monetary")
) -> DataFrame:
    """Z-scores (population std) and robust scores ((x - median) / IQR) over all members, long form."""
    f = churn.churn_features(spark, data_dir)
    long = long_form(f, columns, ["customer_id"])
    stats = long.groupBy("column_name").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s")
    )
    q = wide_quantiles(long, "value", [0.25, 0.5, 0.75], ["q1", "med", "q3"], ["column_name"]).drop("n")
    j = long.join(F.broadcast(stats), "column_name").join(F.broadcast(q), "column_name")
    v = F.col("value")
    std = F.when(v.isNull(), v).when(F.col("s") == 0, F.lit(0.0)).otherwise((v - F.col("m")) / F.col("s"))
    iqr = F.col("q3") - F.col("q1")
    rob = F.when(v.isNull(), v).when(iqr == 0, F.lit(0.0)).otherwise((v - F.col("med")) / iqr)
    return j.select(
        "customer_id",
        F.col("column_name").alias("feature"),
        F.explode(
            F.array(
                F.struct(F.lit("standard").alias("method"), std.alias("scaled")),
                F.struct(F.lit("robust").alias("method"), rob.alias("scaled")),
            )
        ).alias("x"),
    ).select("customer_id", "feature", "x.method", "x.scaled")


SEGMENT_FEATURES = ("recency", "frequency", "monetary", "age", "avg_days_between_purchase", "length_of_relationship")


def churn_preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the churn, segment and sales preprocessing chains on train; transform every split.

    Returns, per chain and split, the number of members transformed and the
    number of output columns.
    """
    s, train = _train(spark, data_dir)
    rows = models.model_input(s).join(s.select("customer_id", "split"), "customer_id")
    train_rows = rows.filter(F.col("split") == "train")
    chains = {
        "churn": Pipeline(stages=models.preprocessing_stages()),
        "segment": Pipeline(
            stages=[
                Winsorizer(iqr_cols=("recency", "avg_days_between_purchase"), fold=3.0),
                MinMax(cols=SEGMENT_FEATURES),
            ]
        ),
        "sales": Pipeline(stages=[OneHot(cols=churn.TEXT_COLUMNS), MinMax(exclude=models.NOT_PREDICTORS)]),
    }

    def fit_chain(item):
        name, pipe = item
        fitted = pipe.fit(train_rows)
        fitted.save(storage.model_path(spark, f"preprocess_{name}"))
        t = fitted.transform(rows)
        width = len(t.columns)
        return t.groupBy("split").agg(F.count(F.lit(1)).alias("members")).select(
            F.lit(name).alias("chain"), "split", "members", F.lit(width).alias("columns")
        )

    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        outs = list(pool.map(fit_chain, chains.items()))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
