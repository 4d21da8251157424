"""Sales forecasts: city, scenario, truck, item and member spend models.

Every model is a Spark ML pipeline fitted on a panel built with DataFrame
aggregations; forecasts score every city, truck, item or member in one job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.columns import SUBCATEGORY_CODES, pct_change
from curbside.ml.boosting import AdaBoostRegressor
from curbside.ml.evaluate import regression_metrics
from curbside.ml.preprocess import FeatureAssembler, MinMax, OneHot
from curbside.operators.sampling import split_assignment
from curbside.plans import churn_reports, products, sales
from curbside.plans import segments as seg_jobs
from curbside.sources import storage, tables

CITY_FEATURES = ("churn_rate", "members", "month", "mean_age")


def _save(model, spark: SparkSession, name: str) -> str:
    path = storage.model_path(spark, name)
    model.save(path)
    return path


def fit_city_sales_model(spark: SparkSession, data_dir: str):
    """OLS with intercept of monthly city sales on churn rate, members, month and mean age."""
    panel = storage.save_table(
        churn_reports.city_month_panel(spark, data_dir).withColumn("sales", F.col("sales").cast("double")),
        "city_month_panel",
    )
    rows = panel.na.drop(subset=[*CITY_FEATURES, "sales"]).withColumns(
        {c: F.col(c).cast("double") for c in CITY_FEATURES}
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CITY_FEATURES), outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="sales", solver="normal", regParam=0.0),
        ]
    )
    model = pipe.fit(rows)
    _save(model, spark, "city_sales_model")
    return model, panel


def _city_inputs(panel: DataFrame) -> DataFrame:
    latest = panel.groupBy("city").agg(
        F.max_by(F.struct("year", "month", "churn_rate", "members", "mean_age", "sales"), F.struct("year", "month"))
        .alias("r")
    )
    return latest.select(
        "city",
        F.when(F.col("r.month") == 12, F.col("r.year") + 1).otherwise(F.col("r.year")).cast("int").alias(
            "forecast_year"
        ),
        F.when(F.col("r.month") == 12, 1).otherwise(F.col("r.month") + 1).cast("int").alias("forecast_month"),
        F.col("r.churn_rate").cast("double").alias("churn_rate"),
        F.col("r.members").cast("double").alias("members"),
        F.col("r.mean_age").cast("double").alias("mean_age"),
        F.col("r.sales").cast("double").alias("last_month_sales"),
    )


def _predict_sales(model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``, which is null where a feature is missing."""
    return model.transform(rows).withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))


def city_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's sales per city from the city sales model, with the change against the last month.

    A city whose last month lacks an input has no prediction.
    """
    model, panel = fit_city_sales_model(spark, data_dir)
    inputs = _city_inputs(panel).withColumn("month", F.col("forecast_month").cast("double"))
    return _predict_sales(model, inputs).select(
        "city",
        "forecast_year",
        "forecast_month",
        F.col("prediction").alias("predicted_sales"),
        "last_month_sales",
        pct_change("prediction", "last_month_sales").alias("change_pct"),
    )


# Default scenarios: (name, churn rate delta, member count factor).
DEFAULT_SCENARIOS = (("base", 0.0, 1.0), ("lower_churn", -0.05, 1.0), ("higher_churn", 0.05, 1.0),
                     ("more_members", 0.0, 1.1))


def sales_scenarios(spark: SparkSession, data_dir: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Every city's next-month sales re-predicted with churn rate and members overridden per scenario."""
    model, panel = fit_city_sales_model(spark, data_dir)
    inputs = _city_inputs(panel)
    table = F.array(
        *[F.struct(F.lit(n).alias("scenario"), F.lit(float(d)).alias("delta"), F.lit(float(f)).alias("factor"))
          for n, d, f in scenarios]
    )
    x = inputs.withColumn("s", F.explode(table)).select(
        "city",
        "s.scenario",
        (F.col("churn_rate") + F.col("s.delta")).alias("churn_rate"),
        (F.col("members") * F.col("s.factor")).alias("members"),
        F.col("forecast_month").cast("double").alias("month"),
        "mean_age",
        "last_month_sales",
    )
    return _predict_sales(model, x).select(
        "city",
        "scenario",
        "churn_rate",
        "members",
        F.col("prediction").alias("predicted_sales"),
        pct_change("prediction", "last_month_sales").alias("change_pct"),
    )


def truck_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per truck with the truck's city."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city")
    o = tables.orders(spark, data_dir)
    p = o.groupBy("truck_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.sum("order_total").cast("double").alias("sales")
    )
    return p.join(truck, "truck_id", "left")


def truck_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck's sales for the month after the data ends, from truck, year, month and city."""
    panel = storage.save_table(truck_month_panel(spark, data_dir), "truck_month_panel")
    rows = panel.filter(F.col("sales").isNotNull()).withColumns(
        {"truck_f": F.col("truck_id").cast("double"), "year_f": F.col("year").cast("double"),
         "month_f": F.col("month").cast("double")}
    )
    pipe = Pipeline(
        stages=[
            OneHot(cols=["primary_city"], drop_last=False),
            FeatureAssembler(exclude=("truck_id", "year", "month", "sales")),
            GBTRegressor(featuresCol="features", labelCol="sales", maxDepth=5, maxIter=40, seed=42),
        ]
    )
    model = pipe.fit(rows)
    _save(model, spark, "truck_sales_model")
    last = panel.select(F.max(F.struct("year", "month"))).scalar()
    ly, lm = last["year"], last["month"]
    fy = F.when(lm == 12, ly + 1).otherwise(ly)
    fm = F.when(lm == 12, F.lit(1)).otherwise(lm + 1)
    trucks = rows.select("truck_id", "primary_city").distinct()
    last_sales = panel.filter((F.col("year") == ly) & (F.col("month") == lm)).select(
        "truck_id", F.col("sales").alias("last_sales")
    )
    x = trucks.join(last_sales, "truck_id", "left").select(
        "truck_id",
        "primary_city",
        fy.cast("int").alias("forecast_year"),
        fm.cast("int").alias("forecast_month"),
        F.coalesce("last_sales", F.lit(0.0)).alias("last_month_sales"),
        F.col("truck_id").cast("double").alias("truck_f"),
        fy.cast("double").alias("year_f"),
        fm.cast("double").alias("month_f"),
    )
    scored = model.transform(x)
    growth = pct_change("prediction", "last_month_sales")
    return scored.select(
        "truck_id",
        "primary_city",
        "forecast_year",
        "forecast_month",
        F.col("prediction").alias("predicted_sales"),
        (F.col("prediction") * 12).alias("yearly_estimate"),
        "last_month_sales",
        growth.alias("growth_pct"),
        F.signum(growth).cast("int").alias("direction"),
    )


def item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per menu item: type, brand, category, subcategory code, prices and health flags."""
    cat = products.menu_catalog(spark, data_dir)
    code = F.create_map(*[x for k, v in SUBCATEGORY_CODES.items() for x in (F.lit(k), F.lit(v))])
    return cat.groupBy("menu_item_id").agg(
        F.min("menu_type").alias("menu_type"),
        F.min("truck_brand_name").alias("truck_brand_name"),
        F.min("item_category").alias("item_category"),
        F.min(code[F.col("item_subcategory")]).cast("double").alias("subcategory_code"),
        F.min("sale_price_usd").cast("double").alias("sale_price"),
        F.min("cost_of_goods_usd").cast("double").alias("cost_price"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("double").alias(c) for c in ("healthy", "gluten_free", "dairy_free",
                                                                            "nut_free")],
    )


def item_year_history(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Quantity per item and year in one country, with the item's attributes."""
    ln = products._country_lines(spark, data_dir, country)
    hist = ln.groupBy("menu_item_id", F.year("order_ts").alias("year")).agg(
        F.sum("quantity").cast("double").alias("quantity")
    )
    return hist.join(item_attributes(spark, data_dir), "menu_item_id")


def _item_pipeline(text_cols=("menu_type", "item_category"), scale: bool = False):
    stages = [OneHot(cols=list(text_cols), drop_last=False)]
    if scale:
        stages.append(MinMax(exclude=("menu_item_id", "quantity", "total_quantity", "fold")))
    stages += [
        FeatureAssembler(exclude=("menu_item_id", "quantity", "total_quantity", "fold")),
        GBTRegressor(featuresCol="features", labelCol="quantity", maxDepth=4, maxIter=40, seed=42),
    ]
    return Pipeline(stages=stages)


def item_demand_forecast(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Next-year quantity per item from year and attributes; revenue at today's price and growth."""
    hist = storage.save_table(
        item_year_history(spark, data_dir, country).withColumn("year_f", F.col("year").cast("double")),
        "item_year_history",
    )
    model = _item_pipeline().fit(hist.drop("year"))
    _save(model, spark, "item_demand_model")
    latest = hist.groupBy("menu_item_id").agg(F.max_by(F.struct("*"), F.col("year")).alias("r")).select("r.*")
    x = latest.withColumn("year_f", F.col("year_f") + 1)
    scored = model.transform(x.drop("year").withColumn("_last_year", F.col("year_f") - 1))
    qty = F.bround("prediction", 0).cast("bigint")
    last_rev = F.col("quantity") * F.col("sale_price")
    return scored.select(
        "menu_item_id",
        F.col("year_f").cast("int").alias("forecast_year"),
        qty.alias("predicted_quantity"),
        (qty * F.col("sale_price")).alias("predicted_revenue"),
        F.col("quantity").cast("bigint").alias("last_quantity"),
        last_rev.alias("last_revenue"),
        pct_change(qty, "quantity").alias("quantity_growth_pct"),
        pct_change(qty * F.col("sale_price"), last_rev).alias("revenue_growth_pct"),
    )


def item_demand_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold train and test RMSE of the item demand model, folds fixed per item."""
    hist = storage.save_table(
        item_year_history(spark, data_dir)
        .withColumn("year_f", F.col("year").cast("double"))
        .drop("year")
        .withColumn("fold", (F.pmod(F.xxhash64("menu_item_id", F.lit(11)), F.lit(folds)) + 1).cast("int")),
        "item_cv_rows",
    )
    rows = []
    for k in range(1, folds + 1):
        train, test = hist.filter(F.col("fold") != k), hist.filter(F.col("fold") == k)
        m = _item_pipeline().fit(train)
        tr = regression_metrics(m.transform(train).withColumn("split", F.lit("train")), "quantity").first()
        te = regression_metrics(m.transform(test).withColumn("split", F.lit("test")), "quantity").first()
        rows.append((k, tr.rows, te.rows if te else 0, tr.rmse, te.rmse if te else None))
    df = spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double")
    means = df.agg(
        F.lit(0).alias("fold"),
        F.lit(None).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"),
        F.avg("train_rmse").alias("train_rmse"),
        F.avg("test_rmse").alias("test_rmse"),
    )
    return df.unionByName(means)


def new_item_quantity_model(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Total quantity per item learnt from its attributes alone (scaled), for items not yet launched."""
    ln = products._country_lines(spark, data_dir, country)
    target = ln.groupBy("menu_item_id").agg(F.sum("quantity").cast("double").alias("quantity"))
    rows = storage.save_table(target.join(item_attributes(spark, data_dir), "menu_item_id"), "new_item_rows")
    model = _item_pipeline(("menu_type", "truck_brand_name", "item_category"), scale=True).fit(rows)
    _save(model, spark, "new_item_model")
    return model.transform(rows).select(
        "menu_item_id", F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("prediction").alias("predicted_quantity")
    )


SPEND_FEATURES = ("spend", "frequency", "mean_order", "tenure_days")


def member_spend_rows(spark: SparkSession, data_dir: str, cutoff: str = "2022-10-01") -> DataFrame:
    """Per member with orders before the cutoff: spend features before it and spend in the month from it."""
    mo = tables.member_orders(spark, data_dir)
    c = F.lit(cutoff).cast("date")
    d = F.to_date("order_ts")
    before = d < c
    in_month = (d >= c) & (d < F.add_months(c, 1))
    per = mo.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("order_total"))).cast("double").alias("spend"),
        F.count_if(before).cast("double").alias("frequency"),
        F.min(F.when(before, d)).alias("first_date"),
        F.coalesce(F.sum(F.when(in_month, F.col("order_total"))), F.lit(0)).cast("double").alias("target"),
    ).filter(F.col("frequency") > 0)
    per = per.withColumn("spend", F.coalesce("spend", F.lit(0.0)))
    per = per.withColumn("mean_order", F.col("spend") / F.col("frequency")).withColumn(
        "tenure_days", F.datediff(c, F.col("first_date")).cast("double")
    )
    rows = per.select("customer_id", *SPEND_FEATURES, "target")
    return split_assignment(rows, "customer_id", (0.6, 0.2, 0.2), ("train", "test", "holdout"), seed=42)


def _spend_gbt(features=SPEND_FEATURES):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="target", maxDepth=4, maxIter=60, seed=42),
        ]
    )


def member_spend_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2022-10-01") -> DataFrame:
    """Each member's predicted spend in the month after the cutoff (boosted trees on a 60% train split)."""
    rows = storage.save_table(member_spend_rows(spark, data_dir, cutoff), "member_spend_rows")
    model = _spend_gbt().fit(rows.filter(F.col("split") == "train"))
    _save(model, spark, "member_spend_model")
    return model.transform(rows).select(
        "customer_id", "split", F.col("target").alias("actual_spend"), F.col("prediction").alias("predicted_spend")
    )


def spend_regressor_comparison(spark: SparkSession, data_dir: str, adaboost_rounds: int = 200) -> DataFrame:
    """MSE, RMSE and R2 per split of linear, tree, forest, AdaBoost and boosted-tree spend models."""
    rows = storage.save_table(
        VectorAssembler(inputCols=list(SPEND_FEATURES), outputCol="features").transform(
            member_spend_rows(spark, data_dir)
        ),
        "member_spend_features",
    )
    train = rows.filter(F.col("split") == "train")
    candidates = {
        "linear": LinearRegression(featuresCol="features", labelCol="target", solver="normal"),
        "decision_tree": DecisionTreeRegressor(featuresCol="features", labelCol="target", maxDepth=2),
        "random_forest": RandomForestRegressor(featuresCol="features", labelCol="target", numTrees=20, maxDepth=2,
                                               seed=42),
        "adaboost": AdaBoostRegressor(labelCol="target", featuresCol="features", rounds=adaboost_rounds, maxDepth=2,
                                      learningRate=0.5),
        "boosted_trees": GBTRegressor(featuresCol="features", labelCol="target", maxDepth=4, maxIter=60, seed=42),
    }
    out = None
    for name, est in candidates.items():
        m = est.fit(train)
        r = regression_metrics(m.transform(rows), "target").withColumn("model", F.lit(name))
        out = r if out is None else out.unionByName(r)
    return out.select("model", "split", "rows", "mse", "rmse", "r2")


def spend_feature_selection(spark: SparkSession, data_dir: str, thresholds=(0.0, 0.01, 0.05, 0.1)) -> DataFrame:
    """Refit the spend model on predictors whose importance passes each threshold; test RMSE per threshold."""
    rows = storage.save_table(member_spend_rows(spark, data_dir), "member_spend_rows")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    full = _spend_gbt().fit(train)
    imp = dict(zip(SPEND_FEATURES, full.stages[-1].featureImportances.toArray().tolist()))
    ranked = sorted(SPEND_FEATURES, key=lambda c: (-imp[c], c))

    def refit(kept):
        m = _spend_gbt(kept).fit(train)
        return float(regression_metrics(m.transform(test).withColumn("split", F.lit("test")), "target").first().rmse)

    kept_at = {t: tuple(c for c in ranked if imp[c] > t) or (ranked[0],) for t in thresholds}
    # Thresholds that keep the same predictors have the same model.
    choices = list(dict.fromkeys(kept_at.values()))
    with ThreadPoolExecutor(max_workers=len(choices)) as pool:
        rmse = dict(zip(choices, pool.map(refit, choices)))
    out = [(float(t), len(kept), ", ".join(kept), rmse[kept]) for t, kept in kept_at.items()]
    return spark.createDataFrame(out, "threshold double, kept int, kept_features string, test_rmse double")


def _segment_monthly_forecast(spark: SparkSession, data_dir: str, segments: DataFrame | None = None):
    """Monthly member sales forecast per segment and city for the 12 months after the data ends.

    Returns (forecast rows with horizon ``h`` and ``prediction``, the panel, the last period).
    """
    seg = segments if segments is not None else seg_jobs.demographic_segments_kmodes(spark, data_dir).select(
        "customer_id", F.col("cluster").alias("segment")
    )
    panel = storage.save_table(
        sales.segment_month_sales(seg, spark, data_dir).filter(F.col("city").isNotNull()).withColumn(
            "sales", F.col("sales").cast("double")
        ).withColumn("period", F.make_date("year", "month", F.lit(1))),
        "segment_month_panel",
    )
    pipe = Pipeline(
        stages=[
            OneHot(cols=["segment_s", "city"], drop_last=True),
            FeatureAssembler(exclude=("segment", "year", "month", "sales", "orders", "period")),
            LinearRegression(featuresCol="features", labelCol="sales", solver="normal"),
        ]
    )
    rows = panel.withColumn("segment_s", F.col("segment").cast("string")).withColumn(
        "month_f", F.col("month").cast("double")
    ).withColumn("members_f", F.col("members").cast("double")).drop("members")
    model = pipe.fit(rows.filter("sales is not null"))
    _save(model, spark, "segment_sales_model")
    last = panel.select(F.max("period")).first()[0]
    # Every pair is forecast; one without orders in the last month had no members buying.
    pairs = rows.select("segment", "segment_s", "city").distinct()
    latest_members = (
        pairs.join(rows.filter(F.col("period") == F.lit(last)).select("segment", "city", "members_f"), ["segment", "city"], "left")
        .na.fill(0.0, subset=["members_f"])
    )
    horizon = latest_members.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn(
        "period", F.add_months(F.lit(last), F.col("h"))
    ).withColumn("month_f", F.month("period").cast("double"))
    return model.transform(horizon), panel, last


def segment_sales_forecast(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """Member sales per segment and city for the next 1, 3 and 12 months against the preceding periods.

    A linear model of monthly sales on members, month of year and the
    segment and city indicators is fitted on the segment x city x month panel;
    the forecast months follow the last month of the data. Output: one row
    per segment, city and horizon with forecast and preceding actual sales
    and the growth between them.
    """
    fc, panel, last = _segment_monthly_forecast(spark, data_dir, segments)
    out = None
    for months in (1, 3, 12):
        f = fc.filter(F.col("h") <= months).groupBy("segment", "city").agg(F.sum("prediction").alias("forecast"))
        a = panel.filter(F.col("period") > F.add_months(F.lit(last), -months)).groupBy("segment", "city").agg(
            F.sum("sales").alias("preceding")
        )
        r = f.join(a, ["segment", "city"], "left").select(
            "segment", "city", F.lit(months).alias("horizon_months"), "forecast", "preceding",
            pct_change("forecast", "preceding").alias("growth_pct"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def year_end_projection(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """Member sales of the data's last year: year to date plus the next forecast month times the months left.

    One row: year, ytd_sales, months_left, next_month_forecast, projected_sales,
    last_year_same_period, last_year_sales, actual_growth_pct (year to date
    against the same months a year earlier) and projected_growth_pct (projected
    year against the whole previous year).
    """
    fc, panel, last = _segment_monthly_forecast(spark, data_dir, segments)
    year, month = last.year, last.month
    ytd = panel.filter(F.col("year") == year).agg(F.sum("sales")).first()[0] or 0.0
    prev_same = panel.filter((F.col("year") == year - 1) & (F.col("month") <= month)).agg(F.sum("sales")).first()[0]
    prev_all = panel.filter(F.col("year") == year - 1).agg(F.sum("sales")).first()[0]
    nxt = fc.filter(F.col("h") == 1).agg(F.sum("prediction")).first()[0] or 0.0
    left = 12 - month
    projected = ytd + nxt * left
    row = [(int(year), float(ytd), int(left), float(nxt), float(projected),
            None if prev_same is None else float(prev_same), None if prev_all is None else float(prev_all))]
    df = spark.createDataFrame(
        row,
        "year int, ytd_sales double, months_left int, next_month_forecast double, projected_sales double, "
        "last_year_same_period double, last_year_sales double",
    )
    return df.select(
        "*",
        pct_change("ytd_sales", "last_year_same_period").alias("actual_growth_pct"),
        pct_change("projected_sales", "last_year_sales").alias("projected_growth_pct"),
    )
