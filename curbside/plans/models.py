"""The churn model: splits, train-only preprocessing, training, saving, scoring and comparison.

Members of the feature table go 40/30/30 into train, test and holdout by a
hash of customer_id. Preprocessing (caps, power transform, one-hot, min-max)
and the classifier are one ``Pipeline`` fitted on train only and saved as one
``PipelineModel``; scoring loads it back.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.ml.boosting import AdaBoostClassifier
from curbside.ml.evaluate import accuracy_by_split
from curbside.ml.preprocess import FeatureAssembler, MinMax, NullFiller, OneHot, Winsorizer, YeoJohnson
from curbside.operators.sampling import split_assignment, undersample
from curbside.plans import churn
from curbside.sources import storage

LABEL = "churned"
KEY = "customer_id"
IQR_CAPPED = ("recency", "avg_days_between_purchase", "max_days_without_purchase")
GAUSS_CAPPED = ("frequency", "monetary")
POWER_TRANSFORMED = ("recency", "frequency", "monetary", "avg_days_between_purchase", "max_days_without_purchase")
SPLIT_SHARES = (0.4, 0.3, 0.3)
SPLIT_NAMES = ("train", "test", "holdout")
NOT_PREDICTORS = (KEY, LABEL, "split", "fold", "days_to_next_order")


def model_input(features: DataFrame) -> DataFrame:
    """Key, label and predictors of the member feature table; days_to_next_order is left out."""
    return features.select(
        KEY,
        F.col(LABEL).cast("double").alias(LABEL),
        *[F.col(c).cast("double").alias(c) for c in churn.FEATURE_COLUMNS],
        *churn.TEXT_COLUMNS,
    )


def member_splits(spark: SparkSession, data_dir: str, shares=SPLIT_SHARES, seed: int = 42, stratify=None):
    """The stored member feature table with a repeatable ``split`` column."""
    f = churn.churn_feature_table(spark, data_dir)
    names = SPLIT_NAMES if len(shares) == 3 else ("train", "test")
    return split_assignment(f, KEY, shares, names, seed, stratify)


def member_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member of the feature table in train, test or holdout (40/30/30, seed 42)."""
    return member_splits(spark, data_dir).select(KEY, "split")


def churn_balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42, train_only: bool = False):
    """Non-churned (or churned) members cut to exactly the size of the smaller class, by key hash."""
    s = member_splits(spark, data_dir)
    if train_only:
        s = s.filter(F.col("split") == "train")
    return undersample(s.select(KEY, LABEL), LABEL, KEY, seed).select(KEY, LABEL)


def preprocessing_stages():
    """Churn preprocessing: caps, Yeo-Johnson, one-hot, min-max, nulls to 0, feature vector."""
    return [
        Winsorizer(iqr_cols=IQR_CAPPED, gaussian_cols=GAUSS_CAPPED, fold=3.0),
        YeoJohnson(cols=POWER_TRANSFORMED),
        OneHot(cols=churn.TEXT_COLUMNS),
        MinMax(exclude=NOT_PREDICTORS),
        NullFiller(exclude=NOT_PREDICTORS),
        FeatureAssembler(exclude=NOT_PREDICTORS),
    ]


def boosted_classifier():
    """Boosted trees: 20 trees of depth 4, learning rate 0.2, row subsample 0.6."""
    return GBTClassifier(
        labelCol=LABEL, featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.6, seed=42
    )


def _prepared_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    s = member_splits(spark, data_dir)
    return model_input(s).join(s.select(KEY, "split"), KEY)


def fit_churn_model(spark: SparkSession, data_dir: str):
    """Fit preprocessing and the boosted classifier on train and save them; returns (model, rows, path)."""
    rows = storage.save_table(_prepared_splits(spark, data_dir), "churn_model_rows")
    train = rows.filter(F.col("split") == "train")
    model = Pipeline(stages=preprocessing_stages() + [boosted_classifier()]).fit(train)
    path = storage.model_path(spark, "churn_model")
    model.save(path)
    storage.register_model(spark, "churn_model", data_dir, path)
    return model, rows, path


def saved_churn_model(spark: SparkSession, data_dir: str):
    """The churn model last saved for ``data_dir`` (fitted and saved first if there is none).

    Returns (model loaded from storage, model rows, path).
    """
    path = storage.latest_model(spark, "churn_model", data_dir)
    if path is None:
        _, rows, path = fit_churn_model(spark, data_dir)
    else:
        rows = storage.save_table(_prepared_splits(spark, data_dir), "churn_model_rows")
    return PipelineModel.load(path), rows, path


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with churn_probability (of churned = 1) and predicted_churn (probability >= 0.5)."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.withColumn("churn_probability", p).withColumn(
        "predicted_churn", (F.col("churn_probability") >= 0.5).cast("int")
    )


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model; members and accuracy per split."""
    model, rows, _ = fit_churn_model(spark, data_dir)
    return accuracy_by_split(score(model, rows), LABEL, "predicted_churn")


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member of the feature table with the saved churn model and write the scores."""
    loaded, rows, _ = saved_churn_model(spark, data_dir)
    scored = score(loaded, rows).select(KEY, "churn_probability", "predicted_churn")
    return storage.publish_table(scored, "churn_scores")


def churn_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model in memory and after saving and loading it."""
    model, rows, path = fit_churn_model(spark, data_dir)
    before = score(model, rows).select(
        KEY, F.col("churn_probability").alias("probability_before"), F.col("predicted_churn").alias("predicted_before")
    )
    after = score(PipelineModel.load(path), rows).select(
        KEY, F.col("churn_probability").alias("probability_after"), F.col("predicted_churn").alias("predicted_after")
    )
    return before.join(after, KEY).select(
        KEY, "probability_before", "probability_after", "predicted_before", "predicted_after"
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) of the final tree model, named by the assembler's inputs."""
    assembler = model.stages[-2]
    names = assembler.getInputCols()
    imp = model.stages[-1].featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, imp)]


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's predictors ranked by importance (ties by name)."""
    model, _, _ = saved_churn_model(spark, data_dir)
    pairs = feature_importance(model)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    return df.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"),
    )


def _with_folds(df: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    return df.withColumn("fold", F.pmod(F.xxhash64(F.col(KEY), F.lit(seed)), F.lit(k)).cast("int"))


def _classifiers() -> dict:
    lr = LogisticRegression(labelCol=LABEL, featuresCol="features", elasticNetParam=0.0, standardization=False,
                            maxIter=100)
    return {
        "logistic": lr,
        "decision_tree": DecisionTreeClassifier(labelCol=LABEL, featuresCol="features", maxDepth=20, seed=42),
        "random_forest": RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=100, seed=42),
        "adaboost": AdaBoostClassifier(labelCol=LABEL, featuresCol="features", rounds=50, maxDepth=1),
        "boosted_trees": boosted_classifier(),
    }


def churn_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of logistic, tree, forest, AdaBoost, boosted-tree and neural classifiers."""
    rows = storage.save_table(_prepared_splits(spark, data_dir), "churn_model_rows")
    train = rows.filter(F.col("split") == "train")
    prep = Pipeline(stages=preprocessing_stages()).fit(train)
    data = storage.save_table(prep.transform(rows), "churn_model_features")
    train_x = _with_folds(data.filter(F.col("split") == "train")).persist()  # all fits read these rows
    n_train = train_x.count()
    n_features = len(prep.stages[-1].getInputCols())
    def fit_one(item):
        name, clf = item
        if name == "logistic":
            grid = ParamGridBuilder().addGrid(clf.regParam, [1.0 / (c * n_train) for c in (0.1, 1.0, 10.0)]).build()
            cv = CrossValidator(
                estimator=clf,
                estimatorParamMaps=grid,
                evaluator=MulticlassClassificationEvaluator(labelCol=LABEL, metricName="accuracy"),
                foldCol="fold",
                numFolds=5,
                parallelism=3,
            )
            fitted = cv.fit(train_x).bestModel
        else:
            fitted = clf.fit(train_x)
        return accuracy_by_split(fitted.transform(data), LABEL).withColumn("model", F.lit(name))

    candidates = dict(_classifiers())
    candidates["neural_net"] = MultilayerPerceptronClassifier(
        labelCol=LABEL, featuresCol="features", layers=[n_features, 10, 2], seed=42, maxIter=200
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        results = list(pool.map(fit_one, candidates.items()))
    train_x.unpersist()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("model", "split", "members", "accuracy")


#: Training rows that one task of a grid fit handles.
ROWS_PER_TASK = 20_000
#: Tree counts at which each boosted fit is scored.
BOOSTED_TREES = (20, 40, 60, 80, 100)


def _grid_points():
    """Grid points per model family, in listed order."""
    points = []
    for crit in ("gini", "entropy"):
        for depth in range(2, 8):
            points.append(("decision_tree", {"impurity": crit, "maxDepth": depth}))
    for trees in (10, 100):
        for depth in range(4, 9):
            points.append(("random_forest", {"numTrees": trees, "maxDepth": depth}))
    for depth in range(2, 7):
        for rate in (0.05, 0.3):
            for trees in BOOSTED_TREES:
                points.append(("boosted_trees", {"maxDepth": depth, "maxIter": trees, "stepSize": rate}))
    return points


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``n`` trees."""
    java, context = model._java_obj, SparkContext._active_spark_context
    jvm, gateway = context._jvm, context._gateway
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(jvm.double, n)
    for i in range(n):
        trees[i] = java.trees()[i]
        weights[i] = model.treeWeights[i]
    shorter = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{n}", trees, weights, model.numFeatures, model.numClasses
    )
    return GBTClassificationModel(shorter)


def _family_estimator(family: str, params: dict):
    if family == "decision_tree":
        return DecisionTreeClassifier(labelCol=LABEL, featuresCol="features", seed=42, **params)
    if family == "random_forest":
        return RandomForestClassifier(labelCol=LABEL, featuresCol="features", seed=42, **params)
    return GBTClassifier(labelCol=LABEL, featuresCol="features", seed=42, subsamplingRate=0.6, **params)


def churn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy per grid point on train.

    The best of each family is refitted and saved together with the preprocessing, so it scores raw member rows.
    """
    rows = storage.save_table(_prepared_splits(spark, data_dir), "churn_model_rows")
    train = rows.filter(F.col("split") == "train")
    prep = Pipeline(stages=preprocessing_stages()).fit(train)
    # Every fit reads these rows many times, so they are kept in memory once for all of them. A tree needs several jobs
    # and a job a task per partition, so few rows must not be spread over many partitions.
    parts = math.ceil(train.count() / ROWS_PER_TASK)
    train_x = storage.save_table(_with_folds(prep.transform(train)).repartition(max(1, parts)), "churn_grid_train").persist()
    folds = 5
    fold_frames = [(train_x.filter(F.col("fold") != k), train_x.filter(F.col("fold") == k)) for k in range(folds)]
    points = _grid_points()

    def accuracy(m, test_part):
        return float(
            m.transform(test_part).select(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
        )

    def fold_accuracies(task):
        """Accuracy by grid point; one boosted fit serves all its tree counts."""
        members, (fit_part, test_part) = task
        family, params = points[members[-1]]
        m = _family_estimator(family, params).fit(fit_part)
        if family != "boosted_trees":
            return {members[0]: accuracy(m, test_part)}
        return {i: accuracy(first_trees(m, min(points[i][1]["maxIter"], len(m.treeWeights))), test_part) for i in members}

    fits = {}
    for i, (family, params) in enumerate(points):
        shared = {k: v for k, v in params.items() if k != "maxIter"}
        fits.setdefault((family, *shared.items()), []).append(i)
    tasks = [(members, ff) for members in fits.values() for ff in fold_frames]
    accs_of = {i: [] for i in range(len(points))}
    # Fits on few rows mostly wait for Spark's scheduling, so more of them run at once than there are cores.
    with ThreadPoolExecutor(max_workers=16) as pool:
        for found in pool.map(fold_accuracies, tasks):
            for i, value in found.items():
                accs_of[i].append(value)
    out_rows = []
    for i, (family, params) in enumerate(points):
        accs = accs_of[i]
        mean = sum(accs) / folds
        std = (sum((a - mean) ** 2 for a in accs) / (folds - 1)) ** 0.5
        out_rows.append((family, ", ".join(f"{k}={v}" for k, v in params.items()), mean, std, params))
    best = {}
    for family, label, mean, std, params in out_rows:
        if family not in best or mean > best[family][2]:
            best[family] = (label, params, mean)
    for family, (label, params, _) in best.items():
        refit = _family_estimator(family, params).fit(train_x)
        path = storage.model_path(spark, f"churn_grid_{family}")
        PipelineModel([*prep.stages, refit]).save(path)
        storage.register_model(spark, f"churn_grid_{family}", data_dir, path)
    train_x.unpersist()
    data = [(f, lbl, m, s, 1 if best[f][0] == lbl else 0) for f, lbl, m, s, _ in out_rows]
    return spark.createDataFrame(
        data, "family string, params string, mean_accuracy double, std_accuracy double, best int"
    )
