"""AdaBoost over Spark decision trees.

Each boosting round is one weighted ``DecisionTreeClassifier`` (or
``DecisionTreeRegressor``) fit plus one aggregation for the weighted error;
row weights are updated with column expressions and the weighted rows are
checkpointed every few rounds so the lineage stays short.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sources.storage import ensure_checkpoint_dir


def _release(kept: list[DataFrame]) -> None:
    """Free rows kept in memory, the latest first, since each is derived from the one before."""
    while kept:
        kept.pop().unpersist()


class AdaBoostClassificationModel(Model):
    def __init__(self, trees, alphas, classes, featuresCol, predictionCol="prediction"):
        super().__init__()
        self.trees, self.alphas, self.classes = trees, alphas, classes
        self.featuresCol, self.predictionCol = featuresCol, predictionCol

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        names = []
        for m, t in enumerate(self.trees):
            col = f"_ada_p{m}"
            t = t.copy().setPredictionCol(col).setRawPredictionCol(f"_ada_r{m}").setProbabilityCol(f"_ada_q{m}")
            out = t.transform(out).drop(f"_ada_r{m}", f"_ada_q{m}")
            names.append(col)
        scores = [
            sum((F.when(F.col(n) == float(k), F.lit(a)).otherwise(F.lit(0.0)) for n, a in zip(names, self.alphas)),
                F.lit(0.0))
            for k in self.classes
        ]
        best = F.lit(float(self.classes[0]))
        best_score = scores[0]
        for k, s in zip(self.classes[1:], scores[1:]):
            best = F.when(s > best_score, F.lit(float(k))).otherwise(best)
            best_score = F.greatest(best_score, s)
        return out.withColumn(self.predictionCol, best).drop(*names)


class AdaBoostClassifier(Estimator):
    """SAMME boosting of shallow trees; stops early on a perfect or no-better-than-chance tree."""

    def __init__(self, labelCol="label", featuresCol="features", rounds=50, maxDepth=1, classes=(0, 1),
                 checkpoint_every=5):
        super().__init__()
        self.labelCol, self.featuresCol, self.rounds, self.maxDepth = labelCol, featuresCol, rounds, maxDepth
        self.classes, self.checkpoint_every = list(classes), checkpoint_every

    def _fit(self, df: DataFrame) -> AdaBoostClassificationModel:
        ensure_checkpoint_dir(df.sparkSession)
        k = len(self.classes)
        d = df.select(self.labelCol, self.featuresCol).withColumn("_w", F.lit(1.0)).checkpoint()
        trees, alphas, kept = [], [], []
        for m in range(self.rounds):
            tree = DecisionTreeClassifier(
                labelCol=self.labelCol, featuresCol=self.featuresCol, maxDepth=self.maxDepth, weightCol="_w", seed=m
            ).fit(d)
            p = tree.transform(d).select(self.labelCol, self.featuresCol, "_w", "prediction")
            wrong = (F.col("prediction") != F.col(self.labelCol)).cast("double")
            r = p.agg(F.sum(F.col("_w") * wrong).alias("e"), F.sum("_w").alias("s")).first()
            err = r.e / r.s if r.s else 0.0
            if err >= 1 - 1.0 / k and trees:
                break
            err = min(max(err, 1e-10), 1 - 1e-10)
            alpha = math.log((1 - err) / err) + math.log(k - 1)
            trees.append(tree)
            alphas.append(alpha)
            if err <= 1e-10:
                break
            # A tree reads its rows several times; kept rows spare each pass the trees since the last checkpoint.
            d = p.withColumn("_w", F.col("_w") / r.s * F.exp(F.lit(alpha) * wrong)).drop("prediction").persist()
            kept.append(d)
            if (m + 1) % self.checkpoint_every == 0:
                d = d.checkpoint()
                _release(kept)
        _release(kept)
        return AdaBoostClassificationModel(trees, alphas, self.classes, self.featuresCol)


class AdaBoostRegressionModel(Model):
    def __init__(self, trees, log_inv_betas, featuresCol, predictionCol="prediction"):
        super().__init__()
        self.trees, self.w, self.featuresCol, self.predictionCol = trees, log_inv_betas, featuresCol, predictionCol

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        names = []
        for m, t in enumerate(self.trees):
            col = f"_adr_p{m}"
            out = t.copy().setPredictionCol(col).transform(out)
            names.append(col)
        total = sum(self.w)
        # Weighted median of the trees' predictions: the smallest prediction whose
        # cumulative weight reaches half of the total.
        pairs = F.array_sort(F.array(*[F.struct(F.col(n).alias("p"), F.lit(w).alias("w")) for n, w in zip(names, self.w)]))
        cum = F.transform(pairs, lambda x, i: F.struct(x["p"].alias("p"), F.aggregate(
            F.slice(pairs, 1, i + 1), F.lit(0.0), lambda acc, y: acc + y["w"]).alias("c")))
        med = F.filter(cum, lambda x: x["c"] >= 0.5 * total)[0]["p"]
        return out.withColumn(self.predictionCol, med).drop(*names)


class AdaBoostRegressor(Estimator):
    """AdaBoost.R2 with linear loss over weighted regression trees."""

    def __init__(self, labelCol="label", featuresCol="features", rounds=200, maxDepth=2, learningRate=0.5,
                 checkpoint_every=5):
        super().__init__()
        self.labelCol, self.featuresCol, self.rounds = labelCol, featuresCol, rounds
        self.maxDepth, self.learningRate, self.checkpoint_every = maxDepth, learningRate, checkpoint_every

    def _fit(self, df: DataFrame) -> AdaBoostRegressionModel:
        ensure_checkpoint_dir(df.sparkSession)
        d = df.select(self.labelCol, self.featuresCol).withColumn("_w", F.lit(1.0)).checkpoint()
        trees, weights = [], []
        for m in range(self.rounds):
            tree = DecisionTreeRegressor(
                labelCol=self.labelCol, featuresCol=self.featuresCol, maxDepth=self.maxDepth, weightCol="_w", seed=m
            ).fit(d)
            p = tree.transform(d).withColumn("_e", F.abs(F.col("prediction") - F.col(self.labelCol)))
            r = p.agg(F.max("_e").alias("mx"), F.sum("_w").alias("s")).first()
            if not r.mx:
                trees.append(tree)
                weights.append(1.0)
                break
            loss = F.col("_e") / F.lit(r.mx)
            avg = p.agg(F.sum(F.col("_w") * loss).alias("l")).first().l / r.s
            if avg >= 0.5:
                if not trees:
                    trees.append(tree)
                    weights.append(1.0)
                break
            beta = avg / (1 - avg)
            trees.append(tree)
            weights.append(self.learningRate * math.log(1 / max(beta, 1e-12)))
            d = p.withColumn("_w", F.col("_w") / r.s * F.pow(F.lit(beta), (1 - loss) * self.learningRate)).select(
                self.labelCol, self.featuresCol, "_w"
            )
            if (m + 1) % self.checkpoint_every == 0:
                d = d.checkpoint()
        return AdaBoostRegressionModel(trees, weights, self.featuresCol)
