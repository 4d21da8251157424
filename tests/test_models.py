"""Churn model: splits, train-only preprocessing, save and reload, scoring laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from curbside.plans import churn, models
from curbside.sources import storage


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.fit_churn_model(spark, sf001)


def test_split_shares_are_exact_and_repeatable(spark, sf001):
    a = models.member_split_assignment(spark, sf001)
    b = models.member_split_assignment(spark, sf001).repartition(3)
    n = a.count()
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    for name, share in zip(models.SPLIT_NAMES, models.SPLIT_SHARES):
        assert abs(counts[name] - share * n) <= 0.01 * n + 1
    assert a.join(b, ["customer_id", "split"]).count() == n


def test_balanced_sample(spark, sf001):
    s = models.churn_balanced_sample(spark, sf001)
    counts = {r.churned: r["count"] for r in s.groupBy("churned").count().collect()}
    assert counts[0] == counts[1]
    again = models.churn_balanced_sample(spark, sf001)
    assert s.join(again, ["customer_id", "churned"]).count() == s.count()


def test_training_accuracy_and_counts(spark, sf001, trained):
    model, rows, _ = trained
    acc = models.accuracy_by_split(models.score(model, rows), "churned", "predicted_churn")
    got = {r.split: (r.members, r.accuracy) for r in acc.collect()}
    assert sum(v[0] for v in got.values()) == churn.churn_features(spark, sf001).count()
    test = rows.filter(F.col("split") == "test")
    share = test.agg(F.avg("churned")).first()[0]
    majority = max(share, 1 - share)
    assert got["test"][1] >= majority - 0.02


def test_save_reload_identical(spark, sf001):
    out = models.churn_model_save_reload(spark, sf001)
    bad = out.filter(
        (F.col("probability_before") != F.col("probability_after"))
        | (F.col("predicted_before") != F.col("predicted_after"))
    )
    assert out.count() > 0 and bad.count() == 0


def test_importance_laws(spark, sf001):
    imp = models.churn_feature_importance(spark, sf001).collect()
    names = [r.feature for r in imp]
    assert "days_to_next_order" not in names
    assert len(names) == len(set(names))
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert min(r.rank for r in imp) == 1


def test_classifier_comparison_laws(spark, sf001):
    rows = models.churn_classifier_comparison(spark, sf001).collect()
    per_split = {}
    for r in rows:
        per_split.setdefault(r.split, set()).add(r.members)
        assert 0 <= r.accuracy <= 1
    assert all(len(v) == 1 for v in per_split.values())
    assert {r.model for r in rows} >= {"logistic", "decision_tree", "random_forest", "adaboost", "boosted_trees",
                                       "neural_net"}


def test_scoring_uses_saved_model(spark, sf001):
    _, _, path = models.fit_churn_model(spark, sf001)
    _, _, loaded_path = models.saved_churn_model(spark, sf001)
    assert loaded_path == path
    scored = models.churn_scoring(spark, sf001)
    n = scored.count()
    assert n == scored.select("customer_id").distinct().count()
    assert scored.filter(~F.col("churn_probability").between(0, 1)).count() == 0
    again = models.churn_scoring(spark, sf001)
    assert scored.join(again, ["customer_id", "churn_probability", "predicted_churn"]).count() == n


def test_grid_search_laws(spark, sf001):
    rows = models.churn_grid_search(spark, sf001).collect()
    fams = {r.family for r in rows}
    assert fams == {"decision_tree", "random_forest", "boosted_trees"}
    for f in fams:
        assert sum(r.best for r in rows if r.family == f) == 1
        best = [r for r in rows if r.family == f and r.best == 1][0]
        assert best.mean_accuracy == max(r.mean_accuracy for r in rows if r.family == f)
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)


def test_grid_covers_all_depths_and_tree_counts():
    points = models._grid_points()
    assert {p["maxDepth"] for family, p in points if family == "decision_tree"} == set(range(2, 8))
    boosted = {(p["maxDepth"], p["maxIter"]) for family, p in points if family == "boosted_trees"}
    assert boosted == {(depth, trees) for depth in range(2, 7) for trees in (20, 40, 60, 80, 100)}


def test_first_trees_equal_a_shorter_fit(spark):
    rows = [(float((k * 7 % 13 > 5) ^ (k % 5 == 0)), Vectors.dense(k * 7 % 13, k % 5, k % 3)) for k in range(200)]
    data = spark.createDataFrame(rows, ["churned", "features"])
    params = {"maxDepth": 2, "stepSize": 0.3}
    long = models._family_estimator("boosted_trees", params | {"maxIter": 6}).fit(data)
    short = models._family_estimator("boosted_trees", params | {"maxIter": 3}).fit(data)
    cut = models.first_trees(long, 3)
    assert [r.probability for r in cut.transform(data).collect()] == [r.probability for r in short.transform(data).collect()]


def test_saved_grid_models_score_raw_members(spark, sf001, monkeypatch):
    points = [("decision_tree", {"impurity": "gini", "maxDepth": depth}) for depth in (2, 3)]
    monkeypatch.setattr(models, "_grid_points", lambda: points)
    report = models.churn_grid_search(spark, sf001).collect()
    assert len(report) == 2 and sum(row.best for row in report) == 1
    model = PipelineModel.load(storage.latest_model(spark, "churn_grid_decision_tree", sf001))
    raw = models.model_input(storage.latest_table(spark, "churn_feature_table"))
    assert models.score(model, raw).filter("churn_probability between 0 and 1").count() == raw.count() > 0


def test_grid_fits_few_rows_in_one_partition(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "_grid_points", lambda: [("decision_tree", {"impurity": "gini", "maxDepth": 2})])
    fit, parts = models.DecisionTreeClassifier.fit, []

    def noted(self, rows, *args):
        parts.append(rows.rdd.getNumPartitions())
        return fit(self, rows, *args)

    monkeypatch.setattr(models.DecisionTreeClassifier, "fit", noted)
    models.churn_grid_search(spark, sf001)
    assert set(parts) == {1}
