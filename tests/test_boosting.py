"""Boosting reads each round's rows from memory and frees them at the end."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from curbside.ml.boosting import AdaBoostClassifier


def test_rounds_read_kept_rows_and_free_them(spark, monkeypatch):
    # No single split tells the made-up labels apart, so that boosting goes on.
    rows = [(float(i % 3 == 0), Vectors.dense(float(i), float(i * 7 % 11))) for i in range(30)]
    kept, fit = [], DecisionTreeClassifier._fit

    def recorded(self, df):
        kept.append(df.storageLevel.useMemory)
        return fit(self, df)

    monkeypatch.setattr(DecisionTreeClassifier, "_fit", recorded)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    AdaBoostClassifier(rounds=4, checkpoint_every=3).fit(spark.createDataFrame(rows, ["label", "features"]))
    assert kept == [False, True, True, False]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
