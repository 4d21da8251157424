"""Quality classifier for texts: ordinal cumulative-link regression on graded ratings.

Grades are ordered, so one weight per hashed text feature is shared by all of
them, and only thresholds tell them apart: P(grade > k) = sigmoid(score -
threshold k), with thresholds in ascending order. A text's features are its
distinct words, their first letters, and a few words for its form: how much of
it is upper case, signs or repetition. Only features whose texts are clearly
better or worse than the average get a weight. The model gives an expected grade
and, for selection, the probability of the highest grade.

The model is fitted by one task on a sample of at most about ``TRAINING_TEXTS``
rated texts, drawn by hashed id; every text is then scored.

Null texts count as empty and get the score of a text without words. Rated
documents without a text, and ratings that are null, are not trained on.
Without ratings every text gets the highest grade and none is rejected.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage

HASH_BITS = 18
TRAINING_TEXTS = 20_000
#: Training texts that a feature must occur in, and standard errors by which their mean grade must differ from the
#: average, for the feature to get a weight.
MIN_TEXTS = 5
MIN_ERRORS = 6
#: Bytes at a word's start that count as a feature of their own, for inflected forms.
STEM_BYTES = 4
STEPS = 150
RATE = 0.1
RIDGE = 1e-5
#: Texts whose probability of the highest grade is lower are rejected.
KEEP_FROM = 0.75

_LETTERS_AND_SPACE = (string.ascii_letters + string.digits + string.whitespace + ".,").encode() + bytes(range(128, 256))
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)


def _level(part: int, whole: int) -> int:
    """A share in tenths."""
    return 10 * part // max(1, whole)


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a text."""
    data = (text or "").encode()
    words = data.lower().split()
    distinct = set(words)
    form = [
        b"signs %d" % _level(len(data.translate(None, _LETTERS_AND_SPACE)), len(data)),
        b"upper %d" % _level(len(data.translate(None, _NOT_UPPER)), len(data)),
        b"distinct %d" % _level(len(distinct), len(words)),
        b"repeated %d" % _level(sum(map(eq, words, words[1:])), len(words)),
    ]
    plain = {word.strip(b".,!?;:\"'()") for word in distinct}
    plain |= {word[:STEM_BYTES] + b"-" for word in plain}
    mask = (1 << HASH_BITS) - 1
    return np.unique(np.array([zlib.crc32(word) & mask for word in [*plain, *form]], np.int32))


@dataclass
class GradeModel:
    """Feature weights and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k but the highest grade."""
        return _sigmoid(self.weights[features(text)].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_cumulative_link(rows: list[np.ndarray], grade: np.ndarray, grades: int) -> GradeModel:
    """Maximum likelihood with a ridge penalty, by Adam steps over all rows."""
    size = 1 << HASH_BITS
    feature = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    texts, total = np.bincount(feature, minlength=size), np.bincount(feature, grade[owner], size)
    apart = np.abs(total - texts * grade.mean()) >= MIN_ERRORS * (grade.std() + 1e-9) * np.sqrt(texts)
    telling = (apart & (texts >= MIN_TEXTS))[feature]
    feature, owner = feature[telling], owner[telling]
    shares = (np.cumsum(np.bincount(grade, minlength=grades))[:-1] + 0.5) / (len(grade) + 1)
    start = np.log(shares / (1 - shares))
    # Gaps are kept as logarithms, so thresholds stay in order.
    values = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        gaps = np.exp(values[size + 1 :])
        edges = np.concatenate([[-np.inf], values[size] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(owner, values[feature], len(rows))
        upper, lower = _sigmoid(edges[grade + 1] - score), _sigmoid(edges[grade] - score)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros(len(values))
        slope[:size] = np.bincount(feature, (1 - upper - lower)[owner], size)  # of the loss
        by_edge = np.bincount(grade, -upper * (1 - upper) / chance, grades)[:-1] + np.bincount(grade, lower * (1 - lower) / chance, grades)[1:]
        slope[size] = by_edge.sum()
        slope[size + 1 :] = gaps * np.cumsum(by_edge[::-1])[::-1][1:]
        slope = slope / len(rows) + RIDGE * values * (np.arange(len(values)) < size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])
    return GradeModel(values[:size].astype(np.float32), thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, grades: int, training_texts: int = TRAINING_TEXTS) -> GradeModel:
    """Fit on documents rated in ``ratings`` (``doc_id`` and ``grade``, from 0 to ``grades`` - 1)."""
    rated = ratings.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    share = training_texts / max(1, rated.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # The sample is bounded, so it can be sent to every task and no text is shuffled.
    sample = F.broadcast(rated.filter(draw < share))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(sample, "doc_id").select("text", "grade")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text.as_py()) for text in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), found], names=["grade", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grade = [], []
        for batch in batches:
            rows += [row.values.to_numpy() for row in batch.column("features")]
            grade += batch.column("grade").to_pylist()
        if rows:
            model = fit_cumulative_link(rows, np.array(grade), grades)
            parts = [pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])]
            yield pa.RecordBatch.from_arrays(parts, names=["weights", "thresholds"])

    rows = storage.materialize(texts.mapInArrow(featured, "grade int, features array<int>"), "rated-features")
    model = rows.coalesce(1).mapInArrow(fitted, "weights binary, thresholds binary").first()
    if model is None:
        return GradeModel(np.zeros(1 << HASH_BITS, np.float32), np.full(grades - 1, -np.inf))
    return GradeModel(np.frombuffer(model.weights, np.float32), np.frombuffer(model.thresholds))


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_probability`` and ``keep``, which replace columns of these names."""
    others = [name for name in docs.columns if name not in ("expected_grade", "top_probability", "keep")]
    rows = _with_grades(docs, model)
    return rows.select(*others, "_graded.*", _good().alias("keep"))


def _good() -> Column:
    return F.col("_graded.top_probability") >= KEEP_FROM


def _with_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, top_probability double")
    def graded(texts: pa.Array) -> pa.Array:
        tails = np.array([sent.value.tails(text.as_py()) for text in texts]).reshape(len(texts), -1)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, -1])], names=["expected_grade", "top_probability"])

    return docs.withColumn("_graded", graded("text"))


def label_grade(quality: Column, toxic: Column) -> Column:
    """2 for good texts, one less for each fault: junk or toxic."""
    return quality + 1 - toxic


def learn_from_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> GradeModel:
    """A model of good texts and those with one or two faults, from the labels table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return learn_grades(docs, labels.select("doc_id", label_grade(F.col("quality"), F.col("toxic")).alias("grade")), 3)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its probability of being good, and whether it is selected."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_texts(docs.select("doc_id", "text"), learn_from_labels(spark, docs, data_dir)).drop("text")


def select_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the texts that the classifier rejects."""
    return _with_grades(docs, learn_from_labels(spark, docs, data_dir)).filter(_good()).select(*docs.columns)
