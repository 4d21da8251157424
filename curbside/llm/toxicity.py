"""Toxicity scores of texts from embeddings of character n-grams, averaged into a linear softmax.

A text is the bag of its subwords: its words, and runs of 3 to 6 characters
inside them, a word's start and end included. Each subword has a vector, the text is their
average, and a softmax over a linear map of it gives the probability of each
label. Vectors and map are trained together. A misspelt or inflected word that
no training text holds still shares most of its subwords with the known one.

Only subwords that are clearly more or less frequent in toxic texts get a
vector; the others take no part in the average, so that a few toxic words also
tell in a long text. An end mark that every text holds keeps one chance match
from deciding.

The model is fitted by one task on a sample of at most about
``TEXTS_PER_LABEL`` texts of each label, drawn by hashed id; every text is then
scored.

Null texts count as empty and get the score of a text without subwords. Rated
documents without a text, and ratings that are null, are not trained on; of
several ratings of one document the highest counts. Without texts of both labels
every score is the share of toxic ones, or zero if there are none. Texts of any
length are hashed in pieces. Repeated rows are scored alike, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage

#: Lengths of subwords, and bits of their hashes.
SHORTEST, LONGEST = 3, 6
HASH_BITS = 20
TEXTS_PER_LABEL = 6_000
#: A subword gets a vector if texts of one label hold it so many times as often as the others, and its count is so many
#: standard errors off what the labels' shares predict.
MIN_RATIO = 3
MIN_ERRORS = 5
DIMENSIONS = 8
STEPS = 100
RATE = 0.1
RIDGE = 1e-6
#: Texts from this score on are predicted toxic.
TOXIC_FROM = 0.3

#: Characters hashed at once, which bounds memory for very long texts.
PIECE_CHARS = 1 << 20


def _whole_words(signs: np.ndarray) -> np.ndarray:
    """A hash of each word; zeros separate words."""
    in_word = signs > 0
    starts = np.flatnonzero(in_word & ~np.append(False, in_word[:-1]))
    if not len(starts):
        return signs[:0]
    place = np.arange(len(signs)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(signs)]])))
    placed = signs * np.uint32(16777619) + place.astype(np.uint32)
    return np.add.reduceat(np.where(in_word, placed * placed, 0).astype(np.uint32), starts, dtype=np.uint32)


def subwords(text: str | None) -> np.ndarray:
    """Hashes of all subwords of a text, repeats included."""
    # A space on either side, so the first and last word have their start and end.
    lower = f" {(text or '').lower()} "
    found = [np.empty(0, np.uint32)]
    for low in range(0, len(lower), PIECE_CHARS):
        piece = lower[low : low + PIECE_CHARS + LONGEST - 1]
        signs = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        in_word = (signs >= 128) | ((signs >= 97) & (signs <= 122)) | ((signs >= 48) & (signs <= 57))
        signs = np.where(in_word, signs, 0).astype(np.uint32)
        found.append(_whole_words(signs[:PIECE_CHARS]))
        hashed, inside = signs, np.ones(len(signs), bool)
        for n in range(2, LONGEST + 1):
            # Starts of this piece's own subwords; the characters after them belong to the next piece.
            starts = min(len(signs) - n + 1, PIECE_CHARS)
            if starts <= 0:
                break
            hashed = hashed[:starts] * np.uint32(16777619) + signs[n - 1 : n - 1 + starts]
            if n > 2:
                inside = inside[:starts] & in_word[n - 2 : n - 2 + starts]
                if n >= SHORTEST:
                    found.append(hashed[inside])
    return (np.concatenate(found) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)


@dataclass
class ToxicityModel:
    """``row_of`` gives a subword's row in ``vectors`` or -1; the last row is the end mark."""

    row_of: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        rows = self.row_of[subwords(text)]
        rows = np.append(np.unique(rows[rows >= 0]), len(self.vectors) - 1)
        clean, toxic = self.weights @ self.vectors[rows].mean(axis=0) + self.bias
        return float(0.5 * (1 + np.tanh((toxic - clean) / 2)))


def constant_model(share: float) -> ToxicityModel:
    """A model that gives every text the same score."""
    odds = np.log(share / (1 - share)) if 0 < share < 1 else (1 if share else -1) * 100.0
    return ToxicityModel(np.full(1 << HASH_BITS, -1, np.int32), np.zeros((1, DIMENSIONS)), np.zeros((2, DIMENSIONS)), np.array([0, odds]))


def _telling(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Whether a subword's frequency tells the labels apart."""
    held = np.zeros((2, 1 << HASH_BITS))
    for label in (0, 1):
        for k in np.flatnonzero(toxic == label):
            held[label, texts[k]] += 1
    counts = np.bincount(toxic, minlength=2)
    clean_rate, toxic_rate = (held + 0.5) / (counts[:, None] + 1)
    ratio = np.abs(np.log(toxic_rate / clean_rate))
    total, share = held.sum(axis=0), counts[1] / counts.sum()
    errors = np.abs(held[1] - share * total) / np.sqrt(np.maximum(total, 1) * share * (1 - share))
    return (ratio >= np.log(MIN_RATIO)) & (errors >= MIN_ERRORS)


def fit_embeddings(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train vectors and softmax together by Adam steps over all texts, each given as its distinct subwords.

    ``toxic_share`` is the share of toxic texts where the sample comes from.
    """
    telling = _telling(texts, toxic)
    row_of = np.where(telling, np.cumsum(telling) - 1, -1).astype(np.int32)
    end = int(telling.sum())
    rows = [np.append(row_of[text[telling[text]]], end) for text in texts]
    row, size = np.concatenate(rows), np.array([len(r) for r in rows])
    start, owner = np.cumsum(size) - size, np.repeat(np.arange(len(rows)), size)
    by_row = np.argsort(row, kind="stable")
    first_of_row = np.flatnonzero(np.diff(row[by_row], prepend=-1))
    sampled = toxic.mean()
    weight = np.where(toxic == 1, toxic_share / sampled, (1 - toxic_share) / (1 - sampled))[:, None] / len(rows)
    target = np.eye(2)[toxic]

    draw = np.random.default_rng(7)
    values = [draw.normal(0, 0.1, (end + 1, DIMENSIONS)), draw.normal(0, 0.1, (2, DIMENSIONS)), np.log([1 - toxic_share, toxic_share])]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        vectors, weights, bias = values
        average = np.add.reduceat(vectors[row], start) / size[:, None]
        logits = average @ weights.T + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * weight
        to_rows = ((error @ weights) / size[:, None])[owner[by_row]]
        slopes = [np.add.reduceat(to_rows, first_of_row) + RIDGE * vectors, error.T @ average + RIDGE * weights, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            values[k] = values[k] - RATE * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(row_of, *values)


def learn_toxicity(docs: DataFrame, ratings: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on the documents that ``ratings`` (``doc_id``, ``toxic``: 0 or 1) names."""
    rated = ratings.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in rated.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = F.when(F.col("toxic") == 1, texts_per_label / max(1, counts.get(1, 0))).otherwise(texts_per_label / max(1, counts.get(0, 0)))
    # The sample is bounded, so it can be sent to every task and no text is shuffled.
    sample = F.broadcast(rated.filter(draw < drawn))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                found = pa.array([np.unique(subwords(text.as_py())).astype(np.int32) for text in some.column("text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([some.column("toxic"), found], names=["toxic", "subwords"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [row.values.to_numpy() for row in batch.column("subwords")]
            labels += batch.column("toxic").to_pylist()
        if len(set(labels)) == 2:
            model = fit_embeddings(rows, np.array(labels), share)
            parts = [model.row_of, model.vectors, model.weights, model.bias]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in parts], names=["row_of", "vectors", "weights", "bias"])

    rows = storage.materialize(texts.mapInArrow(hashed, "toxic int, subwords array<int>"), "rated-subwords")
    model = rows.coalesce(1).mapInArrow(fitted, "row_of binary, vectors binary, weights binary, bias binary").first()
    if model is None:
        return constant_model(share)
    vectors, weights = (np.frombuffer(part).reshape(-1, DIMENSIONS) for part in (model.vectors, model.weights))
    return ToxicityModel(np.frombuffer(model.row_of, np.int32), vectors, weights, np.frombuffer(model.bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``TOXIC_FROM`` on), which replace columns of these names."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(text.as_py()) for text in texts], pa.float64())

    rows = docs.withColumn("score", scored("text"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by their id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model of the rated documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.filter(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
