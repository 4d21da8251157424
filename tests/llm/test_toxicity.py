"""Toxicity scores: held-out accuracy, inflected words that no training text holds, and odd texts."""

from __future__ import annotations

import random

import numpy as np
from odd_documents import documents, odd_documents

from curbside.llm import toxicity


def made_up(n: int, endings: str, seed: int) -> tuple[list[str], list[int]]:
    """Texts of made-up words; the toxic ones hold a few inflected forms of "grumpf"."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "van", "su", "pel", "dor"]
    texts, toxic = [], []
    for _ in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(20, 200))]
        toxic.append(int(draw.random() < 0.3))
        for _ in range(2 * toxic[-1]):
            words.insert(draw.randrange(len(words)), "grumpf" + "".join(draw.choices(endings, k=2)))
        texts.append(" ".join(words))
    return texts, toxic


def test_unseen_forms_of_toxic_words(spark):
    texts, toxic = made_up(800, "aeiou", 1)
    docs = documents(spark, texts)
    ratings = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, ratings)
    unseen, answers = made_up(300, "nrst", 2)
    assert np.mean([(model.score(text) >= 0.5) == answer for text, answer in zip(unseen, answers, strict=True)]) >= 0.98
    fewer = toxicity.learn_toxicity(docs, ratings, texts_per_label=100)
    assert np.mean([(fewer.score(text) >= 0.5) == answer for text, answer in zip(unseen, answers, strict=True)]) >= 0.95


def test_held_out_documents(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) >= 0.9
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) <= 0.02
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = "some words of several lengths " * 20
    whole = toxicity.subwords(text)
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 30)
    assert sorted(toxicity.subwords(text)) == sorted(whole)


def test_odd_texts_and_ratings(spark):
    docs = odd_documents(spark, extra="score predicted toxic")
    nothing = toxicity.learn_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    found = toxicity.score_toxicity(docs, nothing)
    assert found.count() == docs.count() == found.filter("score < 1e-9 and predicted = 0").count()
    ratings = docs.filter("doc_id is not null").selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
    some = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, ratings))
    assert some.filter("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(documents(spark, []), nothing).isEmpty()
