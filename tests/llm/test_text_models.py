"""Language identification and quality grades: held-out accuracy and defined results for odd texts."""

from __future__ import annotations

import numpy as np
from odd_documents import documents, odd_documents

from curbside.llm import language_id, quality_grades


def test_held_out_languages_are_recognised(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(docs, "doc_id").filter("held_out and lang is not null and length(text) > 50").collect()
    assert len(rows) > 50
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.95
    assert all(0 <= row.score <= 1 for row in found.collect())


def test_predictions_do_not_depend_on_labels(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    filters = language_id.learn_filters(docs)
    other = docs.selectExpr("doc_id", "text", "'xx' lang", "'yy' source", "'own' score")
    one = {row.doc_id: (row.lang_pred, row.score) for row in language_id.predict_language(docs, filters).collect()}
    two = {row.doc_id: (row.lang_pred, row.score) for row in language_id.predict_language(other, filters).collect()}
    assert one == two


def test_texts_without_letters_are_undetermined(spark, sf0001):
    filters = language_id.learn_filters(spark.read.parquet(f"{sf0001}/documents.parquet"))
    texts = [None, "", "12 345", "🙂🙂🙂 ½²", "...", "the house and the garden are of the old man"]
    found = {row.doc_id: row for row in language_id.predict_language(documents(spark, texts), filters).collect()}
    assert [found[k].lang_pred for k in range(5)] == ["und"] * 5
    assert [found[k].score for k in range(5)] == [0.0] * 5
    assert found[5].lang_pred != "und"
    assert language_id.predict_language(odd_documents(spark), filters).count() == odd_documents(spark).count()


def test_languages_without_training_texts(spark):
    nothing = language_id.learn_filters(documents(spark, []))
    assert [row.lang_pred for row in language_id.predict_language(documents(spark, ["some text"]), nothing).collect()] == ["und"]


def test_filters_answer_for_all_languages_at_once():
    members = {f"l{k}": np.arange(k * 50, k * 50 + 100, dtype=np.uint32) << np.uint32(7) for k in range(11)}
    filters = language_id.LanguageFilters.build(members)
    for k, own in enumerate(members.values()):
        first, *others = filters._places(own)
        found = filters.slots[first]
        for at in others:
            found = found & filters.slots[at]
        assert (found[:, k // 8] >> k % 8 & 1).all()  # no n-gram that was put in is missed


def test_thresholds_ascend_and_grades_are_learned():
    draw = np.random.default_rng(3)
    grade = draw.integers(0, 3, 600)
    rows = [np.unique(np.append(draw.integers(100, 400, 10), [g] * 1)).astype(np.int32) for g in grade]
    model = quality_grades.fit_cumulative_link(rows, grade, 3)
    assert (np.diff(model.thresholds) > 0).all()
    tails = [quality_grades._sigmoid(model.weights[row].sum() - model.thresholds).sum() for row in rows]
    means = [np.mean([tail for tail, g in zip(tails, grade, strict=True) if g == k]) for k in range(3)]
    assert means[0] + 0.5 < means[1] < means[2] - 0.5


def test_held_out_grades(spark, sf001):
    """Good texts stay and faulty ones go, on rated documents that the model has not seen."""
    docs = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/labels.parquet")
    ratings = labels.selectExpr("doc_id", "quality + 1 - toxic AS grade")
    model = quality_grades.learn_grades(docs, ratings.filter("crc32(cast(doc_id as string)) % 5 <> 0"), 3)
    rows = quality_grades.grade_texts(docs.join(ratings.filter("crc32(cast(doc_id as string)) % 5 = 0"), "doc_id"), model).collect()
    good = [row.keep for row in rows if row.grade == 2]
    faulty = [row.keep for row in rows if row.grade < 2]
    assert np.mean(good) >= 0.95
    assert np.mean(faulty) <= 0.15


def test_grades_of_odd_tables(spark):
    nothing = quality_grades.learn_grades(documents(spark, []), documents(spark, []).selectExpr("doc_id", "1 AS grade"), 3)
    docs = odd_documents(spark, extra="keep expected_grade")
    graded = quality_grades.grade_texts(docs, nothing)
    assert graded.count() == docs.count() == graded.filter("keep").count()
    one_kind = quality_grades.learn_grades(docs, docs.selectExpr("doc_id", "2 AS grade"), 3)
    assert quality_grades.grade_texts(docs, one_kind).filter("expected_grade is null").isEmpty()
