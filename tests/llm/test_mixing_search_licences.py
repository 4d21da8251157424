"""Source mixing, exact vector search and licence scans against their laws or brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from odd_documents import documents, odd_documents
from pyspark.sql import functions as F

from curbside.llm import license_scan, source_mixing, vector_search


def uneven(spark):
    """Three sources with about 8000, 800 and 80 tokens."""
    parts = [documents(spark, ["one two three four"] * n, source).withColumn("doc_id", F.col("doc_id") + at) for n, source, at in ((2000, "big", 0), (200, "mid", 5000), (20, None, 9000))]
    return parts[0].union(parts[1]).union(parts[2])


def given_tokens(spark, **target) -> dict:
    sizes = source_mixing.document_sizes(uneven(spark))
    mixed = source_mixing.mix(sizes, F.col("n_tokens") > 0, source_mixing.plan_passes(sizes, **target))
    return {row.source: row for row in mixed.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.first("weight").alias("weight"), F.countDistinct("doc_id").alias("docs"), F.max("turn").alias("turn")).collect()}


@pytest.mark.parametrize("target", [{}, {"max_repetition": 5.0}, {"target_entropy": 0.9}])
def test_sources_get_their_weights_and_nothing_is_left_out(spark, target):
    found = given_tokens(spark, **target)
    total = sum(row.tokens for row in found.values())
    assert {source: row.docs for source, row in found.items()} == {"big": 2000, "mid": 200, None: 20}
    for row in found.values():
        assert row.tokens / total == pytest.approx(row.weight, abs=8 / total)
    assert sum(row.weight for row in found.values()) == pytest.approx(1)
    if "target_entropy" in target:
        assert -sum(row.weight * math.log(row.weight) for row in found.values()) == pytest.approx(0.9, abs=1e-3)
    else:
        assert found[None].turn + 1 == target.get("max_repetition", 2.0)


def test_a_budget_is_met_within_a_document(spark):
    found = given_tokens(spark, budget_tokens=3000)
    assert sum(row.tokens for row in found.values()) == pytest.approx(3000, abs=12)


def test_mixing_keeps_columns_and_odd_rows(spark):
    docs = odd_documents(spark, extra="weight passes full turn")
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    before, after = (Counter((row.doc_id, row.text) for row in rows.collect()) for rows in (docs, mixed))
    assert all(after[row] >= n for row, n in before.items())
    assert source_mixing.mix_documents(documents(spark, [])).isEmpty()


def brute_search(vectors: dict, every: int, k: int) -> list:
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in (i for i in scaled if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], v, strict=False)), i) for i, v in scaled.items() if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, odd_dir, sf0001, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    vectors = {row.vec_id: row.embedding for row in table.collect()}
    assert sorted(map(tuple, vector_search.embedding_neighbours(spark, sf0001).collect())) == brute_search(vectors, 50, 5)


def test_search_with_odd_vectors_and_ties(spark):
    vectors = {0: [1.0, 0.0], 1: [1.0, 0.0], 2: [1.0, 0.0], 3: None, 4: [float("nan"), 1.0], 5: [float("inf"), 1.0], 6: [None, 1.0], 7: [-0.5, 0.25], 8: [0.0, 0.0]}
    table = spark.createDataFrame([(i, v, "own") for i, v in vectors.items()], "vec_id long, embedding array<float>, distances string")
    for k in (1, 3, 10):
        found = vector_search.nearest_by_inner_product(table, F.col("vec_id") % 2 == 0, k)
        assert sorted(map(tuple, found.collect())) == brute_search(vectors, 2, k)
    assert vector_search.nearest_by_inner_product(table.limit(0), F.lit(True), 3).isEmpty()


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def brute_notices(text: str | None) -> tuple:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = defaultdict(list)
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places[label] = [k for k in range(len(words)) if words[k : k + len(own)] == own]
    starts = sum(places.values(), [])
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(label for label, at in places.items() if at))


def test_notices_match_brute_force(spark, odd_dir):
    rows = {(row.doc_id, row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) for row in license_scan.license_notices(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert rows == {(row.doc_id, *brute_notices(row.text)) for row in docs}


def test_templates_need_their_key_phrase(spark):
    texts = [
        "CC-BY 4.0. All Rights\nReserved; all rights all rights reserved",
        "Licensed under the Apache License, Version 2.0",
        "Apache version 2.0 of the license",
        "All rights are reserved, general license for the public",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "all rightſ reserved K",  # letters that lower-case to ASCII are other words
        None,
    ]
    found = {row.doc_id: row for row in license_scan.scan(documents(spark, texts, extra="words hits n_words")).collect()}
    labelled = [{label for label, at in found[k].found.asDict().items() if at.places} for k in range(len(texts))]
    assert labelled == [{"cc-by", "reserved"}, {"apache-2.0"}, set(), set(), {"mit"}, set(), set()]
    assert list(found[0].found.reserved.places) == [4, 9] or sorted(found[0].found.reserved.places) == [4, 9]
    assert license_scan.scan(odd_documents(spark)).count() == odd_documents(spark).count()
    assert license_scan.scan(documents(spark, [])).isEmpty()
