"""The pipeline's stages keep columns and clean documents, and every decision takes effect."""

from __future__ import annotations

import base64
import hashlib

import corpus_pipeline
from odd_documents import documents, odd_documents

from curbside.sources import storage


def test_stages_work_on_what_the_one_before_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = storage.materialize(stage(spark, docs, sf001), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] == counts[2] > counts[3] <= counts[4] == counts[5]
    assert docs.filter("token_ids is null").isEmpty()


def test_stages_take_odd_rows(spark, sf0001):
    odd = odd_documents(spark, extra="keep weight windows")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, sf0001).collect()
        assert stage(spark, odd.limit(0), sf0001).isEmpty()


def test_token_ids_decode_to_the_text(spark, tmp_path, monkeypatch):
    # A made-up vocabulary of the 256 single bytes.
    ranks = "\n".join(f"{base64.b64encode(bytes([k])).decode()} {k}" for k in range(256))
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_text(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = ["some text", "Ünï 数字", ""]
    found = corpus_pipeline.encode_tokens(spark, documents(spark, texts), "").collect()
    assert {row.doc_id: row.decoded_sha256 for row in found} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts)}
