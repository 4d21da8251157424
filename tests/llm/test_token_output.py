"""Token shards and byte-level BPE: exact round trips against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from odd_documents import ODD_TEXTS, documents, odd_documents
from tokenizers import Tokenizer

from curbside.llm import bpe_codec, token_shards
from curbside.sources import storage

FOLDER = os.environ["TOKENIZER_DIR"]
JSON_PATH = os.path.join(FOLDER, "byte_bpe_50k.json")
RANK_PATH = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    parts = ["the", "House", "été", "数", " ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "'", "12", "½", ".", ",", "!", "🙂", "\x00", "ß", "́"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("limit", [1, 2, 200, 5000, 2**32])
@pytest.mark.parametrize("count", [0, 1, 59, 256, 257, 3000])
def test_packed_ids_round_trip(limit, count):
    ids = np.random.default_rng(count).integers(0, limit, count, dtype=np.uint64).astype(np.uint32)
    words, block_words, escapes, _ = token_shards.pack(ids)
    assert (token_shards.unpack(words, block_words, escapes, count) == ids).all()


def test_a_block_can_be_decoded_alone():
    ids = np.random.default_rng(1).integers(0, 70_000, 1000).astype(np.uint32)
    words, block_words, escapes, block_escapes = token_shards.pack(ids)
    own = words[block_words[1] : block_words[2]]
    found = token_shards.unpack(own, np.zeros(1, np.uint32), escapes[block_escapes[1] : block_escapes[2]], token_shards.BLOCK)
    assert (found == ids[token_shards.BLOCK : 2 * token_shards.BLOCK]).all()


def test_pieces_give_the_ids_of_whole_texts():
    own, library = token_shards.load_tokenizer(JSON_PATH), Tokenizer.from_file(JSON_PATH)
    library.encode_special_tokens = True
    for text in [text for text in ODD_TEXTS if text] + random_texts(3000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:100]


def test_many_short_lines_in_one_text():
    own, library = token_shards.load_tokenizer(JSON_PATH), Tokenizer.from_file(JSON_PATH)
    text = "\n".join(str(k * k) for k in range(100_000)) + "."
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, own)) <= token_shards.LONGEST_REMEMBERED


def test_shards_hold_every_document_in_order(spark):
    library = Tokenizer.from_file(JSON_PATH)
    library.encode_special_tokens = True
    path = storage.new_path(spark, "tokens", "odd")
    docs = documents(spark, ODD_TEXTS, extra="words shard start")
    token_shards.write_token_shards(docs.repartition(5), JSON_PATH, path, end_id=2)
    found = {row.doc_id: row for row in token_shards.read_token_shards(spark, path).collect()}
    start = 0
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[doc_id].token_bytes, "<u4").tolist() == ids
        assert found[doc_id].start == start
        start += len(ids)
    assert len(found) == len(ODD_TEXTS)


def test_shards_keep_nameless_and_repeated_rows(spark):
    path = storage.new_path(spark, "tokens", "nameless")
    token_shards.write_token_shards(odd_documents(spark), JSON_PATH, path, end_id=2)
    assert token_shards.read_token_shards(spark, path).count() == odd_documents(spark).count()


def test_no_documents_give_no_shards(spark):
    path = storage.new_path(spark, "tokens", "none")
    token_shards.write_token_shards(documents(spark, []), JSON_PATH, path, end_id=2)
    assert token_shards.read_token_shards(spark, path).isEmpty()


def test_index_of_a_table(spark, odd_dir):
    rows = token_shards.token_shard_index(spark, odd_dir).collect()
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    library = Tokenizer.from_file(JSON_PATH)
    library.encode_special_tokens = True
    expected = []
    for row in texts:
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((row.doc_id is not None, row.doc_id or 0, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((row.doc_id is not None, row.doc_id or 0, row.n_tokens, row.ids_crc32) for row in rows) == sorted(expected)


def test_long_texts_are_cut_where_no_token_spans():
    encoding = bpe_codec.load_encoding(RANK_PATH)
    for text in random_texts(300):
        pieces = bpe_codec.split_long(text * 3, 7)
        assert "".join(pieces) == text * 3
        assert [i for piece in pieces for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text * 3)


def test_digests_equal_the_library(spark):
    encoding: tiktoken.Encoding = bpe_codec.load_encoding(RANK_PATH)
    texts = [*ODD_TEXTS, *random_texts(200)]
    found = {row.doc_id: row for row in bpe_codec.document_digests(documents(spark, texts, extra="decoded token_ids"), RANK_PATH).collect()}
    for doc_id, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe_codec.document_digests(documents(spark, []), RANK_PATH).isEmpty()
