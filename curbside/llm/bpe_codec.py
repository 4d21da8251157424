"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

``encode`` and ``decode`` are column functions that run inside tasks on Arrow
batches; nothing is shuffled. The library merges each match of the split
pattern on its own, so a long text may be cut wherever no match can span the
cut; ``split_long`` finds such places and keeps the library's working memory
independent of the text's length.

Null texts encode like empty ones, to no ids, and decode to empty bytes. Every
row gives one row, repeated ones too, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, then letters, numbers or other signs with at most one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this many characters are encoded in pieces.
PIECE_CHARS = 1 << 16

# White space after a visible character always starts a new match, and so does a number after a letter.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\p{N})")


@lru_cache(maxsize=4)
def load_encoding(rank_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str, piece_chars: int = PIECE_CHARS) -> list[str]:
    """Cut ``text`` into pieces of about ``piece_chars`` at places that no match of the split pattern spans.

    A single match longer than that stays in one piece.
    """
    pieces, start = [], 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of one text."""
    if not text:
        return np.empty(0, np.uint32)
    if len(text) <= PIECE_CHARS:
        return encoding.encode_to_numpy(text)
    return np.concatenate([encoding.encode_to_numpy(piece) for piece in split_long(text)])


def decode_ids(encoding: tiktoken.Encoding, ids: pa.Array | np.ndarray) -> bytes:
    """The bytes of one text's ids; only these ids become Python numbers."""
    return encoding.decode_bytes(ids.tolist())


def encode(text: Column, rank_path: str) -> Column:
    """Token ids (array<int>) of a string column; every worker reads ``rank_path``."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_path)
        parts = [encode_text(encoding, text) for text in texts.to_pylist()]
        offsets = np.zeros(len(parts) + 1, np.int32)
        np.cumsum([len(part) for part in parts], out=offsets[1:])
        values = np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return ids(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The raw bytes (binary) that token ids stand for; bytes of a cut character stay as they are."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_path)
        return pa.array([decode_ids(encoding, own.values) if own.is_valid else b"" for own in lists], pa.binary())

    return data(ids)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with two more columns, which replace columns of these names: ``token_ids`` and ``decoded``.

    Each text is encoded and its ids decoded before the next one, so a task never holds the ids of many texts as
    Python numbers.
    """

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both_ways(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_path)
        parts, decoded = [np.empty(0, np.uint32)], []
        for text in texts:
            parts.append(encode_text(encoding, text.as_py()))
            decoded.append(decode_ids(encoding, parts[-1]))
        offsets = pa.array(np.cumsum([len(part) for part in parts]), pa.int32())
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], names=["token_ids", "decoded"])

    others = [name for name in docs.columns if name not in ("token_ids", "decoded")]
    return docs.withColumn("_coded", both_ways("text")).select(*others, "_coded.*")


def document_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the decoded bytes."""
    return encode_documents(docs.select("doc_id", "text"), rank_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_document_digests(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every document, to check a tokenised corpus against another copy.

    ``rank_path`` defaults to the many-language vocabulary in the folder TOKENIZER_DIR.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return document_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_path)
