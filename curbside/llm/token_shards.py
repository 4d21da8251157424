"""Token ids in compact binary shards: Simple-8b words with escapes and block offsets.

Format. A shard set is a Parquet dataset whose rows are chunks of whole
documents in ascending ``doc_id`` order. The ids of a chunk are cut into
blocks of ``BLOCK`` ids, and every block starts with a new 64-bit word:

* the top 4 bits of a word are its selector; ``FIELDS[selector]`` gives how
  many fields share the other 60 bits, the first field lowest;
* a field of all ones is an escape: the id is the next one in ``escapes``;
* fields past the end of a block are zero and dropped by the reader;
* ``block_words`` and ``block_escapes`` hold each block's first word and first
  escape, so any block can be decoded alone and all of them at once.

All binary columns are little-endian: words unsigned 64-bit, the others
unsigned 32-bit.

Null texts count as empty, and an empty document still has its end id. Rows
that share a ``doc_id`` stay separate documents, in text order. An empty table
gives an empty shard set.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.sources import storage

#: Fields per word for each selector; each field has 60 // fields bits.
FIELDS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = 60 // FIELDS
BLOCK = 256
#: A chunk is closed once it holds this many ids.
CHUNK_IDS = 1 << 16
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_500_000
#: Longer pieces, in characters, are rarely seen again.
LONGEST_REMEMBERED = 64

# A lone line break before a letter or number.
_LONE_BREAK = re.compile(r"\n(?<=\S\n)(?=[^\W_])")

CHUNK_SCHEMA = (
    "shard int, first_doc long, shard_start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "words binary, block_words binary, escapes binary, block_escapes binary"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 32-bit ids; returns words, first word per block, escapes, first escape per block.

    Each word takes the selector with the fewest bits per id, escapes included.
    """
    n = len(ids)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint32), np.empty(0, np.uint32)
    at = np.arange(n, dtype=np.int64)
    best = np.full(n, len(FIELDS) - 1, np.int8)
    cost = np.full(n, 64.0, np.float32)
    largest = int(ids.max())
    for selector, (fields, width) in enumerate(zip(FIELDS.tolist(), WIDTHS.tolist(), strict=True)):
        if fields == 1:
            continue
        wide = ids >= (1 << width) - 1
        if 2 * np.count_nonzero(wide) > n:
            continue  # most words of this kind would be escapes
        before = np.zeros(n + fields, np.int32)
        np.cumsum(wide, out=before[1 : n + 1])
        before[n + 1 :] = before[n]
        escaped = before[fields : n + fields] - before[:n]
        bits = (escaped * np.float32(32) + np.float32(64)) / np.float32(fields)
        better = bits < cost
        best[better] = selector
        cost[better] = bits[better]
        if largest < (1 << width) - 1:
            break  # narrower counts can only cost more
    # Walk all blocks side by side: each step closes one word in every block that has ids left.
    block_start = np.arange(0, n, BLOCK, dtype=np.int64)
    here, end = block_start.copy(), np.minimum(block_start + BLOCK, n)
    opens = np.zeros(n, bool)
    while len(here):
        opens[here] = True
        here = here + FIELDS[best[here]]
        left = here < end
        here, end = here[left], end[left]
    first = np.flatnonzero(opens)
    word_of = np.cumsum(opens) - 1
    selector = best[first]
    width = WIDTHS[selector][word_of].astype(np.uint64)
    mask = (np.uint64(1) << width) - np.uint64(1)
    value = ids.astype(np.uint64)
    escape = value >= mask
    shifted = np.where(escape, mask, value) << ((at - first[word_of]).astype(np.uint64) * width)
    words = np.bitwise_or.reduceat(shifted, first) | (selector.astype(np.uint64) << np.uint64(60))
    escapes_before = np.cumsum(escape) - escape
    return words, word_of[block_start].astype(np.uint32), ids[escape].astype(np.uint32), escapes_before[block_start].astype(np.uint32)


def unpack(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of packed ``words``; blocks that follow one another can be decoded without the others."""
    if n == 0:
        return np.empty(0, np.uint32)
    selector = (words >> np.uint64(60)).astype(np.int64)
    fields = FIELDS[selector]
    # The last word of a block can have unused fields.
    block_ids = np.minimum(BLOCK, n - BLOCK * np.arange(len(block_words)))
    last = np.append(block_words[1:].astype(np.int64), len(words)) - 1
    fields[last] -= np.add.reduceat(fields, block_words.astype(np.int64)) - block_ids
    first = np.cumsum(fields) - fields
    width = np.repeat(WIDTHS[selector].astype(np.uint64), fields)
    place = (np.arange(n) - np.repeat(first, fields)).astype(np.uint64)
    mask = (np.uint64(1) << width) - np.uint64(1)
    ids = (np.repeat(words, fields) >> (place * width)) & mask
    ids[ids == mask] = escapes
    return ids.astype(np.uint32)


def _byte_signs() -> dict[int, str]:
    """The printable sign that byte-level vocabularies write for each byte: itself, or the next free one from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(other)}


class PieceTokenizer(dict):
    """Encodes texts with a byte-level BPE file of the tokenizers library, remembering the ids of pieces seen before.

    The model merges bytes only inside matches of its split pattern. A single
    space before a visible character always starts a match, and a lone line
    break before a letter or number is one. So a text without double or trailing
    spaces is the sequence of the pieces between these places, and each distinct
    piece goes through the library once.
    """

    SIGNS = _byte_signs()

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(".,!")
        if piece[1:].isalpha() and piece[0] == " " and max(piece) < "\u0250":  # letters after a space are one match
            signs = piece.encode().decode("latin-1").translate(self.SIGNS)
            ids = array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()
        elif word[-1:].isalnum() and word != piece:  # so are signs after a letter or number
            ids = self[word] + self[piece[len(word) :]]
        else:
            ids = self._library(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if "  " in text or text.endswith(" ") or "\0" in text:
            return self._library(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _LONE_BREAK.sub("\0\n\0", text).replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceTokenizer(path)


def _chunk(shard: int, start: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    words, block_words, escapes, block_escapes = pack(ids)
    row = {
        "shard": shard,
        "first_doc": doc_ids[0],
        "shard_start": start,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "doc_lengths": [len(part) // 4 for part in parts],
        "words": words.astype("<u8").tobytes(),
        "block_words": block_words.astype("<u4").tobytes(),
        "escapes": escapes.astype("<u4").tobytes(),
        "block_escapes": block_escapes.astype("<u4").tobytes(),
    }
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def write_token_shards(docs: DataFrame, tokenizer_path: str, out_path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each document and write the shard set to ``out_path``.

    Documents are dealt out by ranges of ``doc_id``; every task writes one
    shard, and a task that is run again replaces its own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = load_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        start, held, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist(), strict=True):
                    ids = tokenizer.encode(text or "")
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= CHUNK_IDS:
                        yield _chunk(shard, start, doc_ids, parts)
                        start, held, doc_ids, parts = start + held, 0, [], []
        if parts:
            yield _chunk(shard, start, doc_ids, parts)

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shards, CHUNK_SCHEMA)
        .write.parquet(out_path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a shard set back: ``doc_id``, ``start`` (ids of all documents before it) and ``token_bytes``.

    ``token_bytes`` holds the document's ids as little-endian unsigned 32-bit
    integers, ready for ``numpy.frombuffer``.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row per shard, so the running sum over shards is small at any size of the corpus.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"), F.min("first_doc").alias("first_doc"))
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, block_words, escapes = (
                    np.frombuffer(row[name], kind) for name, kind in (("words", "<u8"), ("block_words", "<u4"), ("escapes", "<u4"))
                )
                data = unpack(words, block_words, escapes, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["shard_start"] + row["offset"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "token_bytes"],
                )

    return chunks.join(F.broadcast(offsets), "shard").mapInArrow(documents, "doc_id long, start long, token_bytes binary")


def token_shard_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token shards and list, from the shards, where each document lies and its checksum.

    ``tokenizer_path`` defaults to the byte-level BPE file in the folder TOKENIZER_DIR.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = storage.new_path(spark, "tokens", "documents")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path, path, end_id)
    return read_token_shards(spark, path).select(
        "doc_id",
        "start",
        F.expr("length(token_bytes) div 4").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )
