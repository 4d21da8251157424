"""Near-duplicate texts by SimHash, found with an inverted index on byte positions.

A text's fingerprint has 64 bits; each is set if it is set in over half of the
hashes of the text's word shingles. Texts are linked if their fingerprints
differ in at most ``MAX_BITS`` = 4 bits. Four differing bits touch at most four
of the eight bytes, so linked fingerprints share at least four positional
bytes.

The index posts each distinct fingerprint under every choice of four byte
positions with the bytes found there. Fingerprints that meet in a list therefore
share the guaranteed number of bytes and are verified by their differing bits.
Each posting list gives at most one link per fingerprint, enough to keep its
group together.

A list longer than ``LONG_LIST`` is not compared pairwise. Two fingerprints
differ in at most four bits exactly if flipping at most two bits in each can
make them equal, so its members are linked through those variants; that work
grows with the list's length, not its square.

Texts without words have fingerprint zero and are linked like any other; null
counts as empty. Repeated rows are linked and one stays; rows without a
``doc_id`` link nothing, have no name to be dropped by and stay. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.sources import storage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LONG_LIST = 1024
#: Hashes turned into bits at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 16


#: Any ``MAX_BITS`` differing bits leave one of these choices of bytes equal.
BYTE_CHOICES = list(combinations(range(8), 8 - MAX_BITS))


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)), strict=False))
    total, ones = len(words) - SHINGLE_WORDS + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for _ in range(0, total, HASHES_AT_ONCE):
        some = b"".join([digest(shingle, SEED) for shingle in islice(shingles, HASHES_AT_ONCE)])
        ones += np.unpackbits(np.frombuffer(some, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every document."""

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches_of, "doc_id long, fingerprint long")


def _smallest_linked(one: np.ndarray, two: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest item reachable over the links (``one``, ``two``)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[one], label[two])
        new = label.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_lists(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints under equal neighbouring keys; returns each linked item and the one it hangs on."""
    ones, twos = [], []
    here = np.arange(len(key))
    for step in range(1, len(key)):
        here = here[here < len(key) - step]
        here = here[key[here] == key[here + step]]
        if not len(here):
            break
        differing = value[here] ^ value[here + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        counted = shared >= 8 - MAX_BITS
        linked = here[counted][np.bitwise_count(differing[counted]) <= MAX_BITS]
        ones.append(linked)
        twos.append(linked + step)
    if not ones:
        return here[:0], here[:0]
    label = _smallest_linked(np.concatenate(ones), np.concatenate(twos), len(key))
    hanging = np.flatnonzero(label != np.arange(len(key)))
    return hanging, label[hanging]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within posting lists; the last list of a batch waits for the next batch."""
    held = [np.empty(0, np.int64)] * 3

    def linked(key: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        one, two = link_lists(key, np.ascontiguousarray(value).view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(node[one]), pa.array(node[two])], names=["a", "b"])

    for batch in batches:
        held = [np.concatenate([old, column.to_numpy()]) for old, column in zip(held, batch.columns, strict=True)]
        if len(held[0]):
            whole = int(np.searchsorted(held[0], held[0][-1]))
            yield linked(*(column[:whole] for column in held))
            held = [column[whole:] for column in held]
    yield linked(*held)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with every choice of at most half of ``MAX_BITS`` bits flipped."""
    flips = [sum(1 << bit for bit in bits) for n in range(MAX_BITS // 2 + 1) for bits in combinations(range(64), n)]
    masks = np.array(flips, np.uint64)
    for batch in batches:
        for low in range(0, batch.num_rows, 64):
            some = batch.slice(low, 64)
            value = some.column("fingerprint").to_numpy().view(np.uint64)
            made = (value[:, None] ^ masks[None, :]).ravel().view(np.int64)
            nodes = np.repeat(some.column("node").to_numpy(), len(masks))
            yield pa.RecordBatch.from_arrays([pa.array(made), pa.array(nodes)], names=["variant", "node"])


def _signed(mask: int) -> Column:
    return F.lit(int(np.uint64(mask).view(np.int64)))


def fingerprint_links(distinct: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node``s whose fingerprints differ in at most ``MAX_BITS`` bits."""
    masks = [sum(255 << 8 * p for p in positions) for positions in BYTE_CHOICES]
    # The choice's number and the 32 bits of its bytes, brought together by a hash of the masked fingerprint.
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(_signed(mask))) for k, mask in enumerate(masks)]
    postings = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
    counts = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    long = storage.materialize(counts.filter(F.col("n") > long_list).select("key"), "long-lists")
    if long.isEmpty():
        return _list_links(postings)
    members = postings.join(long, "key", "left_semi").select("fingerprint", "node").distinct()
    variants = members.mapInArrow(_variants, "variant long, node long")
    centre = F.min("node").alias("b")
    # A variant made by several members links them all; the smallest stands for it, and the others hang on it.
    ends = variants.groupBy("variant").agg(centre, F.count(F.lit(1)).alias("n")).filter("n > 1").select("variant", "b")
    through = variants.join(ends, "variant").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    return _list_links(postings.join(long, "key", "left_anti")).union(through)


def _list_links(postings: DataFrame) -> DataFrame:
    dealt = postings.select("key", "fingerprint", "node").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links."""
    marked = storage.materialize(fingerprints(docs), "fingerprints")
    distinct = storage.materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.filter("node is not null")))
    component = F.coalesce("component", "node").alias("component_id")
    of_fingerprint = distinct.join(groups, "node", "left").select("fingerprint", component)
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``."""
    stays = F.coalesce(F.max(F.col("doc_id") == F.col("component_id")), F.lit(True))
    by_id = near_duplicate_groups(docs).groupBy("doc_id").agg(stays.alias("stays"), F.count(F.lit(1)).alias("n"))
    # Far fewer documents go than stay, so texts are matched with those that go.
    going = storage.materialize(by_id.filter("not stays or n > 1"), "going")
    dropped = going.filter("not stays").select(F.col("doc_id").alias("_dropped"))
    kept = docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return kept if going.filter("stays").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose texts are nearly the same."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
