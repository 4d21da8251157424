"""A trie over conversations: which openings they share, how often, and what storing those once would save.

A conversation is a sequence of turns (role and text). Every distinct beginning
of a sequence is a node, from the root without turns; the conversations that
start with it are its members.

Identical conversations are first collapsed into one weighted sequence with the
list of conversations that end there. A sequence that is no proper beginning of
another, found by an anti-join, is a leaf. The weighted beginnings of all
sequences then add up to the nodes. Only digests travel between tasks: a
beginning is known by a 128-bit digest of its turns, so texts are read once and
never copied.

Sums over subtrees need no walk through the tree. Each node belongs to the
sequence of its smallest member; there, the nodes of one sequence are the last
ones of its path. What they save is added up along that path from its end, and
every beginning of the path takes its sum.

Null roles and texts count as empty. Turns are ordered by ``turn``, null first;
equal ones by a digest of role and text, and repeated rows are turns of their
own. Rows without a ``conv_id`` belong to no conversation and are left out.
Without conversations there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from curbside.sources import storage

DIGEST_BYTES = 16


@F.arrow_udf(ArrayType(BinaryType()))
def _beginnings(sequences: pa.Array) -> pa.Array:
    """Digests of a sequence's beginnings, from the empty one to the whole."""
    keys, ends = [], [0]
    for turns in sequences:
        digest = hashlib.blake2b(digest_size=DIGEST_BYTES)
        keys.append(digest.digest())
        for turn in turns.values:
            digest.update(turn.as_py())
            keys.append(digest.digest())
        ends.append(len(keys))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.binary()))


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``keys``, the digests of its beginnings, and ``chars``, the code points of each turn's text.

    ``conversations`` (``conv_id``) names conversations that count even if they have no turns.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    # The role's length keeps "ab" + "c" apart from "a" + "bc".
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # Lists of digests, about 50 bytes a turn; nulls are skipped.
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", _beginnings(F.col("turns.digest")).alias("keys"), F.col("turns.chars").alias("chars"))


def _lists_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations of one sequence as one row; a long list gives several."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key"), batch.column("conv_id")
        changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
        starts = np.append(0, np.flatnonzero(changes) + 1)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), ids)
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), ids.take(pa.array(starts)), lists], names=["key", "first_id", "conv_ids"])


def sequence_ends(sequences: DataFrame) -> DataFrame:
    """The conversations that are exactly one sequence (``key``), ascending, in lists ordered by their ``first_id``.

    Ranges of (key, conv_id) are dealt out, so the copies of one very frequent conversation are spread over many tasks.
    """
    ends = sequences.select(F.element_at("keys", -1).alias("key"), "conv_id")
    dealt = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    return dealt.mapInArrow(_lists_of_ends, "key binary, first_id long, conv_ids array<long>")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        found = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("conv_ids"), strict=True):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if own == key:
                digest.update(b"," + text)
            else:
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's ids, comma-joined; the lists pass through the digest one by one."""
    dealt = ends.repartition("key").sortWithinPartitions("key", "first_id")
    return dealt.select("key", "conv_ids").mapInArrow(_end_digests, "key binary, ends_sha256 string")


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each sequence adds to the subtrees of its beginnings: saved code points, and itself if it is a leaf."""
    for batch in batches:
        keys, saved, leaves = batch.column("keys"), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for path, own, leaf in zip(keys, batch.column("saved"), batch.column("is_leaf").to_pylist(), strict=True):
            at_node = np.zeros(len(path), np.int64)
            if own.is_valid and len(own):
                at_node[-len(own) :] = own.values.to_numpy()
            saved.append(np.cumsum(at_node[::-1])[::-1])
            leaves.append(np.full(len(path), leaf, np.int64))
        columns = [keys.flatten(), pa.array(np.concatenate(saved)), pa.array(np.concatenate(leaves))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "saved", "leaves"])


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the beginning
    one turn shorter. ``n_convs`` counts members, ``n_children`` the beginnings
    one turn longer, ``n_leaves`` the nodes without children in the subtree.
    ``saved_tokens`` sums, over the subtree, the last text's code points for every member
    but one. ``ends_sha256`` is the digest of the members that end here.
    """
    sequences = storage.materialize(conversation_sequences(turns, conversations), "conversation-sequences")
    whole = F.element_at("keys", -1)
    weights = sequences.groupBy(whole.alias("key")).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    collapsed = storage.materialize(sequences.join(weights.drop("key"), "conv_id"), "collapsed-sequences")

    def node(key: Column, depth: Column) -> Column:
        last = F.when(depth > 0, F.get("chars", depth - 1)).otherwise(0)
        return F.struct(key.alias("key"), F.when(depth > 0, F.get("keys", depth - 1)).alias("parent"), depth.alias("depth"), last.alias("chars"))

    beginnings = collapsed.select("conv_id", "weight", F.inline(F.transform("keys", node)))
    nodes = beginnings.groupBy("key", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"))
    nodes = storage.materialize(nodes, "trie-nodes")

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    leaves = collapsed.select("conv_id", whole.alias("key")).join(children, "key", "left_anti").select("conv_id", F.lit(1).alias("is_leaf"))
    saved = F.transform(F.sort_array(F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))), lambda n: n["saved"])
    own = nodes.groupBy("conv_id").agg(saved.alias("saved"))
    paths = collapsed.select("conv_id", "keys").join(own, "conv_id", "left").join(leaves, "conv_id", "left")
    parts = paths.select("keys", "saved", F.coalesce("is_leaf", F.lit(0)).alias("is_leaf")).mapInArrow(_subtree_parts, "key binary, saved long, leaves long")
    subtrees = parts.groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    ends = end_digests(storage.materialize(sequence_ends(sequences), "sequence-ends"))
    found = nodes.join(subtrees, "key").join(children, "key", "left").join(ends, "key", "left")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Last, so that a parent with very many children is split over tasks where Spark finds the join skewed.
    return found.join(parents, "parent", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
