"""Exact deduplication through an extendible-hash index kept in shared files.

Every distinct text has one index entry: its 64-bit key, SHA-256 digest, the
document that stays and the number of copies. Texts are grouped by their bytes
before they are shuffled, so thousands of copies reach the index as a few
partial rows. Entries with one key but different texts form a chain, told apart
by the digest.

The directory maps the leading bits of a key to a bucket. It starts with as
many slots as the entries would fill evenly and doubles until no bucket holds
more than ``BUCKET_ENTRIES``; slots that need no split share a bucket. One task
owns a range of buckets and writes it as one sorted file, so a later lookup of
some keys reads only the files whose range holds them.

Null texts count as empty. Rows that share a ``doc_id`` count as separate
copies. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage

#: A bucket with more entries than this is split.
BUCKET_ENTRIES = 1024


def text_key(text: Column) -> Column:
    """The index key of a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One entry per distinct text: ``key``, ``text_sha256``, ``keep_id`` (the largest ``doc_id``) and ``group_size``."""
    text = F.coalesce("text", F.lit(""))
    groups = (
        docs.select("doc_id", text.alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[int, DataFrame]:
    """The directory's depth in bits and its rows: ``slot`` and the first slot of the ``bucket`` it belongs to."""
    spark, total = entries.sparkSession, entries.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / bucket_entries)))
    while True:
        slots = storage.materialize(entries.groupBy(_slot(depth).alias("slot")).agg(F.count(F.lit(1)).alias("n")), "slots")
        if depth >= 62 or slots.filter(F.col("n") > bucket_entries).isEmpty():
            break
        depth += 1
    # Going back from single slots, neighbours stay in one bucket as long as they fit together.
    halved = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("up")
    sizes = slots.select("slot", "n", halved).groupBy("up", F.expr("shiftright(slot, up)").alias("prefix")).agg(F.sum("n").alias("n"))
    fitting = sizes.filter(F.col("n") <= bucket_entries).select("up", "prefix")
    widest = (
        slots.select("slot", halved)
        .withColumn("prefix", F.expr("shiftright(slot, up)"))
        .join(fitting, ["up", "prefix"])
        .groupBy("slot")
        .agg(F.max("up").alias("up"))
    )
    rows = slots.select("slot").join(widest, "slot", "left")
    return depth, rows.select("slot", F.expr("shiftleft(shiftright(slot, coalesce(up, 0)), coalesce(up, 0))").alias("bucket"))


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``docs`` to the shared folder and return it: the entries with their ``bucket``."""
    entries = storage.materialize(distinct_texts(docs), "distinct-texts")
    depth, slots = directory(entries, bucket_entries)
    placed = entries.withColumn("slot", _slot(depth)).join(slots, "slot").drop("slot")
    return storage.materialize(placed.repartitionByRange("bucket").sortWithinPartitions("bucket", "key"), "text-index")


def mark_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the size of its group and whether it is the one that stays."""
    looked_up = docs.select("doc_id", text_key(F.col("text")).alias("key"), text_digest(F.col("text")).alias("text_sha256"))
    return looked_up.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts and keep the latest of each group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_copies(docs, build_index(docs))
