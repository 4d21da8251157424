"""From raw documents to a tokenised training mixture, in five stages.

``STAGES`` lists them in order. Each stage takes (spark, docs, data_dir), works
on everything that the stage before it kept, and returns a DataFrame; ``run``
writes each result as Parquet and reads it back, so a stage never recomputes
another. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import bpe_codec, line_dedup, quality_grades, simhash_dedup, source_mixing
from curbside.sources import storage


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_grades.select_good(spark, docs, data_dir)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds; ``n_chars`` follows the text."""
    cut = line_dedup.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return source_mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mixture, and the SHA-256 of the bytes that they decode to."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe_codec.encode_documents(docs.select("doc_id", "source", "text"), rank_path)
    return encoded.select("doc_id", "source", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
