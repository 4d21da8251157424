"""Small document tables with the odd rows that real corpora hold; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "Ünïcode ÄÖ 数字 12 🙂🙂",
    "a\x00b\x1cc!\x1c!",
    "<|endoftext|> is plain text here",
    "same text twice",
    "same text twice",
    "trailing  spaces  ",
    "it's 5'th we'll-see... 3.14,15\r\n\ttab",
    "long " * 30_000,
    "x" * 200_000,
]


def documents(spark: SparkSession, texts: list, source: str | None = "web", extra: str = "") -> DataFrame:
    """One document per text, with ids from 0; ``extra`` names string columns to add."""
    rows = [(k, text, "en", source, len(text) if text else None) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in extra.split():
        docs = docs.selectExpr("*", f"'own' AS `{name}`")
    return docs


def odd_documents(spark: SparkSession, extra: str = "") -> DataFrame:
    """``ODD_TEXTS``, a repeated row, and rows without id, language or source."""
    docs = documents(spark, ODD_TEXTS, extra=extra)
    repeated = docs.filter("doc_id = 4")
    nameless = docs.filter("doc_id in (1, 8)").selectExpr(
        "cast(null as long) doc_id", "text", "cast(null as string) lang", "cast(null as string) source", "n_chars", *extra.split()
    )
    return docs.union(repeated).union(nameless)
