"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter per language would need a lookup per language. Here the
filters are stored bit-sliced: a slot holds one bit for each language, so the
bitwise "and" of an n-gram's slots gives the set of all languages that contain
it. A text's n-grams are looked up in bulk, the bits are counted per language,
and each count is corrected for the share of n-grams that the language's filter
accepts by mistake. The language with the highest corrected share is chosen.

N-grams are four bytes of the lower-cased text, in which everything ASCII but
letters counts as a space. A language contains the n-grams that occur in at
least ``MIN_SHARE`` of its training texts and at least half as often as in the
language that has them most.

Null texts and texts without a letter are ``und`` with score 0; ties go to the
language with more training texts. Without training texts every text is
``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Training texts per language at most; a language with more gives a hashed sample of about that many.
TEXTS_PER_LANGUAGE = 4000
MIN_SHARE = 0.01
HASHES = 3
#: Slots per n-gram of the largest language's filter, rounded up to a power of two.
SLOTS_PER_GRAM = 16
#: Bytes looked up at a time, which bounds memory for very long texts.
BYTES_AT_ONCE = 1 << 22

_SPACE = 32
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else _SPACE for c in range(256))
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams with a letter in the middle, and the text each one comes from."""
    joined = np.frombuffer(b"".join([b" " + text.translate(_FOLD) + b"  " for text in texts]) + b"   ", np.uint8)
    sizes = np.array([len(text) + 3 for text in texts], np.int64)
    wide = joined.astype(np.uint32)
    gram = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    inside = (joined[1:-2] != _SPACE) & (joined[2:-1] != _SPACE)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(gram)]
    inside = inside[: len(owner)]
    return gram[: len(owner)][inside], owner[inside]


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``slots`` has a row of bytes per slot, with one bit per language."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for each language's n-grams; earlier languages win ties."""
        languages = list(members)
        most = max([1, *(len(x) for x in members.values())])
        slots = np.zeros((1 << (SLOTS_PER_GRAM * most - 1).bit_length(), (len(languages) + 7) // 8), np.uint8)
        filters = cls(languages, slots)
        for k, language in enumerate(languages):
            for at in filters._places(members[language]):
                slots[at, k // 8] |= np.uint8(1 << k % 8)
        return filters

    def _places(self, gram: np.ndarray) -> list[np.ndarray]:
        shift = np.uint32(33 - len(self.slots).bit_length())
        return [(gram ^ gram >> np.uint32(15)) * factor >> shift for factor in _FACTORS[:HASHES]]

    def mistaken(self) -> np.ndarray:
        """The share of foreign n-grams that each language's filter accepts."""
        filled = np.unpackbits(self.slots, axis=1, bitorder="little")[:, : len(self.languages)].mean(0)
        return filled**HASHES

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the corrected share of its n-grams in each language, and its number of n-grams."""
        gram, owner = grams(texts)
        first, *others = self._places(gram)
        found = self.slots[first]
        for at in others:
            found &= self.slots[at]
        counts = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            counts[:, k] = np.bincount(owner, found[:, k // 8] >> k % 8 & 1, len(texts))
        total = np.bincount(owner, minlength=len(texts))
        mistaken = np.minimum(self.mistaken(), 0.99)
        share = (counts / np.maximum(total, 1)[:, None] - mistaken) / (1 - mistaken)
        return np.clip(share, 0, 1), total


def learn_filters(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang`` of rows that have both; ``doc_id`` only draws the sample."""
    labelled = texts.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.filter(draw < share[F.col("lang")]).select("lang", "text")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts of each language an n-gram occurs."""
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in set(languages):
                own = batch.column("text").filter(pa.array(languages == language)).to_pylist()
                gram, owner = grams([text.encode() for text in own])
                once = np.unique(owner.astype(np.uint64) << np.uint64(32) | gram) & np.uint64(0xFFFFFFFF)
                value, count = np.unique(once, return_counts=True)
                columns = [pa.array([language] * len(value), pa.string()), pa.array(value.astype(np.int64)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "texts"])

    counts = sample.mapInArrow(seen, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    usual = F.col("texts") / F.least(F.lit(per_language), F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")])
    common = counts.withColumn("usual", usual).filter(F.col("usual") >= MIN_SHARE)
    most = common.groupBy("gram").agg(F.max("usual").alias("most"))
    kept = common.join(most, "gram").filter(F.col("usual") >= F.col("most") / 2).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    largest_first = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    return LanguageFilters.build({lang: np.array([], np.uint32) for lang in largest_first} | {row.lang: np.array(row.grams, np.uint32) for row in kept.collect()})


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names; only ``text`` is looked at."""
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        learned, names, scores = sent.value, [], []
        values = [text or "" for text in texts.to_pylist()]
        start = 0
        while start < len(values):
            stop, size = start, 0
            while stop < len(values) and (stop == start or size < BYTES_AT_ONCE):
                size += len(values[stop])
                stop += 1
            some = values[start:stop]
            share = _shares_of_all(learned, [text.encode() for text in some])
            for text, row in zip(some, share, strict=True):
                known = len(row) and any(map(str.isalpha, text))
                names.append(learned.languages[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(row.max()) if known else 0.0)
            start = stop
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(*others, predicted("text").alias("_language")).select(*others, "_language.*")


def _shares_of_all(filters: LanguageFilters, texts: list[bytes]) -> np.ndarray:
    """``shares`` of texts; one far longer than ``BYTES_AT_ONCE`` is looked up in parts that are then weighed."""
    if len(texts) > 1 or len(texts[0]) <= BYTES_AT_ONCE:
        return filters.shares(texts)[0]
    parts = [texts[0][at : at + BYTES_AT_ONCE] for at in range(0, len(texts[0]), BYTES_AT_ONCE)]
    found = [filters.shares([part]) for part in parts]
    total = max(1, sum(int(count[0]) for _, count in found))
    return sum(share * count[:, None] for share, count in found) / total


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with filters learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filters = learn_filters(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_language(rows, filters).drop("text")
