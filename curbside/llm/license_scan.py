"""Licence notices in texts, found through a positional index of rare licence words.

A template is a notice's text with the key phrase that must be there in full.
Its words and their places form postings. A first pass keeps, for each
document, the places of indexed words only, and counts in how many documents
each word occurs. A document is then looked up by the template's rarest word:
each of its places fixes where the template would start, the other words must
lie at their places relative to that start, and the key phrase is verified word
by word. Everything is an expression over one document's row, so nothing is
shuffled and a common word costs no join.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as
lower case. Null texts count as empty: no words, no labels, score 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage

WORD = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


@dataclass(frozen=True)
class Template:
    """A licence notice; words outside ``key_phrase`` only raise the score. ``_`` stands for any word."""

    label: str
    key_phrase: str
    before: str = ""
    after: str = ""

    def words(self) -> list[tuple[str, int, bool]]:
        """(word, place, whether it is part of the key phrase)"""
        parts = [(self.before, False), (self.key_phrase, True), (self.after, False)]
        placed = [(word, key) for part, key in parts for word in part.split()]
        return [(word, place, key) for place, (word, key) in enumerate(placed) if word != "_"]


#: Notices whose places are reported.
NOTICES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
#: Opening lines of common licence texts; very common words are left open.
LICENCE_TEXTS = (
    Template("apache-2.0", "apache license version 2 0", before="licensed under _"),
    Template("mit", "permission _ hereby granted free _ charge", after="_ any person obtaining _ copy"),
    Template("bsd", "redistribution _ use _ source _ binary forms", after="_ _ without modification _ permitted"),
    Template("mpl-2.0", "mozilla public license", after="version 2 0"),
    Template("isc", "permission _ use copy modify _ _ distribute _ software", after="_ any purpose"),
    Template("cc0", "cc0 1 0 universal"),
    Template("unlicense", "free _ unencumbered software released into _ public domain"),
)


def licence_words(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Per document: ``n_words`` and ``hits``, the (code, place) of each indexed word; codes count from 1."""
    vocabulary = vocabulary_of(templates)
    known = F.array(*map(F.lit, vocabulary))

    def place(word: Column, at: Column) -> Column:
        # Only ASCII words can equal an indexed one; lower() also maps a few other letters to ASCII.
        return F.when(
            F.lower(word).isin(vocabulary) & (F.length(word) == F.octet_length(word)),
            F.struct(F.array_position(known, F.lower(word)).cast("int").alias("code"), at.alias("place")),
        )

    words = docs.select("doc_id", F.expr(f"regexp_extract_all(coalesce(text, ''), r'{WORD}', 1)").alias("words"))
    return words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(F.transform("words", place)).alias("hits")
    )


def vocabulary_of(templates: tuple[Template, ...]) -> list[str]:
    """The indexed words."""
    return sorted({word for template in templates for word, _, _ in template.words()})


def word_weights(found: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each indexed word over all documents."""
    codes = F.explode(F.array_distinct("hits.code")).alias("code")
    counts = {row.code: row.n for row in found.select(codes).groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = found.count()
    return {word: math.log((total + 1) / (counts.get(code, 0) + 1)) + 1 for code, word in enumerate(vocabulary, 1)}


def template_places(template: Template, vocabulary: list[str], weights: dict[str, float]) -> Column:
    """Where the template's key phrase stands (``places``) and the weighted share of its words found there (``share``)."""
    words = template.words()
    key = sorted((x for x in words if x[2]), key=lambda x: -weights[x[0]])  # the rarest word first
    first = min(place for _, place, _ in key)
    total = sum(weights[word] for word, _, _ in words)

    def starts(word: str, place: int) -> Column:
        code = vocabulary.index(word) + 1
        return F.transform(F.filter("hits", lambda hit: hit["code"] == code), lambda hit: hit["place"] - (place - first))

    rarest = starts(*key[0][:2])
    verified = reduce(F.array_intersect, [starts(word, place) for word, place, _ in key[1:]], rarest)
    extra = [F.when(F.arrays_overlap(verified, starts(w, at)), weights[w]).otherwise(0.0) for w, at, needed in words if not needed]
    share = reduce(Column.__add__, extra, F.lit(sum(weights[word] for word, _, _ in key))) / total
    nothing = F.struct(F.array().cast("array<int>").alias("places"), F.lit(0.0).alias("share"))
    found = F.struct(verified.alias("places"), F.when(F.size(verified) > 0, share).otherwise(0.0).alias("share"))
    return F.when(F.size(rarest) > 0, found).otherwise(nothing)


def scan(docs: DataFrame, notices: tuple[Template, ...] = NOTICES, texts: tuple[Template, ...] = LICENCE_TEXTS) -> DataFrame:
    """Per document: ``n_words`` and, in ``found``, each template's places and share under its label."""
    vocabulary = vocabulary_of(notices + texts)
    found = storage.materialize(licence_words(docs, notices + texts), "licence-words")
    weights = word_weights(found, vocabulary)
    places = [template_places(template, vocabulary, weights).alias(template.label) for template in notices + texts]
    return found.select("doc_id", "n_words", F.struct(*places).alias("found"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licence notices per document: how many, the first and last place, the labels and a confidence."""
    scanned = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def at(template: Template) -> Column:
        return F.col("found")[template.label]

    def labels(templates: tuple[Template, ...]) -> Column:
        named = [F.when(F.size(at(t)["places"]) > 0, F.lit(t.label)) for t in templates]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ",")

    places = F.flatten(F.array(*[at(t)["places"] for t in NOTICES]))
    shares = F.greatest(*[at(t)["share"] for t in NOTICES + LICENCE_TEXTS])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(NOTICES).alias("base_labels"),
        labels(NOTICES + LICENCE_TEXTS).alias("labels"),
        F.least(F.lit(1.0), shares).alias("score"),
    )
