"""Removal of passages that repeat across a corpus, wherever in a line they start or end.

Words are compared, whatever white space stands between them. A rolling hash
over each word and the next one chooses boundaries; where none is chosen for
long, the smallest hash of each stretch is one. Boundaries thus depend on
content alone and don't shift when text is added before them. The ``SEED_WORDS``
words from a boundary on are a seed, and any two places that share
``PASSAGE_WORDS`` words share a seed in them.

Where seeds occur again, the words around them are compared with those around
their first occurrence by ``doc_id`` and position: once for all seeds that two
documents share at the same distance. Where at least ``PASSAGE_WORDS`` words in
a row are equal, they are cut from the later place; each word cut therefore
still stands in an earlier place. A word that has a line's end between itself
and the rest of the passage stays, since single words often match by chance.

The first occurrence of a seed may share fewer words, as where an edited copy
comes first. Such places are compared with each other by all their runs of
``PASSAGE_WORDS`` words.

Null texts stay null, and a text of which every word is cut becomes empty.
Rows equal in ``doc_id`` and text are one document and both stay as they are.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.sources import storage

#: Words that make a repeated passage worth removing.
PASSAGE_WORDS = 50

#: Words of a seed.
SEED_WORDS = 12

#: Places at which a seed can start within the shortest passage; one of them is a boundary.
STARTS = PASSAGE_WORDS - SEED_WORDS + 1

#: One of so many rolling hashes is a boundary.
BOUNDARY_EVERY = 16

#: How often gaps between boundaries are split at their smallest hash before each stretch left in them is searched.
GAP_SPLITS = 2

#: Rows, of 64 bits each, of the filter that tells which documents need no comparison: its size has this bound.
FILTER_ROWS = 2**18

#: Where a few words repeat on end, all seeds are alike, and one of each so many words is enough to cover the whole.
SPREAD = 12

_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    return F.split(text, r"\s+")


def _document() -> Column:
    """What tells documents apart; the hash only has to tell texts of one ``doc_id`` apart."""
    return F.struct("doc_id", F.hash("text").alias("text_key"))


def _seeds(docs: DataFrame) -> DataFrame:
    """All seeds: ``document``, position ``at`` and hash ``key``."""
    words = docs.filter(F.length("text") >= 2 * PASSAGE_WORDS - 1).select(_document().alias("document"), _words(F.col("text")).alias("words"))
    places = F.when(F.size("words") >= PASSAGE_WORDS, F.size("words") - SEED_WORDS + 1).otherwise(0)
    rolling = F.zip_with(F.slice("words", 1, places), F.slice("words", 2, places), lambda one, two: F.xxhash64(one, two))
    found = words.select("document", "words", rolling.alias("rolling"))
    small = -(2**63) + 2**64 // BOUNDARY_EVERY
    chosen = F.array_compact(F.transform("rolling", lambda key, i: F.when(F.shiftleft(key, 32) < small, i)))
    found = found.select("document", "words", "rolling", chosen.alias("chosen"))
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), "chosen"),
        F.concat("chosen", F.array(F.size("rolling"))),
        lambda a, b: F.when(b - a > STARTS, F.struct((a + 1).alias("start"), (b - a - 1).alias("n"))),
    )

    def ranks(gap: Column) -> Column:
        """The hash stands in the upper half and the position in the lower, so the smallest value tells its place."""
        inside = F.slice("rolling", gap["start"] + 1, gap["n"])
        return F.transform(inside, lambda key, i: F.shiftleft(key, 32).bitwiseOR((gap["start"] + i).cast("long")))

    found = found.select("document", "words", "chosen", F.transform(F.array_compact(gaps), ranks).alias("gaps"))

    def sides(gap: Column) -> Column:
        """The smallest hash of a gap is that of every stretch it lies in; all others lie on one side of it."""
        n = _position(F.array_min(gap)) - _position(F.get(gap, F.lit(0)))
        return F.array(F.slice(gap, 1, n), F.slice(gap, n + 2, F.size(gap)))

    for _ in range(GAP_SPLITS):
        halves = F.filter(F.flatten(F.transform("gaps", sides)), lambda half: F.size(half) >= STARTS)
        middles = F.transform("gaps", lambda gap: _position(F.array_min(gap)))
        found = found.select("document", "words", F.concat("chosen", middles).alias("chosen"), halves.alias("gaps"))

    def smallest(gap: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(gap) - STARTS + 1)
        return F.array_distinct(F.transform(starts, lambda start: _position(F.array_min(F.slice(gap, start, STARTS)))))

    filled = F.sort_array(F.concat("chosen", F.flatten(F.transform("gaps", smallest))))
    seeds = F.transform(filled, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("words", at + 1, SEED_WORDS)).alias("key")))
    found = found.select("document", seeds.alias("seeds"))

    def needed(seed: Column, i: Column) -> Column:
        before, after = F.get("seeds", i - 1), F.get("seeds", i + 1)
        inside = (seed["key"] == before["key"]) & (seed["key"] == after["key"]) & (F.floor(seed["at"] / SPREAD) == F.floor(before["at"] / SPREAD))
        return ~F.coalesce(inside, F.lit(False))

    return found.select("document", F.inline(F.filter("seeds", needed)))


def _position(rank: Column) -> Column:
    return rank.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of a ``document`` whose seeds all occur in ``first_document`` too, ``apart`` words before.

    ``seeds`` holds their positions; the words to compare are the ``n`` from ``from`` on.
    """
    seeds = storage.materialize(_seeds(docs), "seeds")
    place = F.struct("document", "at")
    kinds = seeds.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    later = seeds.join(kinds.filter("n > 1").drop("n"), "key").filter(~place.eqNullSafe(F.col("first")))
    apart = (F.col("at") - F.col("first.at")).alias("apart")
    shared = later.groupBy("document", F.col("first.document").alias("first_document"), apart).agg(F.sort_array(F.collect_list("at")).alias("all"))
    starts = F.filter("all", lambda at, i: F.coalesce(at - F.get("all", i - 1) > PASSAGE_WORDS, F.lit(True)))
    ends = F.filter("all", lambda at, i: F.coalesce(F.get("all", i + 1) - at > PASSAGE_WORDS, F.lit(True)))
    stretches = shared.select("*", F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    start = F.greatest(F.col("start") - (PASSAGE_WORDS - SEED_WORDS), F.lit(0))
    inside = F.filter("all", lambda at: at.between(F.col("start"), F.col("end")))
    stretches = stretches.select(
        "document", "first_document", "apart", start.alias("from"), (F.col("end") + PASSAGE_WORDS - start).alias("n"), inside.alias("seeds")
    )
    return storage.materialize(stretches, "stretches")


def _mark_shared(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """``docs`` with ``_document`` and ``_shared``: false only where no stretch lies in the document.

    A Bloom filter of bounded size decides. In a corpus too large for it, more documents are true than need be,
    which costs time but changes nothing.
    """
    place = F.pmod(F.xxhash64("_document"), F.lit(64 * FILTER_ROWS))
    row, bit = F.floor(place / 64), F.expr("shiftleft(1L, cast(pmod(xxhash64(_document), 64) as int))")
    ids = stretches.select(F.col("document").alias("_document")).union(stretches.select("first_document"))
    bits = ids.select(row.alias("_row"), bit.alias("bit")).groupBy("_row").agg(F.bit_or("bit").alias("_bits"))
    rows = docs.withColumn("_document", _document()).withColumn("_row", row)
    found = rows.join(F.broadcast(bits), "_row", "left")
    return found.withColumn("_shared", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_row", "_bits")


def _with_stretches(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """``docs`` with the stretches to compare: ``_later`` ones, and ``_first`` ones that others are compared with."""
    later = F.struct("first_document", "apart", "from", "n", "seeds")
    first = F.struct((F.col("from") - F.col("apart")).alias("from"), "n")
    wanted = stretches.select("document", later.alias("later"), F.lit(None).alias("first")).unionByName(
        stretches.select(F.col("first_document").alias("document"), F.lit(None).alias("later"), first.alias("first"))
    )
    wanted = wanted.groupBy("document").agg(F.collect_list("later").alias("later"), F.collect_set("first").alias("first"))
    joined = docs.join(wanted, F.col("_document").eqNullSafe(wanted.document), "left")
    return joined.select(*[docs[name] for name in docs.columns], wanted["later"].alias("_later"), wanted["first"].alias("_first"))


def repeated_passages(marked: DataFrame) -> DataFrame:
    """Per document: the ``passages`` (first and last word, from 0) that stand in an earlier place."""
    words = marked.filter("_later is not null").select("_document", "_later", "_first", _words(F.col("text")).alias("words"))

    def text(stretch: Column) -> Column:
        """The words of a stretch, as far as the document has them."""
        start = F.greatest(stretch["from"], F.lit(0))
        n = F.least(stretch["from"] + stretch["n"], F.size("words")) - start
        return F.array_join(F.slice("words", start + 1, n), " ")

    later = words.select("_document", F.inline(F.transform("_later", lambda s: F.struct(s.alias("stretch"), text(s).alias("text")))))
    later = later.select("_document", "stretch.*", "text")
    first = words.select(
        F.col("_document").alias("_place"), F.inline(F.transform("_first", lambda s: F.struct(s.alias("stretch"), text(s).alias("first_text"))))
    )
    same_place = F.col("first_document").eqNullSafe(F.col("_place")) & (F.col("from") - F.col("apart") == F.col("stretch.from"))
    # Rows equal in doc_id and text give the same stretches twice, which changes nothing.
    pairs = later.join(first, same_place & (F.col("n") == F.col("stretch.n")))
    # The first document may begin or end within the stretch.
    missing = F.greatest(F.col("apart") - F.col("from"), F.lit(0))
    before = F.array_repeat(F.lit(None).cast("string"), missing)
    pairs = pairs.withColumns({"words": F.split("text", " "), "first_words": F.concat(before, F.split("first_text", " "))})
    differs = F.array_compact(F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("first_words", i)), i)))
    differs = F.when((F.col("text") == F.col("first_text")) & (missing == 0), F.array().cast("array<int>")).otherwise(differs)
    ends = F.concat(F.array(F.lit(-1)), differs, F.array(F.size("words")))
    pairs = pairs.select("_document", "first_document", "apart", "from", "seeds", "words", ends.alias("ends"))
    # Within one document, a passage must not overlap the place that it repeats.
    longest = F.when(F.col("_document").eqNullSafe(F.col("first_document")), F.col("apart")).otherwise(F.size("words"))

    def run(end: Column, i: Column) -> Column:
        n = F.least(F.get("ends", i + 1) - end - 1, longest)
        return F.when(n >= PASSAGE_WORDS, F.struct((F.col("from") + end + 1).alias("start"), (F.col("from") + end + n).alias("end")))

    pairs = pairs.select("_document", "from", "seeds", "words", F.array_compact(F.transform(F.slice("ends", 1, F.size("ends") - 1), run)).alias("passages"))

    def alone(at: Column) -> Column:
        return ~F.exists("passages", lambda p: (p["start"] <= at) & (at + SEED_WORDS - 1 <= p["end"]))

    def around(at: Column) -> Column:
        start = F.greatest(at - (PASSAGE_WORDS - SEED_WORDS), F.col("from"))
        return F.struct(start.alias("from"), F.slice("words", start - F.col("from") + 1, at + PASSAGE_WORDS - start).alias("words"), (at - start).alias("before"))

    rest = F.transform(F.filter("seeds", alone), around)
    pairs = storage.materialize(pairs.select("_document", "passages", rest.alias("rest")), "compared-stretches")
    found = pairs.select("_document", F.inline("passages"))
    runs = repeated_runs(_alike(pairs.select("_document", F.inline("rest"))))
    return found.unionByName(runs).groupBy("_document").agg(F.collect_set(F.struct("start", "end")).alias("passages"))


def _alike(places: DataFrame) -> DataFrame:
    """Those of ``places`` that can share a passage with another one.

    If two places share ``PASSAGE_WORDS`` words around a seed, at least half of those beside the seed are before it or after it.
    """
    half = (PASSAGE_WORDS - SEED_WORDS) // 2
    before = F.slice("words", F.greatest(F.col("before") - half + 1, F.lit(1)), half + SEED_WORDS)
    after = F.slice("words", F.col("before") + 1, half + SEED_WORDS)
    place = F.struct("_document", "from", "before")
    sides = F.array_compact(F.array(F.when(F.col("before") >= half, F.xxhash64(before)), F.when(F.size(after) == half + SEED_WORDS, F.xxhash64(after))))
    sides = places.select(place.alias("_place"), F.explode(sides).alias("key"))
    kinds = sides.groupBy("key").agg(F.min("_place").alias("one"), F.max("_place").alias("two")).filter("not one <=> two")
    found = sides.join(kinds, "key", "left_semi").select("_place").distinct()
    return places.join(found, place.eqNullSafe(F.col("_place")), "left_semi")


def repeated_runs(places: DataFrame) -> DataFrame:
    """Runs of ``PASSAGE_WORDS`` words that stand in an earlier one of ``places``: ``start`` and ``end`` in their document.

    ``from`` is the position of the first of a place's ``words``.
    """

    def run(k: Column) -> Column:
        words = F.slice("words", k + 1, PASSAGE_WORDS)
        return F.struct((F.col("from") + k).alias("start"), F.xxhash64(words).alias("key"), F.hash(words).alias("key_2"))

    # Places overlap; each gives only the runs that the one before it doesn't hold.
    end = F.col("from") + F.size("words") - PASSAGE_WORDS
    before = F.lag(end).over(Window.partitionBy("_document").orderBy("from", F.size("words")))
    new = places.filter(F.size("words") >= PASSAGE_WORDS).withColumn("new", F.greatest(before + 1 - F.col("from"), F.lit(0)))
    starts = F.sequence(F.col("new"), F.size("words") - PASSAGE_WORDS)
    runs = new.filter(F.col("new") <= F.size("words") - PASSAGE_WORDS).select("_document", F.inline(F.transform(starts, run)))
    runs = storage.materialize(runs, "word-runs")
    place = F.struct("_document", "start")
    kinds = runs.groupBy("key", "key_2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(~F.col("first").eqNullSafe(F.col("last")))
    same = F.col("_document").eqNullSafe(F.col("first._document"))
    later = runs.join(kinds, ["key", "key_2"]).filter(~same | (F.col("start") - F.col("first.start") >= PASSAGE_WORDS))
    return later.select("_document", "start", (F.col("start") + PASSAGE_WORDS - 1).alias("end"))


def _breaks(unit: Column) -> Column:
    return F.coalesce(F.contains(unit, F.lit("\n")), F.lit(False))


def cut_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of ``_passages``, and with ``removed_lines``."""
    units = docs.withColumn("_units", F.split("text", r"(?<=\s)(?=\S)"))  # each word with the white space after it

    def inner(passage: Column) -> Column:
        start = passage["start"] + _breaks(F.get("_units", passage["start"])).cast("int")
        end = passage["end"] - _breaks(F.get("_units", passage["end"] - 1)).cast("int")
        return F.sequence(start, end)

    covered = units.withColumn("_cut", F.array_sort(F.array_distinct(F.flatten(F.transform("_passages", inner)))))
    starts = F.array_except("_cut", F.transform("_cut", lambda i: i + 1))
    ends = F.array_except("_cut", F.transform("_cut", lambda i: i - 1))
    runs = covered.withColumn("_runs", F.arrays_zip(starts.alias("start"), ends.alias("end")))

    def before(run: Column, i: Column) -> Column:
        """The text from the cut before to this one; a line's end after the cut is kept if there is none before it."""
        start = F.when(i > 0, F.get("_runs", i - 1)["end"] + 1).otherwise(0)
        text = F.array_join(F.slice("_units", start + 1, run["start"] - start), "")
        joins = (run["start"] > 0) & _breaks(F.get("_units", run["end"])) & ~_breaks(F.get("_units", run["start"] - 1))
        return F.when(joins, F.concat(F.rtrim(text, F.lit(_SPACE)), F.lit("\n"))).otherwise(text)

    last = F.get("_runs", F.size("_runs") - 1)["end"] + 1
    rest = F.array_join(F.slice("_units", last + 1, F.size("_units")), "")
    head = F.array_join(F.transform("_runs", before), "")
    text = F.when(F.size("_runs") == 0, F.col("text")).when(rest == "", F.rtrim(head, F.lit(_SPACE))).otherwise(F.concat(head, rest))
    lines = F.transform("_runs", lambda r: 1 + F.size(F.filter(F.slice("_units", r["start"] + 1, r["end"] - r["start"]), _breaks)))
    return runs.withColumns({"text": text, "removed_lines": F.aggregate(lines, F.lit(0), lambda a, b: a + b)})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with passages seen before cut from ``text``.

    ``removed_lines`` counts the lines cut in whole or in part; it replaces a column of that name.
    """
    stretches = repeated_stretches(docs)
    rows = _mark_shared(docs.drop("removed_lines"), stretches)
    marked = storage.materialize(_with_stretches(rows.filter("_shared").drop("_shared"), stretches), "marked-documents")
    passages = storage.materialize(repeated_passages(marked), "passages").select(F.col("_document").alias("_place"), F.col("passages").alias("_passages"))
    names = [name for name in docs.columns if name != "removed_lines"]
    # Only documents that hold a later occurrence are joined again.
    later = F.coalesce(F.size("_later") > 0, F.lit(False))
    found = marked.filter(later).join(passages, F.col("_document").eqNullSafe(F.col("_place")), "left")
    found = found.withColumn("_passages", F.coalesce("_passages", F.array().cast(passages.schema["_passages"].dataType)))
    whole = rows.filter("not _shared").select(*names).unionByName(marked.filter(~later).select(*names)).withColumn("removed_lines", F.lit(0))
    return whole.unionByName(cut_passages(found).select(*names, "removed_lines"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
