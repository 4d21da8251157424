"""How text filters interact: what each removes in every order that they could be applied in.

Five filters mark documents as failing: too few words, too few distinct words,
too many capitals, signs of markup, and copies of an earlier document. Which of
them a document fails is a mask of five bits, so all documents fall into at most
32 cells per part of the corpus and label, whatever the corpus's size. Every
cell is then folded over all 120 orders of the filters: per order and step it
adds its documents to those kept, removed or already gone. The cells' results
are added up element by element. Documents are read once, not once per order.

Null texts count as empty, and a document without a language belongs to the part
with an empty name. Equal texts are found over the whole table; rows without a
``doc_id`` are neither copies nor have any, and repeated rows of one ``doc_id``
are no copies of each other. Of several labels of one document the highest
counts; a null label counts as not set. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 200
#: In hundredths: distinct words among all words, and capitals among all characters.
MIN_DISTINCT = 50
MAX_CAPITALS = 3
SIGNS = "[#$%&*|]"
_SPACE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Letters of the filters; bit k of a mask belongs to letter k.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Whether a text fails the filters that need no other document."""
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS * F.length(text),
        "D": F.rlike(text, F.lit(SIGNS)),
    }


def document_masks(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``part`` (its language) and ``mask``, with a bit for every filter that it fails."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.filter(F.split("text", _SPACE), lambda word: word != ""))
    mask = F.lit(0)
    for k, fails in enumerate(failed_text_filters(F.col("text"), F.col("words")).values()):
        mask = mask + F.when(fails, 1 << k).otherwise(0)
    marked = texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    # The first document of each text, joined by its own id: the copies of one text never meet in one task.
    firsts = marked.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    found = marked.join(firsts, ["doc_id", "digest"], "left")
    return found.select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"))


def _orders() -> Column:
    """Every order of the filters, as an array of arrays of bits."""
    return F.array(*[F.array(*[F.lit(1 << FILTERS.index(name)) for name in order]) for order in permutations(FILTERS)])


def _folded(cell: Column, order: Column) -> Column:
    """What a cell's documents count for at each step of an order."""

    def step(state: Column, bit: Column) -> Column:
        fails, before = cell["mask"].bitwiseAND(bit) != 0, state["gone"]
        removed = fails & ~before
        shares = {
            "kept": ~(fails | before),
            "removed": removed,
            "redundant": fails & before,
            "unique_fails": cell["mask"] == bit,
        }
        counts = [F.when(share, cell["n"]).otherwise(0).alias(name) for name, share in shares.items()]
        lost = [F.when(removed, cell[name]).otherwise(0).alias(f"{name}_lost") for name in ("good", "toxic")]
        return F.struct((fails | before).alias("gone"), F.concat(state["steps"], F.array(F.struct(*counts, *lost))).alias("steps"))

    steps = "array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def _added(one: Column, two: Column) -> Column:
    return F.struct(*[(one[name] + two[name]).alias(name) for name in COUNTS])


def filter_orders(cells: DataFrame) -> DataFrame:
    """Effects of every filter at every step of every order, per ``part``.

    ``cells`` counts the documents of each ``part`` and ``mask``: ``n``, and of
    these ``good`` and ``toxic``. There is one row per part, mask at most.

    ``redundant`` documents fail the filter but were gone before; ``unique_fails`` fail no other. ``shapley`` is what
    the filter removes, summed over all orders.
    """
    orders = _orders()
    cell = F.struct("mask", "n", "good", "toxic")
    parts = cells.groupBy("part").agg(F.collect_list(cell).alias("cells"))  # 32 cells at most
    effects = F.transform("cells", lambda c: F.flatten(F.transform(orders, lambda order: _folded(c, order))))
    total = F.reduce(
        F.slice("effects", 2, 1 << len(FILTERS)),
        F.get("effects", F.lit(0)),
        lambda one, two: F.zip_with(one, two, _added),
    )
    names = ["".join(order) for order in permutations(FILTERS)]
    summed = parts.select("part", effects.alias("effects")).select("part", F.posexplode(total).alias("at", "effect"))
    width = len(FILTERS)
    at_order = F.get(F.array(*[F.lit(name) for name in names]), F.floor(F.col("at") / width).cast("int"))
    rows = summed.select("part", at_order.alias("filter_order"), (F.col("at") % width + 1).alias("step"), "effect.*")
    rows = rows.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    overall = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(overall, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` for ``docs``, with what is lost of those that ``labels`` calls good (``quality``) or ``toxic``."""
    flags = [F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(flag) for name, flag in (("quality", "good"), ("toxic", "toxic"))]
    rated = labels.filter("doc_id is not null").groupBy("doc_id").agg(*flags)
    counts = [F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")]]
    return filter_orders(document_masks(docs).join(rated, "doc_id", "left").groupBy("part", "mask").agg(*counts))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from the documents in every order, per language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs.select("doc_id", "text", "lang"), labels)
