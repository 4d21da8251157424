"""Mixing the sources of a corpus to target weights.

Sources get weights in proportion to their share of tokens raised to an
exponent between 0 (all sources alike) and 1 (as they are). The exponent is
bisected until the weights reach a target entropy, or until no source has to be
repeated more often than allowed.

The weights are then realised for a token budget as passes over each source.
By default the budget is the smallest that needs every document at least once,
so nothing is left out; small sources are repeated. A source's documents lie in
``BLOCKS`` hashed blocks, and each pass visits the blocks in another order. The
last pass stops within one document of the source's quota. ``position`` (0 to
1) orders the mixture: sorted by it, every stretch holds the sources in their
weights.

Documents without a source form a source of their own. Texts without a word
have no tokens; they weigh nothing and are given once. Null texts count as
empty. Rows that share a ``doc_id`` count separately. An empty table gives an
empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.sources import storage

#: Blocks per source: a power of two, so that odd steps visit every block.
BLOCKS = 1024
#: Passes over a source that are allowed for every one over the largest source, unless a target entropy is given.
MAX_REPETITION = 2.0


def count_tokens(text: Column) -> Column:
    """Words separated by white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _share_sums(totals: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float, float]]:
    """For each exponent: the sum of raised shares, the weights' entropy and the most passes over any source."""
    log = F.log("share")
    raised = F.exp(F.col("exponent") * log)
    sums = (
        totals.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
        .groupBy("exponent")
        .agg(F.sum(raised).alias("z"), F.sum(raised * log).alias("s"), F.min(log).alias("low"), F.max(log).alias("high"))
        .withColumn("entropy", F.log("z") - F.col("exponent") * F.col("s") / F.col("z"))
        .withColumn("passes", F.exp((F.col("exponent") - 1) * (F.col("low") - F.col("high"))))
    )
    return {row.exponent: (row.z, row.entropy, row.passes) for row in sums.collect()}


def choose_exponent(totals: DataFrame, max_repetition: float = MAX_REPETITION, target_entropy: float | None = None) -> float:
    """The exponent for shares in ``totals``.

    With ``target_entropy`` (in nats), the largest exponent whose weights have at
    least that entropy, or 0 if none has. Otherwise the smallest one that needs at
    most ``max_repetition`` passes over any source for one over the largest.
    Every job halves the interval four times.
    """
    low, high = 0.0, 1.0
    for _ in range(7):
        grid = [low + (high - low) * step / 16 for step in range(17)]
        sums = _share_sums(totals, grid)
        if not sums:
            return 1.0
        # Both entropy and passes fall as the exponent grows.
        if target_entropy is None:
            met = [x for x in grid if sums[x][2] <= max_repetition * (1 + 1e-12)]
            high = min(met, default=1.0)
            low = max([x for x in grid if x < high], default=high)
        else:
            met = [x for x in grid if sums[x][1] >= target_entropy]
            low = max(met, default=0.0)
            high = min([x for x in grid if x > low], default=low)
        if low == high:
            break
    return high if target_entropy is None else low


def _order(block: Column, turn: Column) -> Column:
    """The turn's permutation of the blocks: an odd step and a shift, both drawn from the turn's hash."""
    step = 2 * F.pmod(F.xxhash64(turn), F.lit(BLOCKS // 2)) + 1
    return F.pmod(block * step + F.pmod(F.xxhash64(turn, F.lit(1)), F.lit(BLOCKS)), F.lit(BLOCKS))


def _placed(rows: DataFrame, seed: int) -> DataFrame:
    draw = F.xxhash64("doc_id", F.lit(seed))
    return rows.withColumns({"_block": F.pmod(draw, F.lit(BLOCKS)), "_rank": F.xxhash64(draw)})


def plan_passes(
    sizes: DataFrame,
    max_repetition: float = MAX_REPETITION,
    target_entropy: float | None = None,
    budget_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Per source with tokens: its ``weight``, ``passes``, and where the last, partial pass stops.

    ``sizes`` holds ``doc_id``, ``source`` and ``n_tokens``.
    """
    placed = _placed(sizes.filter("n_tokens > 0"), seed)
    blocks = storage.materialize(placed.groupBy("source", "_block").agg(F.sum("n_tokens").alias("tokens")), "source-blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 1
    totals = storage.materialize(totals.withColumn("share", F.col("tokens") / everything), "source-totals")
    exponent = choose_exponent(totals, max_repetition, target_entropy)
    z, largest = 1.0, totals.agg(F.max("share")).first()[0] or 1.0
    if sums := _share_sums(totals, [exponent]):
        z = sums[exponent][0]
    budget = budget_tokens or everything * largest ** (1 - exponent) * z
    passes = F.round(F.col("weight") * budget / F.col("tokens"), 9)
    sources = totals.withColumn("weight", F.pow("share", F.lit(exponent)) / z).withColumn("passes", passes)
    sources = sources.withColumn("full", F.floor("passes")).withColumn("rest", (F.col("passes") - F.col("full")) * F.col("tokens"))

    # The block in which the last pass stops, then the last document that it takes there.
    own = sources.select(F.col("source").alias("_source"), "full", "rest")
    ordered = blocks.join(own, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "_block", "tokens", "rest", _order(F.col("_block"), F.col("full")).alias("order")
    )
    before = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    ordered = ordered.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = ordered.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
    last = last.select(
        F.col("source").alias("_source"), F.col("_block").alias("last_block"), "order", (F.col("rest") - F.col("before")).alias("left")
    )
    there = placed.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("last_block")))
    ranked = Window.partitionBy("_source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = there.withColumn("before", F.sum("n_tokens").over(ranked) - F.col("n_tokens")).filter("before < left")
    stops = taken.groupBy("_source").agg(F.first("order").alias("stop_order"), F.max("_rank").alias("stop_rank"))
    planned = sources.join(stops, F.col("source").eqNullSafe(F.col("_source")), "left")
    return storage.materialize(planned.select("source", "weight", "passes", "full", "stop_order", "stop_rank"), "source-plan")


def _given(rows: DataFrame, has_tokens: Column, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` as often as ``plan`` gives them, with the plan's columns and ``turn`` after an underscore."""
    placed = _placed(rows.withColumn("_tokens", has_tokens), seed)
    plan = plan.select([F.col(name).alias(f"_{name}") for name in plan.columns])
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & F.col("_tokens"), "left")
    order = _order(F.col("_block"), F.col("_full"))
    partly = (order < F.col("_stop_order")) | ((order == F.col("_stop_order")) & (F.col("_rank") <= F.col("_stop_rank")))
    times = F.coalesce(F.col("_full") + F.coalesce(partly, F.lit(False)).cast("long"), F.lit(1))
    turns = F.filter(F.sequence(F.lit(0).cast("long"), times), lambda turn: turn < times)
    return joined.select("*", F.explode(turns).alias("_turn"))


def mix(rows: DataFrame, has_tokens: Column, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` as often as ``plan`` gives them, with ``turn`` (the pass, from 0), ``weight`` and ``position``.

    The three replace columns of these names.
    """
    within = (_order(F.col("_block"), F.col("_turn")) + F.pmod("_rank", F.lit(1 << 20)) / (1 << 20)) / BLOCKS
    return _given(rows, has_tokens, plan, seed).select(
        *[name for name in rows.columns if name not in ("turn", "weight", "position")],
        F.col("_turn").alias("turn"),
        F.coalesce("_weight", F.lit(0.0)).alias("weight"),
        F.least(F.lit(1.0), (F.col("_turn") + within) / F.coalesce("_passes", F.lit(1.0))).alias("position"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``n_tokens`` of every document, stored."""
    return storage.materialize(docs.select("doc_id", "source", count_tokens(F.col("text")).alias("n_tokens")), "document-sizes")


def mix_documents(docs: DataFrame, **target) -> DataFrame:
    """``docs`` mixed to the weights of ``plan_passes``, which takes ``target``; only the columns of ``docs``."""
    plan = plan_passes(document_sizes(docs), **target)
    has_tokens = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return _given(docs, has_tokens, plan, target.get("seed", 0)).select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of all documents: which one is read in which pass, and where in the stream."""
    sizes = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix(sizes, F.col("n_tokens") > 0, plan_passes(sizes))
