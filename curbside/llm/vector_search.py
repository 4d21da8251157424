"""Exact top-k search by inner product, with candidates eliminated through a pivot table.

Components are scaled by ``SCALE`` and rounded down, so scores are integers. One
more component brings every candidate to the same length; the highest inner
product then belongs to the nearest candidate, and the triangle inequality
holds: a candidate is at least as far from a query as their distances to any
pivot differ. The pivot table stores each vector's distances to all pivots, and
the largest difference gives the best bound. Candidates are scored in the order
of their bounds until the next bound cannot reach a query's k-th score, so the
result is exact however well the pivots prune.

Queries are searched in blocks of about ``QUERY_BLOCK``, which bounds what each
task holds and what is sent to it; every block is one pass over the table.

Vectors that are null or hold null, infinite or missing numbers take no part.
Shorter vectors count as padded with zeros. A query's own ``vec_id`` is never
its candidate. Ties go to the smaller ``vec_id``. An empty table gives an empty
result. Scores are exact up to 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.sources import storage

SCALE = 256
PIVOTS = 32
#: Vectors among which pivots are chosen; the choice changes speed only.
PIVOT_SAMPLE = 2048
QUERY_BLOCK = 2048
#: Queries compared, and candidates scored, at a time within a task.
QUERIES_AT_ONCE = 256
CANDIDATES_AT_ONCE = 128


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, its scaled components as doubles."""
    infinite = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", scaled.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, padded with zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray, pivot_last: np.ndarray) -> np.ndarray:
    """Distances between vectors and pivots, each with its extra component."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T + (last[:, None] - pivot_last) ** 2
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``sample`` far from one another: each is the one farthest from those before it."""
    if not len(sample):
        return sample
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


class BestScores:
    """The k best (score, vec_id) of each query so far."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf)
        self.vec_id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        k = self.score.shape[1]
        score = np.concatenate([self.score[rows], score], axis=1)
        vec_id = np.concatenate([self.vec_id[rows], vec_id], axis=1)
        order = np.lexsort((vec_id, -score), axis=1)[:, :k]
        self.score[rows] = np.take_along_axis(score, order, 1)
        self.vec_id[rows] = np.take_along_axis(vec_id, order, 1)


def search_block(queries: dict, best: BestScores, low: int, vectors: np.ndarray, vec_id: np.ndarray, distances: np.ndarray) -> None:
    """Improve ``best`` for the queries from ``low`` on with candidates, in the order of their bounds."""
    rows = np.arange(low, min(low + QUERIES_AT_ONCE, len(queries["vec_id"])))
    apart = np.zeros((len(rows), len(vec_id)), np.float32)
    for pivot in range(distances.shape[1]):
        np.maximum(apart, np.abs(queries["distances"][rows, pivot, None] - distances[None, :, pivot]), out=apart)
    # Rounding in distances must never hide a candidate.
    apart = np.maximum(apart * (1 - 1e-5) - 1e-3 * (1 + queries["length"] * 1e-3), 0).astype(np.float64)
    reach = (queries["squares"][rows, None] + queries["length"] ** 2 - apart**2) / 2 + 0.5
    reach[queries["vec_id"][rows, None] == vec_id] = -np.inf
    order = np.argsort(-reach, axis=1)
    for start in range(0, len(vec_id), CANDIDATES_AT_ONCE):
        some = order[:, start : start + CANDIDATES_AT_ONCE]
        bound = np.take_along_axis(reach, some, 1)
        active = np.flatnonzero((bound[:, 0] >= best.score[rows, -1]) & (bound[:, 0] > -np.inf))
        if not len(active):
            break
        rows, reach, order, some, bound = rows[active], reach[active], order[active], some[active], bound[active]
        score = np.einsum("qcd,qd->qc", vectors[some], queries["vectors"][rows], optimize=True)
        score[bound == -np.inf] = -np.inf
        best.add(rows, score, np.where(bound == -np.inf, np.iinfo(np.int64).max, vec_id[some]))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query its ``k`` best other vectors: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``vec_id``.
    """
    spark = vectors.sparkSession
    usable = storage.materialize(usable_vectors(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = usable.agg(
        F.max(F.size("vector")).alias("width"), F.max(square).alias("square"), F.count_if("is_query").alias("queries"), F.count("*").alias("n")
    ).first()
    width, length = facts.width or 0, math.sqrt(facts.square or 0)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample.column("vector").combine_chunks(), width)) if facts.n else np.zeros((0, width))

    def rest(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(length**2 - (rows**2).sum(1), 0))

    def table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            far = _distances(rows, rest(rows), pivots, rest(pivots))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.astype(np.float32).ravel()), max(1, far.shape[1])).cast(pa.list_(pa.float32()))
            columns = [batch.column("vec_id"), batch.column("vector"), batch.column("is_query"), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "is_query", "distances"])

    schema = "vec_id long, vector array<double>, is_query boolean, distances array<float>"
    table = storage.materialize(usable.select(F.col("vec_id").cast("long"), "vector", "is_query").mapInArrow(table_rows, schema), "pivot-table")

    blocks = max(1, math.ceil(facts.queries / QUERY_BLOCK))
    found = []
    for block in range(blocks):
        asked = table.filter(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        rows = _matrix(asked.column("vector").combine_chunks(), width) if asked.num_rows else np.zeros((0, width))
        # A query has no extra component: its product with a candidate stays what it is.
        queries = {
            "vec_id": asked.column("vec_id").to_numpy(),
            "vectors": rows,
            "squares": (rows**2).sum(1),
            "length": length,
            "distances": _distances(rows, np.zeros(len(rows)), pivots, rest(pivots)).astype(np.float32),
        }
        found.append(storage.materialize(_search(table, spark.sparkContext.broadcast(queries), k, width), "best-scores"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(table: DataFrame, sent, k: int, width: int) -> DataFrame:
    """The best scores that each task finds for one block of queries."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = BestScores(len(queries["vec_id"]), k)
        for batch in batches:
            rows, vec_id = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            far = batch.column("distances").flatten().to_numpy().reshape(len(vec_id), -1)
            for low in range(0, len(queries["vec_id"]), QUERIES_AT_ONCE):
                search_block(queries, best, low, rows, vec_id, far)
        query, place = np.nonzero(best.score > -np.inf)
        columns = [queries["vec_id"][query], best.vec_id[query, place], best.score[query, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    return table.select("vec_id", "vector", "distances").mapInArrow(tasks, "query_id long, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, F.col("vec_id") % every == 0, k)
