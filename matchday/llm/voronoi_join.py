"""Exact search for the highest inner products by a Voronoi join.

Inner products become distances: with one more component that brings all vectors
to the longest one's length, and queries scaled to that length, the highest
inner product is the smallest distance.  Pivots, a sample of the vectors, cut the
space into cells.  Summaries of the cells (how far queries reach, the distances
of each cell's innermost vectors) bound how far a group of queries has to look,
by the triangle inequality.  A group receives only vectors within its bound, and
solves its part of the join with integer inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.vectors import best_of, matrix, top_rows, usable_vectors
from matchday.sources.tables import written

PIVOTS = 128
DATA_BLOCK = 50_000
QUERY_BLOCK = 4_000


def _lifted(vectors: np.ndarray, longest: float, is_query: bool) -> np.ndarray:
    """Vectors with the component that makes inner products distances."""
    squares = (vectors**2).sum(axis=1)
    if is_query:
        scale = np.where(squares > 0, longest / np.sqrt(np.maximum(squares, 1)), 0)
        return np.concatenate([vectors * scale[:, None], np.zeros((len(vectors), 1))], axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(0, longest**2 - squares))[:, None]], axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def _assign(pivots: np.ndarray, longest: float, is_query: bool):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = _distances(_lifted(matrix(batch["vector"], 0), longest, is_query), pivots)
                yield batch.assign(cell=far.argmin(axis=1).astype(np.int32), far=far.min(axis=1))

    return assign


def highest_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest integer inner products; ties go to the smaller id.

    ``table`` has ``vec_id`` and ``embedding``, whose components x become
    ``floor(scale * x)``; ``is_query`` is a condition on ``vec_id``.  Inner products
    must stay below 2**53.  Vectors that are null or not finite take no part; rows
    with one id count once, and a query is not matched with its own id.
    """
    spark = table.sparkSession
    vectors = written(usable_vectors(table, lambda x: F.floor(x.cast("double") * scale).cast("double")), "integer-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = vectors.agg(F.count("vec_id"), F.sqrt(F.max(square))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sampled = vectors.orderBy(F.xxhash64(F.lit("pivot"), "vec_id")).limit(PIVOTS).collect()
    pivots = np.unique(_lifted(np.array([r["vector"] for r in sampled]), longest, False), axis=0)

    schema = "vec_id long, vector array<double>, cell int, far double"
    data = written(vectors.mapInPandas(_assign(pivots, longest, False), schema), "cells")
    queries = written(vectors.where(is_query).mapInPandas(_assign(pivots, longest, True), schema), "query-cells")

    # Summaries: how many queries a cell has and how far they are, and the distances of the k + 1 innermost vectors.
    reach = {r["cell"]: (r["n"], r["far"]) for r in queries.groupBy("cell").agg(F.count("far").alias("n"), F.max("far").alias("far")).collect()}
    inner = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    inner = data.select("cell", "far").withColumn("place", inner).where(F.col("place") <= k + 1).collect()
    cells, fars = np.array([r["cell"] for r in inner]), np.array([r["far"] for r in inner])
    apart = _distances(pivots, pivots)
    groups, least = _groups(reach, apart, cells, fars, k, 1e-6 * (1 + longest))

    split = {cell: (first, parts) for cell, first, parts in groups}
    number = F.create_map(*[F.lit(x) for cell, (first, _) in split.items() for x in (cell, first)]) if split else F.create_map()
    spread = F.create_map(*[F.lit(x) for cell, (_, parts) in split.items() for x in (cell, parts)]) if split else F.create_map()
    if not split:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = max(1, math.ceil(n / DATA_BLOCK))
    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks)).cast("int")
    limits = spark.sparkContext.broadcast(least)

    @F.pandas_udf("array<int>")
    def needed(cell: pd.Series, far: pd.Series) -> pd.Series:
        """The groups of queries that a vector may matter to."""
        return pd.Series([np.flatnonzero(f >= limits.value[:, c]).astype(np.int32) for c, f in zip(cell, far)])

    sent = data.select("vec_id", "vector", block.alias("block"), F.explode(needed("cell", "far")).alias("group"))
    place = number[F.col("cell")] + F.pmod(F.xxhash64(F.lit("part"), "vec_id"), spread[F.col("cell")]).cast("int")
    asked = queries.select("vec_id", "vector", place.cast("int").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solve(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        ids, kept = own["vec_id"].to_numpy(), matrix(own["vector"], 0)
        for first in range(0, len(wanted) if len(own) else 0, 64):
            some = wanted.iloc[first : first + 64]
            for query, scores in zip(some["vec_id"], matrix(some["vector"], 0) @ kept.T):
                chosen = top_rows(ids, scores, query, k)
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen], "score": scores[chosen].astype(np.int64)}))
        return pd.concat(out)

    found = sent.groupBy("group", "block").cogroup(asked.groupBy("group", "block")).applyInPandas(solve, "query_id long, vec_id long, score long")
    return best_of(found, k)


def _groups(
    reach: dict[int, tuple[int, float]], apart: np.ndarray, cells: np.ndarray, fars: np.ndarray, k: int, slack: float
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Query cells in groups of about QUERY_BLOCK queries, and what each group needs.

    Returns ``(cell, first group, number of groups)`` per cell, and by group and
    data cell the least distance from the pivot that a needed vector has.
    """
    placed, least, filled = [], [], QUERY_BLOCK
    if not reach:
        return placed, np.empty((0, len(apart)))
    start = min(reach)
    for cell in sorted(reach, key=lambda c: (apart[start, c], c)):
        n, far = reach[cell]
        bounds = np.sort(far + apart[cell, cells] + fars)
        bound = bounds[k] if len(bounds) > k else np.inf  # one more than k: the query itself may be among them
        need = apart[cell] - far - bound - slack
        parts = math.ceil(n / QUERY_BLOCK)
        if parts > 1 or filled + n > QUERY_BLOCK:
            placed.append((cell, len(least), parts))
            least += [need] * parts
            filled = n if parts == 1 else QUERY_BLOCK
        else:
            placed.append((cell, len(least) - 1, 1))
            least[-1] = np.minimum(least[-1], need)
            filled += n
    return placed, np.stack(least)
