"""Approximate nearest neighbours by a few random projections.

Vectors are scaled to length one and projected to eight dimensions with normal
(2-stable) weights.  The squared projected distance of two vectors is then their
squared distance times a chi-square variable.  A kd-tree over the projections
yields a query's neighbours in projected order, and each is verified with its
original vector.  The search ends when a neighbour better than the k-th best
would have been projected this far only with a small probability.

The vectors are cut into blocks, each with its own tree; queries visit all
blocks, themselves in blocks, and the best results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.vectors import best_of, block_of, matrix, top_rows, usable_vectors
from matchday.sources.tables import written

DIMENSIONS = 8
LEAF = 64
DATA_BLOCK = 50_000
QUERY_BLOCK = 4_000


def chi_square_limit(chance: float, dimensions: int = DIMENSIONS) -> float:
    """The value a chi-square variable (even ``dimensions``) stays below with probability ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))
        low, high = ((low + high) / 2, high) if below < chance else (low, (low + high) / 2)
    return high


class KdTree:
    """Leaves of up to LEAF points and their bounding boxes, from median splits of the widest dimension."""

    def __init__(self, points: np.ndarray):
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            widest = int(np.argmax(np.ptp(points[rows], axis=0)))
            order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            waiting += [order[: len(rows) // 2], order[len(rows) // 2 :]]
        self.low = np.stack([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.stack([points[rows].max(axis=0) for rows in self.leaves])

    def near(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves by the least squared distance that their points can have, and those distances."""
        gaps = np.maximum(0, np.maximum(self.low - point, point - self.high))
        distances = (gaps * gaps).sum(axis=1)
        order = np.argsort(distances, kind="stable")
        return order, distances[order]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, chance: float) -> pd.DataFrame:
    """The best ``k`` of one block for each query."""
    weights = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
    lengths, query_lengths = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    units = vectors / lengths[:, None]
    tree, limit = KdTree(units @ weights), chi_square_limit(chance)
    out = []
    for own, query, length in zip(query_ids, queries, query_lengths):
        unit = query / length
        order, distances = tree.near(unit @ weights)
        seen, scores, at, step = [], [], 0, 4
        best = np.empty(0)
        while at < len(order):
            if len(best) >= k and distances[at] > limit * max(0.0, 2 - 2 * best[-k]) + 1e-9:
                break
            rows = np.concatenate([tree.leaves[i] for i in order[at : at + step]])
            rows = rows[ids[rows] != own]
            seen.append(rows)
            scores.append(units[rows] @ unit)
            best = np.sort(np.concatenate([best, scores[-1]]))[-k:]
            at, step = at + step, min(2 * step, 64)
        rows, near = np.concatenate(seen), np.concatenate(scores)
        rows = rows[near >= (best[0] if len(best) else 0) - 1e-9]
        exact = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * length)
        chosen = top_rows(ids[rows], exact, own, k)
        out.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows[chosen]], "score": exact[chosen]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, chance: float = 0.99) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest found by cosine, in double precision.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  A true neighbour is missed with a probability of at most about
    ``1 - chance``.  Vectors that are null, zero or not finite take no part; rows
    with one id count once, and a query is no neighbour of its own id.
    """
    vectors = written(usable_vectors(table).where(F.exists("vector", lambda x: x != 0)), "vectors")
    queries = vectors.where(is_query)
    block, blocks = block_of("vec_id", vectors.count(), DATA_BLOCK)
    part, parts = block_of("vec_id", queries.count(), QUERY_BLOCK)
    every: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("vec_id", "vector", block.alias("block"), every(parts).alias("part"))
    asked = queries.select("vec_id", "vector", part.alias("part"), every(blocks).alias("block"))

    def solve(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(own["vec_id"].to_numpy(), matrix(own["vector"], 0), wanted["vec_id"].to_numpy(), matrix(wanted["vector"], 0), k, chance)

    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(solve, "query_id long, vec_id long, score double")
    return best_of(found, k)
