"""Shared steps of the vector searches: usable vectors, and blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, component: Callable[[Column], Column] = lambda x: x.cast("double")) -> DataFrame:
    """``(vec_id, vector)`` with double components, one row per ``vec_id``.

    Rows whose id or vector is null or empty, or whose vector holds null or
    non-finite components, are left out.  Of rows with one id the smallest vector counts.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~odd)
    return good.groupBy("vec_id").agg(F.min("embedding").alias("vector")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("vector", component).alias("vector")
    )


def block_of(key: str, rows: int, size: int) -> tuple[Column, int]:
    """A block number from a hash of ``key``, such that a block has about ``size`` of ``rows`` rows; and how many there are."""
    n = max(1, math.ceil(rows / size))
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n)).cast("int"), n


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_list()) if len(vectors) else np.empty((0, width))


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all blocks: ``query_id, rank, vec_id, score``; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_rows(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores but the query's own; ties go to the smaller id."""
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        kth = np.partition(scores[others], len(others) - k)[len(others) - k]
        others = others[scores[others] >= kth]
    return others[np.lexsort((ids[others], -scores[others]))[:k]]
