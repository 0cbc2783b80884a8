"""Nearest vectors by cosine with collision-counting hashing.

Each hash is one random projection.  A block of vectors keeps the projected
values in sorted arrays, one for each hash.  A query opens a window around its own value
in every array and widens all windows step by step, which stands for hashing
anew with wider buckets.  Vectors that fall into the windows of enough hashes
are compared with the query on their original values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Projections, and the share of their windows that a vector must fall into.
HASHES = 96
COLLISION_SHARE = 0.75
#: Half widths of the windows on unit vectors, each step a wider virtual hash.
WIDTHS = tuple(0.4 * 1.2**step for step in range(10))
#: Vectors checked for each wanted neighbour before the windows stop widening.
CHECKED_PER_RESULT = 60
#: Vectors and queries that meet in one task.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 2_048
SEED = 7


class SortedProjections:
    """Index over one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self._directions = np.random.default_rng(SEED).standard_normal((HASHES, vectors.shape[1]))
        values = self._directions @ self.unit.T
        self._order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self._values = np.take_along_axis(values, self._order, axis=1)

    def search(self, queries: np.ndarray, count: int) -> list[np.ndarray]:
        """For every query the places of the vectors that were checked: at least ``count`` if the block has them."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        own = self._directions @ unit.T
        widths = np.array([0.0, *WIDTHS])
        low = np.stack([np.searchsorted(v, np.subtract.outer(o, widths), "left") for v, o in zip(self._values, own)], axis=1)
        high = np.stack([np.searchsorted(v, np.add.outer(o, widths), "left") for v, o in zip(self._values, own)], axis=1)
        return [self._widen(low[i], high[i], min(count * CHECKED_PER_RESULT, len(self.unit))) for i in range(len(queries))]

    def _widen(self, low: np.ndarray, high: np.ndarray, wanted: int) -> np.ndarray:
        collisions = np.zeros(len(self.unit), np.int64)
        for step in range(1, low.shape[1]):
            added = [part for order, a, b, c, d in zip(self._order, low[:, step], low[:, step - 1], high[:, step - 1], high[:, step])
                     for part in (order[a:b], order[c:d])]
            collisions += np.bincount(np.concatenate(added), minlength=len(collisions))
            found = np.flatnonzero(collisions >= COLLISION_SHARE * HASHES)
            if len(found) >= wanted:
                return found
        return np.arange(len(collisions))  # windows of the last width miss next to nothing: check all


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_block(count: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(vectors) and len(queries):
            ids = vectors["vec_id"].to_numpy()
            values = np.stack(vectors["vector"].to_list()).astype(np.float64)
            asked = np.stack(queries["vector"].to_list()).astype(np.float64)
            norms = np.sqrt((values * values).sum(axis=1))
            places = SortedProjections(values).search(asked, count + 1)
            for query_id, query, found in zip(queries["vec_id"].tolist(), asked, places, strict=True):
                found = found[ids[found] != query_id]
                scores = (values[found] * query).sum(axis=1) / (norms[found] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[found], -scores))[:count]
                results.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors found for every query: query_id, rank, vec_id, score.

    Takes vec_id and embedding and ignores other columns; ``is_query`` picks the
    rows to search for.  The score is the cosine of the original vectors, ties go
    to the smaller vec_id, and a query without other vectors has no row.
    Vectors without a direction or an id take no part; vectors of different
    lengths never meet.

    Of equal vectors only the first few by id can be among the nearest, so the
    others are left out of the index before the search.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("length"), is_query.alias("asked"))
    first = Window.partitionBy("vector").orderBy("vec_id")
    indexed = materialize(rows.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= count + 1).drop("copy", "asked"))
    queries = rows.where("asked").drop("asked")
    blocks = -(-max(indexed.count(), 1) // BLOCK_VECTORS)
    query_blocks = -(-max(queries.count(), 1) // BLOCK_QUERIES)

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    keys = ["length", "block", "query_block"]
    left = indexed.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _search_block(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
