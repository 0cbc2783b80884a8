"""Item-to-item similarity over the whole catalogue: exact blocked top-k and an approximate search.

Exact: the catalogue's unit TF-IDF vectors are cut into blocks by a hash of
the movie id; every pair of blocks i <= j meets in one cogroup task that
builds the two dense block matrices (num_features wide), multiplies them
once and keeps each movie's best k on both sides (cosine is symmetric).  No pair is ever emitted as a row, and memory per
task is two blocks and one block-by-block score matrix.  A
``WindowGroupLimit`` merge then picks each movie's best k over all blocks.

Above a similarity: an inverted index with bounds finds all pairs that reach a
given cosine and multiplies only a small part of the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_within
from reelrank.operators.topk import _best_above, _select_top, scoring_tasks
from reelrank.session import materialize

BLOCK = 2000
SIM_DECIMALS = 6


def _dense(frame: pd.DataFrame, width: int) -> np.ndarray:
    rows = len(frame)
    out = np.zeros((rows, width), dtype=np.float64)
    lens = frame["buckets"].map(len).to_numpy()
    if rows and lens.sum():
        r = np.repeat(np.arange(rows), lens)
        c = np.concatenate([np.asarray(b, dtype=np.int64) for b in frame["buckets"] if len(b)])
        v = np.concatenate([np.asarray(w, dtype=np.float64) for w in frame["weights"] if len(w)])
        np.add.at(out, (r, c), v)
    return out


def _half_up(scores: np.ndarray, decimals: int) -> np.ndarray:
    scale = 10.0 ** decimals
    return np.floor(scores * scale + 0.5) / scale


def _top_rows(scores: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int, same_block: bool) -> pd.DataFrame:
    """Each row's k best columns (rounded scores, then lower column id); a movie never lists itself."""
    key = _half_up(scores, SIM_DECIMALS)
    if same_block:
        pos = np.searchsorted(col_ids, row_ids)
        inside = pos < len(col_ids)
        rows = np.nonzero(inside)[0]
        hit = rows[col_ids[pos[inside]] == row_ids[inside]]
        key[hit, pos[hit]] = -np.inf
    r, c, _ = _select_top(key, k)
    return pd.DataFrame({"movie_id": row_ids[r], "similar_id": col_ids[c], "similarity": scores[r, c]})


def _block_scorer(k: int, width: int):
    """Score one (block i, block j) pair with i <= j and list neighbours for both blocks.

    Cosine is symmetric, so the product of blocks i and j serves the rows of
    i (against j) and, transposed, the rows of j (against i): every pair of
    blocks is multiplied once.
    """
    def score(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"movie_id": pd.Series([], dtype="int64"), "similar_id": pd.Series([], dtype="int64"),
                              "similarity": pd.Series([], dtype="float64")})
        if left.empty or right.empty:
            return empty
        same = int(key[0]) == int(key[1])
        right = right.rename(columns={"r_movie_id": "movie_id", "r_buckets": "buckets", "r_weights": "weights"})
        left = left.sort_values("movie_id", kind="stable").reset_index(drop=True)
        right = right.sort_values("movie_id", kind="stable").reset_index(drop=True)
        lids = left["movie_id"].to_numpy(dtype=np.int64)
        rids = right["movie_id"].to_numpy(dtype=np.int64)
        product = _dense(left, width) @ _dense(right, width).T
        out = [_top_rows(product, lids, rids, k, same)]
        if not same:
            out.append(_top_rows(np.ascontiguousarray(product.T), rids, lids, k, False))
        return pd.concat(out, ignore_index=True)

    return score


def all_items_top_k(unit: DataFrame, k: int = 10, num_features: int = 1000, block: int = BLOCK,
                    seeds: DataFrame | None = None) -> DataFrame:
    """Each movie's k most similar other movies ``(movie_id, rank, similar_id, similarity)``.

    ``unit`` holds ``(movie_id, buckets, weights)`` unit vectors.  Ranks
    order by similarity rounded to 6 decimals, then similar_id; zero
    similarities fill the list when fewer than k are non-zero.  With
    ``seeds`` (a ``movie_id`` column) only those movies get lists.

    Without seeds only block pairs i <= j are formed and each serves both
    directions; with seeds every (seed block, block) pair is scored for the
    seeds only.
    """
    vectors = unit.select("movie_id", "buckets", "weights")
    n = vectors.count()
    blocks = max(1, math.ceil(n / block))
    bucket = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    # The right side gets its own column names: a cogroup of two frames of one
    # source otherwise loses the right side's value columns.
    right = vectors.select(F.col("movie_id").alias("r_movie_id"), F.col("buckets").alias("r_buckets"),
                           F.col("weights").alias("r_weights"),
                           F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int").alias("_rb"))
    if seeds is None:
        left = vectors.withColumn("_lb", bucket).withColumn(
            "_rb", F.explode(F.sequence(F.col("_lb"), F.lit(blocks - 1).cast("int"))))
        right = right.withColumn("_lb", F.explode(F.sequence(F.lit(0).cast("int"), F.col("_rb"))))
        scorer = _block_scorer(k, num_features)
    else:
        queries = vectors.join(seeds.select("movie_id").distinct(), "movie_id", "left_semi")
        left = queries.withColumn("_lb", F.lit(0).cast("int")).withColumn(
            "_rb", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))
        right = right.withColumn("_lb", F.lit(0).cast("int"))
        scorer = _one_way_scorer(k, num_features)
    tasks = scoring_tasks(unit.sparkSession, blocks if seeds is not None else blocks * (blocks + 1) // 2)
    partial = (
        left.repartition(tasks, "_lb", "_rb").groupBy("_lb", "_rb")
        .cogroup(right.repartition(tasks, "_lb", "_rb").groupBy("_lb", "_rb"))
        .applyInPandas(scorer, "movie_id bigint, similar_id bigint, similarity double")
    )
    order = [F.round("similarity", SIM_DECIMALS).desc(), F.col("similar_id").asc()]
    return rank_within(partial, ["movie_id"], order, k).select("movie_id", "rank", "similar_id", "similarity")


def _one_way_scorer(k: int, width: int):
    """Neighbours of the left rows only (used when only some movies need lists)."""
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"movie_id": pd.Series([], dtype="int64"), "similar_id": pd.Series([], dtype="int64"),
                              "similarity": pd.Series([], dtype="float64")})
        if left.empty or right.empty:
            return empty
        right = right.rename(columns={"r_movie_id": "movie_id", "r_buckets": "buckets", "r_weights": "weights"})
        right = right.sort_values("movie_id", kind="stable").reset_index(drop=True)
        lids = left["movie_id"].to_numpy(dtype=np.int64)
        rids = right["movie_id"].to_numpy(dtype=np.int64)
        return _top_rows(_dense(left, width) @ _dense(right, width).T, lids, rids, k, True)

    return score


# -- search above a similarity ---------------------------------------------------------

CLOSE = 0.5
#: Allowance for rounding in the bounds.
SLACK = 1e-9


def exact_pair_similarity(pairs: DataFrame, unit: DataFrame) -> DataFrame:
    """Exact cosine of ``(movie_id, similar_id)`` pairs from their unit vectors (array dot, JVM-side)."""
    a = unit.select("movie_id", F.col("buckets").alias("_ab"), F.col("weights").alias("_aw"))
    # The maps are built before the join: once for each movie, not for each pair or bucket.
    b = unit.select(F.col("movie_id").alias("similar_id"), F.map_from_arrays("buckets", "weights").alias("_bm"))
    joined = pairs.join(a, "movie_id").join(b, "similar_id")
    products = F.zip_with("_ab", "_aw", lambda bk, w: w * F.coalesce(F.try_element_at(F.col("_bm"), bk), F.lit(0.0)))
    return joined.select("movie_id", "similar_id",
                         F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("similarity"))


def _index(unit: DataFrame, least: float) -> DataFrame:
    """``(bucket, movie_id)`` entries in which every two vectors with a cosine of ``least`` or more meet.

    Each vector's buckets are put in one order, rare buckets first.  From the first
    bucket that two vectors share, their cosine is at most the product of the lengths
    of what follows, so a vector's frequent last buckets, too short to reach ``least``,
    are left out.
    """
    entries = unit.select("movie_id", F.inline(F.arrays_zip(F.col("buckets").alias("bucket"), F.col("weights").alias("weight")))).where("weight > 0")
    holders = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("holders"))
    onwards = Window.partitionBy("movie_id").orderBy("holders", "bucket").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum(F.col("weight") * F.col("weight")).over(onwards)
    return entries.join(holders, "bucket").withColumn("left", left).where(F.sqrt("left") >= least - SLACK).select("bucket", "movie_id")


def _close_in_bucket(k: int, width: int, least: float):
    """Multiply the vectors of one bucket, or of two parts of it, and keep each one's best ``k`` that reach ``least``."""
    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("movie_id", kind="stable")
        sides = [rows[rows["part"] == part] for part in sorted({int(key[1]), int(key[2])})]
        ids = [side["movie_id"].to_numpy(dtype=np.int64) for side in sides]
        dense = [_dense(side, width) for side in sides]
        product = dense[0] @ dense[-1].T
        if len(sides) == 1:
            np.fill_diagonal(product, -np.inf)
        found = []
        for scores, own, others in ((product, ids[0], ids[-1]), (product.T, ids[-1], ids[0]))[:len(sides)]:
            r, c, _ = _best_above(scores, np.full(len(own), least - SLACK), k, SIM_DECIMALS)
            found.append(pd.DataFrame({"movie_id": own[r], "similar_id": others[c]}))
        return pd.concat(found, ignore_index=True)

    return score


def close_pair_candidates(unit: DataFrame, least: float = CLOSE, k: int = 10, num_features: int = 1000,
                          block: int = BLOCK) -> DataFrame:
    """Pairs ``(movie_id, similar_id)`` that hold each movie's ``k`` nearest with a cosine of ``least`` or more.

    Only vectors that meet in a bucket of the index are multiplied, all of a bucket at
    once.  A bucket with more than ``block`` vectors is cut into parts, and every two
    parts meet in a group of their own.
    """
    index = materialize(_index(unit, least))
    parts = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("movie_id"), F.col("parts")).cast("int")).select(
        "bucket", "movie_id", "part", other.alias("other"))
    members = members.join(unit.select("movie_id", "buckets", "weights"), "movie_id").select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "movie_id", "buckets", "weights")
    groups = ["bucket", "low", "high"]
    met = members.repartition(scoring_tasks(unit.sparkSession, num_features), *groups).groupBy(*groups)
    return met.applyInPandas(_close_in_bucket(k, num_features, least), "movie_id bigint, similar_id bigint").distinct()


def close_items_top_k(unit: DataFrame, k: int = 10, least: float = CLOSE) -> DataFrame:
    """Each movie's ``k`` most similar others among those with a cosine of ``least`` or more.

    No such neighbour is missed, and reported similarities are exact.
    """
    vectors = materialize(unit.select("movie_id", "buckets", "weights"))
    scored = exact_pair_similarity(close_pair_candidates(vectors, least, k), vectors)
    order = [F.round("similarity", SIM_DECIMALS).desc(), F.col("similar_id").asc()]
    return rank_within(scored.where(F.col("similarity") >= least - SLACK), ["movie_id"], order, k).select(
        "movie_id", "rank", "similar_id", "similarity")
