"""Exact top-k of user x movie dot products without a cross join.

Scoring every user against every movie is a dense product; emitting all
pairs and ranking them in SQL would shuffle users x movies rows.  Instead
both sides are cut into blocks: every (user block, movie block) pair meets
in one cogroup task that scores the block with one matrix product and keeps
only each user's best k.  With one movie block that is already the answer;
with several, the block of the longest movie vectors comes first.  A score is
at most the product of both lengths, so most users have their k best after it;
only the others meet the remaining blocks, and a ``WindowGroupLimit`` merge
picks the best k of the per-block lists.

Shuffle volume is users + movies x user_blocks rows, and unsettled users x
movie_blocks; task memory is one user block, one movie block and a bounded
scoring chunk.
Ties are broken by the movie id, ascending, exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import squared_norm
from reelrank.operators.ranking import global_rank, rank_within
from reelrank.session import materialize, shuffle_partitions

ITEMS_PER_BLOCK = 100000
USERS_PER_BLOCK = 100000
SCORE_CELLS = 4_000_000  # scores held at once in one task (32 MB of doubles)


def _select_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and 0-based rank of each row's k best finite scores, ties by lower column."""
    n, m = scores.shape
    kk = min(k, m)
    if kk <= 0 or n == 0:
        e = np.empty(0, dtype=np.int64)
        return e, e, e
    if kk < m:
        threshold = np.partition(scores, m - kk, axis=1)[:, m - kk]
        cand = scores >= threshold[:, None]
    else:
        cand = np.ones_like(scores, dtype=bool)
    cand &= np.isfinite(scores)
    rows, cols = np.nonzero(cand)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols = rows[order], cols[order]
    # position of each candidate inside its row
    starts = np.searchsorted(rows, np.arange(n))
    pos = np.arange(len(rows)) - starts[rows]
    keep = pos < kk
    return rows[keep], cols[keep], pos[keep]


def _mask_seen(scores: np.ndarray, seen_lists, ids: np.ndarray) -> None:
    """Set the score of every (row, seen movie) cell to -inf, vectorised over the chunk."""
    lens = np.array([0 if v is None else len(v) for v in seen_lists], dtype=np.int64)
    if lens.sum() == 0:
        return
    flat = np.concatenate([np.asarray(v, dtype=np.int64) for v in seen_lists if v is not None and len(v)])
    rows = np.repeat(np.arange(len(seen_lists)), lens)
    pos = np.searchsorted(ids, flat)
    inside = pos < len(ids)
    rows, pos, flat = rows[inside], pos[inside], flat[inside]
    match = ids[pos] == flat
    scores[rows[match], pos[match]] = -np.inf


def _lowest_score(scores: np.ndarray, k: int, slack: float) -> np.ndarray:
    """A score that each row's k best reach, less ``slack`` and rounding; the lowest number for rows with fewer scores."""
    kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    return np.maximum(kth - slack - 1e-9 * np.abs(kth), np.finfo(np.float64).min)


def _first_scored(longest: np.ndarray, k: int) -> np.ndarray:
    """The longest movie vectors, whose k-th best score is a bound for all others."""
    return np.sort(longest[: max(256, 4 * k, len(longest) // 32)])


def _depth_needed(users: np.ndarray, items: np.ndarray, longest: np.ndarray, k: int, slack: float,
                  lowest: np.ndarray | None = None) -> np.ndarray:
    """How many of the longest movie vectors can hold each user's k best.

    A score is at most the product of both lengths.  The ``lowest`` score that
    the k best reach therefore rules out all movies that are too short for it,
    whatever their direction.
    """
    first = _first_scored(longest, k)
    if lowest is None:
        lowest = _lowest_score(users @ items[first].T, min(k, len(first)), slack)
    reach = np.linalg.norm(users, axis=1)
    shortest = np.where(lowest > 0, lowest / np.maximum(reach, 1e-300), 0.0) * (1 - 1e-9)
    lengths = np.linalg.norm(items[longest], axis=1)
    return np.maximum(np.searchsorted(-lengths, -shortest, side="right"), len(first))


def _best_above(scores: np.ndarray, lowest: np.ndarray, k: int, decimals: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and 0-based rank of each row's k best scores, all of which reach ``lowest``; ties by lower column.

    Scores may be compared rounded half up, so engine noise never reorders ties.
    """
    rows, cols = np.nonzero(scores >= lowest[:, None])
    key = scores[rows, cols]
    if decimals is not None:
        key = np.floor(key * 10.0 ** decimals + 0.5) / 10.0 ** decimals
    order = np.lexsort((cols, -key, rows))
    rows, cols = rows[order], cols[order]
    pos = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(scores)))[rows]
    keep = pos < k
    return rows[keep], cols[keep], pos[keep]


def _without_direction(uids: np.ndarray, seen, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User, movie and 0-based rank for users with a zero vector: all scores are 0, so the smallest unseen ``ids`` win."""
    found = []
    for row in range(len(uids)):
        watched = [] if seen is None or seen[row] is None else seen[row]
        near = ids[: k + len(watched)]
        found.append(near[~np.isin(near, watched)][:k])
    counts = [len(f) for f in found]
    ranks = np.concatenate([np.arange(n) for n in counts])
    return np.repeat(uids, counts), np.concatenate(found), ranks


def _score_blocks(k: int, user_col: str, item_col: str, with_seen: bool, decimals: int | None = None):
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({user_col: pd.Series([], dtype="int64"), item_col: pd.Series([], dtype="int64"),
                              "score": pd.Series([], dtype="float64"), "rank": pd.Series([], dtype="int32")})
        if left.empty or right.empty or k <= 0:
            return empty
        right = right.sort_values("_r_id", kind="stable")
        ids = right["_r_id"].to_numpy(dtype=np.int64)
        items = np.stack(right["_r_features"].to_numpy()).astype(np.float64)
        users = np.stack(left["features"].to_numpy()).astype(np.float64)
        uids = left[user_col].to_numpy(dtype=np.int64)
        seen = left["_seen"].to_numpy() if with_seen else None
        floor = left["_floor"].to_numpy(dtype=np.float64)
        out = []
        zero = ~users.any(axis=1)
        if zero.any():
            who, what, pos = _without_direction(uids[zero], None if seen is None else seen[zero], ids, k)
            out.append(pd.DataFrame({user_col: who, item_col: what, "score": 0.0, "rank": (pos + 1).astype(np.int32)}))
            users, uids, floor = users[~zero], uids[~zero], floor[~zero]
            seen = None if seen is None else seen[~zero]
            if not len(uids):
                return out[0]
        slack = 0.0 if decimals is None else 10.0 ** -decimals
        longest = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")

        def scores(part: slice, near: np.ndarray) -> np.ndarray:
            found = users[part] @ items[near].T
            if seen is not None:
                _mask_seen(found, seen[part], ids[near])
            return found

        first = _first_scored(longest, k)
        kk = min(k, len(first))
        step = max(1, SCORE_CELLS // len(first))
        lowest = np.concatenate([_lowest_score(scores(slice(i, i + step), first), kk, slack) for i in range(0, len(uids), step)])
        lowest = np.maximum(lowest, floor)
        depth = _depth_needed(users, items, longest, k, slack, lowest)
        # Users that need few movies come first, so whole chunks stay short.
        order = np.argsort(depth, kind="stable")
        users, uids, depth, lowest = users[order], uids[order], depth[order], lowest[order]
        seen = None if seen is None else seen[order]
        start = 0
        while start < len(uids):
            stop = min(len(uids), start + max(1, SCORE_CELLS // int(depth[start])))
            stop = min(stop, start + max(1, SCORE_CELLS // int(depth[stop - 1])))
            # In id order, as ties go to the smaller id.
            near = np.sort(longest[: depth[stop - 1]])
            s = scores(slice(start, stop), near)
            bound = lowest[start:stop]
            unbounded = bound == np.finfo(np.float64).min
            if unbounded.any():
                bound[unbounded] = _lowest_score(s[unbounded], min(k, len(near)), slack)
            rows, cols, pos = _best_above(s, bound, k, decimals)
            out.append(pd.DataFrame({
                user_col: uids[start + rows], item_col: ids[near[cols]],
                "score": s[rows, cols], "rank": (pos + 1).astype(np.int32),
            }))
            start = stop
        return pd.concat(out, ignore_index=True) if out else empty

    return score


def widest(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def scoring_tasks(spark: SparkSession, blocks: int) -> int:
    """Number of tasks for so many pairs of blocks.

    Scoring takes long for the few bytes it reads, so adaptive execution would
    merge it into too few tasks; an explicit count stays.  Twice the number of
    pairs leaves few of them sharing a task.
    """
    return min(2 * blocks, 10 * widest(spark))


def pairs_of_blocks(n_users: int, n_items: int, cores: int, items_per_block: int = ITEMS_PER_BLOCK,
                    users_per_block: int = USERS_PER_BLOCK) -> tuple[int, int]:
    """Numbers of user and movie blocks: as few as their sizes allow with a pair of blocks for every core."""
    item_blocks = max(1, math.ceil(n_items / items_per_block))
    user_blocks = max(math.ceil(cores / item_blocks), math.ceil(n_users / users_per_block))
    return max(1, min(user_blocks, n_users)), item_blocks


def top_k_by_dot(users: DataFrame, items: DataFrame, k: int, *, user_col: str = "user_id",
                 item_col: str = "movie_id", seen: DataFrame | None = None,
                 items_per_block: int = ITEMS_PER_BLOCK, users_per_block: int = USERS_PER_BLOCK,
                 decimals: int | None = None) -> DataFrame:
    """Each user's k movies with the highest ``users.features . items.features``.

    ``users`` has ``(user_col, features)``, ``items`` ``(item_col, features)``,
    both with non-null equal-length arrays.  ``seen`` optionally lists
    ``(user_col, item_col)`` pairs to leave out *before* the cut.  Returns
    ``(user_col, rank, item_col, score)``, rank 1 = best, ties by item id.
    With ``decimals`` the order uses scores rounded to that many decimals.

    The block counts come from one count job over both factor tables (a
    planning step, not a row transfer).  Movie blocks hold at most
    ``items_per_block`` movies and user blocks at most ``users_per_block`` users.
    There are at least as many pairs of blocks as the cluster has cores, so every
    core scores; more blocks would only copy both sides more often.
    """
    spark = users.sparkSession
    users = users.select(user_col, "features")
    items = items.select(item_col, "features")
    sides = users.select(F.lit(0).alias("_side")).unionByName(items.select(F.lit(1).alias("_side")))
    counts = sides.agg(F.count(F.when(F.col("_side") == 0, 1)).alias("u"),
                       F.count(F.when(F.col("_side") == 1, 1)).alias("i")).first()
    n_users, n_items = counts["u"], counts["i"]
    user_blocks, item_blocks = pairs_of_blocks(n_users, n_items, widest(spark), items_per_block, users_per_block)
    shape = {"user_col": user_col, "item_col": item_col, "decimals": decimals}
    if item_blocks == 1:
        return _best_of_blocks(users, items, k, seen, user_blocks, item_blocks, **shape)
    placed = global_rank(items.withColumn("_length", _length()), [F.col("_length").desc(), F.col(item_col)], "_place")
    longest, others = (placed.where(side) for side in (F.col("_place") <= items_per_block, F.col("_place") > items_per_block))
    user_blocks, _ = pairs_of_blocks(n_users, items_per_block, widest(spark), items_per_block, users_per_block)
    best = materialize(_best_of_blocks(users, longest, k, seen, user_blocks, 1, **shape))
    unsettled = materialize(unsettled_users(users, best, k, others.agg(F.max("_length")).first()[0], user_col, decimals))
    n_unsettled = unsettled.count()
    if n_unsettled:
        blocks = pairs_of_blocks(n_unsettled, n_items - items_per_block, widest(spark), items_per_block, users_per_block)
        seen = None if seen is None else seen.join(unsettled.select(user_col), user_col, "left_semi")
        best = best.unionByName(_best_of_blocks(unsettled, others, k, seen, *blocks, **shape))
    score = F.col("score") if decimals is None else F.round("score", decimals)
    merged = rank_within(best.drop("rank"), [user_col], [score.desc(), F.col(item_col).asc()], k)
    return merged.select(user_col, "rank", item_col, "score")


def _length() -> Column:
    return F.sqrt(squared_norm("features"))


def unsettled_users(users: DataFrame, best: DataFrame, k: int, longest_left: float, user_col: str = "user_id",
                    decimals: int | None = None) -> DataFrame:
    """The ``users`` whose k best may include a vector that is not in ``best`` yet and at most ``longest_left`` long.

    ``_floor`` is the score that such a vector must reach.
    """
    slack = 0.0 if decimals is None else 10.0 ** -decimals
    reached = best.groupBy(user_col).agg(F.count(F.lit(1)).alias("_found"), F.min("score").alias("_kth"))
    floor = F.when(F.col("_found") >= k, F.col("_kth") - slack - 1e-9 * F.abs("_kth")).otherwise(F.lit(float("-inf")))
    return users.join(reached, user_col, "left").select(user_col, "features", floor.alias("_floor")).where(
        F.col("_floor") <= _length() * longest_left * (1 + 1e-9))


def _best_of_blocks(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None, user_blocks: int, item_blocks: int,
                    *, user_col: str, item_col: str, decimals: int | None) -> DataFrame:
    """The k best of every user in every block of ``items``, as far as they reach the user's ``_floor``, if there is one."""
    with_seen = seen is not None
    if "_floor" not in users.columns:
        users = users.withColumn("_floor", F.lit(float("-inf")))
    if with_seen:
        # A user's list holds distinct catalogue ids, so it is bounded by the catalogue size.
        lists = seen.select(user_col, item_col).groupBy(user_col).agg(F.collect_set(item_col).alias("_seen"))
        users = users.join(lists, user_col, "left")
    else:
        users = users.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    left = users.withColumn("_ub", F.pmod(F.xxhash64(user_col), F.lit(user_blocks)).cast("int")).withColumn(
        "_ib", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1).cast("int")))
    )
    # Distinct right-side names: a cogroup of two frames of one source otherwise
    # loses the right side's value columns.
    right = items.select(F.col(item_col).alias("_r_id"), F.col("features").alias("_r_features")).withColumn(
        "_ib", F.pmod(F.xxhash64("_r_id"), F.lit(item_blocks)).cast("int")).withColumn(
        "_ub", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1).cast("int"))))
    schema = f"{user_col} bigint, {item_col} bigint, score double, rank int"
    tasks = scoring_tasks(users.sparkSession, user_blocks * item_blocks)
    partial = (
        left.repartition(tasks, "_ub", "_ib").groupBy("_ub", "_ib")
        .cogroup(right.repartition(tasks, "_ub", "_ib").groupBy("_ub", "_ib"))
        .applyInPandas(_score_blocks(k, user_col, item_col, with_seen, decimals), schema)
    )
    return partial.select(user_col, "rank", item_col, "score")
