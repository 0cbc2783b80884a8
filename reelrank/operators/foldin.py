"""Factors of new users from their own ratings, with the movie factors of a trained model left as they are.

A user's vector x is the non-negative one that minimises

    sum over the user's n ratings of (r_m - x . y_m)^2  +  reg * n * |x|^2,

the step that an ALS fit takes for a user.  All it needs of the ratings are sums of
products of factors, which Spark adds up per user; only these sums, 65 numbers at
rank 10, reach the solver, however many movies a user rated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.als import RANK, REG
from reelrank.operators.factors import usable


def non_negative_solutions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row the x >= 0 that minimises x.A.x / 2 - b.x; the matrices A must be positive definite.

    Entries are guessed to be positive or zero, and the positive ones solved for.
    Wrong guesses are turned, all at once while their number falls within a few
    tries, else only the last one, which ends after finitely many steps.
    """
    rows, width = b.shape
    positive = np.ones((rows, width), bool)
    fewest, tries = np.full(rows, width + 1), np.full(rows, 3)
    x, open_rows = np.zeros((rows, width)), np.arange(rows)
    slack = 1e-10 * np.abs(b).max(axis=1, initial=0.0)
    while len(open_rows):
        chosen, own, goal = positive[open_rows], a[open_rows], b[open_rows]
        system = np.where(chosen[:, :, None] & chosen[:, None, :], own, np.eye(width))
        found = np.linalg.solve(system, np.where(chosen, goal, 0.0)[:, :, None])[:, :, 0]
        slope = np.einsum("nij,nj->ni", own, found) - goal
        largest = np.abs(found).max(axis=1, initial=0.0)
        wrong = np.where(chosen, found < -1e-12 * largest[:, None], slope < -slack[open_rows, None])
        count = wrong.sum(axis=1)
        x[open_rows] = np.maximum(found, 0.0)

        better = count < fewest[open_rows]
        tries[open_rows] = np.where(better, 3, tries[open_rows] - 1)
        fewest[open_rows] = np.minimum(count, fewest[open_rows])
        last = np.arange(width) == (width - 1 - np.argmax(wrong[:, ::-1], axis=1))[:, None]
        positive[open_rows] = chosen ^ (wrong & (last | (tries[open_rows] >= 0)[:, None]))
        open_rows = open_rows[count > 0]
    return x


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg: float = REG, rank: int = RANK) -> DataFrame:
    """``(user_id, features)`` of every user who rated a movie with factors.

    Takes one rating per user and movie; ratings of movies without factors don't
    count, and a user's result depends on that user's ratings alone.
    """
    factors = usable(item_factors, "movie_id")
    rated = ratings.join(factors, "movie_id").select("user_id", F.col("rating").cast("double").alias("rating"), F.col("features").cast("array<double>").alias("y"))
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(F.col("y")[i] * F.col("y")[j]) for i, j in pairs)).alias("products"),
        F.array(*(F.sum(F.col("rating") * F.col("y")[i]) for i in range(rank))).alias("goal"))

    @F.pandas_udf("array<double>")
    def solved(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        upper = tuple(np.array(pairs).T)
        for n, products, goal in batches:
            a = np.zeros((len(n), rank, rank))
            a[:, *upper] = np.stack(products.to_list())
            a[:, *upper[::-1]] = np.stack(products.to_list())
            a += reg * n.to_numpy(float)[:, None, None] * np.eye(rank)
            yield pd.Series(list(non_negative_solutions(a, np.stack(goal.to_list()))))

    return sums.select("user_id", solved("n", "products", "goal").alias("features"))
