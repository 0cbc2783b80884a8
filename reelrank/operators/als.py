"""Collaborative filtering with MLlib's alternating least squares.

The model minimises, over non-negative factors x_u and y_m of rank r,

    sum over ratings of (r_um - x_u . y_m)^2
      + reg * (sum_u n_u |x_u|^2 + sum_m n_m |y_m|^2)

with n_u and n_m the users' and movies' rating counts (ALS-WR); there are no
bias terms.  A fixed seed and fixed block counts make reruns agree.

With implicit feedback the model learns from who watched what: it minimises,
over all combinations of a user and a movie,

    sum of c_um * (p_um - x_u . y_m)^2  +  the same penalty,

where watched pairs have p = 1 and c = 1 + alpha, all others p = 0 and c = 1.

MLlib takes 32-bit ids.  Users and movies are therefore numbered in the order of
their ids before the fit and get their own ids back afterwards, so any bigint id
will do, and only the order of the ids, not their size, can affect the factors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.factors import FactorModel, flatten_recommendations, nested_recommendations
from reelrank.operators.ranking import global_rank
from reelrank.operators.topk import top_k_by_dot
from reelrank.session import checkpoint_dir, materialize

RANK = 10
MAX_ITER = 10
REG = 0.1
SEED = 42
BLOCKS = 10  # the fewest user and movie blocks
RATINGS_PER_BLOCK = 2_000_000
CHECKPOINT_EVERY = 2  # iterations; MLlib then deletes the shuffle files behind the checkpoint


def block_count(n_ratings: int) -> int:
    """Blocks for ``n_ratings`` train rows: at least 10, about 2 million ratings each.

    A function of the data only, so reruns on the same data use the same
    blocks (and agree) whatever the cluster size, while large inputs spread
    over many tasks.
    """
    return max(BLOCKS, math.ceil(n_ratings / RATINGS_PER_BLOCK))


@dataclass(frozen=True)
class FittedALS:
    """A fitted MLlib model with the numbers that stand for ids in it: ``side`` ('user' or 'movie'), ``id``, ``number``."""

    model: ALSModel
    numbers: DataFrame

    def _ids(self, side: str) -> DataFrame:
        return self.numbers.where(F.col("side") == side).select("number", F.col("id").alias(f"{side}_id"))

    def factors(self, side: str) -> DataFrame:
        """``(<side>_id, features)`` with the ids that the ratings had."""
        fitted = self.model.userFactors if side == "user" else self.model.itemFactors
        return fitted.withColumnRenamed("id", "number").join(self._ids(side), "number").select(f"{side}_id", "features")

    def audiences(self, k: int) -> DataFrame:
        """The ``k`` users with the highest predicted rating of every movie, as ``(movie_id, user_id)`` rows; ties by user_id.

        Movies take the users' place in the blocked scorer, which keeps ``k`` users per
        movie and block; its lists are then flattened.
        """
        best = top_k_by_dot(self.factors("movie"), self.factors("user"), k, user_col="movie_id", item_col="user_id")
        lists = nested_recommendations(best, item="user_id", key="movie_id")
        return flatten_recommendations(lists, item="user_id", key="movie_id").select("movie_id", "user_id")


def id_numbers(train: DataFrame) -> DataFrame:
    """Numbers from 1 for all movies, then all users of ``train``, in the order of their ids: side, id, number."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").cast("bigint").alias("id")) for side in ("movie", "user")))
    ids = train.select(F.explode(sides).alias("e")).select("e.*").distinct()
    return materialize(global_rank(ids, [F.col("side"), F.col("id")], "number"))


def fit_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG,
            nonnegative: bool = True, seed: int = SEED, user_blocks: int | None = None,
            item_blocks: int | None = None, implicit: bool = False, alpha: float = 1.0) -> FittedALS:
    """Fit ALS on ``(user_id, movie_id, rating)`` rows (an eager job).

    With ``implicit`` every row means that the user watched the movie; ratings
    are ignored and the column may be missing.  Block counts default to
    ``block_count`` of the train size.  With a checkpoint folder configured,
    MLlib checkpoints the factor RDDs every ``CHECKPOINT_EVERY`` iterations,
    which bounds their lineage and the shuffle files on disk.
    """
    checkpoint_dir(train.sparkSession)
    if user_blocks is None or item_blocks is None:
        blocks = block_count(train.count())
        user_blocks = user_blocks or blocks
        item_blocks = item_blocks or blocks
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, nonnegative=nonnegative, implicitPrefs=implicit, alpha=alpha,
        seed=seed, numUserBlocks=user_blocks, numItemBlocks=item_blocks,
        userCol="user_id", itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop",
        checkpointInterval=CHECKPOINT_EVERY,
    )
    numbers = id_numbers(train)
    rating = F.lit(1.0) if implicit else F.col("rating")
    rows = train.select("user_id", "movie_id", rating.cast("float").alias("rating"))
    for side in ("movie", "user"):
        column = f"{side}_id"
        own = numbers.where(F.col("side") == side).select(F.col("id").alias(column), F.col("number").alias(f"{side}_number"))
        rows = rows.join(own, column)
    rows = rows.select(F.col("user_number").alias("user_id"), F.col("movie_number").alias("movie_id"), "rating")
    return FittedALS(als.fit(rows), numbers)


def factor_model(fitted: FittedALS) -> FactorModel:
    """The fitted factors as a ``FactorModel`` with the ids of the ratings."""
    return FactorModel(fitted.factors("user"), fitted.factors("movie"))


def factor_rows(model: FactorModel) -> DataFrame:
    """User and movie factors stacked as ``(side, id, features)`` rows."""
    users = model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    items = model.items.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")
    return users.unionByName(items)
