"""Shared evaluation data: clean ratings, the key-hash split and relevant pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import cleaning
from reelrank.operators.metrics import relevant_pairs


class HoldoutData:
    """Clean ratings of a raw ratings table, split 80/20 by the stable key hash.

    The frames are lazy; callers that use them in several actions should
    ``materialize`` the one they reuse.
    """

    def __init__(self, ratings: DataFrame, train_share: int = 80, seed: int = 42,
                 threshold: float = 4.0):
        self.clean = cleaning.clean_ratings(ratings)
        self.labelled = cleaning.split_ratings(self.clean, train_share, seed)
        self.train, self.test = cleaning.train_test(self.labelled)
        # Clean ratings hold one row per pair, so the test pairs need no distinct.
        self.relevant = relevant_pairs(self.test, threshold, distinct=False)

    def train_users(self) -> DataFrame:
        return self.train.select("user_id").distinct()

    def warm_test(self) -> DataFrame:
        """Test rows whose user and movie both occur in train."""
        users = self.train.select("user_id").distinct()
        movies = self.train.select("movie_id").distinct()
        return self.test.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")

    def cold_test(self) -> DataFrame:
        """Test rows whose user or movie never occurs in train, with flags for each side."""
        users = self.train.select("user_id").distinct().withColumn("user_in_train", F.lit(True))
        movies = self.train.select("movie_id").distinct().withColumn("movie_in_train", F.lit(True))
        flagged = (
            self.test.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .fillna(False, subset=["user_in_train", "movie_in_train"])
        )
        return flagged.where(~(F.col("user_in_train") & F.col("movie_in_train"))).select(
            "user_id", "movie_id", "rating", "user_in_train", "movie_in_train"
        )
