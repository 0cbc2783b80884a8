"""Personal recommendations for users who joined after the last training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.cleaning import clean_ratings
from reelrank.operators.factors import FactorModel, usable
from reelrank.operators.foldin import fold_in_users
from reelrank.plans.fixed_model import TOP_N, top_recommendations
from reelrank.session import materialize


def new_user_recommendations(ratings: DataFrame, movies: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_N) -> DataFrame:
    """The ``k`` best movies, with title and genres, of every rating user whom ``user_factors`` lacks.

    Users who rated no movie with factors get no rows.
    """
    new = clean_ratings(ratings).join(usable(user_factors, "user_id"), "user_id", "left_anti")
    users = materialize(fold_in_users(new, item_factors))
    return top_recommendations(FactorModel(users, item_factors), movies, k)
