"""Recommendations learned from who watched what, whatever the rating, and their comparison with popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.als import factor_model, fit_als
from reelrank.operators.cleaning import clean_ratings
from reelrank.operators.factors import FactorModel
from reelrank.operators.metrics import ranking_metrics
from reelrank.plans.fixed_model import TOP_N, top_recommendations
from reelrank.session import materialize


def implicit_recommendations(ratings: DataFrame, movies: DataFrame, k: int = TOP_N) -> DataFrame:
    """Each user's ``k`` best movies among those the user hasn't rated, with title, genres and score."""
    watched = materialize(clean_ratings(ratings).select("user_id", "movie_id"))
    model = factor_model(fit_als(watched, implicit=True))
    return top_recommendations(model, movies, k, seen=watched).withColumnRenamed("predicted_rating", "score")


def popularity_model(watched: DataFrame) -> FactorModel:
    """A model of rank 1 that scores every movie by its number of rows."""
    users = watched.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0)))
    movies = watched.groupBy("movie_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    return FactorModel(users, movies)


def recommended_by_method(train: DataFrame, k: int = TOP_N) -> DataFrame:
    """Each train user's ``k`` best movies without a train row, by both methods: method, user_id, movie_id.

    'implicit' is a fit on the watched pairs, 'popularity' the number of train rows.
    """
    watched = materialize(train.select("user_id", "movie_id"))
    popular = popularity_model(watched)
    models = {"implicit": popular if watched.isEmpty() else factor_model(fit_als(watched, implicit=True)), "popularity": popular}
    first, second = (model.recommend(k, seen=watched).select(F.lit(name).alias("method"), "user_id", "movie_id") for name, model in models.items())
    return materialize(first.unionByName(second))


def ranking_comparison(recommended: DataFrame, relevant: DataFrame) -> DataFrame:
    """Precision, recall, F1 and counts of both methods; ``relevant`` has distinct pairs."""
    first, second = (
        ranking_metrics(recommended.where(F.col("method") == name), relevant).select(F.lit(name).alias("method"), "*")
        for name in ("implicit", "popularity"))
    return first.unionByName(second)
