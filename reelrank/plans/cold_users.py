"""Recommendations for users whom the published factors do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import normalised_genres
from reelrank.operators.cleaning import clean_ratings, latest_movies
from reelrank.operators.ranking import rank_within
from reelrank.session import materialize

LIKED_RATING = 4.0


def users_without_factors(ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Every known user id that has no factor vector."""
    known = ratings.select("user_id").union(user_factors.select("user_id")).where("user_id IS NOT NULL").distinct()
    return known.join(user_factors.where("features IS NOT NULL").select("user_id"), "user_id", "left_anti")


def cold_user_genre_recommendations(ratings: DataFrame, movies: DataFrame, user_factors: DataFrame, k: int = 5) -> DataFrame:
    """The k most-rated movies of the genres a user rated highly, then the most-rated others.

    Only the k best movies of each genre can be among a user's k best of liked
    genres.  A user short of those has fewer than k liked candidates, so the 2k
    most-rated movies overall hold enough others.  Each user therefore meets a
    few short lists, never the catalogue.
    """
    clean = materialize(clean_ratings(ratings))
    catalogue = latest_movies(movies).select("movie_id", "title", "genres", normalised_genres().alias("kinds"))
    counted = materialize(clean.groupBy("movie_id").agg(F.count("*").alias("ratings")).join(catalogue, "movie_id"))
    order = [F.desc("ratings"), F.asc("movie_id")]
    by_genre = rank_within(counted.select("movie_id", "ratings", F.explode("kinds").alias("genre")), ["genre"], order, k)

    cold = users_without_factors(ratings, user_factors)
    liked = clean.where(F.col("rating") >= LIKED_RATING).join(cold, "user_id", "left_semi").join(
        catalogue.select("movie_id", F.explode("kinds").alias("genre")), "movie_id").select("user_id", "genre").distinct()
    best_liked = liked.join(by_genre, "genre").select("user_id", "movie_id").distinct().withColumn("liked_genre", F.lit(True))

    top = counted.orderBy(*order).limit(2 * k)
    shortlist = top.agg(F.collect_list("movie_id")).scalar()
    others = cold.select("user_id", F.explode(shortlist).alias("movie_id")).join(top.select("movie_id", F.explode_outer("kinds").alias("genre")), "movie_id")
    flagged = others.join(liked.withColumn("liked", F.lit(True)), ["user_id", "genre"], "left").groupBy("user_id", "movie_id").agg(
        F.coalesce(F.max("liked"), F.lit(False)).alias("liked_genre"))
    offered = best_liked.unionByName(flagged).distinct().join(counted.drop("kinds"), "movie_id")
    ranked = rank_within(offered, ["user_id"], [F.desc("liked_genre"), *order], k)
    return ranked.select("user_id", "rank", "movie_id", "title", "genres", "ratings", "liked_genre")
