"""Why a movie was recommended: the most similar movie that the user rated highly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import CLEAN_RATINGS_SQL, MOVIES_LATEST_VERSION_SQL, clean_movies, clean_ratings, latest_movies
from reelrank.operators.similarity import SIM_DECIMALS
from reelrank.operators.tfidf import ContentModel, _content_sql
from reelrank.plans.fixed_model import _FACTOR_CTES, _top_sql
from reelrank.session import materialize

LIKED = 4.0


def similar_to_chosen(unit_long: DataFrame, chosen: DataFrame) -> DataFrame:
    """Similarity of the ``chosen`` movies to all others, where it rounds to more than 0: movie_id, other_id, similarity."""
    terms = unit_long.where("weight > 0")
    own = terms.join(chosen, "movie_id", "left_semi")
    others = terms.select(F.col("movie_id").alias("other_id"), "bucket", F.col("weight").alias("other_weight"))
    met = own.join(others, "bucket").where("movie_id != other_id")
    sums = met.groupBy("movie_id", "other_id").agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    return sums.where(F.round("similarity", SIM_DECIMALS) > 0)


def recommendation_reasons(recommended: DataFrame, ratings: DataFrame, movies: DataFrame, liked: float = LIKED) -> DataFrame:
    """Every recommendation with the other movie rated ``liked`` or more that is most similar to it.

    Takes rows of user_id, rank, movie_id and title.  Similarities are worked out
    once per pair of movies, not per user: each liked movie then only looks up its
    similarity to the user's few recommendations.  Equal similarities (to six
    decimals) go to the smaller id; without any, the reason is null.
    """
    recommended = materialize(recommended.select("user_id", "rank", "movie_id", "title"))
    content = ContentModel(clean_movies(movies))
    similar = similar_to_chosen(content.unit_long(), recommended.select("movie_id").distinct())
    likes = clean_ratings(ratings).where(F.col("rating") >= liked).select("user_id", F.col("movie_id").alias("other_id"))
    offered = recommended.select("user_id", "movie_id").join(likes, "user_id").join(similar, ["movie_id", "other_id"])
    first = F.struct((-F.round("similarity", SIM_DECIMALS)).alias("order"), "other_id", "similarity")
    best = offered.groupBy("user_id", "movie_id").agg(F.min(first).alias("reason")).select("user_id", "movie_id", "reason.other_id", "reason.similarity")
    titles = latest_movies(movies).select(F.col("movie_id").alias("other_id"), F.col("title").alias("reason_title"))
    return recommended.join(best, ["user_id", "movie_id"], "left").join(titles, "other_id", "left").select(
        "user_id", "rank", "movie_id", "title", F.col("other_id").alias("reason_movie_id"), "reason_title", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


RECOMMENDATION_REASONS_SQL = _content_sql(
    """SELECT t.user_id, t.rank, t.movie_id, m.title, b.liked_id AS reason_movie_id, r.title AS reason_title,
       coalesce(b.similarity, 0.0) AS similarity
FROM top t LEFT JOIN best b USING (user_id, movie_id) LEFT JOIN latest m USING (movie_id)
LEFT JOIN latest r ON r.movie_id = b.liked_id""",
    before=_FACTOR_CTES,
    after=f"""
latest AS ({MOVIES_LATEST_VERSION_SQL}),
top AS ({_top_sql(5)}),
likes AS (SELECT user_id, movie_id AS liked_id FROM ({CLEAN_RATINGS_SQL}) WHERE rating >= 4.0),
pairs AS (SELECT DISTINCT t.movie_id, l.liked_id FROM top t JOIN likes l USING (user_id) WHERE t.movie_id <> l.liked_id),
sims AS (SELECT p.movie_id, p.liked_id, sum(a.weight * b.weight) AS similarity
         FROM pairs p JOIN unit a USING (movie_id) JOIN unit b ON b.movie_id = p.liked_id AND b.bucket = a.bucket
         GROUP BY p.movie_id, p.liked_id),
best AS (SELECT * FROM (
  SELECT t.user_id, t.movie_id, s.liked_id, s.similarity,
         row_number() OVER (PARTITION BY t.user_id, t.movie_id ORDER BY round(s.similarity, 6) DESC, s.liked_id) AS place
  FROM top t JOIN likes l USING (user_id) JOIN sims s ON s.movie_id = t.movie_id AND s.liked_id = l.liked_id
  WHERE round(s.similarity, 6) > 0) WHERE place = 1)""",
)
