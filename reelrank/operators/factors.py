"""Factor tables: scoring known pairs and recommending with a factor model.

A factor model is two tables, ``(user_id, features)`` and
``(movie_id, features)``, with one float array per id.  It may come from a
published snapshot or from an ALS fit (see ``operators.als``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.topk import top_k_by_dot


def usable(factors: DataFrame, id_col: str) -> DataFrame:
    """Rows with a non-null feature vector, projected to ``(id_col, features)``."""
    return factors.where(F.col("features").isNotNull()).select(id_col, "features")


class FactorModel:
    """User and movie factors with the scoring operations of the recommender."""

    def __init__(self, user_factors: DataFrame, item_factors: DataFrame):
        self.users = usable(user_factors, "user_id")
        self.items = usable(item_factors, "movie_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Score (user_id, movie_id, rating) rows; pairs with an unknown side are dropped.

        Two inner equi-joins: the ratings side is large, the movie factors are
        bounded by the catalogue and AQE broadcasts them when small.
        """
        u = self.users.withColumnRenamed("features", "_uf")
        i = self.items.withColumnRenamed("features", "_if")
        joined = pairs.join(u, "user_id").join(i, "movie_id")
        return joined.select("user_id", "movie_id", "rating", dot("_uf", "_if").alias("prediction"))

    def score_all(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a ``prediction`` column that is null when the user or movie is unknown."""
        u = self.users.withColumnRenamed("features", "_uf")
        i = self.items.withColumnRenamed("features", "_if")
        joined = pairs.join(u, "user_id", "left").join(i, "movie_id", "left")
        return joined.withColumn("prediction", dot("_uf", "_if")).drop("_uf", "_if")

    def recommend(self, k: int, seen: DataFrame | None = None) -> DataFrame:
        """Each user's k best movies ``(user_id, rank, movie_id, score)``; ties by movie_id."""
        return top_k_by_dot(self.users, self.items, k, seen=seen)


def nested_recommendations(recs: DataFrame, score: str = "score", item: str = "movie_id", key: str = "user_id") -> DataFrame:
    """One row per ``key`` with an ordered ``array<struct<item, score>>`` (best first).

    Lists hold at most k entries per key, so the collected array is bounded
    by the top-k cut.
    """
    entry = F.struct(F.col("rank"), F.col(item), F.col(score).alias("score"))
    return recs.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_l")).select(
        key, F.transform("_l", lambda e: F.struct(e[item].alias(item), e["score"].alias("score"))).alias("recommendations"))


def flatten_recommendations(nested: DataFrame, col: str = "recommendations", item: str = "movie_id",
                            score: str = "score", key: str = "user_id") -> DataFrame:
    """One row per list element with its 1-based rank, item and score (e.g. MLlib's nested output)."""
    return nested.select(key, F.posexplode(col).alias("_pos", "_e")).select(
        key, (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_e.{item}").cast("bigint").alias(item), F.col(f"_e.{score}").cast("double").alias("score"))


def with_details(recs: DataFrame, latest_movies: DataFrame, empty_genres: bool = False) -> DataFrame:
    """Add title and genres of each recommended movie; unknown movies keep null details.

    With ``empty_genres`` a catalogue movie's null genres become ''.
    """
    genres = F.coalesce(F.col("genres"), F.lit("")) if empty_genres else F.col("genres")
    details = latest_movies.select("movie_id", "title", genres.alias("genres"))
    return recs.join(details, "movie_id", "left")


def unit_factors(factors: DataFrame, id_col: str) -> DataFrame:
    """Factor vectors scaled to unit length (a zero vector stays zero), as float64 arrays."""
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    scaled = F.transform("features", lambda x: F.when(F.col("_n") > 0, x.cast("double") / F.col("_n"))
                         .otherwise(F.lit(0.0)))
    return factors.withColumn("_n", norm).select(id_col, scaled.alias("features"))


def factor_similar_items(model: FactorModel, k: int = 10, decimals: int = 9) -> DataFrame:
    """Each factored movie's k nearest other movies by cosine of their factor vectors.

    Movies rated by the same users get close factors, so this is the
    "people who liked this also liked" neighbour list.  The catalogue is
    bounded, and the blocked scorer keeps k per movie without pair rows.
    """
    unit = unit_factors(model.items, "movie_id")
    others = unit.withColumnRenamed("movie_id", "similar_id")
    selves = unit.select("movie_id", F.col("movie_id").alias("similar_id"))
    top = top_k_by_dot(unit, others, k, user_col="movie_id", item_col="similar_id", seen=selves, decimals=decimals)
    return top.select("movie_id", "rank", "similar_id", F.col("score").alias("similarity"))
