"""Content-based similarity jobs: rank movies by metadata TF-IDF cosine to a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import field_aware_tokens
from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import global_rank
from reelrank.operators.tfidf import NUM_FEATURES, ContentModel

SEED_ID = 1
SCORE_DECIMALS = 6


def similarity_order() -> list:
    """Best first: similarity rounded to 6 decimals (so engine noise never reorders), then movie_id."""
    return [F.round("similarity", SCORE_DECIMALS).desc(), F.col("movie_id").asc()]


def _with_details(scores: DataFrame, catalogue: DataFrame) -> DataFrame:
    return scores.join(catalogue.select("movie_id", "title", "genres", "director"), "movie_id")


def ranked_similar_items(model: ContentModel, seed_id: int = SEED_ID) -> DataFrame:
    """Every other catalogue movie with its similarity to the seed and its rank (1 = best)."""
    scores = model.seed_similarity(seed_id).where(F.col("movie_id") != F.lit(seed_id))
    detailed = _with_details(scores, model.movies)
    ranked = global_rank(detailed, similarity_order())
    return ranked.select("movie_id", "title", "genres", "director", "similarity", "rank")


def content_similar_items(movies: DataFrame, seed_id: int = SEED_ID,
                          num_features: int = NUM_FEATURES) -> DataFrame:
    """Rank every other catalogue movie by metadata TF-IDF cosine similarity to ``seed_id``."""
    model = ContentModel(clean_movies(movies), num_features)
    return ranked_similar_items(model, seed_id)


def similar_items_top(movies: DataFrame, seed_id: int = SEED_ID, k: int = 10,
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """The k movies most similar to the seed, ranked as ``content_similar_items``.

    ``orderBy(...).limit(k)`` plans a top-k that keeps k rows per partition,
    so only k rows per partition ever reach the final merge.
    """
    model = ContentModel(clean_movies(movies), num_features)
    scores = model.seed_similarity(seed_id).where(F.col("movie_id") != F.lit(seed_id))
    top = _with_details(scores, model.movies).orderBy(*similarity_order()).limit(k)
    w = Window.orderBy(*similarity_order())
    return top.withColumn("rank", F.row_number().over(w)).select(
        "movie_id", "title", "genres", "director", "similarity", "rank"
    )


def seed_cosine_scores(movies: DataFrame, seed_id: int = SEED_ID,
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """Similarity of every catalogue movie, the seed included, to the seed."""
    return ContentModel(clean_movies(movies), num_features).seed_similarity(seed_id)


def field_aware_similar_items(movies: DataFrame, seed_id: int = SEED_ID,
                              num_features: int = NUM_FEATURES) -> DataFrame:
    """Similarity to the seed with one token per field value ('g:drama', 'a:<name>', 'd:<name>').

    Splitting genres and actors at pipes stops a whole genre list or two
    adjacent actor names from fusing into one token.
    """
    catalogue = clean_movies(movies)
    tokens = catalogue.select("movie_id", field_aware_tokens().alias("tokens"))
    model = ContentModel(catalogue, num_features, tokens=tokens)
    scores = model.seed_similarity(seed_id).where(F.col("movie_id") != F.lit(seed_id))
    detailed = scores.join(catalogue.select("movie_id", "title"), "movie_id")
    ranked = global_rank(detailed, similarity_order())
    return ranked.select("movie_id", "title", "similarity", "rank")


# DuckDB statements stating the same results over the raw ``movies`` view.
def _ranked_sql(select_cols: str, token_sql: str | None = None) -> str:
    from reelrank.operators.tfidf import _content_sql

    return _content_sql(
        f"""SELECT {select_cols},
       row_number() OVER (ORDER BY round(similarity, 6) DESC, movie_id) AS rank
FROM sim JOIN clean USING (movie_id) WHERE movie_id <> 1""",
        token_sql=token_sql,
        seed_id=1,
    )


_TRIM = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'"


def _field_sql(expr: str, prefix: str) -> str:
    return (
        f"list_transform(list_filter(list_transform({expr}, lambda v: lower(regexp_replace(v, {_TRIM}))), "
        f"lambda v: v <> '' AND v <> '(no genres listed)'), lambda v: '{prefix}' || v)"
    )


_FIELD_TOKENS_SQL = f"""
  SELECT movie_id, list_concat({_field_sql("string_split(genres, '|')", 'g:')},
                               {_field_sql("[director]", 'd:')},
                               {_field_sql("string_split(actors, '|')", 'a:')}) AS tokens
  FROM clean"""

CONTENT_SIMILAR_ITEMS_SQL = _ranked_sql("movie_id, title, genres, director, similarity")
SIMILAR_ITEMS_TOP10_SQL = f"SELECT * FROM ({CONTENT_SIMILAR_ITEMS_SQL}) WHERE rank <= 10"
FIELD_AWARE_SIMILAR_ITEMS_SQL = _ranked_sql("movie_id, title, similarity", token_sql=_FIELD_TOKENS_SQL)


def _all_pairs_sql() -> str:
    from reelrank.operators.tfidf import _content_sql

    return _content_sql(
        """SELECT s AS movie_id, rank, m AS similar_id, sim AS similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY round(sim, 6) DESC, m) AS rank FROM pairs)
WHERE rank <= 10""",
        after="""
nz AS (SELECT a.movie_id AS s, b.movie_id AS m, sum(a.weight * b.weight) AS sim
       FROM unit a JOIN unit b USING (bucket) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2),
pairs AS (SELECT c1.movie_id AS s, c2.movie_id AS m, coalesce(nz.sim, 0.0) AS sim
          FROM clean c1 JOIN clean c2 ON c1.movie_id <> c2.movie_id
          LEFT JOIN nz ON nz.s = c1.movie_id AND nz.m = c2.movie_id)""",
    )


ALL_ITEMS_TOP10_SIMILAR_SQL = _all_pairs_sql()
