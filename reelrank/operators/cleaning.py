"""Cleaning and splitting of the ratings log and the catalogue change log.

Ratings arrive with nulls, NaNs, exact copies, double submits and re-ratings.
The clean table keeps one complete rating per (user, movie): the latest by
event time, then the highest.  Incomplete rows are removed *before* the
deduplication so that a broken late row can never hide a valid one.

The catalogue is a change log; its current state is the newest version of
every movie.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_MIN = -(2**63)

RATING_KEY = ["user_id", "movie_id"]
METADATA_COLUMNS = ["genres", "director", "actors"]

#: Rows that one task deduplicates; both of its hash tables then take about 200 MB.
ROWS_PER_TASK = 1_000_000


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user, a movie and a numeric (non-NaN) rating.

    A narrow filter: it is pushed into the Parquet scan where possible and
    keeps repeated rows as they are.
    """
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


def dealt_by_pair(ratings: DataFrame, rows: int | None = None) -> DataFrame:
    """``ratings`` with all rows of a (user_id, movie_id) pair in one partition.

    Given the number of ``rows``, large tables get one partition per
    ``ROWS_PER_TASK``.  The session's partition count and adaptive merging
    follow bytes on disk, a small part of what the same rows take in memory.
    """
    tasks = math.ceil((rows or 0) / ROWS_PER_TASK)
    if tasks > ratings.sparkSession.sparkContext.defaultParallelism:
        return ratings.repartition(tasks, *RATING_KEY)
    return ratings.repartition(*RATING_KEY)


def latest_per_pair(ratings: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per (user_id, movie_id): greatest ts (null lowest), then greatest rating.

    The rows are dealt by pair once; both hash aggregations then run where
    the pair already lies.  The first keeps the highest rating per (pair,
    ts), the second takes the rating of the greatest ts, which is now unique
    per pair.  The result does not depend on row order or partitioning.
    ``rows``, if known, bounds the memory of each task.
    """
    keyed = ratings.select(*RATING_KEY, "rating", F.coalesce(F.col("ts"), F.lit(LONG_MIN)).alias("_k"))
    per_ts = dealt_by_pair(keyed, rows).groupBy(*RATING_KEY, "_k").agg(F.max("rating").alias("rating"))
    best = per_ts.groupBy(*RATING_KEY).agg(F.max_by("rating", "_k").alias("rating"), F.max("_k").alias("_k"))
    ts = F.when(F.col("_k") == F.lit(LONG_MIN), F.lit(None).cast("bigint")).otherwise(F.col("_k"))
    return best.select(*RATING_KEY, "rating", ts.alias("ts"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Drop incomplete ratings, then keep one deterministic rating per pair.

    Counts the rows first, which Parquet answers from its footers.
    """
    return latest_per_pair(drop_incomplete(ratings), ratings.count())


def latest_movies(movies: DataFrame) -> DataFrame:
    """Reduce the catalogue change log to the newest row per movie_id.

    Rows sharing movie_id and updated_at are equal, so the maximum of the
    (updated_at, columns...) struct is a unique choice.
    """
    others = [c for c in movies.columns if c not in ("movie_id", "updated_at")]
    winner = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others]))
    return movies.groupBy("movie_id").agg(winner.alias("w")).select(
        "movie_id", *[F.col(f"w.{c}").alias(c) for c in others], F.col("w.updated_at").alias("updated_at")
    )


def fill_metadata(movies: DataFrame, columns=METADATA_COLUMNS) -> DataFrame:
    """Replace null metadata fields with ''; other columns stay as they are."""
    return movies.fillna("", subset=list(columns))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Current catalogue with empty strings for missing metadata, ready for text features."""
    current = latest_movies(movies)
    return fill_metadata(current).select(
        "movie_id", "title", "genres", "director", "actors", "release_year"
    )


def split_bucket(seed: int = 42) -> F.Column:
    """Stable 0..99 bucket of a (user_id, movie_id) key.

    The first 8 hex digits of md5('<seed>:<user_id>:<movie_id>') read as an
    unsigned integer, modulo 100.  It depends on the key only, so the split is
    the same for any layout, rerun or engine.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100))


def split_ratings(clean: DataFrame, train_share: int = 80, seed: int = 42) -> DataFrame:
    """Label every clean rating 'train' or 'test' by the key hash (about 80/20)."""
    return clean.withColumn(
        "split", F.when(split_bucket(seed) < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


def split_ratings_random(clean: DataFrame, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Label clean ratings by seeded random draws with train probability ``train_weight``.

    As ``DataFrame.randomSplit`` does, rows are sorted within their partition
    first, so a rerun on the same layout draws the same split even though the
    order of rows arriving from a shuffle varies.
    """
    ordered = clean.sortWithinPartitions(*RATING_KEY)
    return ordered.withColumn(
        "split", F.when(F.rand(seed) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of a labelled split as separate tables."""
    cols = [c for c in labelled.columns if c != "split"]
    train = labelled.where(F.col("split") == "train").select(*cols)
    test = labelled.where(F.col("split") == "test").select(*cols)
    return train, test


# DuckDB statements that state the same results over views named after the tables.
CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IS NOT NULL AND NOT isnan(rating)
) WHERE rn = 1
"""

RATINGS_DROP_INCOMPLETE_SQL = """
SELECT user_id, movie_id, rating, ts, loaded_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  AND rating IS NOT NULL AND NOT isnan(rating)
"""

MOVIES_LATEST_VERSION_SQL = """
SELECT movie_id, title, genres, director, actors, release_year, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC) AS rn
  FROM movies
) WHERE rn = 1
"""

CLEAN_MOVIES_SQL = f"""
SELECT movie_id, title, coalesce(genres, '') AS genres, coalesce(director, '') AS director,
       coalesce(actors, '') AS actors, release_year
FROM ({MOVIES_LATEST_VERSION_SQL})
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_RATINGS_SQL})
"""

RELEVANT_HOLDOUT_PAIRS_SQL = f"""
SELECT DISTINCT user_id, movie_id FROM ({SPLIT_RATINGS_SQL})
WHERE split = 'test' AND rating >= 4.0
"""
