"""Keyed merges: the newest version of every key wins, so re-applying changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import CLEAN_RATINGS_SQL
from reelrank.sources.uploads import INGEST_MOVIE_UPLOADS_SQL, INGEST_RATING_UPLOADS_SQL

LONG_MIN = -(2**63)


def merge_catalogue(movies: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert valid feed rows into the catalogue change log.

    Every catalogue row is a version stamped with ``updated_at``; every valid
    feed row (null error) one stamped with its line's ``received_at``.  Per
    movie the latest stamp wins; on equal stamps the catalogue row wins, then
    the larger line id.  One aggregation over the union, so rerunning with
    the same feed gives the same table.
    """
    text = ["title", "genres", "director", "actors"]
    catalogue = movies.select(
        "movie_id", *text, F.lit("catalogue").alias("source"), F.col("updated_at").alias("version_at"),
        F.lit(1).alias("_pref"), F.lit(LONG_MIN).cast("bigint").alias("_line"),
    )
    stamps = lines.select("line_id", "received_at")
    valid = feed.where(F.col("error").isNull()).join(stamps, "line_id")
    updates = valid.select(
        "movie_id", *text, F.lit("feed").alias("source"), F.col("received_at").alias("version_at"),
        F.lit(0).alias("_pref"), F.col("line_id").alias("_line"),
    )
    versions = catalogue.unionByName(updates)
    winner = F.max(F.struct("version_at", "_pref", "_line", *text, "source"))
    return versions.groupBy("movie_id").agg(winner.alias("w")).select(
        "movie_id", *[F.col(f"w.{c}").alias(c) for c in text], F.col("w.source").alias("source"),
        F.col("w.version_at").alias("version_at"),
    )


# DuckDB statement stating the same result over the raw table views.
def merge_uploaded_ratings(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge valid uploaded ratings into the current ones: user_id, movie_id, rating, ts, source.

    ``current`` has one rating per user and movie; without a ``source`` column its
    rows count as 'log'.  ``uploads`` are parsed lines, of which those with an error
    are left out.  Per pair the latest ts wins (a null ts is the earliest), then the
    highest rating, then the log.  Merging the same uploads again changes nothing.
    """
    columns = ["user_id", "movie_id", "rating", "ts"]
    source = F.col("source") if "source" in current.columns else F.lit("log")
    versions = current.select(*columns, source.alias("source")).unionByName(
        uploads.where(F.col("error").isNull()).select(*columns, F.lit("upload").alias("source")))
    newest = F.max(F.struct(F.col("ts").isNotNull(), "ts", "rating", F.col("source") == "log", "source"))
    return versions.groupBy("user_id", "movie_id").agg(newest.alias("w")).select("user_id", "movie_id", "w.rating", "w.ts", "w.source")


MERGE_UPLOADED_RATINGS_SQL = f"""
WITH v AS (
  SELECT user_id, movie_id, rating, ts, 'log' AS source FROM ({CLEAN_RATINGS_SQL})
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 'upload' FROM ({INGEST_RATING_UPLOADS_SQL}) WHERE error IS NULL)
SELECT user_id, movie_id, rating, ts, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, source) AS place FROM v)
WHERE place = 1"""

MERGE_MOVIE_CATALOGUE_SQL = """
WITH feed AS (""" + INGEST_MOVIE_UPLOADS_SQL + """),
v AS (
  SELECT movie_id, title, genres, director, actors, 'catalogue' AS source, updated_at AS version_at,
         1 AS pref, NULL::BIGINT AS line FROM movies
  UNION ALL
  SELECT f.movie_id, f.title, f.genres, f.director, f.actors, 'feed', l.received_at, 0, f.line_id
  FROM feed f JOIN upload_lines l USING (line_id) WHERE f.error IS NULL)
SELECT movie_id, title, genres, director, actors, source, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY version_at DESC, pref DESC, line DESC NULLS LAST) AS rn
  FROM v) WHERE rn = 1"""
