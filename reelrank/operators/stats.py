"""Descriptive statistics and data-quality counts over ratings and the catalogue.

All grouped statistics use aggregates with map-side partial results, so a
hot movie (one title can hold a tenth of all ratings) is combined inside
each task before the shuffle and never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import normalised_genres
from reelrank.operators.cleaning import CLEAN_RATINGS_SQL, MOVIES_LATEST_VERSION_SQL

HALF_STAR_VALUES = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0


def movie_rating_stats(clean: DataFrame, latest_movies: DataFrame) -> DataFrame:
    """Per rated movie: count, mean, min, max and sample stddev, with the catalogue title."""
    stats = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    titles = latest_movies.select("movie_id", "title")
    return stats.join(titles, "movie_id", "left").select(
        "movie_id", "title", "ratings", "mean_rating", "min_rating", "max_rating", "stddev_rating"
    )


def user_rating_stats(clean: DataFrame, high: float = 4.0) -> DataFrame:
    """Per user: count, mean, number of high ratings and first/last non-null ts."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") >= high, F.lit(1))).alias("high_ratings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def movie_genres(latest_movies: DataFrame) -> DataFrame:
    """(movie_id, genre): split, trimmed, lower-cased, de-duplicated genres per movie."""
    return latest_movies.select("movie_id", F.explode(normalised_genres("genres")).alias("genre"))


def genre_rating_stats(clean: DataFrame, latest_movies: DataFrame) -> DataFrame:
    """Per genre: catalogue movies, rated movies, ratings and mean rating.

    Ratings are first reduced to (movie, count, sum) -- a partial aggregate --
    so the join with the bounded genre table moves one row per movie, not one
    per rating.
    """
    per_movie = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")
    )
    genres = movie_genres(latest_movies)  # one row per distinct (movie, genre)
    joined = genres.join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("_n").alias("rated_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("mean_rating"),
    )


#: Parts into which each movie's ratings are dealt when genres are joined to them.
SHARES = 16


def with_genres(clean: DataFrame, latest_movies: DataFrame) -> DataFrame:
    """Ratings with the normalised genre list of their movie, null when it has none.

    A popular movie can hold a tenth of all ratings.  They are dealt by user
    among ``SHARES`` join keys, and the genre table, bounded by the catalogue,
    is repeated for each.
    """
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share")
    genres = latest_movies.select("movie_id", normalised_genres("genres").alias("_genres")).select("*", share)
    dealt = clean.withColumn("_share", F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).cast("int"))
    return dealt.join(genres, ["movie_id", "_share"], "left").drop("_share")


def user_genre_affinity(clean: DataFrame, latest_movies: DataFrame, high: float = 4.0) -> DataFrame:
    """Per user and genre: ratings, mean, high ratings and the share of the user's ratings.

    The (user, genre) aggregation combines a heavy user's rows inside each task.  Every rating
    also counts once under a null genre, which gives the user's total from
    the same pass.
    """
    none = F.array().cast("array<string>")
    listed = F.array_append(F.coalesce("_genres", none), F.lit(None).cast("string"))
    marked = with_genres(clean, latest_movies).select("user_id", "rating", F.explode(listed).alias("genre"))
    per = marked.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") >= high, 1)).alias("high_ratings"),
    )
    total = F.max(F.when(F.col("genre").isNull(), F.col("ratings"))).over(Window.partitionBy("user_id"))
    return per.withColumn("_total", total).where(F.col("genre").isNotNull()).select(
        "user_id", "genre", "ratings", "mean_rating", "high_ratings",
        (F.col("ratings") / F.col("_total").cast("double")).alias("share"),
    )


def rating_value_histogram(clean: DataFrame) -> DataFrame:
    """Count and share of every distinct rating value, off-scale values included."""
    counts = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy())  # one row per distinct value
    return counts.select("rating", "ratings", (F.col("ratings") / total.cast("double")).alias("share"))


def popular_movies(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies, ties by movie_id; a top-k plan keeps k rows per task."""
    order = [F.col("ratings").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "movie_id", "title", "ratings", "mean_rating",
    )


def utc_day(ts: str = "ts"):
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86400)).cast("int"))


def monthly_rating_activity(clean: DataFrame) -> DataFrame:
    """Per UTC calendar month of ts: ratings, distinct users and movies, mean rating."""
    dated = clean.where(F.col("ts").isNotNull()).withColumn("month", F.trunc(utc_day(), "month"))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )


def approx_distinct_raters(complete: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per movie; mergeable partial sketches."""
    return complete.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters"))


def approx_rating_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile rating per movie."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "movie_id", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")
    )


def orphan_ratings(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Clean ratings naming a movie id that no catalogue row (any version) has."""
    return clean.join(movies.select("movie_id").distinct(), "movie_id", "left_anti").select(
        "user_id", "movie_id", "rating", "ts"
    )


QUALITY_ISSUES = ["null_user", "null_movie", "null_rating", "null_ts", "off_scale",
                  "unknown_movie", "exact_copy", "repeated_pair"]


def ratings_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number of ratings rows affected by each kind of defect; one row per issue.

    Column checks are one scan; exact copies and repeated pairs are row
    counts minus group counts of two aggregations; unknown movies are an
    anti join against the distinct catalogue ids.
    """
    rating = F.col("rating")
    present = rating.isNotNull() & ~F.isnan(rating)
    on_scale = rating.isin(*HALF_STAR_VALUES)
    column_counts = ratings.agg(
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"),
        F.count(F.when(F.col("movie_id").isNull(), 1)).alias("null_movie"),
        F.count(F.when(~present, 1)).alias("null_rating"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(present & ~on_scale, 1)).alias("off_scale"),
    )
    cols = ["user_id", "movie_id", "rating", "ts", "loaded_at"]
    copies = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("exact_copy")
    )
    complete = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & present)
    repeats = complete.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("repeated_pair")
    )
    unknown = ratings.where(F.col("movie_id").isNotNull()).join(
        movies.select("movie_id").distinct(), "movie_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("unknown_movie"))
    one_row = column_counts.select(
        "*",
        copies.select("exact_copy").scalar().alias("exact_copy"),
        repeats.select("repeated_pair").scalar().alias("repeated_pair"),
        unknown.select("unknown_movie").scalar().alias("unknown_movie"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in QUALITY_ISSUES])
    return one_row.unpivot([], QUALITY_ISSUES, "issue", "rows")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw table views.
# ---------------------------------------------------------------------------
_CLEAN = f"clean AS ({CLEAN_RATINGS_SQL}), latest AS ({MOVIES_LATEST_VERSION_SQL})"

MOVIE_RATING_STATS_SQL = f"""WITH {_CLEAN}
SELECT c.movie_id, m.title, count(*) AS ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, stddev_samp(rating) AS stddev_rating
FROM clean c LEFT JOIN latest m USING (movie_id) GROUP BY c.movie_id, m.title"""

USER_RATING_STATS_SQL = f"""WITH {_CLEAN}
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating >= 4) AS high_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY user_id"""

GENRE_RATING_STATS_SQL = f"""WITH {_CLEAN},
g AS (SELECT DISTINCT movie_id, lower(regexp_replace(raw, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
             AS genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS raw FROM latest WHERE genres IS NOT NULL)
      WHERE lower(regexp_replace(raw, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
            NOT IN ('', '(no genres listed)')),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY movie_id)
SELECT genre, count(*) AS movies, count(pm.movie_id) AS rated_movies, coalesce(sum(n), 0)::BIGINT AS ratings,
       sum(s) / sum(n) AS mean_rating
FROM g LEFT JOIN pm USING (movie_id) GROUP BY genre"""

RATING_VALUE_HISTOGRAM_SQL = f"""WITH {_CLEAN}
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY rating"""

POPULAR_MOVIES_TOP10_SQL = f"""
SELECT row_number() OVER (ORDER BY ratings DESC, movie_id) AS rank, movie_id, title, ratings, mean_rating
FROM ({MOVIE_RATING_STATS_SQL}) ORDER BY ratings DESC, movie_id LIMIT 10"""

MONTHLY_RATING_ACTIVITY_SQL = f"""WITH {_CLEAN}
SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))::DATE AS month,
       count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating
FROM clean WHERE ts IS NOT NULL GROUP BY 1"""

ORPHAN_RATINGS_SQL = f"""WITH {_CLEAN}
SELECT user_id, movie_id, rating, ts FROM clean
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)"""

RATINGS_QUALITY_REPORT_SQL = """
WITH r AS (SELECT *, rating IS NOT NULL AND NOT isnan(rating) AS present FROM ratings),
c AS (SELECT
  count(*) FILTER (WHERE user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE movie_id IS NULL) AS null_movie,
  count(*) FILTER (WHERE NOT present) AS null_rating,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts,
  count(*) FILTER (WHERE present AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS off_scale,
  count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts, loaded_at FROM ratings))
    AS exact_copy,
  count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND present)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM r
                             WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND present)) AS repeated_pair
  FROM r)
SELECT issue, rows FROM c UNPIVOT (rows FOR issue IN (null_user, null_movie, null_rating, null_ts, off_scale, unknown_movie,
                            exact_copy, repeated_pair))"""

STREAM_MOVIE_RATING_STATS_SQL = f"""WITH {_CLEAN}
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM clean GROUP BY movie_id"""

STREAM_DAILY_RATING_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, ts, loaded_at FROM ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
             AND ts IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, count(*) AS ratings,
       count(DISTINCT user_id) AS users
FROM d GROUP BY 1"""

USER_GENRE_AFFINITY_SQL = f"""WITH {_CLEAN},
g AS (SELECT DISTINCT movie_id, lower(regexp_replace(raw, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
             AS genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS raw FROM latest WHERE genres IS NOT NULL)
      WHERE lower(regexp_replace(raw, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
            NOT IN ('', '(no genres listed)')),
t AS (SELECT user_id, count(*) AS total FROM clean GROUP BY user_id)
SELECT c.user_id, g.genre, count(*) AS ratings, avg(c.rating) AS mean_rating,
       count(*) FILTER (WHERE c.rating >= 4) AS high_ratings, count(*) / any_value(t.total) AS share
FROM clean c JOIN g USING (movie_id) JOIN t USING (user_id) GROUP BY c.user_id, g.genre"""
