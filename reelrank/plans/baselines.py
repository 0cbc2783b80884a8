"""Baselines a trained model must beat: global mean rating and most-popular movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import metrics
from reelrank.operators.cleaning import SPLIT_RATINGS_SQL as _SPLIT
from reelrank.plans.evaluation import HoldoutData


def global_mean_rmse(data: HoldoutData) -> DataFrame:
    """RMSE of predicting the train mean for every test row, and for the warm test rows only."""
    train_mean = data.train.select(F.avg("rating")).scalar()
    users = data.train.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = data.train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    flagged = data.test.join(users, "user_id", "left").join(movies, "movie_id", "left")
    sq = F.pow(F.col("rating") - F.col("_mean"), 2)
    warm = F.col("_u").isNotNull() & F.col("_m").isNotNull()
    return flagged.withColumn("_mean", train_mean).agg(
        F.first("_mean").alias("train_mean"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.sqrt(F.avg(F.when(warm, sq))).alias("warm_rmse"),
    ).select(train_mean.alias("train_mean"), "rmse", "warm_rmse")


def popularity_recommendations(data: HoldoutData, k: int = 5) -> DataFrame:
    """Every train user paired with the k movies that have the most train rows (ties by id).

    The k ids travel as one scalar array, so each user row fans out to at most
    k pairs; no join against a users-by-movies product.
    """
    counts = data.train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("movie_id").asc()).limit(k)
    ids = top.select(F.collect_list("movie_id")).scalar()
    return data.train_users().withColumn("_top", ids).select("user_id", F.explode("_top").alias("movie_id"))


def popularity_evaluation(data: HoldoutData, k: int = 5) -> DataFrame:
    """Micro precision, recall and F1 of the popularity baseline against relevant holdout pairs."""
    return metrics.ranking_metrics(popularity_recommendations(data, k), data.relevant)


# DuckDB statements stating the same results over the raw table views.

_SPLIT_CTES = f"""split AS ({_SPLIT}),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4.0)"""

GLOBAL_MEAN_BASELINE_RMSE_SQL = f"""WITH {_SPLIT_CTES},
m AS (SELECT avg(rating) AS mu FROM train)
SELECT (SELECT mu FROM m) AS train_mean,
       sqrt(avg((rating - (SELECT mu FROM m)) ^ 2)) AS rmse,
       sqrt(avg((rating - (SELECT mu FROM m)) ^ 2) FILTER (
         WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train))) AS warm_rmse
FROM test"""

POPULARITY_BASELINE_EVALUATION_SQL = f"""WITH {_SPLIT_CTES},
top AS (SELECT movie_id FROM train GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 5),
recs AS (SELECT DISTINCT t.user_id, p.movie_id FROM train t CROSS JOIN top p),
c AS (SELECT (SELECT count(*) FROM recs) AS recommended, (SELECT count(*) FROM relevant) AS relevant,
             (SELECT count(*) FROM recs JOIN relevant USING (user_id, movie_id)) AS hits),
r AS (SELECT *, CASE WHEN recommended = 0 THEN 0.0 ELSE hits / recommended END AS precision,
                CASE WHEN relevant = 0 THEN 0.0 ELSE hits / relevant END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       recommended, relevant, hits FROM r"""

COLD_START_TEST_ROWS_SQL = f"""WITH {_SPLIT_CTES}
SELECT user_id, movie_id, rating,
       user_id IN (SELECT user_id FROM train) AS user_in_train,
       movie_id IN (SELECT movie_id FROM train) AS movie_in_train
FROM test
WHERE NOT (user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train))"""
