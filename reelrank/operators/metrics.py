"""Quality metrics: holdout RMSE and micro-averaged precision, recall and F1.

Each metric is one global aggregate over a distributed table: partial
aggregates are combined per task and only a handful of numbers cross the
network.  Ratios use ``try_divide`` and fall back to 0.0 when the
denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "movie_id"]
RELEVANT_THRESHOLD = 4.0


def relevant_pairs(test: DataFrame, threshold: float = RELEVANT_THRESHOLD, distinct: bool = True) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the holdout rated at least ``threshold``.

    Pass ``distinct=False`` when the test rows are already unique per pair
    (clean ratings are), which saves a shuffle.
    """
    pairs = test.where(F.col("rating") >= F.lit(threshold)).select(*PAIR)
    return pairs.distinct() if distinct else pairs


def rmse(predictions: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)``; rmse is null when there are no rows."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(rating) - F.col(prediction), 2))).alias("rmse"),
    )


def ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_score(p: F.Column, r: F.Column) -> F.Column:
    return ratio(2.0 * p * r, p + r)


def ranking_counts(recommended: DataFrame, relevant: DataFrame) -> DataFrame:
    """One row ``(recommended, relevant, hits)`` from a single full outer join on the pair.

    ``relevant`` must hold distinct pairs; ``recommended`` one row per pair.
    """
    recs = recommended.select(*PAIR, F.lit(True).alias("_rec"))
    rel = relevant.select(*PAIR, F.lit(True).alias("_rel"))
    both = recs.join(rel, PAIR, "full_outer")
    return both.agg(
        F.count("_rec").alias("recommended"),
        F.count("_rel").alias("relevant"),
        F.count(F.when(F.col("_rec") & F.col("_rel"), F.lit(1))).alias("hits"),
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add precision = hits/recommended, recall = hits/relevant and their F1."""
    p = ratio(F.col("hits"), F.col("recommended"))
    r = ratio(F.col("hits"), F.col("relevant"))
    return counts.select(
        p.alias("precision"),
        r.alias("recall"),
        f1_score(p, r).alias("f1"),
        F.col("recommended").cast("bigint").alias("recommended"),
        F.col("relevant").cast("bigint").alias("relevant"),
        F.col("hits").cast("bigint").alias("hits"),
    )


def ranking_metrics(recommended: DataFrame, relevant: DataFrame) -> DataFrame:
    """Micro-averaged precision, recall and F1 (totals over all users, not per-user means)."""
    return with_ratios(ranking_counts(recommended, relevant))


def hits(recommended: DataFrame, relevant: DataFrame) -> DataFrame:
    """Recommended rows whose pair is relevant (a semi join keeps each pair once)."""
    return recommended.join(relevant.select(*PAIR), PAIR, "left_semi")


def holdout_evaluation(labelled: DataFrame, recommended: DataFrame, threshold: float = RELEVANT_THRESHOLD) -> DataFrame:
    """RMSE, ranking metrics and flow counts in one pass over the labelled ratings.

    ``labelled`` holds one row per (user, movie) -- clean ratings with
    ``split`` and ``prediction`` (null when the model cannot score the pair);
    ``recommended`` one row per recommended pair.  A single full outer join
    on the pair and one global aggregate give: rmse over scorable test rows,
    the clean, train and test counts, relevant test pairs (rating at least
    ``threshold``), recommended pairs and hits.  The ratings are read and
    cleaned once.
    """
    recs = recommended.select(*PAIR, F.lit(True).alias("_rec"))
    rows = labelled.select(*PAIR, "rating", "split", "prediction", F.lit(True).alias("_row"))
    both = rows.join(recs, PAIR, "full_outer")
    test = F.col("split") == F.lit("test")
    relevant = test & (F.col("rating") >= F.lit(threshold))
    sq = F.when(test & F.col("prediction").isNotNull(), F.pow(F.col("rating") - F.col("prediction"), 2))
    counts = both.agg(
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.count(sq).alias("scored"),
        F.count("_row").alias("clean_ratings"),
        F.count(F.when(F.col("split") == F.lit("train"), 1)).alias("train"),
        F.count(F.when(test, 1)).alias("test"),
        F.count(F.when(relevant, 1)).alias("relevant"),
        F.count("_rec").alias("recommended"),
        F.count(F.when(F.col("_rec") & relevant, 1)).alias("hits"),
    )
    p = ratio(F.col("hits"), F.col("recommended"))
    r = ratio(F.col("hits"), F.col("relevant"))
    return counts.select(
        "rmse", p.alias("precision"), r.alias("recall"), f1_score(p, r).alias("f1"),
        "recommended", "relevant", "hits", "clean_ratings", "train", "test", "scored",
    )


def metrics_table(evaluation: DataFrame) -> DataFrame:
    """The four metrics as ``(metric, value)`` rows for reports and charts."""
    return evaluation.select(
        F.col("rmse").cast("double"), F.col("precision").cast("double"),
        F.col("recall").cast("double"), F.col("f1").cast("double"),
    ).unpivot([], ["rmse", "precision", "recall", "f1"], "metric", "value")
