"""Confidence intervals of evaluation metrics by resampling users in one pass.

A bootstrap draws as many users as there are, with replacement.  How often it draws
one user is close to a Poisson number with mean 1, independent of all others, so no
draw needs to know the other users: each task weights its users for all draws at
once and hands on a few sums per draw.  The numbers come from the user's id, so a
rerun gives equal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.metrics import PAIR, RELEVANT_THRESHOLD, f1_score, ratio

#: With 2,000 draws a bound is off by about 1.5 % of the interval's width (one standard deviation).
DRAWS = 2000
TOTALS = ["squares", "scored", "recommended", "relevant", "hits"]
_TIMES_DRAWN = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])


def user_totals(labelled: DataFrame, recommended: DataFrame, threshold: float = RELEVANT_THRESHOLD) -> DataFrame:
    """What each user adds to the metrics: squared error and number of scored test rows, recommended and relevant pairs, hits.

    ``labelled`` and ``recommended`` as for ``metrics.holdout_evaluation``.
    """
    test = labelled.where("split = 'test'").select(*PAIR, "rating", "prediction")
    both = test.join(recommended.select(*PAIR, F.lit(True).alias("_rec")), PAIR, "full_outer")
    error = F.pow(F.col("rating") - F.col("prediction"), 2)
    relevant = F.col("rating") >= threshold
    return both.groupBy("user_id").agg(
        F.coalesce(F.sum(error), F.lit(0.0)).alias("squares"), F.count(error).alias("scored"), F.count("_rec").alias("recommended"),
        F.count_if(relevant).alias("relevant"), F.count_if(relevant & F.col("_rec")).alias("hits"))


def times_drawn(users: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw holds each user: a row per user, Poisson numbers with mean 1 that depend on the id only."""
    mixed = users.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_TIMES_DRAWN, (mixed >> np.uint64(11)) / 2.0**53, side="right")


def metric_intervals(totals: DataFrame, draws: int = DRAWS, level: float = 0.95) -> DataFrame:
    """``(metric, low, high)`` for rmse, precision, recall and f1 from ``user_totals``.

    Draws without a scored row don't count for rmse; without any, its bounds are null.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((draws, len(TOTALS)))
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                sums += times_drawn(part["user_id"].to_numpy(), draws).T @ part[TOTALS].to_numpy(float)
        yield pd.DataFrame(sums, columns=TOTALS).assign(draw=np.arange(draws))

    drawn = totals.where("user_id IS NOT NULL").mapInPandas(draw, ", ".join(f"{t} double" for t in TOTALS) + ", draw long")
    sums = drawn.groupBy("draw").agg(*(F.sum(t).alias(t) for t in TOTALS))
    precision, recall = ratio(F.col("hits"), F.col("recommended")), ratio(F.col("hits"), F.col("relevant"))
    metrics = {"rmse": F.sqrt(F.try_divide("squares", "scored")), "precision": precision, "recall": recall, "f1": f1_score(precision, recall)}
    tail = (1 - level) / 2
    bounds = sums.select(*(value.alias(name) for name, value in metrics.items())).agg(
        *(F.percentile(name, F.array(F.lit(tail), F.lit(1 - tail))).alias(name) for name in metrics))
    none = F.array(F.lit(0.0), F.lit(0.0))  # ratios of nothing are 0
    rows = F.array(*(F.struct(F.lit(name).alias("metric"), (F.col(name) if name == "rmse" else F.coalesce(name, none)).alias("bounds")) for name in metrics))
    # Sums of doubles depend on their order in the last digits.
    return bounds.select(F.inline(rows)).select("metric", F.round(F.col("bounds")[0], 12).alias("low"), F.round(F.col("bounds")[1], 12).alias("high"))
