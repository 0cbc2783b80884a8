"""Jobs that train ALS on the key-hash train split and use the fitted factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import als, cleaning, metrics
from reelrank.operators.factors import FactorModel, with_details
from reelrank.operators.ranking import rank_within
from reelrank.plans import fixed_model
from reelrank.plans.evaluation import HoldoutData
from reelrank.session import materialize


class TrainedModel:
    """ALS fitted on the train side of a ratings table, with its holdout data.

    The train rows are materialised once: MLlib reads them several times and
    the evaluation reads them again.
    """

    def __init__(self, ratings: DataFrame, rank: int = als.RANK, reg: float = als.REG,
                 data: HoldoutData | None = None):
        self.data = data or HoldoutData(ratings)
        self.rank = rank
        self.reg = reg
        self.fitted = als.fit_als(self.data.train, rank=rank, reg=reg)
        self.model: FactorModel = als.factor_model(self.fitted)


def holdout_data(ratings: DataFrame) -> HoldoutData:
    """Holdout data whose clean, labelled rows are computed once for all later uses."""
    data = HoldoutData(ratings)
    data.labelled = materialize(data.labelled)
    data.train = data.labelled.where(F.col("split") == "train").drop("split")
    data.test = data.labelled.where(F.col("split") == "test").drop("split")
    data.relevant = metrics.relevant_pairs(data.test, distinct=False)
    return data


def holdout_predictions(trained: TrainedModel) -> DataFrame:
    """Warm test rows with the fitted dot product; cold rows are dropped."""
    return trained.model.predict(trained.data.test)


def top_recommendations(trained: TrainedModel, movies: DataFrame, k: int = 5) -> DataFrame:
    return fixed_model.top_recommendations(trained.model, movies, k)


def movie_audience(trained: TrainedModel, movies: DataFrame, k: int = 10) -> DataFrame:
    """Whom to tell about a movie: its ``k`` train users with the highest predicted rating, ties by user_id."""
    scored = trained.model.score_all(trained.fitted.audiences(k))
    ranked = rank_within(scored, ["movie_id"], [F.col("prediction").desc(), F.col("user_id").asc()])
    return with_details(ranked, cleaning.latest_movies(movies)).select(
        "movie_id", "rank", "title", "user_id", F.col("prediction").alias("predicted_rating"))


def hybrid_recommendations(trained: TrainedModel, movies: DataFrame, k: int = 10) -> DataFrame:
    return fixed_model.hybrid_top(trained.model, movies, k=k, decimals=None)


def evaluation(trained: TrainedModel, k: int = 5) -> DataFrame:
    """rmse, precision, recall, f1 of the fitted model."""
    return fixed_model.evaluate(trained.model, trained.data, k).select("rmse", "precision", "recall", "f1")


def hybrid_evaluation(trained: TrainedModel, movies: DataFrame, k: int = 5) -> DataFrame:
    """Precision, recall and F1 of each user's k best movies by hybrid score, with the fitted model's RMSE."""
    candidates = materialize(fixed_model.candidates(trained.model))
    best = fixed_model.hybrid_scored(candidates, movies, decimals=None).where(F.col("rank") <= k)
    return fixed_model.evaluate(trained.model, trained.data, recommended=best)


def parameter_sweep(ratings: DataFrame, grid: list[tuple[int, float]], k: int = 5) -> DataFrame:
    """One evaluation row per (rank, reg); each pair is one ALS fit on the same train rows."""
    data = holdout_data(ratings)
    rows = None
    for rank, reg in grid:
        trained = TrainedModel(ratings, rank=rank, reg=reg, data=data)
        row = materialize(evaluation(trained, k)).select(
            F.lit(int(rank)).alias("rank"), F.lit(float(reg)).alias("reg"), "rmse", "precision", "recall", "f1"
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def recovery_report(labelled: DataFrame) -> DataFrame:
    """Holdout error of ALS against the train mean on a labelled ratings table.

    ``labelled`` holds ``(user_id, movie_id, rating, ts, split)`` rows, for
    instance ratings replaced by planted low-rank values.  Returns one row:
    the number of warm test rows, the model's RMSE on them and the RMSE of
    predicting the train mean there.
    """
    labelled = materialize(labelled)
    data = HoldoutData.__new__(HoldoutData)
    data.labelled = labelled
    data.train = labelled.where(F.col("split") == "train").drop("split")
    data.test = labelled.where(F.col("split") == "test").drop("split")
    data.clean = labelled.drop("split")
    data.relevant = metrics.relevant_pairs(data.test)
    model = als.factor_model(als.fit_als(data.train))
    warm = data.warm_test()
    preds = model.predict(warm)
    mean = data.train.select(F.avg("rating")).scalar()
    model_row = metrics.rmse(preds)
    return warm.withColumn("_mu", mean).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mu"), 2))).alias("rmse_mean"),
    ).select("rows", model_row.select("rmse").scalar().alias("rmse_model"), "rmse_mean")
