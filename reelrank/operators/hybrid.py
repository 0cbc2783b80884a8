"""Hybrid rescoring: min-max scaled collaborative scores blended with content similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_within

CF_WEIGHT = 0.7
CONTENT_WEIGHT = 0.3
HYBRID_DECIMALS = 9


def score_range(candidates: DataFrame, col: str = "cf_score") -> DataFrame:
    """One row: global min and max of the candidates' scores and their count."""
    return candidates.agg(
        F.min(col).alias("min_cf"), F.max(col).alias("max_cf"), F.count(F.lit(1)).alias("candidates")
    )


def min_max_scale(candidates: DataFrame, col: str = "cf_score", out: str = "cf_norm",
                  constant: float = 0.5) -> DataFrame:
    """(x - min) / (max - min) with global bounds; ``constant`` everywhere when max = min.

    The bounds enter as scalar subqueries of one aggregate, computed once.
    """
    bounds = score_range(candidates, col)
    lo = bounds.select("min_cf").scalar()
    hi = bounds.select("max_cf").scalar()
    scaled = F.when(hi == lo, F.lit(constant)).otherwise((F.col(col) - lo) / (hi - lo))
    return candidates.withColumn(out, scaled)


def with_content_score(candidates: DataFrame, similarity: DataFrame) -> DataFrame:
    """Attach each candidate movie's similarity (``movie_id, similarity``); 0.0 when missing."""
    sims = similarity.select("movie_id", F.col("similarity").alias("_sim"))
    return candidates.join(sims, "movie_id", "left").withColumn(
        "content_score", F.coalesce(F.col("_sim"), F.lit(0.0))
    ).drop("_sim")


def blend(df: DataFrame, cf_weight: float = CF_WEIGHT, content_weight: float = CONTENT_WEIGHT) -> DataFrame:
    """hybrid_score = cf_weight * cf_norm + content_weight * content_score."""
    return df.withColumn(
        "hybrid_score", F.lit(cf_weight) * F.col("cf_norm") + F.lit(content_weight) * F.col("content_score")
    )


def hybrid_order(decimals: int | None = HYBRID_DECIMALS) -> list:
    """Best hybrid score first, ties by movie id; ``decimals`` None compares unrounded scores."""
    score = F.col("hybrid_score") if decimals is None else F.round("hybrid_score", decimals)
    return [score.desc(), F.col("movie_id").asc()]


def hybrid_rescore(candidates: DataFrame, similarity: DataFrame, cf_weight: float = CF_WEIGHT,
                   content_weight: float = CONTENT_WEIGHT,
                   decimals: int | None = HYBRID_DECIMALS) -> DataFrame:
    """Rescore ``(user_id, movie_id, cf_score)`` candidates; nothing is added or cut.

    Returns the candidates with cf_norm, content_score, hybrid_score and a
    per-user rank by hybrid score (rounded to ``decimals``, if set), then movie_id.
    """
    scaled = min_max_scale(candidates)
    blended = blend(with_content_score(scaled, similarity), cf_weight, content_weight)
    return rank_within(blended.drop("rank"), ["user_id"], hybrid_order(decimals))
