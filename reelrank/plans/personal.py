"""Hybrid recommendations seeded by each user's own taste instead of one global movie.

A user's taste profile is the normalised sum of the unit TF-IDF vectors of
the movies they rated highly in train.  A candidate's content score is the
cosine between its unit vector and that profile, so it is high for movies
whose genres, director and cast resemble what the user liked.  Users without
liked movies get content score 0 and rank by the collaborative score alone.

Movie vectors travel as arrays and are shuffled by user once; they are taken
apart, summed and compared where the user's rows lie.  A profile has at most
``num_features`` entries, however many movies the user rated, and candidates
are 10 per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import cleaning, hybrid
from reelrank.operators.factors import FactorModel
from reelrank.operators.ranking import rank_within
from reelrank.operators.tfidf import ContentModel
from reelrank.plans.fixed_model import CANDIDATES, candidates, hybrid_output
from reelrank.session import materialize

LIKED = 4.0


def taste_profiles(train: DataFrame, unit: DataFrame, liked: float = LIKED) -> DataFrame:
    """``(user_id, profile)``: unit-length sum of the user's liked movies' vectors, a map from bucket to weight."""
    likes = train.where(F.col("rating") >= liked).select("user_id", "movie_id")
    vectors = likes.join(unit, "movie_id").select("user_id", "buckets", "weights").repartition("user_id")
    terms = vectors.select("user_id", F.explode(F.arrays_zip("buckets", "weights")).alias("e")).select(
        "user_id", F.col("e.buckets").alias("bucket"), F.col("e.weights").alias("weight"))
    summed = terms.groupBy("user_id", "bucket").agg(F.sum("weight").alias("_w"))
    profiles = summed.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "_w"))).alias("_sums"),
        F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_n"))
    return profiles.where(F.col("_n") > 0).select(
        "user_id", F.transform_values("_sums", lambda _, w: w / F.col("_n")).alias("profile"))


def profile_scores(cands: DataFrame, profiles: DataFrame, unit: DataFrame) -> DataFrame:
    """Cosine of every candidate to its user's profile; 0.0 without overlap or profile."""
    products = F.zip_with("buckets", "weights", lambda b, w: w * F.coalesce(F.try_element_at("profile", b), F.lit(0.0)))
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return cands.join(unit, "movie_id", "left").join(profiles, "user_id", "left").withColumn(
        "content_score", F.coalesce(score, F.lit(0.0))).drop("buckets", "weights", "profile")


def personal_hybrid(model: FactorModel, movies: DataFrame, train: DataFrame, k: int = CANDIDATES,
                    cf_weight: float = hybrid.CF_WEIGHT, content_weight: float = hybrid.CONTENT_WEIGHT) -> DataFrame:
    unit = ContentModel(cleaning.clean_movies(movies)).unit
    cands = materialize(candidates(model, k))
    scaled = hybrid.min_max_scale(cands)
    scored = profile_scores(scaled, taste_profiles(train, unit), unit)
    blended = hybrid.blend(scored, cf_weight, content_weight)
    ranked = rank_within(blended.drop("rank"), ["user_id"], hybrid.hybrid_order())
    return hybrid_output(ranked, movies)


def _personal_sql() -> str:
    from reelrank.operators.cleaning import MOVIES_LATEST_VERSION_SQL
    from reelrank.operators.tfidf import _content_sql
    from reelrank.plans.fixed_model import _FACTOR_CTES, _SPLIT_CTES, _top_sql

    return _content_sql(
        """SELECT x.user_id,
       row_number() OVER (PARTITION BY x.user_id ORDER BY round(x.hybrid_score, 9) DESC, x.movie_id) AS rank,
       x.movie_id, m.title, CASE WHEN m.movie_id IS NULL THEN NULL ELSE coalesce(m.genres, '') END AS genres,
       x.cf_score, x.content_score, x.hybrid_score
FROM blended x LEFT JOIN latest m USING (movie_id)""",
        before=_FACTOR_CTES + "," + _SPLIT_CTES,
        after=f"""
cands AS (SELECT user_id, movie_id, score AS cf_score FROM ({_top_sql(10)})),
b AS (SELECT min(cf_score) AS lo, max(cf_score) AS hi FROM cands),
likes AS (SELECT user_id, movie_id FROM split WHERE split = 'train' AND rating >= 4.0),
summed AS (SELECT l.user_id, u.bucket, sum(u.weight) AS w FROM likes l JOIN unit u USING (movie_id)
           GROUP BY l.user_id, u.bucket),
norms AS (SELECT user_id, sqrt(sum(w * w)) AS n FROM summed GROUP BY user_id),
profile AS (SELECT s.user_id, s.bucket, s.w / n.n AS w FROM summed s JOIN norms n USING (user_id) WHERE n.n > 0),
dots AS (SELECT c.user_id, c.movie_id, sum(u.weight * p.w) AS s
         FROM cands c JOIN unit u USING (movie_id) JOIN profile p ON p.user_id = c.user_id AND p.bucket = u.bucket
         GROUP BY c.user_id, c.movie_id),
scored AS (
  SELECT c.user_id, c.movie_id, c.cf_score,
         CASE WHEN b.hi = b.lo THEN 0.5 ELSE (c.cf_score - b.lo) / (b.hi - b.lo) END AS cf_norm,
         coalesce(d.s, 0.0) AS content_score
  FROM cands c CROSS JOIN b LEFT JOIN dots d USING (user_id, movie_id)),
latest AS ({MOVIES_LATEST_VERSION_SQL}),
blended AS (SELECT *, 0.7 * cf_norm + 0.3 * content_score AS hybrid_score FROM scored)""",
    )


PER_USER_SEED_HYBRID_SQL = _personal_sql()
