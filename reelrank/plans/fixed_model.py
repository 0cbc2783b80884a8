"""Recommendation, hybrid and evaluation jobs over a published factor snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import cleaning, hybrid, intervals, metrics
from reelrank.operators.factors import FactorModel, with_details
from reelrank.operators.cleaning import MOVIES_LATEST_VERSION_SQL, SPLIT_RATINGS_SQL
from reelrank.operators.tfidf import ContentModel, _content_sql
from reelrank.plans.content import SEED_ID
from reelrank.plans.evaluation import HoldoutData
from reelrank.session import materialize

TOP_N = 5
CANDIDATES = 10


def top_recommendations(model: FactorModel, movies: DataFrame, k: int = TOP_N,
                        seen: DataFrame | None = None) -> DataFrame:
    """Each user's k best movies with the catalogue title and genres (null when unknown)."""
    recs = model.recommend(k, seen=seen)
    detailed = with_details(recs, cleaning.latest_movies(movies))
    return detailed.select(
        "user_id", "rank", "movie_id", "title", "genres", F.col("score").alias("predicted_rating")
    )


def candidates(model: FactorModel, k: int = CANDIDATES) -> DataFrame:
    """The hybrid's candidate set: each user's k best movies, ``cf_score`` = the dot product."""
    return model.recommend(k).withColumnRenamed("score", "cf_score")


def hybrid_scored(cands: DataFrame, movies: DataFrame, seed_id: int = SEED_ID,
                  cf_weight: float = hybrid.CF_WEIGHT, content_weight: float = hybrid.CONTENT_WEIGHT,
                  decimals: int | None = hybrid.HYBRID_DECIMALS) -> DataFrame:
    """Candidates with cf_norm, content_score, hybrid_score and the hybrid rank."""
    similarity = ContentModel(cleaning.clean_movies(movies)).seed_similarity(seed_id)
    return hybrid.hybrid_rescore(cands, similarity, cf_weight, content_weight, decimals)


def hybrid_top(model: FactorModel, movies: DataFrame, seed_id: int = SEED_ID, k: int = CANDIDATES,
               cf_weight: float = hybrid.CF_WEIGHT, content_weight: float = hybrid.CONTENT_WEIGHT,
               cands: DataFrame | None = None, decimals: int | None = hybrid.HYBRID_DECIMALS) -> DataFrame:
    """Blend each user's k candidates with content similarity to the seed movie.

    The candidates are computed once and materialised: the score bounds, the
    blend and the output all read the same rows.
    """
    cands = cands if cands is not None else materialize(candidates(model, k))
    rescored = hybrid_scored(cands, movies, seed_id, cf_weight, content_weight, decimals)
    return hybrid_output(rescored, movies)


def hybrid_output(rescored: DataFrame, movies: DataFrame) -> DataFrame:
    """Project rescored candidates to the written hybrid columns with titles and genres."""
    detailed = with_details(rescored, cleaning.latest_movies(movies), empty_genres=True)
    return detailed.select(
        "user_id", "rank", "movie_id", "title", "genres", "cf_score", "content_score", "hybrid_score"
    )


def seen_rates(model: FactorModel, train: DataFrame, k: int = TOP_N) -> DataFrame:
    """Per rank: recommended rows, those the user rated in train, and their share."""
    seen = train.select("user_id", "movie_id").withColumn("seen", F.lit(1))
    marked = model.recommend(k).join(seen, ["user_id", "movie_id"], "left")
    counts = marked.groupBy("rank").agg(F.count("*").alias("recommended"), F.count("seen").alias("seen"))
    return counts.withColumn("seen_rate", F.col("seen") / F.col("recommended"))


def evaluate(model: FactorModel, data: HoldoutData, k: int = TOP_N, with_counts: bool = False,
             recommended: DataFrame | None = None) -> DataFrame:
    """RMSE on scorable test rows plus micro precision, recall and F1 of the top k.

    ``recommended`` replaces the model's own top k by other (user, movie) pairs.

    One pass: the labelled ratings are scored with a left join (so they are
    cleaned once) and matched to the recommendations by one full outer join.
    Only the flow counts need the train rows; otherwise just the test side
    is joined with the factors.
    """
    rows = data.labelled if with_counts else data.labelled.where(F.col("split") == F.lit("test"))
    scored = model.score_all(rows)
    out = metrics.holdout_evaluation(scored, model.recommend(k) if recommended is None else recommended)
    cols = ["rmse", "precision", "recall", "f1", "recommended", "relevant", "hits"]
    return out if with_counts else out.select(*cols)


def evaluation_intervals(model: FactorModel, data: HoldoutData, k: int = TOP_N) -> DataFrame:
    """The four metrics with 95 % confidence intervals: metric, estimate, low, high."""
    test = materialize(model.score_all(data.labelled.where("split = 'test'")))
    recommended = materialize(model.recommend(k))
    estimates = metrics.metrics_table(metrics.holdout_evaluation(test, recommended)).withColumnRenamed("value", "estimate")
    return estimates.join(intervals.metric_intervals(intervals.user_totals(test, recommended)), "metric").select("metric", "estimate", "low", "high")


def weight_sweep(hybrid_rows: DataFrame, relevant: DataFrame, weights: list[float], k: int = TOP_N) -> DataFrame:
    """Precision, recall, F1 and hits of the top k after re-blending with each cf weight.

    The weights are exploded next to the candidate rows, so one window and
    one join evaluate every weight together.
    """
    w = F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("cf_weight")
    rows = hybrid_rows.select("user_id", "movie_id", "cf_norm", "content_score", w)
    rows = rows.withColumn(
        "_score", F.round(F.col("cf_weight") * F.col("cf_norm") + (F.lit(1.0) - F.col("cf_weight"))
                          * F.col("content_score"), hybrid.HYBRID_DECIMALS)
    )
    from reelrank.operators.ranking import rank_within

    top = rank_within(rows, ["cf_weight", "user_id"], [F.col("_score").desc(), F.col("movie_id").asc()], k)
    rel = relevant.select("user_id", "movie_id", F.lit(1).alias("_rel"))
    joined = top.join(rel, ["user_id", "movie_id"], "left")
    counts = joined.groupBy("cf_weight").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("_rel").alias("hits")
    )
    n_rel = relevant.select(F.count(F.lit(1))).scalar()
    grid = counts.sparkSession.createDataFrame([(float(x),) for x in weights], "cf_weight double")
    full = grid.join(counts, "cf_weight", "left").fillna(0, subset=["recommended", "hits"])
    p = metrics.ratio(F.col("hits"), F.col("recommended"))
    r = metrics.ratio(F.col("hits"), n_rel)
    return full.select(
        "cf_weight", p.alias("precision"), r.alias("recall"), metrics.f1_score(p, r).alias("f1"),
        F.col("hits").cast("bigint").alias("hits"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw table views.
# ---------------------------------------------------------------------------

_FACTOR_CTES = """
uf AS (SELECT user_id, features::DOUBLE[] AS features FROM user_factors WHERE features IS NOT NULL),
itf AS (SELECT movie_id, features::DOUBLE[] AS features FROM item_factors WHERE features IS NOT NULL),
scores AS (SELECT u.user_id, i.movie_id, list_dot_product(u.features, i.features) AS score FROM uf u, itf i)
"""


def _top_sql(k: int) -> str:
    return (f"SELECT user_id, rank, movie_id, score FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scores) WHERE rank <= {k}")


_SPLIT_CTES = f"""
split AS ({SPLIT_RATINGS_SQL}),
test AS (SELECT * FROM split WHERE split = 'test'),
relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4.0)
"""

FIXED_MODEL_PREDICTIONS_SQL = f"""WITH {_FACTOR_CTES}, {_SPLIT_CTES}
SELECT t.user_id, t.movie_id, t.rating, list_dot_product(u.features, i.features) AS prediction
FROM test t JOIN uf u USING (user_id) JOIN itf i USING (movie_id)"""

FIXED_MODEL_RMSE_SQL = f"""
SELECT count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM ({FIXED_MODEL_PREDICTIONS_SQL})"""

FIXED_MODEL_TOP10_CANDIDATES_SQL = f"""WITH {_FACTOR_CTES}
SELECT user_id, rank, movie_id, score AS cf_score FROM ({_top_sql(10)})"""

FIXED_MODEL_TOP5_RECOMMENDATIONS_SQL = f"""WITH {_FACTOR_CTES}, latest AS ({MOVIES_LATEST_VERSION_SQL})
SELECT r.user_id, r.rank, r.movie_id, m.title, m.genres, r.score AS predicted_rating
FROM ({_top_sql(5)}) r LEFT JOIN latest m USING (movie_id)"""

CANDIDATE_SCORE_RANGE_SQL = f"""
SELECT min(cf_score) AS min_cf, max(cf_score) AS max_cf, count(*) AS candidates
FROM ({FIXED_MODEL_TOP10_CANDIDATES_SQL})"""

SCALED_CANDIDATE_SCORES_SQL = f"""
WITH c AS ({FIXED_MODEL_TOP10_CANDIDATES_SQL}),
b AS (SELECT min(cf_score) AS lo, max(cf_score) AS hi FROM c)
SELECT user_id, movie_id, cf_score,
       CASE WHEN b.hi = b.lo THEN 0.5 ELSE (cf_score - b.lo) / (b.hi - b.lo) END AS cf_norm
FROM c, b"""

FIXED_MODEL_HYBRID_TOP10_SQL = _content_sql(
    """SELECT x.user_id,
       row_number() OVER (PARTITION BY x.user_id ORDER BY round(x.hybrid_score, 9) DESC, x.movie_id) AS rank,
       x.movie_id, m.title, CASE WHEN m.movie_id IS NULL THEN NULL ELSE coalesce(m.genres, '') END AS genres,
       x.cf_score, x.content_score, x.hybrid_score
FROM blended x LEFT JOIN latest m USING (movie_id)""",
    seed_id=1,
    before=_FACTOR_CTES,
    after=f"""
cands AS (SELECT user_id, rank, movie_id, score AS cf_score FROM ({_top_sql(10)})),
b AS (SELECT min(cf_score) AS lo, max(cf_score) AS hi FROM cands),
scored AS (
  SELECT c.user_id, c.movie_id, c.cf_score,
         CASE WHEN b.hi = b.lo THEN 0.5 ELSE (c.cf_score - b.lo) / (b.hi - b.lo) END AS cf_norm,
         coalesce(s.similarity, 0.0) AS content_score
  FROM cands c CROSS JOIN b LEFT JOIN sim s USING (movie_id)),
latest AS ({MOVIES_LATEST_VERSION_SQL}),
blended AS (SELECT *, 0.7 * cf_norm + 0.3 * content_score AS hybrid_score FROM scored)""",
)

CANDIDATE_CONTENT_SCORES_SQL = _content_sql(
    f"""SELECT c.user_id, c.movie_id, coalesce(s.similarity, 0.0) AS content_score
FROM ({_top_sql(10)}) c LEFT JOIN sim s USING (movie_id)""",
    seed_id=1,
    before=_FACTOR_CTES,
)

RECOMMENDATION_HITS_SQL = f"""WITH {_FACTOR_CTES}, {_SPLIT_CTES}
SELECT r.user_id, r.movie_id, r.rank FROM ({_top_sql(5)}) r JOIN relevant USING (user_id, movie_id)"""

FIXED_MODEL_RANKING_METRICS_SQL = f"""WITH {_FACTOR_CTES}, {_SPLIT_CTES},
top AS ({_top_sql(5)}),
c AS (SELECT (SELECT count(*) FROM top) AS recommended, (SELECT count(*) FROM relevant) AS relevant,
             (SELECT count(*) FROM top JOIN relevant USING (user_id, movie_id)) AS hits),
r AS (SELECT *, CASE WHEN recommended = 0 THEN 0.0 ELSE hits / recommended END AS precision,
                CASE WHEN relevant = 0 THEN 0.0 ELSE hits / relevant END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       recommended, relevant, hits FROM r"""

FIXED_MODEL_EVALUATION_SQL = f"""
SELECT (SELECT rmse FROM ({FIXED_MODEL_RMSE_SQL})) AS rmse, precision, recall, f1, recommended, relevant, hits
FROM ({FIXED_MODEL_RANKING_METRICS_SQL})"""

FIXED_MODEL_METRICS_TABLE_SQL = f"""
WITH e AS ({FIXED_MODEL_EVALUATION_SQL})
SELECT 'rmse' AS metric, rmse AS value FROM e UNION ALL SELECT 'precision', precision FROM e
UNION ALL SELECT 'recall', recall FROM e UNION ALL SELECT 'f1', f1 FROM e"""

FIXED_MODEL_TOP5_EXCLUDE_SEEN_SQL = f"""WITH {_FACTOR_CTES}, {_SPLIT_CTES},
train AS (SELECT user_id, movie_id FROM split WHERE split = 'train'),
latest AS ({MOVIES_LATEST_VERSION_SQL}),
fresh AS (SELECT s.* FROM scores s ANTI JOIN train t USING (user_id, movie_id)),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
                       FROM fresh) WHERE rank <= 5)
SELECT t.user_id, t.rank, t.movie_id, m.title, m.genres, t.score AS predicted_rating
FROM top t LEFT JOIN latest m USING (movie_id)"""

DATASET_COUNTS_SQL = f"""WITH {_FACTOR_CTES}, {_SPLIT_CTES},
top AS ({_top_sql(5)})
SELECT (SELECT count(*) FROM ({MOVIES_LATEST_VERSION_SQL})) AS movies,
       (SELECT count(*) FROM split) AS clean_ratings,
       (SELECT count(*) FROM split WHERE split = 'train') AS train,
       (SELECT count(*) FROM test) AS test,
       (SELECT count(*) FROM relevant) AS relevant,
       (SELECT count(*) FROM top) AS recommended,
       (SELECT count(*) FROM top JOIN relevant USING (user_id, movie_id)) AS hits"""

FACTOR_SIMILAR_ITEMS_SQL = """
WITH itf AS (SELECT movie_id, features::DOUBLE[] AS f FROM item_factors WHERE features IS NOT NULL),
n AS (SELECT movie_id, f, sqrt(list_dot_product(f, f)) AS norm FROM itf),
u AS (SELECT movie_id, CASE WHEN norm > 0 THEN list_transform(f, lambda x: x / norm)
                            ELSE list_transform(f, lambda x: 0.0) END AS f FROM n),
s AS (SELECT a.movie_id, b.movie_id AS similar_id, list_dot_product(a.f, b.f) AS similarity
      FROM u a JOIN u b ON a.movie_id <> b.movie_id)
SELECT movie_id, rank, similar_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank FROM s)
WHERE rank <= 10"""

_SWEEP_WEIGHTS = ", ".join(f"{i / 10:.1f}" for i in range(11))  # cf weights 0.0, 0.1, ..., 1.0

HYBRID_WEIGHT_SWEEP_SQL = _content_sql(
    f"""SELECT w.cf_weight,
       CASE WHEN count(t.movie_id) = 0 THEN 0.0 ELSE count(r.movie_id) / count(t.movie_id) END AS precision,
       CASE WHEN (SELECT count(*) FROM relevant) = 0 THEN 0.0
            ELSE count(r.movie_id) / (SELECT count(*) FROM relevant) END AS recall,
       CASE WHEN count(r.movie_id) = 0 THEN 0.0
            ELSE 2 * (count(r.movie_id) / count(t.movie_id)) * (count(r.movie_id) / (SELECT count(*) FROM relevant))
                 / ((count(r.movie_id) / count(t.movie_id)) + (count(r.movie_id) / (SELECT count(*) FROM relevant)))
       END AS f1,
       count(r.movie_id) AS hits
FROM weights w LEFT JOIN top t USING (cf_weight) LEFT JOIN relevant r USING (user_id, movie_id)
GROUP BY w.cf_weight""",
    seed_id=1,
    before=_FACTOR_CTES + "," + _SPLIT_CTES,
    after=f"""
cands AS (SELECT user_id, rank, movie_id, score AS cf_score FROM ({_top_sql(10)})),
b AS (SELECT min(cf_score) AS lo, max(cf_score) AS hi FROM cands),
scored AS (
  SELECT c.user_id, c.movie_id,
         CASE WHEN b.hi = b.lo THEN 0.5 ELSE (c.cf_score - b.lo) / (b.hi - b.lo) END AS cf_norm,
         coalesce(s.similarity, 0.0) AS content_score
  FROM cands c CROSS JOIN b LEFT JOIN sim s USING (movie_id)),
weights AS (SELECT unnest([{_SWEEP_WEIGHTS}])::DOUBLE AS cf_weight),
top AS (SELECT * FROM (
  SELECT w.cf_weight, x.user_id, x.movie_id,
         row_number() OVER (PARTITION BY w.cf_weight, x.user_id
                            ORDER BY round(w.cf_weight * x.cf_norm + (1 - w.cf_weight) * x.content_score, 9) DESC,
                                     x.movie_id) AS rank
  FROM scored x CROSS JOIN weights w) WHERE rank <= 5)""",
)
