"""Named jobs over a folder of tables.

Each function takes a SparkSession and the folder holding ``movies``,
``ratings``, ``upload_lines``, ``user_factors`` and ``item_factors`` (one
Parquet table each) and returns the lazily planned result DataFrame.  The
callers decide whether to show, count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning
from reelrank.operators.tfidf import ContentModel
from reelrank.plans import content
from reelrank.sources.tables import Tables


# -- cleaning -----------------------------------------------------------------

def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One complete rating per (user, movie): latest ts, then highest rating."""
    return cleaning.clean_ratings(Tables(spark, base).ratings())


def ratings_drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows with a user, a movie and a numeric rating; repeats kept."""
    return cleaning.drop_incomplete(Tables(spark, base).ratings())


def movies_latest_version(spark: SparkSession, base: str) -> DataFrame:
    """Newest row of every movie in the catalogue change log."""
    return cleaning.latest_movies(Tables(spark, base).movies())


def clean_movies(spark: SparkSession, base: str) -> DataFrame:
    """Current catalogue with null metadata as '' for text features."""
    return cleaning.clean_movies(Tables(spark, base).movies())


def split_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clean ratings labelled train/test by a stable key hash (about 80/20)."""
    return cleaning.split_ratings(clean_ratings(spark, base))


def split_ratings_random(spark: SparkSession, base: str) -> DataFrame:
    """Clean ratings labelled train/test by seeded random draws (0.8/0.2)."""
    return cleaning.split_ratings_random(clean_ratings(spark, base))


def relevant_holdout_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct test pairs rated at least 4: the positives of ranking metrics."""
    from reelrank.operators.metrics import relevant_pairs

    _, test = cleaning.train_test(split_ratings(spark, base))
    return relevant_pairs(test)


# -- content features -------------------------------------------------------------

def _content_model(spark: SparkSession, base: str) -> ContentModel:
    return ContentModel(clean_movies(spark, base))


def movie_text(spark: SparkSession, base: str) -> DataFrame:
    """genres, director and actors of each current movie joined by spaces."""
    return _content_model(spark, base).texts


def movie_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased whitespace tokens of each movie's metadata text."""
    return _content_model(spark, base).tokens


def hashed_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """(movie_id, bucket, tf): token counts folded into 1,000 hash buckets."""
    from reelrank.operators.tfidf import hashed_term_counts as long_form

    return long_form(_content_model(spark, base).tf)


def idf_weights(spark: SparkSession, base: str) -> DataFrame:
    """(bucket, df, idf) over the current catalogue."""
    return _content_model(spark, base).idf


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    """(movie_id, bucket, weight = tf * idf)."""
    return _content_model(spark, base).tfidf_long()


def unit_tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF vectors scaled to unit length, long form."""
    return _content_model(spark, base).unit_long()


def seed_terms(spark: SparkSession, base: str) -> DataFrame:
    """The seed movie's title and non-zero unit weights."""
    return _content_model(spark, base).seed_terms(content.SEED_ID)


def seed_cosine_scores(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of every catalogue movie to the seed, the seed included."""
    return content.seed_cosine_scores(Tables(spark, base).movies())


def content_similar_items(spark: SparkSession, base: str) -> DataFrame:
    """Every other movie ranked by metadata similarity to the seed movie."""
    return content.content_similar_items(Tables(spark, base).movies())


def similar_items_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten movies most similar to the seed movie."""
    return content.similar_items_top(Tables(spark, base).movies(), k=10)


def field_aware_similar_items(spark: SparkSession, base: str) -> DataFrame:
    """Similarity to the seed with one token per genre, director and actor value."""
    return content.field_aware_similar_items(Tables(spark, base).movies())


# -- published factor snapshot ------------------------------------------------------

def _factor_model(spark: SparkSession, base: str):
    from reelrank.operators.factors import FactorModel

    t = Tables(spark, base)
    return FactorModel(t.user_factors(), t.item_factors())


def _holdout(spark: SparkSession, base: str):
    from reelrank.plans.evaluation import HoldoutData

    return HoldoutData(Tables(spark, base).ratings())


def _saved_holdout(spark: SparkSession, base: str):
    """Holdout data read and cleaned once, for jobs that use several parts of it."""
    from reelrank.plans.collaborative import holdout_data

    return holdout_data(Tables(spark, base).ratings())


def fixed_model_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Holdout ratings scored by the published factors; unknown users or movies dropped."""
    return _factor_model(spark, base).predict(_holdout(spark, base).test)


def fixed_model_rmse(spark: SparkSession, base: str) -> DataFrame:
    """(n, rmse) of the published factors on the holdout rows they can score."""
    from reelrank.operators.metrics import rmse

    return rmse(fixed_model_predictions(spark, base))


def fixed_model_top10_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Each factored user's ten best movies under the published factors."""
    from reelrank.plans.fixed_model import candidates

    return candidates(_factor_model(spark, base), 10)


def fixed_model_top5_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Each factored user's five best movies with title and genres."""
    from reelrank.plans.fixed_model import top_recommendations

    return top_recommendations(_factor_model(spark, base), Tables(spark, base).movies(), 5)


def fixed_model_top5_exclude_seen(spark: SparkSession, base: str) -> DataFrame:
    """Top five movies per user that the user has not rated in train."""
    from reelrank.plans.fixed_model import top_recommendations

    train = _holdout(spark, base).train
    return top_recommendations(_factor_model(spark, base), Tables(spark, base).movies(), 5,
                               seen=train.select("user_id", "movie_id"))


def seen_rate_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Per rank of the five best movies, the share that the user already rated in train."""
    from reelrank.plans.fixed_model import seen_rates

    return seen_rates(_factor_model(spark, base), _holdout(spark, base).train)


def new_user_top5_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five best movies for every rating user whom the published factors lack, from the user's own ratings."""
    from reelrank.plans.new_users import new_user_recommendations

    t = Tables(spark, base)
    return new_user_recommendations(t.ratings(), t.movies(), t.user_factors(), t.item_factors())


def cold_user_genre_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five most-rated movies of liked genres for every user without factors."""
    from reelrank.plans import cold_users

    t = Tables(spark, base)
    return cold_users.cold_user_genre_recommendations(t.ratings(), t.movies(), t.user_factors())


def candidate_score_range(spark: SparkSession, base: str) -> DataFrame:
    """Global min and max cf_score over all users' hybrid candidates."""
    from reelrank.operators.hybrid import score_range

    return score_range(fixed_model_top10_candidates(spark, base))


def scaled_candidate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Candidates with cf_norm, min-max scaled with global bounds."""
    from reelrank.operators.hybrid import min_max_scale
    from reelrank.session import materialize

    cands = materialize(fixed_model_top10_candidates(spark, base))
    return min_max_scale(cands).select("user_id", "movie_id", "cf_score", "cf_norm")


def candidate_content_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate's similarity to the seed movie, 0.0 when it has none."""
    from reelrank.operators.hybrid import with_content_score

    sims = content.seed_cosine_scores(Tables(spark, base).movies())
    return with_content_score(fixed_model_top10_candidates(spark, base), sims).select(
        "user_id", "movie_id", "content_score"
    )


def fixed_model_hybrid_top10(spark: SparkSession, base: str) -> DataFrame:
    """Ten candidates per user blended 70/30 with similarity to the seed movie."""
    from reelrank.plans.fixed_model import hybrid_top

    return hybrid_top(_factor_model(spark, base), Tables(spark, base).movies())


def recommendation_hits(spark: SparkSession, base: str) -> DataFrame:
    """Top-five recommendations that are relevant in the holdout, with their rank."""
    from reelrank.operators.metrics import hits

    recs = _factor_model(spark, base).recommend(5)
    return hits(recs, _holdout(spark, base).relevant).select("user_id", "movie_id", "rank")


def fixed_model_ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Micro precision, recall and F1 of the published factors' top five."""
    from reelrank.operators.metrics import ranking_metrics

    return ranking_metrics(_factor_model(spark, base).recommend(5), _holdout(spark, base).relevant)


def fixed_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, precision, recall and F1 of the published factors, with the counts."""
    from reelrank.plans.fixed_model import evaluate

    return evaluate(_factor_model(spark, base), _holdout(spark, base))


def fixed_model_metrics_table(spark: SparkSession, base: str) -> DataFrame:
    """The four metrics of the published factors as (metric, value) rows."""
    from reelrank.operators.metrics import metrics_table

    return metrics_table(fixed_model_evaluation(spark, base))


def fixed_model_metric_intervals(spark: SparkSession, base: str) -> DataFrame:
    """The published factors' metrics with 95 % confidence intervals."""
    from reelrank.plans.fixed_model import evaluation_intervals

    return evaluation_intervals(_factor_model(spark, base), _holdout(spark, base))


def recommendation_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Each of the published factors' five recommendations with the liked movie that is most similar to it."""
    from reelrank.plans.reasons import recommendation_reasons as reasons

    t = Tables(spark, base)
    return reasons(fixed_model_top5_recommendations(spark, base), t.ratings(), t.movies())


def hybrid_weight_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality of the top five as the hybrid's cf weight goes from 0 to 1."""
    from reelrank.plans.fixed_model import candidates, hybrid_scored, weight_sweep
    from reelrank.session import materialize

    cands = materialize(candidates(_factor_model(spark, base), 10))
    scored = hybrid_scored(cands, Tables(spark, base).movies())
    weights = [round(0.1 * i, 1) for i in range(11)]
    return weight_sweep(scored, _holdout(spark, base).relevant, weights, 5)


def dataset_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts through the evaluation flow, in one row."""
    from reelrank.plans.fixed_model import evaluate

    t = Tables(spark, base)
    flow = evaluate(_factor_model(spark, base), _holdout(spark, base), 5, with_counts=True)
    movies = cleaning.latest_movies(t.movies()).select(F.count(F.lit(1))).scalar()
    return flow.select(
        movies.alias("movies"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ["clean_ratings", "train", "test", "relevant", "recommended", "hits"]],
    )


# -- statistics, data quality and baselines -------------------------------------------

def movie_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per rated movie: count, mean, min, max and stddev of clean ratings, with title."""
    from reelrank.operators import stats

    t = Tables(spark, base)
    return stats.movie_rating_stats(cleaning.clean_ratings(t.ratings()), cleaning.latest_movies(t.movies()))


def user_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per user activity: count, mean, high ratings, first and last rating time."""
    from reelrank.operators import stats

    return stats.user_rating_stats(clean_ratings(spark, base))


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised genre: movies, rated movies, ratings and mean rating."""
    from reelrank.operators import stats

    t = Tables(spark, base)
    return stats.genre_rating_stats(cleaning.clean_ratings(t.ratings()), cleaning.latest_movies(t.movies()))


def rating_value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each rating value among clean ratings."""
    from reelrank.operators import stats

    return stats.rating_value_histogram(clean_ratings(spark, base))


def popular_movies_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-rated movies with title and mean rating."""
    from reelrank.operators import stats

    return stats.popular_movies(movie_rating_stats(spark, base), 10)


def monthly_rating_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC month of rating time: volume, active users and movies, mean rating."""
    from reelrank.operators import stats

    return stats.monthly_rating_activity(clean_ratings(spark, base))


def approx_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct raters per movie over the complete raw rows."""
    from reelrank.operators import stats

    return stats.approx_distinct_raters(ratings_drop_incomplete(spark, base))


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile rating per movie."""
    from reelrank.operators import stats

    return stats.approx_rating_quantiles(clean_ratings(spark, base))


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clean ratings of movies missing from the catalogue."""
    from reelrank.operators import stats

    t = Tables(spark, base)
    return stats.orphan_ratings(cleaning.clean_ratings(t.ratings()), t.movies())


def ratings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows affected by each kind of ratings defect."""
    from reelrank.operators import stats

    t = Tables(spark, base)
    return stats.ratings_quality_report(t.ratings(), t.movies())


def cold_start_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Test ratings whose user or movie has no train row."""
    return _saved_holdout(spark, base).cold_test()


def global_mean_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE of always predicting the train mean."""
    from reelrank.plans.baselines import global_mean_rmse

    return global_mean_rmse(_saved_holdout(spark, base))


def popularity_baseline_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 of recommending the five most-rated train movies to everyone."""
    from reelrank.plans.baselines import popularity_evaluation

    return popularity_evaluation(_saved_holdout(spark, base))


# -- ALS trained on the train split ----------------------------------------------------

def _trained(spark: SparkSession, base: str):
    from reelrank.plans.collaborative import TrainedModel, holdout_data

    ratings = Tables(spark, base).ratings()
    return TrainedModel(ratings, data=holdout_data(ratings))


def als_fit_factors(spark: SparkSession, base: str) -> DataFrame:
    """Fitted non-negative rank-10 user and movie factors as (side, id, features)."""
    from reelrank.operators.als import factor_rows

    return factor_rows(_trained(spark, base).model)


def als_holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Warm holdout rows with the fitted model's prediction."""
    from reelrank.plans.collaborative import holdout_predictions

    return holdout_predictions(_trained(spark, base))


def als_holdout_rmse(spark: SparkSession, base: str) -> DataFrame:
    """(n, rmse) of the fitted model on the warm holdout rows."""
    from reelrank.operators.metrics import rmse

    return rmse(als_holdout_predictions(spark, base))


def als_top5_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Each train user's five best train movies under the fitted model, with title and genres."""
    from reelrank.plans.collaborative import top_recommendations

    return top_recommendations(_trained(spark, base), Tables(spark, base).movies(), 5)


def movie_audience_top10(spark: SparkSession, base: str) -> DataFrame:
    """For each train movie the ten users to whom the fitted model gives the highest predicted rating."""
    from reelrank.plans.collaborative import movie_audience

    return movie_audience(_trained(spark, base), Tables(spark, base).movies(), 10)


def hybrid_top10_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The fitted model's ten candidates per user blended 70/30 with seed similarity."""
    from reelrank.plans.collaborative import hybrid_recommendations

    return hybrid_recommendations(_trained(spark, base), Tables(spark, base).movies(), 10)


def als_holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE and micro precision, recall and F1 of the fitted model's top five."""
    from reelrank.plans.collaborative import evaluation

    return evaluation(_trained(spark, base))


def hybrid_holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Holdout precision, recall and F1 of the trained hybrid's five best movies, with the fit's RMSE."""
    from reelrank.plans.collaborative import hybrid_evaluation

    return hybrid_evaluation(_trained(spark, base), Tables(spark, base).movies())


def implicit_top5_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five unwatched movies per user, learned from who watched what."""
    from reelrank.plans.implicit import implicit_recommendations

    t = Tables(spark, base)
    return implicit_recommendations(t.ratings(), t.movies())


def implicit_holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """How well the model of watched movies and plain popularity rank unwatched movies."""
    from reelrank.plans.implicit import ranking_comparison, recommended_by_method

    data = _saved_holdout(spark, base)
    return ranking_comparison(recommended_by_method(data.train), data.relevant)


def als_parameter_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The evaluation over a grid of (rank, reg) settings, the default (10, 0.1) included."""
    from reelrank.plans.collaborative import parameter_sweep

    grid = [(5, 0.1), (10, 0.05), (10, 0.1), (10, 0.5), (20, 0.1)]
    return parameter_sweep(Tables(spark, base).ratings(), grid)


def publish_factor_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Factors retrained on all clean ratings, stamped with one training time."""
    from reelrank.plans.snapshot import retrain_all

    return retrain_all(Tables(spark, base).ratings())


# -- raw uploads ------------------------------------------------------------------

def ingest_rating_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Typed ratings or an error reason per raw rating upload line."""
    from reelrank.sources.uploads import parse_rating_lines

    return parse_rating_lines(Tables(spark, base).upload_lines())


def ingest_movie_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Typed catalogue rows or an error reason per raw catalogue feed line."""
    from reelrank.sources.uploads import parse_movie_lines

    return parse_movie_lines(Tables(spark, base).upload_lines())


def resent_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Uploads repeating an earlier file name, and whether their lines are identical."""
    from reelrank.sources.uploads import resent_uploads as find

    return find(Tables(spark, base).upload_lines())


# -- CSV round trips -----------------------------------------------------------------

def movies_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The clean catalogue written as header CSV and read back with the declared schema."""
    from reelrank.session import scratch_folder
    from reelrank.sources.csv_io import read_csv, write_csv
    from reelrank.sources.schemas import CLEAN_MOVIES

    path = scratch_folder(spark, "movies-csv")
    write_csv(clean_movies(spark, base), path)
    return read_csv(spark, path, CLEAN_MOVIES)


def recommendations_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Top-five recommendations written as header CSV and read back with the declared schema."""
    from reelrank.session import scratch_folder
    from reelrank.sources.csv_io import read_csv, write_csv
    from reelrank.sources.schemas import RECOMMENDATIONS

    path = scratch_folder(spark, "recommendations-csv")
    write_csv(fixed_model_top5_recommendations(spark, base), path)
    return read_csv(spark, path, RECOMMENDATIONS)


# -- merges -----------------------------------------------------------------------------

def merge_movie_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows and valid feed rows merged; the newest version of each movie wins."""
    from reelrank.operators.merge import merge_catalogue
    from reelrank.sources.uploads import parse_movie_lines

    t = Tables(spark, base)
    lines = t.upload_lines()
    return merge_catalogue(t.movies(), parse_movie_lines(lines), lines)


def merge_uploaded_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Current ratings with all valid uploaded ones merged in."""
    from reelrank.operators.merge import merge_uploaded_ratings as merged

    return merged(clean_ratings(spark, base), ingest_rating_uploads(spark, base))


def merge_ratings_batches(spark: SparkSession, base: str) -> DataFrame:
    """Daily loads merged into a keyed current-ratings table (fresh table, all loads)."""
    from reelrank.plans.batches import merge_daily_loads
    from reelrank.session import scratch_folder

    return merge_daily_loads(Tables(spark, base).ratings(), scratch_folder(spark, "ratings-merge"), max_steps=6)


# -- whole-catalogue similarity and approximate search ---------------------------------

def all_items_top10_similar(spark: SparkSession, base: str) -> DataFrame:
    """For every catalogue movie, its ten most similar other movies (exact)."""
    from reelrank.operators.similarity import all_items_top_k

    return all_items_top_k(_content_model(spark, base).unit, 10)


def approx_similar_items(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest neighbours of every movie among those with a similarity of 0.5 or more."""
    from reelrank.operators.similarity import close_items_top_k

    return close_items_top_k(_content_model(spark, base).unit, 10)


def approx_top10_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten best movies per factored user without scoring the movies whose vectors are too short to matter."""
    from reelrank.operators.topk import top_k_by_dot

    model = _factor_model(spark, base)
    return top_k_by_dot(model.users, model.items, 10).withColumnRenamed("score", "cf_score")


def per_user_seed_hybrid(spark: SparkSession, base: str) -> DataFrame:
    """Hybrid top ten whose content score is similarity to the user's own liked movies."""
    from reelrank.plans.personal import personal_hybrid

    t = Tables(spark, base)
    return personal_hybrid(_factor_model(spark, base), t.movies(), _holdout(spark, base).train)


# -- further views -------------------------------------------------------------------------

def factor_similar_items(spark: SparkSession, base: str) -> DataFrame:
    """Each factored movie's ten nearest movies by cosine of the published factors."""
    from reelrank.operators.factors import factor_similar_items as neighbours

    return neighbours(_factor_model(spark, base), 10)


def user_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Per user and genre: volume, mean, high ratings and share of the user's ratings."""
    from reelrank.operators import stats

    t = Tables(spark, base)
    return stats.user_genre_affinity(cleaning.clean_ratings(t.ratings()), cleaning.latest_movies(t.movies()))


def snapshot_recommendation_drift(spark: SparkSession, base: str) -> DataFrame:
    """How many of each user's top five change between the published factors and a retrain on all clean ratings."""
    from reelrank.operators import als
    from reelrank.plans.snapshot import recommendation_drift

    from reelrank.session import materialize

    ratings = Tables(spark, base).ratings()
    retrained = als.factor_model(als.fit_als(materialize(cleaning.clean_ratings(ratings))))
    return recommendation_drift(_factor_model(spark, base), retrained, 5)
