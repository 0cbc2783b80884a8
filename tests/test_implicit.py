import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.operators import als
from reelrank.plans import implicit
from tests.conftest import data_dir


def watched_by_taste(spark, users=120, movies=60, groups=3):
    """Users watch mostly movies of their own group, the first movies more often; made up for the tests."""
    draw = np.random.default_rng(6)
    rows = [(u + 2**33, m) for u in range(users) for m in range(movies) if draw.random() < (0.5 if u % groups == m % groups else 0.05) * (1.3 - m / movies)]
    return spark.createDataFrame(rows, "user_id long, movie_id long")


def test_fit_meets_the_optimality_conditions(spark):
    rows = watched_by_taste(spark)
    model = als.factor_model(als.fit_als(rows, implicit=True))
    users, movies = ({r[0]: np.array(r[1], float) for r in side.collect()} for side in (model.users, model.items))
    y, ids = np.stack(list(movies.values())), list(movies)
    pairs = {(r.user_id, r.movie_id) for r in rows.collect()}
    for user, x in users.items():
        seen = np.array([(user, m) in pairs for m in ids])
        slope = y.T @ ((1.0 + seen) * (y @ x - seen)) + 0.1 * seen.sum() * x
        assert (np.abs(slope[x > 0]) < 1e-3).all() and (slope[x == 0] > -1e-3).all()


def test_taste_beats_popularity(spark):
    rows = watched_by_taste(spark).withColumn("test", F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0)
    recommended = implicit.recommended_by_method(rows.where("NOT test"))
    assert recommended.join(rows.where("NOT test"), ["user_id", "movie_id"]).isEmpty()
    found = {r.method: r for r in implicit.ranking_comparison(recommended, rows.where("test").select("user_id", "movie_id")).collect()}
    assert found["implicit"].hits > 1.5 * found["popularity"].hits
    assert found["implicit"].recommended == found["popularity"].recommended == 5 * 120


def test_popularity_is_exact_and_nothing_to_learn_from_gives_zeros(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4)], "user_id long, movie_id long")
    best = implicit.popularity_model(rows).recommend(2, seen=rows)
    assert sorted((r.user_id, r["rank"], r.movie_id) for r in best.collect()) == [(1, 1, 3), (1, 2, 4), (2, 1, 1), (2, 2, 4), (3, 1, 2), (3, 2, 1)]
    compared = implicit.ranking_comparison(implicit.recommended_by_method(rows.limit(0)), rows).collect()
    assert [(r.method, r.precision, r.recommended, r.relevant, r.hits) for r in compared] == [("implicit", 0, 0, 6, 0), ("popularity", 0, 0, 6, 0)]


def test_recommendations_ignore_rating_values_and_watched_movies(spark):
    folder = data_dir("sf0.001")
    rows = jobs.implicit_top5_recommendations(spark, folder)
    assert rows.join(jobs.clean_ratings(spark, folder), ["user_id", "movie_id"]).isEmpty()
    lists = {}
    for r in sorted(rows.collect(), key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(r.user_id, []).append(r.score)
    assert lists and all(s == sorted(s, reverse=True) and min(s) >= 0 for s in lists.values())
    assert max(map(len, lists.values())) == pytest.approx(5)
