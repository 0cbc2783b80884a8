"""The taste-profile hybrid against a brute-force computation on a small catalogue."""

import datetime as dt

import numpy as np
import pytest

from reelrank.operators.cleaning import clean_movies
from reelrank.operators.factors import FactorModel
from reelrank.operators.tfidf import ContentModel
from reelrank.plans.personal import personal_hybrid, profile_scores, taste_profiles
from reelrank.sources.schemas import MOVIES

T0 = dt.datetime(2020, 1, 1)


def test_content_score_is_cosine_to_the_liked_profile(spark):
    genres = ["drama", "comedy", "drama|war", "war", "noir", "comedy|noir"]
    movies = spark.createDataFrame(
        [(m, f"t{m}", genres[m % 6], f"dir{m % 3}", f"a{m % 4}|b{m % 5}", 2000, T0) for m in range(1, 25)], MOVIES)
    rng = np.random.default_rng(8)
    users = spark.createDataFrame([(u, (rng.integers(1, 5, 3) / 4).tolist()) for u in range(1, 7)],
                                  "user_id long, features array<float>")
    items = spark.createDataFrame([(m, (rng.integers(1, 5, 3) / 4).tolist()) for m in range(1, 25)],
                                  "movie_id long, features array<float>")
    train = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(1, 6) for m in range(1, 25, 2)],
                                  "user_id long, movie_id long, rating double")
    out = personal_hybrid(FactorModel(users, items), movies, train).collect()

    unit = {r.movie_id: dict(zip(r.buckets, r.weights)) for r in ContentModel(clean_movies(movies)).unit.collect()}
    liked = {}
    for r in train.collect():
        if r.rating >= 4:
            liked.setdefault(r.user_id, []).append(r.movie_id)
    lo, hi = min(r.cf_score for r in out), max(r.cf_score for r in out)
    assert len(out) == 6 * 10
    for r in out:
        profile = {}
        for m in liked.get(r.user_id, []):
            for b, w in unit[m].items():
                profile[b] = profile.get(b, 0.0) + w
        norm = np.sqrt(sum(v * v for v in profile.values()))
        expected = 0.0 if norm == 0 else sum(w * profile.get(b, 0.0) for b, w in unit[r.movie_id].items()) / norm
        assert r.content_score == pytest.approx(expected, abs=1e-12)
        cf_norm = 0.5 if hi == lo else (r.cf_score - lo) / (hi - lo)
        assert r.hybrid_score == pytest.approx(0.7 * cf_norm + 0.3 * r.content_score, abs=1e-12)
    assert all(r.content_score == 0.0 for r in out if r.user_id == 6)  # no train rows, no profile


def test_liked_movies_are_shuffled_by_user_not_by_term(spark):
    train = spark.createDataFrame([(u, m, 5.0) for u in range(5) for m in range(5)], "user_id long, movie_id long, rating double")
    unit = spark.createDataFrame([(m, [m, 9], [0.6, 0.8]) for m in range(5)], "movie_id long, buckets array<int>, weights array<double>")
    cands = spark.createDataFrame([(u, m, 1.0) for u in range(6) for m in (1, 7)], "user_id long, movie_id long, cf_score double")
    scored = profile_scores(cands, taste_profiles(train, unit), unit)
    exchanges = [x for x in scored._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("bucket" in x.split("hashpartitioning")[1] for x in exchanges)
    got = {(r.user_id, r.movie_id): r.content_score for r in scored.collect()}
    norm = np.sqrt(5 * 0.6**2 + 4.0**2)
    assert got == pytest.approx({(u, m): (0.36 + 0.8 * 4.0) / norm if u < 5 and m == 1 else 0.0 for u in range(6) for m in (1, 7)})
