import itertools

import numpy as np
import pytest

from reelrank import jobs
from reelrank.operators.foldin import fold_in_users, non_negative_solutions
from tests.conftest import data_dir


def best_over_all_supports(a, b):
    """The smallest value over every choice of positive entries, by solving for each."""
    best, value = np.zeros(len(b)), 0.0
    for size in range(1, len(b) + 1):
        for chosen in map(list, itertools.combinations(range(len(b)), size)):
            x = np.zeros(len(b))
            x[chosen] = np.linalg.solve(a[np.ix_(chosen, chosen)], b[chosen])
            if (x >= 0).all() and x @ a @ x / 2 - b @ x < value:
                best, value = x, x @ a @ x / 2 - b @ x
    return best


def test_solutions_are_the_best_of_all_supports():
    draw = np.random.default_rng(4)
    factors = draw.normal(size=(200, 7, 5))
    a = np.einsum("nki,nkj->nij", factors, factors) + 0.05 * np.eye(5)
    b = draw.normal(size=(200, 5))
    b[0], b[1] = 0.0, -1.0
    found = non_negative_solutions(a, b)
    assert np.allclose(found, [best_over_all_supports(*row) for row in zip(a, b, strict=True)], atol=1e-9)
    assert non_negative_solutions(np.zeros((0, 5, 5)), np.zeros((0, 5))).shape == (0, 5)


def test_fold_in_uses_only_movies_with_factors(spark):
    draw = np.random.default_rng(1)
    items = [(m, draw.random(3).tolist()) for m in range(8)] + [(8, None)]
    ratings = [(u, m, float(draw.integers(1, 11)) / 2) for u in range(5) for m in range(u, 10)] + [(9, 8, 4.0), (10, 77, 4.0)]
    table = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double")
    found = {r.user_id: r.features for r in fold_in_users(table, spark.createDataFrame(items, "movie_id long, features array<float>"), rank=3).collect()}
    assert set(found) == set(range(5))
    for user, features in found.items():
        rated = [(np.float32(items[m][1]).astype(float), r) for u, m, r in ratings if u == user and m < 8]
        y, r = np.stack([v for v, _ in rated]), np.array([r for _, r in rated])
        assert features == pytest.approx(best_over_all_supports(y.T @ y + 0.1 * len(r) * np.eye(3), y.T @ r), abs=1e-9)


def test_new_users_get_their_best_movies(spark):
    folder = data_dir("sf0.001")
    rows = jobs.new_user_top5_recommendations(spark, folder).collect()
    known = {r.user_id for r in spark.read.parquet(f"{folder}/user_factors.parquet").where("features IS NOT NULL").collect()}
    raters = {r.user_id for r in jobs.clean_ratings(spark, folder).collect()}
    users = {r.user_id for r in rows}
    assert users and users <= raters - known
    for user in users:
        own = sorted((r for r in rows if r.user_id == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and len({r.movie_id for r in own}) == 5
        assert [r.predicted_rating for r in own] == sorted((r.predicted_rating for r in own), reverse=True)
