from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.plans.collaborative import recovery_report


def planted(spark, seed=11, users=200, items=100, rank=3, observed=0.3):
    rng = np.random.default_rng(seed)
    a = rng.random((users, rank))
    b = rng.random((items, rank))
    rows = [(u + 1, i + 1, float(a[u] @ b[i]), 1) for u in range(users) for i in range(items) if rng.random() < observed]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")


@pytest.fixture(scope="module")
def fitted(spark):
    train = planted(spark).cache()
    model = als.factor_model(als.fit_als(train))
    users = {r.user_id: np.array(r.features, dtype=np.float64) for r in model.users.collect()}
    items = {r.movie_id: np.array(r.features, dtype=np.float64) for r in model.items.collect()}
    return train, model, users, items


def test_factors_are_non_negative_and_cover_train_ids(fitted):
    train, _, users, items = fitted
    assert all((v >= 0).all() and np.isfinite(v).all() and len(v) == 10 for v in list(users.values()) + list(items.values()))
    assert set(users) == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert set(items) == {r.movie_id for r in train.select("movie_id").distinct().collect()}


def test_user_factors_satisfy_the_optimality_conditions(fitted):
    train, _, users, items = fitted
    rows = train.collect()
    grad = {u: np.zeros(10) for u in users}
    count = {u: 0 for u in users}
    for r in rows:
        x, y = users[r.user_id], items[r.movie_id]
        grad[r.user_id] += (x @ y - r.rating) * y
        count[r.user_id] += 1
    for u, g in grad.items():
        g = (g + 0.1 * count[u] * users[u]) / count[u]
        positive = users[u] > 0
        assert np.all(np.abs(g[positive]) < 1e-4)
        assert np.all(g[~positive] > -1e-4)


def test_predictions_are_dot_products(fitted):
    train, model, users, items = fitted
    for r in model.predict(train.limit(50)).collect():
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-9)


def test_rerun_agrees(spark, fitted):
    train, _, users, _ = fitted
    again = als.factor_model(als.fit_als(train.repartition(3)))
    for r in again.users.collect():
        assert np.allclose(np.array(r.features), users[r.user_id], atol=1e-5)


def test_learns_planted_signal(spark):
    rows = planted(spark, seed=5).withColumn(
        "split", F.when(F.rand(9) < 0.8, F.lit("train")).otherwise(F.lit("test")))
    report = recovery_report(rows).first()
    assert report.rows > 0 and report.rmse_model < report.rmse_mean


def test_ids_beyond_32_bits_give_the_same_factors(spark, fitted):
    """Only the order of the ids counts, so moved ids change nothing."""
    train, _, users, items = fitted
    moved = train.withColumn("user_id", F.col("user_id") * 3_000_000_000).withColumn("movie_id", F.col("movie_id") - 2**62)
    model = als.factor_model(als.fit_als(moved))
    found = {r.user_id // 3_000_000_000: r.features for r in model.users.collect()}, {r.movie_id + 2**62: r.features for r in model.items.collect()}
    for side, expected in zip(found, (users, items), strict=True):
        assert set(side) == set(expected) and all(np.allclose(side[i], expected[i], atol=1e-5) for i in side)


def test_audiences_are_the_users_with_the_highest_scores(spark):
    fit = als.fit_als(planted(spark, users=40, items=12).withColumn("user_id", F.col("user_id") + 2**40))
    model = als.factor_model(fit)
    users = {r.user_id: np.array(r.features, float) for r in model.users.collect()}
    found = {}
    for r in fit.audiences(5).collect():
        found.setdefault(r.movie_id, set()).add(r.user_id)
    for r in model.items.collect():
        best = sorted(users, key=lambda u: -(users[u] @ np.array(r.features, float)))[:5]
        assert found[r.movie_id] == set(best)


def test_users_with_equal_scores_enter_an_audience_by_id(spark):
    numbers = spark.createDataFrame([("movie", 5, 1)] + [("user", 100 - n, n) for n in range(2, 42)], "side string, id long, number int")
    users = spark.createDataFrame([(n, [1.0, 2.0 if n == 2 else 1.0]) for n in range(2, 42)], "id int, features array<float>")
    movies = spark.createDataFrame([(1, [1.0, 1.0])], "id int, features array<float>")
    fit = als.FittedALS(SimpleNamespace(userFactors=users, itemFactors=movies), numbers)
    assert sorted(tuple(r) for r in fit.audiences(4).collect()) == [(5, 59), (5, 60), (5, 61), (5, 98)]
