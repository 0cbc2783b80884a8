import numpy as np
import pytest

from reelrank import jobs
from reelrank.operators.intervals import TOTALS, metric_intervals, times_drawn
from tests.conftest import data_dir


def plain_resampling(totals, draws=4000):
    """Bounds by drawing users one by one with replacement."""
    draw = np.random.default_rng(3)
    sums = np.stack([totals[draw.integers(0, len(totals), len(totals))].sum(axis=0) for _ in range(draws)])
    squares, scored, recommended, relevant, hits = sums.T
    p, r = hits / recommended, hits / relevant
    return {name: np.percentile(v, [2.5, 97.5]) for name, v in (("rmse", np.sqrt(squares / scored)), ("precision", p), ("recall", r), ("f1", 2 * p * r / (p + r)))}


def test_intervals_agree_with_plain_resampling(spark):
    draw = np.random.default_rng(7)
    scored = draw.integers(1, 9, 600)
    relevant = draw.integers(1, 6, 600)
    totals = np.stack([draw.gamma(scored, 1.0), scored, np.full(600, 5), relevant, draw.binomial(np.minimum(relevant, 5), 0.3)], axis=1).astype(float)
    table = spark.createDataFrame([(i * 10**12, *map(float, row)) for i, row in enumerate(totals)], "user_id long, " + ", ".join(f"{t} double" for t in TOTALS))
    found = {r.metric: (r.low, r.high) for r in metric_intervals(table).collect()}
    for metric, (low, high) in plain_resampling(totals).items():
        assert found[metric] == pytest.approx((low, high), abs=0.1 * (high - low))
    again = {r.metric: (r.low, r.high) for r in metric_intervals(table.repartition(5)).collect()}
    assert again == found
    empty = {r.metric: (r.low, r.high) for r in metric_intervals(table.limit(0)).collect()}
    assert empty == {"rmse": (None, None), "precision": (0.0, 0.0), "recall": (0.0, 0.0), "f1": (0.0, 0.0)}


def test_users_are_drawn_once_on_average():
    drawn = times_drawn(np.arange(500), 400)
    assert drawn.mean() == pytest.approx(1, abs=0.01) and drawn.var() == pytest.approx(1, abs=0.02)


def test_estimates_are_the_evaluation(spark):
    folder = data_dir("sf0.01")
    rows = {r.metric: r for r in jobs.fixed_model_metric_intervals(spark, folder).collect()}
    exact = {r.metric: r.value for r in jobs.fixed_model_metrics_table(spark, folder).collect()}
    assert {m: r.estimate for m, r in rows.items()} == pytest.approx(exact)
    assert all(r.low <= r.estimate <= r.high for r in rows.values())
