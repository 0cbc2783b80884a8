"""Approximate jobs against exact answers on the sf0.01 tables."""

import math

from reelrank import jobs
from reelrank.operators.similarity import close_items_top_k, close_pair_candidates
from tests.conftest import data_dir
from tests.oracle import duck

CLEAN = """
SELECT user_id, movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) rn
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
WHERE rn = 1"""


def test_distinct_raters_within_error(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck(folder).sql(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL "
        "AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id").fetchall())
    got = {r.movie_id: r.raters for r in jobs.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(exact)
    errs = []
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.1 * n, 2 if n < 20 else 0), (m, got[m], n)
        errs.append((got[m] - n) / n)
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.02


def test_quantiles_are_occurring_values_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    values = {}
    for m, r in duck(folder).sql(f"SELECT movie_id, rating FROM ({CLEAN})").fetchall():
        values.setdefault(m, []).append(r)
    for row in jobs.approx_rating_quantiles(spark, folder).collect():
        vals = sorted(values[row.movie_id])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.median), (0.9, row.p90)):
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            target = q * n
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_no_close_neighbour_is_missed(spark):
    """On a catalogue of 6,000 movies, where most pairs must stay unscored."""
    folder = data_dir("sf0.1")
    exact = {(r.movie_id, r.similar_id): (r["rank"], r.similarity) for r in jobs.all_items_top10_similar(spark, folder).collect()}
    found = {(r.movie_id, r.similar_id): (r["rank"], r.similarity) for r in jobs.approx_similar_items(spark, folder).collect()}
    assert all(a != b and s >= 0.5 - 1e-9 for (a, b), (_, s) in found.items())
    strong = {pair for pair, (_, similarity) in exact.items() if similarity >= 0.5}
    assert strong and strong <= set(found)
    assert all(found[pair][0] == exact[pair][0] and abs(found[pair][1] - exact[pair][1]) < 1e-9 for pair in strong)
    unit = jobs._content_model(spark, folder).unit
    assert close_pair_candidates(unit).count() < 0.05 * unit.count() ** 2 / 2


def test_equal_vectors_give_ten_pairs_each_whatever_the_parts(spark):
    """Movies with equal metadata must not make a row for every two of them."""
    rows = [(m, [m % 3, 7 + m % 3], [0.6, 0.8]) for m in range(300)]
    unit = spark.createDataFrame(rows, "movie_id long, buckets array<int>, weights array<double>")
    pairs = {tuple(r) for r in close_pair_candidates(unit).collect()}
    assert pairs == {(m, s) for m in range(300) for s in [s for s in range(m % 3, 300, 3) if s != m][:10]}
    in_parts = {tuple(r) for r in close_pair_candidates(unit, block=30).collect()}
    assert pairs <= in_parts and len(in_parts) < 300 * 299 / 6
    best = {(r.movie_id, r["rank"]): r.similar_id for r in close_items_top_k(unit).collect()}
    assert len(best) == 3000 and {(m, s) for (m, _), s in best.items()} == pairs


def test_approx_top10_recall(spark):
    folder = data_dir("sf0.01")
    exact = {(r.user_id, r.movie_id) for r in jobs.fixed_model_top10_candidates(spark, folder).collect()}
    approx = jobs.approx_top10_recommendations(spark, folder).collect()
    assert len({(r.user_id, r.movie_id) for r in approx} & exact) / len(exact) >= 0.95
