import pytest

from reelrank.operators import hybrid, metrics


def test_rmse_small_case_and_empty(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, 5.0)], "rating double, prediction double")
    row = metrics.rmse(df).first()
    assert row.n == 3 and row.rmse == pytest.approx(1.290994, abs=1e-6)
    empty = metrics.rmse(df.where("rating < 0")).first()
    assert empty.n == 0 and empty.rmse is None


def test_ranking_metrics_small_case_and_empty(spark):
    recs = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3)], "user_id long, movie_id long")
    test = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.5), (2, 4, 5.0), (3, 1, 4.5), (3, 1, 4.5)],
                                 "user_id long, movie_id long, rating double")
    row = metrics.ranking_metrics(recs, metrics.relevant_pairs(test)).first()
    assert row.precision == pytest.approx(0.25)
    assert row.recall == pytest.approx(1 / 3)
    assert row.f1 == pytest.approx(0.285714, abs=1e-6)
    none = metrics.ranking_metrics(recs.where("user_id < 0"), metrics.relevant_pairs(test.where("rating < 0"))).first()
    assert (none.precision, none.recall, none.f1, none.recommended, none.relevant, none.hits) == (0.0, 0.0, 0.0, 0, 0, 0)


def test_metrics_table_has_four_rows(spark):
    row = spark.createDataFrame([(None, 0.5, 0.25, 0.3)], "rmse double, precision double, recall double, f1 double")
    table = {r.metric: r.value for r in metrics.metrics_table(row).collect()}
    assert table == {"rmse": None, "precision": 0.5, "recall": 0.25, "f1": 0.3}


def test_blend_small_case(spark):
    cands = spark.createDataFrame([(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 9, 1.0)],
                                  "user_id long, movie_id long, cf_score double")
    sims = spark.createDataFrame([(1, 1.0), (2, 0.5)], "movie_id long, similarity double")
    out = {(r.user_id, r.movie_id): r.hybrid_score for r in hybrid.hybrid_rescore(cands, sims).collect()}
    assert out[(1, 1)] == pytest.approx(1.0)
    assert out[(1, 2)] == pytest.approx(0.5)
    assert out[(2, 1)] == pytest.approx(0.825)
    assert out[(2, 9)] == pytest.approx(0.0)


def test_constant_scores_scale_to_half(spark):
    cands = spark.createDataFrame([(1, 1, 2.0), (2, 2, 2.0)], "user_id long, movie_id long, cf_score double")
    assert {r.cf_norm for r in hybrid.min_max_scale(cands).collect()} == {0.5}
