import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.functions.text import whitespace_tokens
from reelrank.operators.cleaning import clean_movies
from reelrank.operators.tfidf import ContentModel, hashed_vectors
from reelrank.plans import content
from reelrank.sources.schemas import MOVIES

T0 = dt.datetime(2020, 1, 1)


def movies(spark, rows):
    """rows: (movie_id, title, genres, director, actors)."""
    return spark.createDataFrame([(*r, 2000, T0) for r in rows], MOVIES)


def test_tokens_follow_java_split(spark):
    texts = ["A|B Cc", " x y", "x y  ", "  ", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.t for r in df.select(whitespace_tokens("text").alias("t")).collect()]
    assert got == [["a|b", "cc"], ["", "x", "y"], ["x", "y"], [], [""]]


def test_tokens_equal_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = ["Drama|Comedy  Jane DOE\tX", "Été Ça", "a\u000bb\fc\rd\ne", " lead", "tail \t "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    ours = {r.id: r.t for r in df.select("id", whitespace_tokens("text").alias("t")).collect()}
    mllib = {r.id: r.words for r in Tokenizer(inputCol="text", outputCol="words").transform(df).collect()}
    assert ours == mllib


def test_known_buckets(spark):
    df = spark.createDataFrame([(1, [t]) for t in ["gear", "red", "widget", "economy", "brand#2", ""]],
                               "movie_id long, tokens array<string>")
    got = [r.buckets[0] for r in hashed_vectors(df).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got) == sorted([895, 52, 269, 217, 603, 372])


def test_small_cosine_case(spark):
    cat = movies(spark, [(1, "t1", "a b", "", ""), (2, "t2", "a c", "", ""), (3, "t3", "a d d", "", ""),
                         (4, "t4", "b c", "", "")])
    sims = {r.movie_id: r.similarity for r in content.seed_cosine_scores(cat).collect()}
    assert sims[4] == pytest.approx(0.647981, abs=1e-6)
    assert sims[2] == pytest.approx(0.160242, abs=1e-6)
    assert sims[3] == pytest.approx(0.048385, abs=1e-6)
    assert sims[1] == pytest.approx(1.0)
    ranked = content.content_similar_items(cat).orderBy("rank").collect()
    assert [r.movie_id for r in ranked] == [4, 2, 3]
    assert [r.rank for r in ranked] == [1, 2, 3]


def test_zero_vector_kept_and_unknown_seed(spark):
    cat = movies(spark, [(1, "t1", "a b", "x", "y"), (2, "t2", None, None, None), (3, "t3", "a", "", "")])
    sims = {r.movie_id: r.similarity for r in content.seed_cosine_scores(cat).collect()}
    assert sims[2] == 0.0
    assert content.seed_cosine_scores(cat, seed_id=99).count() == 0
    assert content.content_similar_items(cat, seed_id=99).count() == 0


def test_idf_counts_every_movie_and_unit_length(spark):
    cat = movies(spark, [(1, "t", "a b", "", ""), (2, "t", "a", "", ""), (3, "t", None, None, None)])
    model = ContentModel(clean_movies(cat))
    idf = {r.bucket: (r.df, r.idf) for r in model.idf.collect()}
    assert all(df <= 3 for df, _ in idf.values())
    norms = model.unit_long().groupBy("movie_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    for r in norms:
        assert r.n == pytest.approx(1.0) or r.n == 0.0


def test_global_rank_is_dense_and_ordered(spark):
    from reelrank.operators.ranking import global_rank

    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "movie_id long, similarity double")
    ranked = global_rank(df, [F.col("similarity").desc(), F.col("movie_id").asc()], num_partitions=5).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 501))
    expected = sorted(range(500), key=lambda i: (-(i % 7), i))
    assert [r.movie_id for r in by_rank] == expected


def test_content_plan_has_no_python_udf(spark):
    cat = movies(spark, [(1, "t", "a b", "d", "x|y"), (2, "t", "a", "", "")])
    plan = content.content_similar_items(cat)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_does_not_depend_on_layout(spark):
    rows = [(i, f"t{i}", ["Drama", "Comedy|Drama", "War", ""][i % 4], f"d{i % 5}", f"a{i % 7}|a{i % 3}")
            for i in range(1, 120)]
    cat = movies(spark, rows)
    a = content.content_similar_items(cat).collect()
    b = content.content_similar_items(cat.repartition(11)).collect()
    key = {r.movie_id: (r["rank"], round(r.similarity, 12)) for r in a}
    assert key == {r.movie_id: (r["rank"], round(r.similarity, 12)) for r in b}
