import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank import cli
from reelrank.operators.factors import flatten_recommendations, nested_recommendations
from reelrank.operators.similarity import all_items_top_k
from reelrank.plans import snapshot
from reelrank.sources.schemas import MOVIES, RATINGS


def test_nested_and_flat_recommendations_round_trip(spark):
    recs = spark.createDataFrame([(1, 2, 7, 0.5), (1, 1, 9, 0.9), (2, 1, 7, 0.4)],
                                 "user_id long, rank int, movie_id long, score double")
    nested = nested_recommendations(recs)
    lists = {r.user_id: [e.movie_id for e in r.recommendations] for r in nested.collect()}
    assert lists == {1: [9, 7], 2: [7]}
    assert sorted(flatten_recommendations(nested).collect()) == sorted(recs.collect())


def test_similarity_for_chosen_seeds(spark):
    rows = [(1, [0, 1], [0.6, 0.8]), (2, [1], [1.0]), (3, [0], [1.0]), (4, [2], [1.0])]
    unit = spark.createDataFrame(rows, "movie_id long, buckets array<int>, weights array<double>")
    seeds = spark.createDataFrame([(1,)], "movie_id long")
    got = all_items_top_k(unit, 2, num_features=3, seeds=seeds).orderBy("rank").collect()
    assert [(r.movie_id, r.similar_id) for r in got] == [(1, 2), (1, 3)]
    assert got[0].similarity == pytest.approx(0.8)


def test_snapshot_is_replaced_only_when_complete(spark, scratch):
    stamp = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([("user", 1, [0.5, 0.25], stamp), ("movie", 7, [0.5, 0.5], stamp)],
                                 "side string, id long, features array<float>, trained_at timestamp")
    first = snapshot.publish(rows, f"{scratch}/snap", version="20260101")
    assert snapshot.current_version(spark, f"{scratch}/snap") == first
    # A run that stopped after the user table: no marker, so the first version stays current.
    rows.where("side = 'user'").write.parquet(f"{scratch}/snap/version=20260102/user_factors")
    assert snapshot.current_version(spark, f"{scratch}/snap") == first
    second = snapshot.publish(rows, f"{scratch}/snap", version="20260103")
    assert snapshot.current_version(spark, f"{scratch}/snap") == second
    assert spark.read.parquet(f"{second}/item_factors").columns == ["movie_id", "features", "trained_at"]


def test_cli_content_job_writes_ranked_csv(spark, scratch):
    t0 = dt.datetime(2020, 1, 1)
    movies = spark.createDataFrame([(1, "A", "x y", "d", "a", 2000, t0), (2, "B", "x", "", "", 2001, t0),
                                    (3, "C, the", "z", "", "", None, t0)], MOVIES)
    movies.write.parquet(f"{scratch}/movies")
    cli.main(["content-similar", "--movies", f"{scratch}/movies", "--out", f"{scratch}/out"])
    cli.main(["content-similar", "--movies", f"{scratch}/movies", "--out", f"{scratch}/out"])  # rerun replaces
    back = spark.read.option("header", True).csv(f"{scratch}/out").orderBy(F.col("rank").cast("int")).collect()
    assert [r.movie_id for r in back] == ["2", "3"]


def test_cli_jobs_with_a_trained_model(spark, scratch, capsys):
    t0 = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(u, m, float((u * m) % 5 + 1), u, t0) for u in range(1, 31) for m in range(1, 16) if (u + m) % 3],
                          RATINGS).write.parquet(f"{scratch}/ratings")
    spark.createDataFrame([(m, f"Film {m}", f"g{m % 3}", f"word{m % 4}", "", 2000, t0) for m in range(1, 16)],
                          MOVIES).write.parquet(f"{scratch}/movies")
    inputs = ["--ratings", f"{scratch}/ratings"]
    for job, per_user in (("als-top5", 5), ("hybrid-top10", 10)):
        out = f"{scratch}/{job}"
        for _ in range(2):  # a rerun replaces the first result
            cli.main([job, *inputs, "--movies", f"{scratch}/movies", "--out", out])
        rows = spark.read.option("header", True).csv(out).collect()
        assert len(rows) == 30 * per_user == len({(r.user_id, r["rank"]) for r in rows})
        assert {r.title for r in rows} <= {f"Film {m}" for m in range(1, 16)}
    for _ in range(2):
        cli.main(["als-evaluate", *inputs, "--out", f"{scratch}/metrics"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()[-4:])
    saved = {r.metric: r.value for r in spark.read.option("header", True).csv(f"{scratch}/metrics").collect()}
    assert set(saved) == {"rmse", "precision", "recall", "f1"} and printed == saved


def test_csv_inputs_with_declared_or_inferred_types(spark, scratch):
    from reelrank.sources.tables import read_ratings

    spark.createDataFrame([(1, 2, 4.5, 10, dt.datetime(2020, 1, 1))], RATINGS).write.option("header", True).csv(
        f"{scratch}/r")
    assert read_ratings(spark, f"{scratch}/r", "csv").schema == RATINGS
    inferred = read_ratings(spark, f"{scratch}/r", "csv", infer=True)
    assert dict(inferred.dtypes)["rating"] == "double"


def test_recommendation_drift_counts_overlap(spark):
    from reelrank.operators.factors import FactorModel
    from reelrank.plans.snapshot import recommendation_drift

    items = spark.createDataFrame([(m, [float(m), 1.0]) for m in range(1, 9)], "movie_id long, features array<float>")
    flipped = spark.createDataFrame([(m, [float(9 - m), 1.0]) for m in range(1, 9)],
                                    "movie_id long, features array<float>")
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "user_id long, features array<float>")
    only_old = spark.createDataFrame([(3, [1.0, 1.0])], "user_id long, features array<float>")
    old = FactorModel(users.unionByName(only_old), items)
    new = FactorModel(users, flipped)
    got = {r.user_id: (r.kept, r.top1_kept) for r in recommendation_drift(old, new, 3).collect()}
    # user 1 prefers large ids under the old vectors and small ids under the new ones;
    # user 2 sees equal scores everywhere, so both lists are the three smallest ids.
    assert got == {1: (0, False), 2: (3, True)}
