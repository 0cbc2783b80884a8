import datetime as dt


from reelrank.operators import cleaning
from reelrank.sources.schemas import MOVIES, RATINGS

T0 = dt.datetime(2020, 1, 1)


def ratings(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], RATINGS)


def test_latest_then_highest_and_nulls_first_removed(spark):
    df = ratings(spark, [(1, 1, 2.0, 10), (1, 1, 4.0, 20), (1, 1, 3.0, 20), (1, 1, None, 30),
                         (1, 1, float("nan"), 40)])
    out = cleaning.clean_ratings(df).collect()
    assert [(r.rating, r.ts) for r in out] == [(4.0, 20)]


def test_null_ts_counts_lowest_and_copies_once(spark):
    df = ratings(spark, [(2, 5, 5.0, None), (2, 5, 1.0, 3), (2, 5, 1.0, 3), (3, 5, 2.5, None), (3, 5, 3.5, None)])
    out = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in cleaning.clean_ratings(df).collect()}
    assert out == {(2, 5): (1.0, 3), (3, 5): (3.5, None)}


def test_drop_incomplete_keeps_repeats_and_off_scale(spark):
    df = ratings(spark, [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (None, 1, 4.0, 1), (1, None, 4.0, 1),
                         (1, 2, 45.0, None), (1, 3, float("nan"), 1)])
    assert cleaning.drop_incomplete(df).count() == 3


def test_split_is_the_key_hash_and_layout_independent(spark):
    df = ratings(spark, [(u, m, 3.0, 1) for u in range(1, 40) for m in range(1, 30)])
    a = {(r.user_id, r.movie_id): r.split for r in cleaning.split_ratings(cleaning.clean_ratings(df)).collect()}
    b = {(r.user_id, r.movie_id): r.split
         for r in cleaning.split_ratings(cleaning.clean_ratings(df.repartition(7))).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.7 < share < 0.9
    # md5('42:1:1') starts with a known prefix; recompute the rule in Python.
    import hashlib

    for (u, m), split in list(a.items())[:50]:
        h = int(hashlib.md5(f"42:{u}:{m}".encode()).hexdigest()[:8], 16)
        assert split == ("train" if h % 100 < 80 else "test")


def test_random_split_share_and_rerun(spark):
    df = ratings(spark, [(u, m, 3.0, 1) for u in range(1, 80) for m in range(1, 60)])
    clean = cleaning.clean_ratings(df)
    first = {(r.user_id, r.movie_id): r.split for r in cleaning.split_ratings_random(clean).collect()}
    again = {(r.user_id, r.movie_id): r.split for r in cleaning.split_ratings_random(clean).collect()}
    n = len(first)
    share = sum(v == "train" for v in first.values()) / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5
    assert first == again


def test_latest_movie_version_and_fill(spark):
    rows = [(1, "Old", "Drama", "X", "A|B", 1990, T0), (1, "New", None, None, "A", 1990, T0 + dt.timedelta(days=1)),
            (2, None, None, None, None, None, T0), (2, None, None, None, None, None, T0)]
    movies = spark.createDataFrame(rows, MOVIES)
    latest = {r.movie_id: r for r in cleaning.latest_movies(movies).collect()}
    assert latest[1].title == "New" and latest[1].genres is None
    clean = {r.movie_id: r for r in cleaning.clean_movies(movies).collect()}
    assert (clean[1].genres, clean[1].director, clean[1].actors) == ("", "", "A")
    assert clean[2].title is None and clean[2].release_year is None and clean[2].genres == ""


def test_clean_ratings_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/r"
    ratings(spark, [(1, 1, 4.0, 1)]).write.parquet(path)
    plan = cleaning.clean_ratings(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_large_ratings_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    rows = [(u, m, float(t % 5), t) for u in range(25) for m in range(20) for t in range(2)]
    clean = cleaning.clean_ratings(ratings(spark, rows))
    assert clean.rdd.getNumPartitions() == 100
    assert sorted(map(tuple, clean.collect())) == sorted((u, m, 1.0, 1) for u in range(25) for m in range(20))
