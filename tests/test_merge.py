import datetime as dt

from reelrank.operators.cleaning import clean_ratings
from reelrank.operators.merge import merge_uploaded_ratings
from reelrank.plans.batches import merge_daily_loads
from reelrank.sources.schemas import RATINGS

T0 = dt.datetime(2022, 3, 1, 12)


def test_resumed_and_repeated_merges_equal_clean_ratings(spark, scratch):
    rows = []
    for day in range(6):
        for u in range(1, 6):
            rows.append((u, (u + day) % 4, float(1 + (u * day) % 5), 100 + day * (-1) ** u, T0 + dt.timedelta(days=day)))
    rows += [(1, 1, None, 5, T0), (9, 9, 2.0, None, T0 + dt.timedelta(days=2)), (9, 9, 3.0, None, T0)]
    df = spark.createDataFrame(rows, RATINGS)
    expected = sorted(clean_ratings(df).collect())
    root = f"{scratch}/table"
    stopped = merge_daily_loads(df, root, stop_after=2, compact_every=4)  # a run stopped after two loads
    assert stopped.count() > 0
    resumed = merge_daily_loads(df, root, compact_every=4)
    assert sorted(resumed.collect()) == expected
    again = merge_daily_loads(df, root)  # nothing left to apply
    assert sorted(again.collect()) == expected
    assert spark.read.parquet(f"{root}/applied").count() == 6


def test_uploads_win_only_with_a_later_or_higher_rating(spark):
    current = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 3.0, None), (1, 4, 3.0, 10)], "user_id long, movie_id long, rating double, ts long")
    lines = [(1, 1, 3.0, 10, None), (1, 2, 4.0, 10, None), (1, 3, 1.0, 0, None), (1, 4, 5.0, 99, "bad_ts"), (2, 9, 2.0, 5, None), (2, 9, 2.0, 5, None)]
    uploads = spark.createDataFrame(lines, "user_id long, movie_id long, rating double, ts long, error string")
    merged = merge_uploaded_ratings(current, uploads)
    expected = [(1, 1, 3.0, 10, "log"), (1, 2, 4.0, 10, "upload"), (1, 3, 1.0, 0, "upload"), (1, 4, 3.0, 10, "log"), (2, 9, 2.0, 5, "upload")]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, merge_uploaded_ratings(merged, uploads).collect())) == expected
