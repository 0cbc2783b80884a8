import os

import pytest
from pyspark.sql import functions as F

from reelrank.sources.csv_io import read_csv, write_csv
from reelrank.sources.schemas import CLEAN_MOVIES, RECOMMENDATIONS


def test_movies_round_trip_is_exact(spark, scratch):
    # Made-up catalogue rows with the characters CSV handling tends to break.
    rows = [(1, 'Iron, The "Best"', "Drama|War", " Ann ", "A|B" * 500, 1999),
            (2, None, "", "", "", None), (3, "  lead and trail  ", "été", "漢字", "x\ny", 2001),
            (4, "back\\slash", '"', ",", "''", 0)]
    df = spark.createDataFrame(rows, CLEAN_MOVIES)
    write_csv(df.repartition(3), f"{scratch}/m")
    write_csv(df.repartition(2), f"{scratch}/m")  # replaces the folder
    back = read_csv(spark, f"{scratch}/m", CLEAN_MOVIES)
    assert sorted(back.collect()) == sorted(df.collect())


def test_recommendations_round_trip_keeps_doubles(spark, scratch):
    rows = [(1, 1, 5, "T, x", None, 0.1 + 0.2), (1, 2, 6, None, "", 1e-300), (2, 1, 7, "é", "a|b", 7.123456789012345)]
    df = spark.createDataFrame(rows, RECOMMENDATIONS)
    write_csv(df, f"{scratch}/r")
    assert sorted(read_csv(spark, f"{scratch}/r", RECOMMENDATIONS).collect()) == sorted(df.collect())
    import glob

    for part in glob.glob(f"{scratch}/r/part-*.csv"):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().startswith("user_id,rank,movie_id")


def test_a_failed_job_leaves_the_earlier_result(spark, scratch):
    path = f"{scratch}/result"
    write_csv(spark.range(3), path)
    with pytest.raises(Exception, match="made up to fail"):
        write_csv(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made up to fail")))), path)
    assert read_csv(spark, path, spark.range(1).schema).count() == 3
    write_csv(spark.range(7), path + "/")
    assert read_csv(spark, path, spark.range(1).schema).count() == 7
    kept = [name for name in os.listdir(scratch) if name.startswith("result.before-")]
    assert len(kept) == 1 and read_csv(spark, f"{scratch}/{kept[0]}", spark.range(1).schema).count() == 3
