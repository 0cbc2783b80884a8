"""Retrain on all clean ratings and publish a factor snapshot atomically.

A snapshot is two Parquet tables, ``user_factors`` and ``item_factors``,
written under ``<root>/version=<stamp>/``.  Only after both are complete is
an empty ``_COMPLETE`` marker created in the version folder.  Readers take
the newest version that has the marker, so a run that fails midway leaves the
previous snapshot current, and no earlier version is ever modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als, cleaning
from reelrank.session import materialize

MARKER = "_COMPLETE"


def retrain_all(ratings: DataFrame, trained_at: dt.datetime | None = None) -> DataFrame:
    """Fit ALS on every clean rating; ``(side, id, features, trained_at)`` rows."""
    clean = materialize(cleaning.clean_ratings(ratings))
    stamp = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    model = als.factor_model(als.fit_als(clean))
    return als.factor_rows(model).withColumn("trained_at", F.lit(stamp).cast("timestamp"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(factors: DataFrame, root: str, version: str | None = None) -> str:
    """Write a snapshot version from ``(side, id, features, trained_at)`` rows; returns its folder."""
    spark = factors.sparkSession
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{root.rstrip('/')}/version={version}"
    rows = materialize(factors)
    rows.where(F.col("side") == "user").select(
        F.col("id").alias("user_id"), "features", "trained_at"
    ).write.mode("overwrite").parquet(f"{folder}/user_factors")
    rows.where(F.col("side") == "movie").select(
        F.col("id").alias("movie_id"), "features", "trained_at"
    ).write.mode("overwrite").parquet(f"{folder}/item_factors")
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, True).close()
    return folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete snapshot under ``root``, or None."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return None
    versions = sorted(
        (f"{root.rstrip('/')}/{s.getPath().getName()}" for s in fs.listStatus(base)
         if s.isDirectory() and s.getPath().getName().startswith("version=")),
        reverse=True,
    )
    for folder in versions:
        f, marker = _fs(spark, f"{folder}/{MARKER}")
        if f.exists(marker):
            return folder
    return None


def recommendation_drift(old, new, k: int = 5) -> DataFrame:
    """Per user with lists under both models: how many of the k movies stay, and whether the top one stays.

    ``old`` and ``new`` are ``FactorModel``s (for example the published
    snapshot and a retrain).  One full outer join of the two top-k tables on
    (user, movie) and one grouped count; users scored by only one model are
    left out.
    """
    a = old.recommend(k).select("user_id", "movie_id", F.col("rank").alias("_a"))
    b = new.recommend(k).select("user_id", "movie_id", F.col("rank").alias("_b"))
    both = a.join(b, ["user_id", "movie_id"], "full_outer")
    per_user = both.groupBy("user_id").agg(
        F.count("_a").alias("_na"), F.count("_b").alias("_nb"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("kept"),
        F.max(F.when((F.col("_a") == 1) & (F.col("_b") == 1), True).otherwise(False)).alias("top1_kept"),
    )
    return per_user.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select("user_id", "kept", "top1_kept")
