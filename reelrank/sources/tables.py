"""Readers for the service's tables.

Each reader takes a path (any Hadoop-compatible URI) and returns a DataFrame
with the declared schema.  Parquet is the native format; ``fmt="csv"`` reads
header CSV files with the same declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources import schemas


def _read(spark: SparkSession, path: str, schema: T.StructType | None, fmt: str, multi_line: bool = True) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path)
        # Project to the declared columns and types; extra columns are ignored.
        return df.select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    if fmt == "csv":
        reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
        return (
            reader
            .option("header", True)
            .option("multiLine", multi_line)  # else large files are split among tasks
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unsupported format: {fmt}")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_movies(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """The catalogue; ``infer=True`` lets Spark infer CSV column types (an extra pass over the files)."""
    return _read(spark, path, None if infer and fmt == "csv" else schemas.MOVIES, fmt)


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """The ratings log; ``infer=True`` lets Spark infer CSV column types (an extra pass over the files)."""
    return _read(spark, path, None if infer and fmt == "csv" else schemas.RATINGS, fmt, multi_line=False)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.UPLOAD_LINES, "parquet")


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.USER_FACTORS, "parquet")


def read_item_factors(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.ITEM_FACTORS, "parquet")


class Tables:
    """The five tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def movies(self) -> DataFrame:
        return read_movies(self.spark, table_path(self.base, "movies"))

    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, table_path(self.base, "ratings"))

    def upload_lines(self) -> DataFrame:
        return read_upload_lines(self.spark, table_path(self.base, "upload_lines"))

    def user_factors(self) -> DataFrame:
        return read_user_factors(self.spark, table_path(self.base, "user_factors"))

    def item_factors(self) -> DataFrame:
        return read_item_factors(self.spark, table_path(self.base, "item_factors"))
