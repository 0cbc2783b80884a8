"""Declared schemas of the input and output tables.

Reading with a declared schema skips inference passes and makes types stable
whatever the files contain.
"""

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("actors", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

ITEM_FACTORS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

# Clean catalogue as written to CSV: no version column.
CLEAN_MOVIES = T.StructType([f for f in MOVIES.fields if f.name != "updated_at"])

# Recommendation lists as written to CSV.
RECOMMENDATIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("predicted_rating", T.DoubleType()),
    ]
)

HYBRID_RECOMMENDATIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("cf_score", T.DoubleType()),
        T.StructField("content_score", T.DoubleType()),
        T.StructField("hybrid_score", T.DoubleType()),
    ]
)

SIMILAR_ITEMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
