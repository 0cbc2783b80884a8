"""Streaming ingest of rating upload lines with validation and quarantine.

Lines arrive in received_at order, a file's lines together.  Each
micro-batch registers the first upload of every new file name (earliest
received_at, then smallest upload id), judges the lines of newly registered
uploads exactly as the batch ingest does, and writes valid rows and
quarantined lines to their own epoch folders.  Uploads of an already
registered file name are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.schemas import UPLOAD_LINES
from reelrank.sources.uploads import first_uploads, judge_rating_lines, upload_summary
from reelrank.streaming.epochs import maybe_compact, read_table, write_epoch


def _as_is(df: DataFrame) -> DataFrame:
    return df

REGISTRY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField("first_upload_id", T.LongType())])
PARSED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("upload_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("error", T.StringType()),
])


def start_rating_uploads(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None, continuous: bool = False) -> StreamingQuery:
    reader = spark.readStream.schema(UPLOAD_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source).where(F.col("file_kind") == F.lit("ratings"))

    def sink(batch: DataFrame, epoch: int) -> None:
        for table, schema in (("registry", REGISTRY_SCHEMA), ("ratings", PARSED_SCHEMA), ("quarantine", PARSED_SCHEMA)):
            maybe_compact(spark, out, table, schema, _as_is, epoch)
        batch = batch.persist()
        registry = read_table(spark, out, "registry", REGISTRY_SCHEMA, _as_is, before=epoch)
        firsts = first_uploads(upload_summary(batch)).join(registry, "file_name", "left_anti")
        # Lines of a newly registered upload, or of a registered one whose lines span batches.
        keep = firsts.select(F.col("first_upload_id").alias("upload_id")).unionByName(
            registry.select(F.col("first_upload_id").alias("upload_id")))
        parsed = judge_rating_lines(batch.join(keep, "upload_id", "left_semi")).persist()
        write_epoch(firsts, out, "registry", epoch)
        write_epoch(parsed.where(F.col("error").isNull()), out, "ratings", epoch)
        write_epoch(parsed.where(F.col("error").isNotNull()), out, "quarantine", epoch)
        parsed.unpersist()
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Valid and quarantined rows written so far, one per judged line."""
    good = read_table(spark, out, "ratings", PARSED_SCHEMA, _as_is)
    bad = read_table(spark, out, "quarantine", PARSED_SCHEMA, _as_is)
    return good.unionByName(bad)
