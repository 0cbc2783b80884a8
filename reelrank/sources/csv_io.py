"""Header CSV output that reads back exactly.

Writing keeps leading and trailing spaces and doubles quotes inside quoted
values; nulls are written as empty unquoted fields and '' as a quoted empty
field.  Reading declares the schema and uses a null marker that never
occurs, so an unquoted empty field is null and a quoted one is ''.  Doubles
are written with Java's round-trip representation.  Every part file carries
the header line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NULL_MARKER = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Make ``path`` a folder of header CSV part files of ``df`` (an eager write).

    The files are written to a new folder beside ``path``, which takes its place
    only when complete: a job that fails leaves an earlier result as it was.  An
    earlier result is kept as ``<path>.before-<time>``; nothing is deleted.
    """
    spark, target = df.sparkSession, path.rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    beside = f"{target}.new-{stamp}"
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(beside)
    )
    new, current, before = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (beside, target, f"{target}.before-{stamp}"))
    fs = current.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(current) and not fs.rename(current, before):
        raise OSError(f"could not set aside {target}; the new result is in {beside}")
    if not fs.rename(new, current):
        raise OSError(f"could not move {beside} to {target}; an earlier result is in {before}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the declared ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_sorted_csv(df: DataFrame, path: str, order: list) -> None:
    """Write best-first CSV: range-partitioned by ``order`` so part files follow the order."""
    write_csv(df.orderBy(*order), path)
