"""Daily ratings loads merged into a persistent keyed table, resumable after a stop.

Layout under ``root``:

* ``deltas/step=<n>/``  -- the cleaned rows of the loads applied in step n
* ``applied/``          -- one row per applied load date with its step,
                           appended after the step's delta is written
* ``base/step=<n>/``    -- the complete table as of step n, written by
                           compaction
* ``compactions/``      -- one row per finished compaction

The current table is the greatest (ts, rating) row per pair over the newest
base and the deltas logged after it.  A step costs one write of its own
loads, not a rewrite of the table; compaction every ``compact_every`` steps
and at the end of a run folds the deltas into a new base.  The merge rule is
a maximum, so a load applied twice changes nothing and the final table
equals the clean ratings of all loads.  A run reads the log, skips applied
dates and resumes with the first unapplied one; a step or compaction that
was cut short is simply redone, since its folder is overwritten.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import clean_ratings, latest_per_pair
from reelrank.streaming.epochs import path_exists

TABLE_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
COMPACT_EVERY = 30
EPOCH = date(1970, 1, 1)


def load_date() -> F.Column:
    """UTC calendar date of ``loaded_at``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))


def _log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = f"{root}/{name}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _last(log: DataFrame | None, col: str = "step") -> int:
    if log is None:
        return 0
    value = log.agg(F.max(col)).first()[0]
    return 0 if value is None else int(value)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: newest base plus the deltas applied after it."""
    applied = _last(_log(spark, root, "applied"))
    base_step = _last(_log(spark, root, "compactions"))
    parts = spark.createDataFrame([], TABLE_SCHEMA)
    if base_step:
        parts = spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/base/step={base_step}")
    if applied > base_step:
        deltas = spark.read.schema(TABLE_SCHEMA + ", step int").parquet(f"{root}/deltas")
        recent = deltas.where((F.col("step") > base_step) & (F.col("step") <= applied)).drop("step")
        parts = parts.unionByName(recent)
        return latest_per_pair(parts, parts.count())
    return parts


def compact(spark: SparkSession, root: str) -> None:
    """Fold the applied deltas into a new base (no-op when the base is current)."""
    applied = _last(_log(spark, root, "applied"))
    if applied == 0 or applied == _last(_log(spark, root, "compactions")):
        return
    current_table(spark, root).write.mode("overwrite").parquet(f"{root}/base/step={applied}")
    spark.createDataFrame([(applied,)], "step int").write.mode("append").parquet(f"{root}/compactions")


def merge_daily_loads(ratings: DataFrame, root: str, max_steps: int | None = None,
                      stop_after: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply every unapplied load date of ``ratings`` to the table under ``root``.

    With ``max_steps`` consecutive pending dates are merged together in at
    most that many steps (merging several loads at once equals merging them
    one after another); by default every date is its own step.
    ``stop_after`` ends the run after that many steps, as an interrupted run
    would.  Returns the current table.
    """
    spark = ratings.sparkSession
    dated = ratings.withColumn("_load", load_date())
    log = _log(spark, root, "applied")
    done = set() if log is None else {r[0] for r in log.select("batch_date").distinct().collect()}
    step = _last(log)
    # The distinct load dates: one per day of the service's life, a bounded list.
    dates = sorted(r[0] for r in dated.select("_load").distinct().collect() if r[0] is not None)
    pending = [d for d in dates if d not in done]
    size = 1 if not max_steps else max(1, math.ceil(len(pending) / max_steps))
    chunks = [pending[i:i + size] for i in range(0, len(pending), size)]
    for n, chunk in enumerate(chunks):
        if stop_after is not None and n >= stop_after:
            return current_table(spark, root)
        step += 1
        # The range is pushed to the scan, which skips files and row groups of other days.
        first, behind = ((day - EPOCH).days * 86_400 for day in (chunk[0], chunk[-1] + timedelta(days=1)))
        near = F.col("loaded_at").between(F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(behind)))
        batch = clean_ratings(dated.where(near & F.col("_load").isin(chunk)).drop("_load"))
        batch.write.mode("overwrite").parquet(f"{root}/deltas/step={step}")
        entries = spark.createDataFrame([(d, step) for d in chunk], "batch_date date, step int")
        entries.write.mode("append").parquet(f"{root}/applied")
        if step % compact_every == 0:
            compact(spark, root)
    compact(spark, root)
    return current_table(spark, root)
