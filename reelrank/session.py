"""Helpers that read, never impose, cluster-wide session settings."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the reliable checkpoint folder of the session, if one is configured.

    ``spark.checkpoint.dir`` names a folder on shared storage; SparkContext
    picks it up at start-up.  When it was set on a running session only, it is
    applied here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With a checkpoint folder the result is written there and its lineage is
    cut, so a lost executor never forces a recomputation of the upstream
    shuffles.  Without one, the rows are persisted in memory and on disk and
    Spark recomputes lost blocks from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first: the checkpoint write then reads the cached blocks
        # instead of running the whole plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size blocked operators."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's checkpoint folder, for a job's own outputs.

    The checkpoint folder is shared storage every executor can reach; a
    machine-local temporary folder is not.
    """
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_reelrank_scratch"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
