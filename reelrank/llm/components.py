"""Connected components of a large graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


def _signature(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked node but the smallest of its component: node and component, that smallest node.

    Takes two columns of numbers, in either direction and with repeats; null
    ends and loops link nothing.  Large-star and small-star steps take turns
    until every node hangs on the smallest one of its component; each turn is
    saved, so a lost executor costs one turn at most.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = materialize(links)
    before, now = None, _signature(links)
    while now != before:
        # Large star: every neighbour above a node moves to the smallest neighbour of that node.
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        moved = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low"))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        joined = moved.join(least, "high")
        turned = joined.select("high", F.col("least").alias("low")).union(
            joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()
        links = materialize(turned)
        before, now = now, _signature(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
