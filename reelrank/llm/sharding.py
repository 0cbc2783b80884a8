"""Shards of near-equal bytes from thousands of fixed virtual slots.

A record's virtual slot depends on its id alone and never changes.  A small,
versioned table maps virtual slots to shards; rebalancing edits that table and
moves only the slots that no longer fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Fixed number of virtual slots; it bounds the map.
VIRTUAL_SLOTS = 8192


def virtual_slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(VIRTUAL_SLOTS)).cast("int")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, virtual slot, size (UTF-8 bytes of the text plus 1) and checksum of every document; null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        virtual_slot(F.col("doc_id")).alias("virtual_slot"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def slot_sizes(sized: DataFrame) -> DataFrame:
    """Bytes and rows of every virtual slot in use."""
    return sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every virtual slot to a shard: virtual_slot, shard, bytes, rows and first_slot.

    With a ``current`` map, each shard keeps its slots, largest first, as long
    as they fit its equal share of the bytes; only the others and the slots of
    shards that are gone move.  Moving slots go, largest first, to the shard
    that holds least.  first_slot is where the virtual slot's rows start in its shard.
    """
    if current is None:
        held = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        share = F.sum("bytes").over(Window.partitionBy()) / shards
        fits = (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= share)
        held = placed.withColumn("shard", F.when(fits, F.col("shard")))
    # One row: at most VIRTUAL_SLOTS entries, whatever the number of records.
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "rows", "shard")
    slots = held.agg(F.array_sort(F.collect_list(entry)).alias("slots"))
    kept_bytes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        "slots", F.lit(0).cast("long"), lambda total, s: total + F.when(s["shard"] == k, s["bytes"]).otherwise(0)))

    def place(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        shard = F.coalesce(slot["shard"], least)
        added = F.when(slot["shard"].isNull(), slot["bytes"]).otherwise(0)
        loads = F.transform(state["loads"], lambda load, k: load + F.when(k == shard, added).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(kept_bytes.alias("loads"), F.array().cast("array<int>").alias("shards"))
    dealt = slots.select("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    rows = dealt.select(F.explode(F.arrays_zip("slots", "shards")).alias("row")).select(
        "row.slots.virtual_slot", F.col("row.shards").alias("shard"), "row.slots.bytes", "row.slots.rows")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("first_slot", F.coalesce(F.sum("rows").over(earlier), F.lit(0).cast("long")))


def save_slot_map(mapped: DataFrame, path: str, version: int) -> None:
    """Store a map as a new version; an existing version is never changed."""
    mapped.write.mode("error").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def shard_documents(sized: DataFrame, mapped: DataFrame) -> DataFrame:
    """Shard of every document of ``sized_documents``, and its place there: ``slot`` counts from 0 without gaps.

    Rows are numbered within their virtual slot, so no task holds a whole shard.
    """
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    located = sized.withColumn("in_slot", in_slot)
    placed = located.join(F.broadcast(mapped.select("virtual_slot", "shard", "first_slot")), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("in_slot")).alias("slot"), "virtual_slot")
