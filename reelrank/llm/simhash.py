"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.session import materialize

#: Largest number of differing bits of a link.  Of two halves, one then differs in at most one bit.
MOST_BITS = 2
SEED = 42


def simhash(text: str, width: int = 3) -> int:
    """64-bit fingerprint of a text as a signed number.

    Letters A-Z are lower-cased; runs of ``width`` words, joined by spaces,
    are hashed with XXH64.  A bit is set if over half of the hashes have it.
    Shorter texts hash their whole word sequence; a text without words has 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """``simhash`` of every text; a null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(value or "", width) for value in texts], dtype="int64")

    return hashed(text)


def close_fingerprints(prints: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most two bits.

    ``prints`` has one row per fingerprint in column fingerprint; ``columns``
    are returned for both sides as left_ and right_.  Each 32-bit half is
    indexed as it is and with every single bit left out.  Halves that differ in
    one bit meet where that bit is left out, a clear bit on the left and a set
    bit on the right; the full fingerprints are then compared.
    """
    half = F.explode(F.array(*(
        F.struct(F.lit(i).alias("half"), F.shiftrightunsigned("fingerprint", 32 * i).bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits"))
        for i in range(2))))
    halves = prints.select("*", half.alias("part"))

    def index(side: str, bit_value: int) -> DataFrame:
        # The key holds the half's number, the bit left out (32: none) and the remaining bits.
        out = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: F.getbit("part.bits", p) == bit_value)
        places = F.array_append(out, F.lit(32))
        rows = halves.select(*columns, "fingerprint", "part", F.explode(places).alias("place"))
        cleared = F.when(F.col("place") < 32, F.expr("part.bits & ~shiftleft(1L, place)")).otherwise(F.col("part.bits"))
        key = F.expr("shiftleft(CAST(part.half * 64 + place AS BIGINT), 32)").bitwiseOR(cleared)
        return rows.select(key.alias("key"), F.col("fingerprint").alias(f"{side}_fingerprint"), *(F.col(c).alias(f"{side}_{c}") for c in columns))

    differing = F.bit_count(F.col("left_fingerprint").bitwiseXOR(F.col("right_fingerprint")))
    whole_half = F.shiftright("key", 32) % 64 == 32
    once = ~whole_half | (F.col("left_fingerprint") < F.col("right_fingerprint"))
    # The index has about 35 rows a fingerprint, which size estimates miss: a broadcast of it could fill the driver.
    left, right = index("left", 0), index("right", 1).hint("merge")
    return left.join(right, "key").where((differing <= MOST_BITS) & once).drop("key", "left_fingerprint", "right_fingerprint")


def near_duplicate_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """Every document with its fingerprint and group: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most two bits;
    component_id is the smallest doc_id that links lead to, the document's own
    included.  Takes doc_id and text and ignores other columns; rows without a
    doc_id are left out.  Equal fingerprints are joined into one before the
    search, so groups of copies cost one comparison.
    """
    hashed = docs.where(F.col("doc_id").isNotNull()).select("doc_id", fingerprints(F.col("text"), width).alias("fingerprint"))
    hashed = materialize(hashed)
    prints = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(close_fingerprints(prints, ["first"]))
    named = prints.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
