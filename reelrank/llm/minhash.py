"""Near-duplicate documents by word shingles: MinHash signatures, a multi-index Hamming join and an exact check.

Two documents are linked if the intersection of their sets of word shingles is
at least ``PERCENT`` percent of the union.

A signature holds ``VALUES`` MinHash values of 16 bits.  Two sets of similarity
s differ in each value with probability 1 - s.  The signature is cut into
chunks of four values.  If two signatures differ in at most ``MOST_DIFFERENT``
values, some chunk holds at most one of the differences, so the two meet in an
index of all chunks with one value left out.  At similarity 0.8 one pair in
about 6,000 differs in more values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.session import materialize

WIDTH = 4
#: Least intersection over union of a link, in percent.
PERCENT = 80
SEED = 42
CHUNKS = 8
VALUES = 4 * CHUNKS
#: By the pigeonhole principle: with one more difference every chunk could hold two.
MOST_DIFFERENT = 2 * CHUNKS - 1
#: Shingles whose hash values are permuted at once.
BLOCK = 1 << 14
#: Size of the table of shingle frequencies, whatever the input.
FREQUENCY_CELLS = 1 << 16
#: Bits of the parity table of a set.
PARITY_BITS = 1 << 10

_DRAW = np.random.default_rng(SEED)
_PLACES = _DRAW.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_PERMUTATIONS = (_DRAW.integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


def shingles(text: str, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Letters A-Z are lower-cased; white space is ASCII white space.  Fewer words
    than ``width`` make one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.full(count, min(len(words), width), np.uint64)
    for place in range(min(width, len(words))):
        mixed += hashes[place : place + count] * _PLACES[place]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash signature of a set that isn't empty: ``CHUNKS`` signed numbers of four 16-bit values each."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), BLOCK):
        np.minimum(least, (hashes[start : start + BLOCK] * _PERMUTATIONS).min(axis=1), out=least)
    return (least >> np.uint64(8)).astype("<u2").view("<i8")


def parity(hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITY_BITS`` cells holds an odd number of members, packed into signed numbers.

    Every member that only one of two sets has turns one bit, so the tables of two
    sets differ in no more bits than the sets differ in members.
    """
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits(counts % 2 == 1).view("<i8")


def signatures(text: Column, width: int = WIDTH) -> Column:
    """Struct of every text's shingle count and its set's digest, signature and parity table; a null text counts as empty."""

    @F.pandas_udf("n_shingles long, digest binary, signature array<long>, parity array<long>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                hashes = shingles(value or "", width)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), signature(hashes) if len(hashes) else [], parity(hashes)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "parity"])

    return measured(text)


def index_keys(values: Column) -> Column:
    """Index entries of a signature: every chunk with each of its four values left out."""
    rest = [values[chunk].bitwiseAND(F.lit(~(0xFFFF << 16 * gap) if gap < 3 else 0xFFFFFFFFFFFF)) for chunk in range(CHUNKS) for gap in range(4)]
    return F.array(*(F.xxhash64(F.lit(part), value) for part, value in enumerate(rest)))


def differing_values(a: Column, b: Column) -> Column:
    """In how many of their 16-bit values two signatures differ."""
    def of_chunk(chunk: int) -> Column:
        bits = a[chunk].bitwiseXOR(b[chunk])
        for step in (8, 4, 2, 1):  # gathers the 16 bits of each value in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))

    return sum((of_chunk(chunk) for chunk in range(1, CHUNKS)), of_chunk(0))


def _overlap_reaches(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar enough."""
    return (100 + PERCENT) * shared >= PERCENT * (a + b)


def _may_overlap(parity_a: str, parity_b: str, a: Column, b: Column) -> Column:
    """Whether two parity tables allow that sets of sizes ``a`` and ``b`` are similar enough."""
    bits = sum((F.bit_count(F.col(parity_a)[i].bitwiseXOR(F.col(parity_b)[i])) for i in range(1, PARITY_BITS // 64)), F.bit_count(F.col(parity_a)[0].bitwiseXOR(F.col(parity_b)[0])))
    return (100 + PERCENT) * bits <= (100 - PERCENT) * (a + b)


def _shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Packed shingle hashes of the documents in ``ids``: id and hashes."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(value or "", width).tobytes() for value in texts])

    chosen = docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return chosen.select(F.col("doc_id").alias("id"), packed("text").alias("hashes"))


def _confirmed(pairs: DataFrame, prints: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of ids (a, b) whose signatures are close and whose whole sets are similar enough."""

    @F.pandas_udf("long")
    def common(left: pd.Series, right: pd.Series) -> pd.Series:
        unpacked = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True))
        return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in unpacked], dtype="int64")

    for side in ("a", "b"):
        pairs = pairs.join(prints.select(F.col("id").alias(side), *(F.col(c).alias(f"{new}_{side}") for c, new in (("n_shingles", "n"), ("signature", "signature"), ("parity", "parity")))), side)
    smaller = F.least("n_a", "n_b")
    close = pairs.where(_overlap_reaches(smaller, F.col("n_a"), F.col("n_b")) & (differing_values(F.col("signature_a"), F.col("signature_b")) <= MOST_DIFFERENT))
    close = close.where(_may_overlap("parity_a", "parity_b", F.col("n_a"), F.col("n_b"))).select("a", "b", "n_a", "n_b")
    for side in ("a", "b"):
        close = close.join(sets.select(F.col("id").alias(side), F.col("hashes").alias(f"hashes_{side}")), side)
    counted = close.select("a", "b", "n_a", "n_b", common("hashes_a", "hashes_b").alias("shared"))
    return counted.where(_overlap_reaches(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in ``sets``, counted in ``FREQUENCY_CELLS`` cells by their hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for packed in batch["hashes"]:
                cells += np.bincount((np.frombuffer(packed, np.uint64) % np.uint64(FREQUENCY_CELLS)).astype(np.int64), minlength=FREQUENCY_CELLS)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "times": cells[used]})

    totals = sets.select("hashes").mapInPandas(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    cells = np.zeros(FREQUENCY_CELLS, np.int64)
    cells[totals["cell"].to_numpy(np.int64)] = totals["times"].to_numpy(np.int64)
    return cells


def _pairs_by_rare_shingles(sets: DataFrame, prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of ids (a, b) from different groups that may be similar enough, judged by their rarest shingles.

    Shingles are put in one order, rare ones first.  At the first shingle that
    two sets share, each must have enough members left to reach the overlap, and
    their parity tables must allow it.
    In a family of edited copies, texts with many edits of their own thus meet
    nobody, however large the family.  Shingles that stand in the same documents,
    such as those of one passage, count as one.
    """
    frequencies = _frequencies(sets)

    @F.pandas_udf("array<struct<shingle: long, left: long>>")
    def rarest(packed: pd.Series) -> pd.Series:
        rows = []
        for value in packed:
            hashes = np.frombuffer(value, np.uint64)
            order = np.lexsort((hashes, frequencies[(hashes % np.uint64(FREQUENCY_CELLS)).astype(np.int64)]))
            left = np.arange(len(hashes), 0, -1)
            chosen = 100 * left >= PERCENT * len(hashes)
            rows.append([{"shingle": s, "left": n} for s, n in zip(hashes[order][chosen].view(np.int64).tolist(), left[chosen].tolist(), strict=True)])
        return pd.Series(rows)

    size = (F.length("hashes") / 8).cast("long")
    grouped = sets.join(groups.withColumnRenamed("node", "id"), "id", "left")
    rare = grouped.select("id", F.coalesce("component", "id").alias("group"), size.alias("n"), F.explode(rarest("hashes")).alias("rare"))
    rare = materialize(rare.select("id", "group", "n", "rare.*"))
    holders = rare.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = holders.where("low < high").select("shingle", F.xxhash64("times", "ids").alias("holders"))
    rare = materialize(rare.join(shared, "shingle").groupBy("holders", "id", "group", "n").agg(F.max("left").alias("left")).join(prints.select("id", "parity"), "id"))
    left, right = (rare.select("holders", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "group", "n", "left", "parity"))) for side in ("a", "b"))
    enough = _overlap_reaches(F.least("left_a", "left_b"), F.col("n_a"), F.col("n_b")) & _may_overlap("parity_a", "parity_b", F.col("n_a"), F.col("n_b"))
    met = left.join(right, (left["holders"] == right["holders"]) & (F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b")) & enough)
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document with its shingle count and group: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that links lead to, the document's own
    included; kept marks the document that has it.  Documents without words are
    linked with nothing.  Takes doc_id and text and ignores other columns; rows
    without a doc_id are left out, repeated rows are returned as often as they come.

    Equal sets are joined into one first.  Index entries that several sets share
    then lead each of them to the smallest and largest id there, which connects
    most of a group without comparing all its pairs.  What remains are pairs
    between the groups so far; they are looked up by their rarest shingles.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    measured = materialize(docs.select("doc_id", signatures(F.col("text"), width).alias("m")).select("doc_id", "m.*"))
    prints = materialize(measured.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("parity").alias("parity")))
    entries = prints.select("id", F.explode(index_keys(F.col("signature"))).alias("key"))
    hubs = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    met = materialize(entries.join(hubs, "key").select("id", F.explode(F.array("low", "high")).alias("hub")).distinct())

    sets = materialize(_shingle_sets(docs, met.select("id").distinct(), width))
    pairs = met.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    groups = connected_components(_confirmed(pairs, prints, sets))
    further = _confirmed(_pairs_by_rare_shingles(sets, prints, groups), prints, sets)
    groups = connected_components(groups.select("node", "component").union(further))

    named = prints.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return measured.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
