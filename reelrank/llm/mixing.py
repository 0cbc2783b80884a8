"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  The
rates give each source exactly its target of words.  Sources differ in their
languages and text lengths, so new source weights would shift these too; the
rates also keep the words of each language and length class near what the
corpus has, as far as the sources allow.  Of all such rates, the chosen ones
stay closest to 1 in relative entropy, counted per word: they are exponential
in one tilt for each constraint.  Newton's method finds the tilts; every step
sums gradient and curvature over the corpus.  Rates are then rounded into whole
copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3
#: Languages whose words are balanced; all others count as one more class.
LANGUAGES = ("en", "de", "fr", "es")
#: Least words of the length classes above the shortest one.
LENGTHS = (100, 1_000)
#: Share of all words by which a class may miss its constraint for each unit of its tilt: sources come first.
SLACK = 0.1
#: Most Newton steps, and the share of all words that the last gradient may differ from zero.
NEWTON_STEPS = 20
PRECISION = 1e-6
#: Documents rounded together; larger sources are split.
GROUP_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Words and target of every source: source, source_size, target, documents.

    Sources in code-point order, null last, take the weights in turn and share
    all words by them.  Targets stop at three times the source's words; the
    excess is shared among the others by weight until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # From here on there is one row per source.
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    # Words per unit of weight if all sources that fill up earlier are full: the largest such value is the final one.
    most = F.col("source_size") * MOST_REPEATS
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return weighted.withColumn("level", level).select(
        "source", "source_size", "documents",
        F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def _marks(lang: Column, size: Column) -> list[Column]:
    """0 or 1 for every balanced class: the languages, then the length classes above the shortest."""
    language = [F.coalesce(lang == name, F.lit(False)) for name in LANGUAGES]
    length = [(size >= low) & ((size < high) if high else F.lit(True)) for low, high in zip(LENGTHS, [*LENGTHS[1:], None])]
    return [mark.cast("double") for mark in [*language, *length]]


def tilted_rates(cells: DataFrame, tilts: Sequence[float]) -> DataFrame:
    """``cells`` with ``rate``: exp(tilts of the classes) times a factor that gives each source its target.

    No rate exceeds ``MOST_REPEATS``.  Cells that reach it first, by their tilt, fill up, and the others of
    the source share the rest; the largest factor found along this order is the final one.
    """
    tilted = cells.withColumn("tilt", F.exp(sum((F.element_at("marks", i + 1) * float(t) for i, t in enumerate(tilts)), F.lit(0.0))))
    # A source has at most one cell for each pair of classes.
    order = Window.partitionBy("source").orderBy(F.desc("tilt"), "marks")
    full = F.coalesce(F.sum(F.col("words") * MOST_REPEATS).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("tilt")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factors = tilted.withColumn("factor", F.when(rest > 0, (F.col("target") - full) / rest))
    factor = F.coalesce(F.max("factor").over(Window.partitionBy("source")), F.lit(1.0))
    return factors.withColumn("rate", F.least(F.lit(float(MOST_REPEATS)), factor * F.col("tilt"))).drop("factor", "tilt")


def balancing_tilts(cells: DataFrame) -> list[float]:
    """Tilts of the classes by Newton steps on the convex dual, whose source tilts are solved exactly within each step.

    Every step sums over all ``cells`` the words that the present rates take:
    the gradient is each class's surplus of words, the curvature their
    covariance within sources, of documents below the largest rate.
    """
    count = len(LANGUAGES) + len(LENGTHS)
    tilts, longest, last = np.zeros(count), 1.0, np.inf
    mark = [F.element_at("marks", i + 1) for i in range(count)]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    for _ in range(NEWTON_STEPS):
        taken = F.col("words") * F.col("rate")
        free = F.when(F.col("rate") < MOST_REPEATS, taken).otherwise(0.0)
        by_source = tilted_rates(cells, tilts).groupBy("source").agg(
            F.sum("words").alias("words"), F.sum(free).alias("free"),
            *(F.sum((taken - F.col("words")) * m).alias(f"surplus{i}") for i, m in enumerate(mark)),
            *(F.sum(free * m).alias(f"free{i}") for i, m in enumerate(mark)),
            *(F.sum(free * mark[i] * mark[j]).alias(f"both{i}_{j}") for i, j in pairs))
        spread = lambda i, j: F.col(f"both{i}_{j}") - F.when(F.col("free") > 0, F.col(f"free{i}") * F.col(f"free{j}") / F.col("free")).otherwise(0.0)
        sums = by_source.agg(F.sum("words"), *(F.sum(f"surplus{i}") for i in range(count)), *(F.sum(spread(i, j)) for i, j in pairs)).first()
        if not sums[0]:
            break
        gradient = np.array(sums[1 : count + 1]) / sums[0] + SLACK * tilts
        curvature = np.zeros((count, count))
        for (i, j), value in zip(pairs, sums[count + 1 :], strict=True):
            curvature[i, j] = curvature[j, i] = value / sums[0]
        size = float(np.abs(gradient).max())
        if size < PRECISION:
            break
        if size > last:  # too far: halve the way from here on
            longest /= 2
        step = -np.linalg.solve(curvature + SLACK * np.eye(count), gradient)
        tilts = tilts + step * min(1.0, longest / np.abs(step).max())
        last = size
    return tilts.tolist()


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies near the rates, largest documents first, so that later ones even out what these miss."""
    rows = rows.sort_values(["size", "doc_id", "key"], ascending=[False, True, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist(), strict=True):
        whole = int(rate + 1e-9)
        owed += (rate - whole) * size
        extra = rate - whole > 1e-9 and 2 * owed >= size
        owed -= size * extra
        copies.append(whole + extra)
    return rows.assign(copies=copies)[["key", "source", "size", "source_size", "target", "copies"]]


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, key: str = "doc_id") -> DataFrame:
    """Copies of every document in the mix: its key, source, size, source_size, target, copies.

    Takes doc_id, text, source and lang, if there is one, and ignores other columns.  A null source
    is one of its own; a null language belongs to the class of other ones.  Repeated rows are
    documents of their own.  Equal input gives equal copies, whatever the partitions.
    ``key`` names the column of whole numbers that tells the rows apart, if
    doc_id doesn't.
    """
    size = word_count(F.col("text"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    sizes = docs.select("doc_id", F.col(key).alias("key"), "source", size.alias("size"), F.array(*_marks(lang, size)).alias("marks"))
    # Documents of one source and the same classes share all tilts, so the sums run over one row for each such cell.
    cells = materialize(sizes.groupBy("source", "marks").agg(F.sum("size").alias("size"), F.count("*").alias("documents")))
    targets = source_targets(cells, weights).drop("documents")
    balanced = materialize(cells.withColumnRenamed("size", "words").alias("c").join(targets.alias("s"), F.expr("c.source <=> s.source")).select(
        "c.source", "marks", "words", "documents", "source_size", "target"))
    rated = tilted_rates(balanced, balancing_tilts(balanced)).withColumn("documents", F.sum("documents").over(Window.partitionBy("source")))
    joined = sizes.alias("d").join(rated.alias("s"), F.expr("d.source <=> s.source AND d.marks = s.marks")).select(
        "d.doc_id", "d.key", "d.source", "d.size", "s.source_size", "s.target", "s.rate",
        F.pmod(F.xxhash64(F.coalesce("d.doc_id", "d.key")), F.ceil(F.col("s.documents") / GROUP_ROWS)).alias("group"))
    return joined.groupBy("source", "group").applyInPandas(
        _round_group, "key long, source string, size long, source_size long, target double, copies long").withColumnRenamed("key", key)
