"""Spelling variants: words that differ by one letter, and the form that most texts use.

Pairs of words are found with asymmetric chunks.  The shorter word of a pair (or
either of two equally long ones) is cut into two halves, and one inserted, deleted
or replaced letter leaves one of them whole.  The other word offers its grams with
their positions.  A half can only meet a gram of its own length at its own place,
or one letter further if the edit lies before it, so only those grams are indexed.
Millions of words share their halves, so an index entry also holds the quarter of
the other half that the edit leaves whole, found in the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Runs of letters once A-Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
SHORTEST = 5
FEWEST = 3
#: Words that a task counts before it passes its counts on.
COUNTED_WORDS = 500_000


def letter_runs(text: str) -> list[str]:
    """Longest runs of the letters A-Z, a-z and À-ÿ, A-Z in lower case."""
    return LETTERS.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Runs of ``shortest`` letters or more that occur ``fewest`` times or more in all texts: word and n.

    Takes text and ignores other columns; a null text has no words, and repeated rows count as often as they come.
    """

    def rows(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text or ""))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select("text").mapInPandas(count, "word string, n long").where(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _without_quarter(length: Column, quarter: int, extra: int) -> Column:
    """Key of the column word without one quarter and ``extra`` letters after it, cut as a word of ``length`` letters."""
    start, end = (F.floor(length * q / 4).cast("int") for q in (quarter, quarter + 1))
    before, after = F.substring("word", F.lit(1), start), F.substring("word", end + 1 + extra, F.length("word"))
    return F.xxhash64(length, F.lit(quarter), before, after)


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, once each.

    Takes distinct words of four letters or more with their n; returns word, n, other, other_n.
    """
    length = F.length("word")
    chunks = [_without_quarter(length, quarter, 0) for quarter in range(4)]
    grams = [*chunks, *(_without_quarter(length - 1, quarter, 1) for quarter in range(4))]
    left = words.select("word", "n", F.explode(F.array(*chunks)).alias("key"))
    right = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(*grams)).alias("key"))
    ordered = (F.length("other") > F.length("word")) | (F.col("word") < F.col("other"))
    return left.join(right, "key").where(ordered & (F.levenshtein("word", "other", 1) == 1)).drop("key").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For every word with a form, the last word that forms lead to: word and root.

    Every round doubles the steps that a row has followed.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def variant_groups(words: DataFrame) -> DataFrame:
    """Words with their usual spelling: word, form, root, n, n_near, form_n.

    Takes distinct words with their n.  ``form`` is the near word with the largest
    n (of equals, the first in code-point order) if it is at least twice as
    frequent as the word, else null; ``root`` is the last word that forms lead to,
    or the word itself; ``n_near`` counts near words.
    """
    words = materialize(words)
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("word")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("minus"), F.col("word")).alias("near")))).alias("e")).select("e.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.minus") >= 2 * F.col("n")
    judged = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("near.minus")).alias("form_n")))
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
