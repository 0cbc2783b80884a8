"""Toxicity scores by weak supervision.

Words and word beginnings that labelled toxic documents share become voters.  A
generative label model weighs the voters and the given label against each
other and gives every training document a probability of being toxic.  A
linear classifier learns from these probabilities and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.session import materialize

#: Labelled documents that the model learns from at most, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000
#: Candidate features kept, by how strongly they go with toxic labels.
MOST_FEATURES = 4_000
#: Least evidence (log-likelihood ratio) of a classifier feature, and of a feature that also votes.
FEATURE_EVIDENCE = 8.0
VOTER_EVIDENCE = 18.0
#: Lengths of word beginnings.
PREFIXES = (4, 5, 6, 7)
REMEMBERED_WORDS = 500_000
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


class ToxicityModel(NamedTuple):
    """Weight of every feature and the constant; the score is the logistic function of their sum."""

    weights: dict[str, float]
    constant: float


def word_features(word: str) -> set[str]:
    """Lower-cased letter runs of one word, and their beginnings marked by a star."""
    runs = _LETTERS.findall(word.lower())
    return {*runs, *(run[:n] + "*" for run in runs for n in PREFIXES if len(run) >= n)}


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth, by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of the toxic class for every row, by expectation maximisation.

    ``votes`` is a 0/1 matrix of rows and voters, ``labels`` the given labels,
    which take part as one more voter.  Each voter has its own rates of firing
    in the two classes; a silent voter abstains, as it may know another
    language only, while a label of 0 speaks for the clean class.  Voters that fire together within a class repeat each
    other; each counts by the inverse of its summed correlations.
    """
    marks = np.column_stack([votes, labels]).astype(np.float64)
    toxic = labels * 0.9 + 0.05
    prior = np.log(labels.mean() / (1 - labels.mean()))
    for _ in range(rounds):
        rates = np.stack([((1 - toxic) @ marks + 0.1) / ((1 - toxic).sum() + 1), (toxic @ marks + 0.1) / (toxic.sum() + 1)])
        spread = marks - np.outer(1 - toxic, rates[0]) - np.outer(toxic, rates[1])
        covariance = spread.T @ spread
        scale = np.sqrt(np.diag(covariance)) + 1e-9
        repeats = np.clip(np.abs(covariance) / np.outer(scale, scale), 0, 1)
        repeats[repeats < 0.2] = 0  # chance
        np.fill_diagonal(repeats, 1)
        share = 1 / repeats.sum(axis=1)
        share[-1] = 1  # people gave the labels, they repeat no lexicon
        fired = share * np.log(rates[1] / rates[0])
        unmarked = np.log((1 - rates[1, -1]) / (1 - rates[0, -1])) * share[-1]
        odds = prior + marks @ fired + (1 - labels) * unmarked
        toxic = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return toxic


def _presence(features: list[str]):
    """Column function: sorted positions in ``features`` of those that a text has."""
    numbers = {f: i for i, f in enumerate(features)}

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        found = ({numbers[f] for w in set(t.split()) for f in word_features(w) if f in numbers} for t in texts)
        return pd.Series([sorted(x) for x in found])

    return present


@F.pandas_udf(T.ArrayType(T.StringType()))
def _all_features(texts: pd.Series) -> pd.Series:
    return pd.Series([list(set().union(*map(word_features, set(t.split())))) for t in texts])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from up to ``SAMPLE_DOCUMENTS`` labelled documents outside the held-out fifth.

    Takes doc_id and text of ``docs``, doc_id and toxic of ``labels``; rows
    with a null among these teach nothing.  Without labels of both classes the
    model scores every text 0.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    sample = materialize(texts.join(F.broadcast(picked), "doc_id").repartition("doc_id"))
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, -50.0)

    # Evidence: how much better the two classes' own rates explain the counts than a common rate.
    counts = sample.select("toxic", F.explode(_all_features("text")).alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("uses")).where("hits >= 3")
    base = totals[1] / (totals[0] + totals[1])
    share = F.col("hits") / F.col("uses")
    rest = F.col("uses") - F.col("hits")
    evidence = 2 * (F.col("hits") * F.log(share / base) + F.when(rest > 0, rest * F.log((1 - share) / (1 - base))).otherwise(0))
    rows = counts.where(share > 0.5).select("feature", evidence.alias("evidence")).where(F.col("evidence") >= FEATURE_EVIDENCE).orderBy(
        F.desc("evidence"), "feature").limit(MOST_FEATURES).collect()
    features = [row["feature"] for row in rows]
    if not features:
        return ToxicityModel({}, -50.0)

    voters = max(1, sum(row["evidence"] >= VOTER_EVIDENCE for row in rows[:500]))
    marked = sample.select("toxic", _presence(features)("text").alias("present")).collect()  # at most SAMPLE_DOCUMENTS short rows
    votes = np.zeros((len(marked), voters), np.uint8)
    for i, row in enumerate(marked):
        votes[i, [f for f in row["present"] if f < voters]] = 1
    toxic = label_model(votes, np.array([row["toxic"] for row in marked]))

    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())])
    soft = [
        (SparseVector(len(features), row["present"], [1.0] * len(row["present"])), label, float(weight))
        for row, p in zip(marked, toxic, strict=True) for label, weight in ((1.0, p), (0.0, 1 - p))]
    examples = docs.sparkSession.createDataFrame(soft, schema)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=60).fit(examples)
    return ToxicityModel(dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True)), float(fitted.intercept))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of every whole text between 0 and 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            sums = []
            for value in texts:
                words = set((value or "").split())
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in words.difference(known):
                    known[word] = tuple(f for f in word_features(word) if f in model.weights)
                found = set().union(*map(known.__getitem__, words))
                sums.append(model.constant + sum(model.weights[f] for f in sorted(found)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -50, 50))))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document; other columns are ignored."""
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
