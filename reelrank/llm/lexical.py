"""Ranked lexical search: the documents with the largest inner product with each query text.

A document is a sparse vector of term impacts, a query a sparse vector of term
weights, and all scores are whole numbers.  Every task arranges its documents in
ball trees.  A ball has a centroid c and, for every term, a radius r: how far a
document in it lies above the centroid at most.  So none scores more than q.(c + r).
Balls are opened in the order of this bound until it falls below the k-th best score
so far; the documents of opened leaves are scored exactly.  Bounds are rounded up, so
rounding never hides a document.  (One radius for all terms together, q.c + |q| r, is
too coarse for text: hardly any ball then stays closed.)
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_within
from reelrank.session import materialize

#: Bytes to bytes: A-Z become a-z, digits, letters and all bytes beyond ASCII stay, the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents in a leaf, and in a tree.
LEAF = 16
TREE = 4096
#: Most numbers held for the balls of a tree; with more terms, trees get smaller.
BALL_CELLS = 1 << 23
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 23
#: Relative allowance for the rounding of bounds, far above the error of sums of doubles.
ALLOWANCE = 1e-9


def terms(text: str) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length and known terms of every document that has a term: doc_id, n_terms, terms, times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = terms(text or "")
                if found:
                    numbers = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found))
                    rows.append((doc_id, len(found), *np.unique(numbers[numbers >= 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "times"])

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInPandas(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class BallTree:
    """Sparse vectors of whole numbers, searched for the largest inner products.

    ``starts`` tells where the entries of each row begin in ``columns`` and ``values``.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, scale: np.ndarray):
        lengths = np.diff(starts)
        rows = np.repeat(np.arange(len(ids)), lengths)
        scaled = values * scale[columns]
        # A few random directions are enough to tell where to cut.
        directions = np.random.default_rng(1).standard_normal((len(scale), 8))
        places = np.stack([np.bincount(rows, scaled * directions[columns, d], len(ids)) for d in range(8)], axis=1)
        self.nodes: list[tuple[int, int, int]] = []  # first and last row, and the first child's number or 0
        order = np.arange(len(ids))
        self._split(order, places)
        spots = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in order])
        self.ids, self.columns, self.values = ids[order], columns[spots], values[spots]
        self.starts = np.concatenate([[0], np.cumsum(lengths[order])])
        self._measure(scale)

    def _split(self, order: np.ndarray, places: np.ndarray) -> None:
        """Cut balls in two until they are leaves; sorts ``order`` so that every ball is a range of rows."""
        self.nodes.append((0, len(order), 0))
        for number, (first, last, _) in enumerate(self.nodes):
            if last - first > LEAF:
                own = order[first:last]
                middle = places[own].mean(axis=0)
                far = places[own[np.argmax(((places[own] - middle) ** 2).sum(axis=1))]]
                along = places[own] @ (far - middle)
                half = (last - first) // 2
                order[first:last] = own[np.argpartition(along, half)]
                self.nodes[number] = (first, last, len(self.nodes))
                self.nodes += [(first, first + half, 0), (first + half, last, 0)]

    def _measure(self, scale: np.ndarray) -> None:
        """Work out ``reach``, the sum of centroid and radius, of every ball; that of a ball is the larger one of its parts."""
        scaled = self.values * scale[self.columns]
        self.reach = np.zeros((len(self.nodes), len(scale)))
        for number in range(len(self.nodes) - 1, -1, -1):
            first, last, child = self.nodes[number]
            if child:
                np.maximum(self.reach[child], self.reach[child + 1], out=self.reach[number])
            else:
                own = slice(self.starts[first], self.starts[last])
                np.maximum.at(self.reach[number], self.columns[own], scaled[own])

    def search(self, columns: np.ndarray, counts: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Put the rows that belong to the ``k`` best into ``best``, a heap of (score, -id); returns how many leaves were scored.

        The query has ``counts`` in ``columns``; ``weights`` are its dense weights.
        """
        bounds = self.reach[:, columns] @ counts * (1 + ALLOWANCE)
        waiting, opened = [(-bounds[0], 0)], 0
        while waiting:
            bound, number = heapq.heappop(waiting)
            if -bound < (best[0][0] if len(best) == k else 1):
                break
            first, last, child = self.nodes[number]
            if child:
                for part in (child, child + 1):
                    heapq.heappush(waiting, (max(bound, -bounds[part]), part))
                continue
            opened += 1
            own = slice(self.starts[first], self.starts[last])
            sums = np.concatenate([[0], np.cumsum(weights[self.columns[own]] * self.values[own])])
            edges = self.starts[first : last + 1] - self.starts[first]
            scores = sums[edges[1:]] - sums[edges[:-1]]
            for row in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                entry = (int(scores[row]), -int(self.ids[first + row]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return opened


def _search(vectors: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query (number, terms, counts): query, doc_id, score."""
    rows_in_tree = max(LEAF, min(TREE, BALL_CELLS // len(weights) * LEAF // 2))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, len(batch), rows_in_tree):
                part = batch.iloc[start : start + rows_in_tree]
                sizes = part["terms"].map(len).to_numpy()
                columns, times = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "times"))
                lengths = 25 + 75 * part["n_terms"].to_numpy(np.int64) * documents // length
                impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(lengths, sizes))
                tree = BallTree(part["doc_id"].to_numpy(np.int64), np.concatenate([[0], np.cumsum(sizes)]), columns, impacts, weights.astype(float))
                for (_, own, counts), found in zip(queries, best, strict=True):
                    dense = np.zeros(len(weights), np.int64)
                    dense[own] = weights[own] * counts
                    tree.search(own, counts, dense, found, k)
        rows = [(query[0], -minus, score) for query, found in zip(queries, best, strict=True) for score, minus in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    return vectors.mapInPandas(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    Takes doc_id and text, and item_id and text; ignores other columns.  Documents
    without a doc_id are left out, repeated rows of a document count and rank as
    often as they come.  The distinct texts of one item_id make one query; items
    without terms, and documents that score 0, have no rows.  Equal scores rank by doc_id.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) with N documents, of
    which df hold it.  Its impact on a document of n terms, in which it occurs tf
    times, is 10^9 tf div (1000 tf + 8 m), where m = 25 + 75 n / (mean of n).

    Items are searched for in blocks of about ``QUERY_BYTES``; a pass holds the terms of one block.
    """
    texts = materialize(items.where(F.col("text").isNotNull()).select("item_id", "text").distinct())
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    ranked = [_rank_block(docs, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    result = ranked[0]
    for other in ranked[1:]:
        result = result.union(other)
    return result


def _rank_block(docs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    by_item: dict[int | None, Counter[bytes]] = {}
    for item_id, text in texts.toLocalIterator():
        by_item.setdefault(item_id, Counter()).update(terms(text))
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*by_item.values())))}
    vectors = materialize(term_vectors(docs, vocabulary))
    documents, length = vectors.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = np.zeros(max(1, len(vocabulary)))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)

    names, queries = list(by_item), []
    for number, name in enumerate(names):
        numbers = np.array([vocabulary[t] for t in by_item[name]], np.int64)
        if len(numbers):
            queries.append((number, numbers, np.array(list(by_item[name].values()), np.int64)))
    found = _search(vectors.where(F.size("terms") > 0), queries, weights, documents, length or 1, k)
    best = rank_within(found, ["query"], [F.col("score").desc(), F.col("doc_id").asc()], k)
    items = texts.sparkSession.createDataFrame(list(enumerate(names)), "query long, item_id long")
    return best.join(items, "query").select("item_id", "rank", "doc_id", "score")
