from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import mixing


def test_repeated_rows_and_null_ids_keep_one_row_of_each_group(spark):
    # Made up for the test: an exact copy under one id, two texts under one id, and documents without an id.
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"}
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (None, "e"), (None, "f"), (7, "f"), (5, "f")]
    docs = spark.createDataFrame([(i, texts[name], "src", name) for i, name in rows], "doc_id long, text string, source string, name string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.repartition(3), "")
    found = sorted((r.name, r.doc_id) for r in kept.collect())
    assert found == [("a", 1), ("b", 2), ("c", 2), ("d", None), ("e", None), ("f", 5)]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns and sorted(r.name for r in mixed.collect()) == list("abcdef")


def test_mix_counts_copies_by_row(spark):
    # Made up for the test: all rows share one id or have none.
    rows = [(None if i % 2 else 1, "word " * (i + 1), "a" if i < 12 else "b", i) for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    taken = Counter()
    for row in mixed:
        taken[row.source] += row.number + 1
    assert all(abs(taken[source] - target) <= 16 for source, target in targets.items())
    assert max(Counter(r.number for r in mixed).values()) <= 3
