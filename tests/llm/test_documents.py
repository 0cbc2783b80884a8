import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import components, mixing, neighbours, quality, sharding, simhash, toxicity
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def groups(pairs, nodes):
    """Smallest node that links lead to, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_quality_counts(odd_documents, vocabularies):
    assert quality.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert quality.repeated_words([b"a"] * 7) == 7
    assert quality.repeated_lines("a\n\na\n \nb\na") == 2
    measured = odd_documents.select("doc_id", quality.quality_measures(F.col("text"), F.col("lang"), vocabularies).alias("m")).select("doc_id", "m.*")
    rows = {r.doc_id: r for r in measured.collect()}
    for number, text in enumerate(ODD_TEXTS):
        words = (text or "").encode().split()
        assert rows[number].n_words == len(words)
        assert rows[number].word_chars == sum(len(w.decode()) for w in words)
    assert not any(r.kept for r in rows.values())


def test_quality_keeps_labelled_good_documents(spark, vocabularies):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").join(spark.read.parquet(data_dir("sf0.01") + "/labels.parquet"), "doc_id")
    verdicts = docs.select("quality", quality.quality_measures(F.col("text"), F.col("lang"), vocabularies).alias("m")).where("m.n_words >= 10")
    share = {r.quality: r.share for r in verdicts.groupBy("quality").agg(F.avg(F.col("m.kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.2


def test_quality_tells_short_documents_apart(spark, vocabularies):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").join(spark.read.parquet(data_dir("sf0.1") + "/labels.parquet"), "doc_id")
    short = docs.select("quality", quality.quality_measures(F.col("text"), F.col("lang"), vocabularies).alias("m")).where("NOT m.base_failed AND m.n_words < 100")
    share = {r.quality: r.share for r in short.groupBy("quality").agg(F.avg(F.col("m.kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (129, 130)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = groups(pairs, {x for pair in pairs for x in pair})
    assert found == {n: c for n, c in expected.items() if n != c}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {r.doc_id: simhash.simhash(r.text or "") % 2**64 for r in docs.collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(links, prints)
    assert {d: (int(r.fingerprint, 16), r.component_id) for d, r in found.items()} == {d: (prints[d], expected[d]) for d in prints}


def test_close_fingerprints_finds_every_pair_within_two_bits(spark):
    draw = np.random.default_rng(3)
    base = [int(x) for x in draw.integers(-2**63, 2**63 - 1, 20)]
    values = {0, -1}
    for value in base:
        for bits in range(4):
            flipped = value % 2**64
            for bit in draw.choice(64, bits, replace=False):
                flipped ^= 1 << int(bit)
            values.add(flipped - 2**64 if flipped >= 2**63 else flipped)
    prints = spark.createDataFrame(list(enumerate(sorted(values))), "first long, fingerprint long")
    found = {frozenset(r) for r in simhash.close_fingerprints(prints, ["first"]).collect()}
    ordered = sorted(values)
    assert found == {frozenset((i, j)) for i, a in enumerate(ordered) for j, b in enumerate(ordered) if i < j and ((a ^ b) % 2**64).bit_count() <= 2}


def test_fingerprint_index_is_never_broadcast(spark, capsys):
    prints = spark.range(100).selectExpr("id AS first", "id * 7919 AS fingerprint")
    simhash.close_fingerprints(prints, ["first"]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_odd_documents_get_groups(odd_documents):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(odd_documents).collect()}
    assert len(found) == len(ODD_TEXTS) and found[1] == found[2] == found[3] == 0 and found[14] == 13
    assert simhash.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_shards_are_even_and_rebalancing_moves_little(spark):
    sized = sharding.sized_documents(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    sizes = sharding.slot_sizes(sized)
    first = sharding.slot_map(sizes, 8)
    rows = sharding.shard_documents(sized, first).collect()
    loads, places = collections.Counter(), collections.defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        places[row.shard].append(row.slot)
    assert len(rows) == 1000 and max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    grown = {r.virtual_slot: r.shard for r in sharding.slot_map(sizes, 9, first).collect()}
    moved = sum(grown[r.virtual_slot] != r.shard for r in first.collect())
    assert set(grown.values()) == set(range(9)) and moved < 0.5 * len(grown)


def test_sharding_uses_no_python_workers(spark, odd_documents):
    sized = sharding.sized_documents(odd_documents)
    placed = sharding.shard_documents(sized, sharding.slot_map(sharding.slot_sizes(sized), 8))
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert placed.count() == len(ODD_TEXTS) and "Python" not in plan and "Pandas" not in plan
    assert sharding.slot_map(sharding.slot_sizes(sized.limit(0)), 8).count() == 0


def test_mix_reaches_targets(spark, odd_documents):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    sums = mixing.mix_documents(docs).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) < 0.03 * r.target and r.target <= 3 * r.size and r.most <= 3 for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(sum(r.size for r in sums))
    assert mixing.mix_documents(odd_documents).count() == len(ODD_TEXTS)
    assert mixing.mix_documents(odd_documents.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, size long").withColumn("doc_id", F.lit(1))
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": 300.0, "c": 780.0, None: 0.0}


def test_nearest_vectors_recall_and_odd_rows(spark):
    vectors = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    found = collections.defaultdict(set)
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.where(neighbours.usable(F.col("embedding"))).collect()}
    ids = np.array(list(rows))
    unit = np.stack([v / np.linalg.norm(v) for v in rows.values()])
    hits = total = 0
    for query in found:
        scores = unit @ unit[np.flatnonzero(ids == query)[0]]
        best = ids[np.argsort(-scores)]
        best = set(best[best != query][:5].tolist())
        hits, total = hits + len(best & found[query]), total + 5
    assert hits >= 0.9 * total

    odd = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, None]), (6, [0.0, 1.0]), (7, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([*odd, *((i, [1.0, 0.0]) for i in range(10, 40))], "vec_id long, embedding array<float>")
    nearest = neighbours.nearest_vectors(table, F.col("vec_id").isin(0, 3, 7), 3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in nearest] == [(0, 1), (0, 10), (0, 11)]


def test_toxicity_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, toxicity.train_toxicity(docs, labels)).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_toxicity_without_labels_scores_zero(spark, odd_documents):
    model = toxicity.train_toxicity(odd_documents, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert all(r.predicted == 0 for r in toxicity.score_documents(odd_documents, model).collect())


def direct_rates(rows, targets):
    """Rates of a table of (source, classes, words) by plain descent on the dual, with source factors by bisection."""
    total, tilts = sum(words for _, _, words in rows), np.zeros(len(rows[0][1]))
    marks, words = np.array([m for _, m, _ in rows]), np.array([w for _, _, w in rows], float)
    for _ in range(4_000):
        rates = np.exp(marks @ tilts)
        for source, target in targets.items():
            own = np.array([s == source for s, _, _ in rows])
            low, high = 0.0, 1e6
            for _ in range(60):
                middle = (low + high) / 2
                low, high = (middle, high) if (np.minimum(3, middle * rates[own]) * words[own]).sum() < target else (low, middle)
            rates[own] = np.minimum(3, high * rates[own])
        gradient = marks.T @ (words * (rates - 1)) / total + mixing.SLACK * tilts
        if np.abs(gradient).max() < 1e-7:
            break
        tilts -= 3 * gradient
    return rates


def test_balanced_rates_equal_a_direct_solution(spark):
    draw = np.random.default_rng(5)
    cells = {(f"s{s}", tuple(float(draw.random() < 0.4) for _ in range(6))) for s in range(4) for _ in range(9)}
    rows = [(source, list(marks), int(draw.integers(1, 1000))) for source, marks in sorted(cells)]
    sizes = collections.Counter()
    for source, _, words in rows:
        sizes[source] += words
    targets = {"s0": 3.0 * sizes["s0"], "s1": 0.5 * sizes["s1"], "s2": 0.2 * sizes["s2"]}
    targets["s3"] = sum(sizes.values()) - sum(targets.values())
    assert 0 < targets["s3"] < 3 * sizes["s3"]
    table = spark.createDataFrame([(*row, targets[row[0]]) for row in rows], "source string, marks array<double>, words long, target double")
    found = {(r.source, tuple(r.marks)): r.rate for r in mixing.tilted_rates(table, mixing.balancing_tilts(table)).collect()}
    for (source, marks, _), rate in zip(rows, direct_rates(rows, targets), strict=True):
        assert found[source, tuple(marks)] == pytest.approx(rate, abs=1e-3)
