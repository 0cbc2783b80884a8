import numpy as np
import pytest

from reelrank.operators.similarity import all_items_top_k
from reelrank.operators.topk import _depth_needed, pairs_of_blocks, top_k_by_dot, unsettled_users


def brute_top_k(users, items, k, seen=None):
    out = {}
    for uid, u in users.items():
        scores = [(-float(np.dot(u, v)), iid) for iid, v in items.items() if not seen or (uid, iid) not in seen]
        out[uid] = [iid for _, iid in sorted(scores)[:k]]
    return out


def frames(spark, rng, n_users, n_items, levels=4):
    # Few distinct values per component: many exact score ties.
    users = {u: rng.integers(0, levels, 10) / levels for u in range(1, n_users + 1)}
    items = {i: rng.integers(0, levels, 10) / levels for i in range(100, 100 + n_items)}
    udf = spark.createDataFrame([(u, v.astype(float).tolist()) for u, v in users.items()], "user_id long, features array<float>")
    idf = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in items.items()], "movie_id long, features array<float>")
    return users, items, udf, idf


@pytest.mark.parametrize("items_per_block,users_per_block", [(1000, 1000), (7, 5)])
def test_top_k_equals_brute_force_with_ties(spark, items_per_block, users_per_block):
    rng = np.random.default_rng(3)
    users, items, udf, idf = frames(spark, rng, 40, 30)
    got = top_k_by_dot(udf, idf, 5, items_per_block=items_per_block, users_per_block=users_per_block).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r.movie_id)
        assert r.score == pytest.approx(float(np.dot(users[r.user_id], items[r.movie_id])))
    assert lists == brute_top_k(users, items, 5)


def test_exclusion_happens_before_the_cut(spark):
    rng = np.random.default_rng(5)
    users, items, udf, idf = frames(spark, rng, 12, 15)
    seen = {(u, i) for u in users for i in items if (u * 7 + i) % 3 == 0}
    seen_df = spark.createDataFrame(sorted(seen), "user_id long, movie_id long")
    got = top_k_by_dot(udf, idf, 5, seen=seen_df, items_per_block=4).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r.movie_id)
    assert lists == brute_top_k(users, items, 5, seen)
    assert all(len(v) == 5 for v in lists.values())


def test_fewer_items_than_k(spark):
    rng = np.random.default_rng(1)
    users, items, udf, idf = frames(spark, rng, 3, 2)
    got = top_k_by_dot(udf, idf, 5).collect()
    assert len(got) == 6


def test_short_vectors_are_skipped_without_loss(spark):
    draw = np.random.default_rng(2)
    items = draw.random((3000, 8)) ** 4 * draw.random((3000, 1))
    users = draw.random((40, 8)) ** 3
    longest = np.argsort(-np.linalg.norm(items, axis=1))
    assert _depth_needed(users, items, longest, 10, 0.0).mean() < 2500
    frames_of = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{name} long, features array<double>")
                 for x, name in ((users, "user_id"), (items, "movie_id"))]
    got = {(r.user_id, r["rank"]): r.movie_id for r in top_k_by_dot(*frames_of, 10).collect()}
    best = np.argsort(-(users @ items.T), axis=1, kind="stable")[:, :10]
    assert got == {(u, n + 1): int(m) for u, row in enumerate(best) for n, m in enumerate(row)}


def test_all_items_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vecs = {}
    rows = []
    for m in range(1, 41):
        buckets = sorted(rng.choice(12, size=rng.integers(0, 4), replace=False).tolist())
        w = rng.random(len(buckets))
        w = (w / np.linalg.norm(w)) if len(buckets) else w
        v = np.zeros(12)
        v[buckets] = w
        vecs[m] = v
        rows.append((m, buckets, w.tolist()))
    unit = spark.createDataFrame(rows, "movie_id long, buckets array<int>, weights array<double>")
    got = all_items_top_k(unit, 10, num_features=12, block=9).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.movie_id, r["rank"])):
        lists.setdefault(r.movie_id, []).append(r.similar_id)
    for s, v in vecs.items():
        scored = sorted((-round(float(v @ vecs[m]), 6), m) for m in vecs if m != s)
        assert lists[s] == [m for _, m in scored[:10]]


def test_seen_movies_are_left_out_of_the_bounds(spark):
    # Users 0 and 1 have seen all, or all but three, of the longest vectors, so these alone give no bound.
    draw = np.random.default_rng(8)
    items = draw.random((600, 4)) * (np.arange(600)[::-1, None] + 1.0)
    users = draw.random((6, 4))
    seen = {(0, m) for m in range(400)} | {(1, m) for m in range(3, 500)} | {(2, 1)}
    user_rows, item_rows = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{name} long, features array<double>")
                            for x, name in ((users, "user_id"), (items, "movie_id")))
    got = top_k_by_dot(user_rows, item_rows, 5, seen=spark.createDataFrame(sorted(seen), "user_id long, movie_id long")).collect()
    lists = {u: [r.movie_id for r in sorted(got, key=lambda r: r["rank"]) if r.user_id == u] for u in range(6)}
    assert lists == brute_top_k(dict(enumerate(users)), dict(enumerate(items)), 5, seen)


def test_blocks_are_no_more_than_cores_need():
    # 30 blocks of movies keep every core busy, so all users stay in one block and no movie is copied.
    assert pairs_of_blocks(30, 30, 8, 1, 100) == (1, 30)
    assert pairs_of_blocks(2_400_000, 600_000, 200) == (34, 6)


def test_users_settled_by_the_longest_vectors_meet_no_other_block(spark):
    # A few long vectors hold everyone's best; user 0 has seen most of them, and user 1 has no direction.
    draw = np.random.default_rng(9)
    items = draw.random((400, 4)) + 0.5
    items[::20] *= 50
    users = draw.random((30, 4)) + 0.1
    users[1] = 0
    seen = {(0, m) for m in range(0, 400, 20) if m > 40} | {(1, 0), (1, 2)}
    user_rows, item_rows = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{name} long, features array<double>")
                            for x, name in ((users, "user_id"), (items, "movie_id")))
    got = top_k_by_dot(user_rows, item_rows, 5, seen=spark.createDataFrame(sorted(seen), "user_id long, movie_id long"), items_per_block=20)
    lists = {}
    for r in sorted(got.collect(), key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(r.user_id, []).append(r.movie_id)
    assert lists == brute_top_k(dict(enumerate(users)), dict(enumerate(items)), 5, seen)
    long_only = top_k_by_dot(user_rows, item_rows.where("movie_id % 20 = 0"), 5, seen=spark.createDataFrame(sorted(seen), "user_id long, movie_id long"))
    left = unsettled_users(user_rows, long_only, 5, float(np.linalg.norm(np.delete(items, np.s_[::20], axis=0), axis=1).max()))
    assert sorted(r.user_id for r in left.collect()) == [0, 1]
