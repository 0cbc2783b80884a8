import collections

from reelrank import jobs
from reelrank.sources.tables import Tables
from tests.conftest import data_dir


def kinds(genres):
    return {g.strip().lower() for g in (genres or "").split("|")} - {"", "(no genres listed)"}


def test_every_user_without_factors_gets_the_expected_list(spark):
    folder = data_dir("sf0.001")
    tables = Tables(spark, folder)
    clean = jobs.clean_ratings(spark, folder).collect()
    movies = {r.movie_id: r for r in jobs.movies_latest_version(spark, folder).collect()}
    counts = collections.Counter(r.movie_id for r in clean if r.movie_id in movies)
    liked = collections.defaultdict(set)
    for r in clean:
        if r.rating >= 4 and r.movie_id in movies:
            liked[r.user_id] |= kinds(movies[r.movie_id].genres)
    factors = tables.user_factors().collect()
    users = {r.user_id for r in tables.ratings().collect()} | {r.user_id for r in factors}
    users -= {None} | {r.user_id for r in factors if r.features is not None}
    expected = {}
    for user in users:
        order = sorted(counts, key=lambda m: (not kinds(movies[m].genres) & liked[user], -counts[m], m))
        for rank, movie in enumerate(order[:5], 1):
            expected[user, rank] = (movie, counts[movie], bool(kinds(movies[movie].genres) & liked[user]))
    found = jobs.cold_user_genre_recommendations(spark, folder).collect()
    assert {(r.user_id, r["rank"]): (r.movie_id, r.ratings, r.liked_genre) for r in found} == expected


def test_seen_rates_match_the_lists_without_seen_movies(spark):
    folder = data_dir("sf0.001")
    rates = jobs.seen_rate_by_rank(spark, folder).collect()
    best = {(r.user_id, r.movie_id) for r in jobs.fixed_model_top5_recommendations(spark, folder).collect()}
    unseen = {(r.user_id, r.movie_id) for r in jobs.fixed_model_top5_exclude_seen(spark, folder).collect()}
    assert sum(r.seen for r in rates) == len(best - unseen) and sum(r.recommended for r in rates) == len(best)
