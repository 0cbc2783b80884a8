"""Physical plans: top-k cut before the shuffle, no all-pairs joins, no row-at-a-time Python."""

from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.operators.cleaning import clean_ratings
from reelrank.operators.ranking import rank_within
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").cast("double").alias("v"))
    plan = plan_of(rank_within(df, ["g"], [F.col("v").desc()], 3))
    assert "WindowGroupLimit" in plan


def test_recommendation_and_similarity_plans_have_no_pair_joins(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.fixed_model_top5_recommendations, jobs.all_items_top10_similar, jobs.fixed_model_hybrid_top10,
                jobs.fixed_model_evaluation, jobs.popularity_baseline_evaluation):
        plan = plan_of(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
        assert "BatchEvalPython" not in plan, job.__name__


def test_block_scoring_keeps_its_own_number_of_tasks(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.fixed_model_top5_recommendations, jobs.all_items_top10_similar):
        plan = plan_of(job(spark, folder))
        scored = plan[plan.index("FlatMapCoGroupsInPandas"):]
        assert scored.count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in scored.split("REPARTITION_BY_NUM")[0], job.__name__


def test_statistics_read_the_ratings_once(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.rating_value_histogram, jobs.user_genre_affinity):
        assert plan_of(job(spark, folder)).split("Initial Plan")[0].count("ratings.parquet") == 1, job.__name__


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.user_rating_stats(spark, data_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "loaded_at" not in schema


def test_clean_ratings_shuffle_once(spark):
    ratings = spark.read.parquet(data_dir("sf0.001") + "/ratings.parquet")
    plan = clean_ratings(ratings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_popular_movies_ratings_meet_its_genres_in_several_tasks(spark):
    from reelrank.operators.stats import with_genres

    ratings = spark.range(400).selectExpr("id AS user_id", "7L AS movie_id", "4.0D AS rating")
    movies = spark.createDataFrame([(7, "Drama|Crime")], "movie_id long, genres string")
    # Small tables would be broadcast; large ones are joined by key.
    joined = with_genres(ratings.hint("merge"), movies).select("user_id", "_genres", F.spark_partition_id().alias("task"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = joined.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(rows) == 400 and all(sorted(r._genres) == ["crime", "drama"] for r in rows)
    assert len({r.task for r in rows}) > 2
