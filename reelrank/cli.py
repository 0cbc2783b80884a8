"""Submitted jobs: ``spark-submit -m reelrank.cli <job> [options]`` or ``python -m reelrank.cli``.

Every job reads its inputs with declared schemas (Parquet by default, header
CSV with ``--format csv``) and replaces its output folder, so a rerun after a
stop leaves one complete result.  The session comes from spark-submit; the
shared checkpoint folder is taken from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelrank.operators.factors import FactorModel
from reelrank.sources import csv_io, tables


# State of streaming jobs grows with the number of keys; RocksDB keeps it off the JVM heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _session(name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"reelrank-{name}")
    if name.startswith("stream"):
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _ratings(spark, args):
    return tables.read_ratings(spark, args.ratings, args.format)


def _movies(spark, args):
    return tables.read_movies(spark, args.movies, args.format)


def _factors(spark, args) -> FactorModel:
    return FactorModel(tables.read_user_factors(spark, args.user_factors),
                       tables.read_item_factors(spark, args.item_factors))


def content_similar(spark, args):
    from reelrank.plans.content import content_similar_items

    ranked = content_similar_items(_movies(spark, args), seed_id=args.seed)
    csv_io.write_sorted_csv(ranked, args.out, [F.col("rank")])


def als_top5(spark, args):
    from reelrank.plans.collaborative import TrainedModel, holdout_data, top_recommendations

    ratings = _ratings(spark, args)
    trained = TrainedModel(ratings, data=holdout_data(ratings))
    csv_io.write_csv(top_recommendations(trained, _movies(spark, args), 5), args.out)


def hybrid_top10(spark, args):
    from reelrank.plans.collaborative import TrainedModel, holdout_data, hybrid_recommendations

    ratings = _ratings(spark, args)
    trained = TrainedModel(ratings, data=holdout_data(ratings))
    csv_io.write_csv(hybrid_recommendations(trained, _movies(spark, args), 10), args.out)


def als_evaluate(spark, args):
    from reelrank.operators.metrics import metrics_table
    from reelrank.plans.collaborative import TrainedModel, evaluation, holdout_data
    from reelrank.session import materialize

    ratings = _ratings(spark, args)
    trained = TrainedModel(ratings, data=holdout_data(ratings))
    table = materialize(metrics_table(evaluation(trained)))
    if args.out:
        csv_io.write_csv(table, args.out)
    for row in table.collect():  # four rows
        print(f"{row.metric}\t{row.value}")


def fixed_top5(spark, args):
    from reelrank.plans.fixed_model import top_recommendations

    csv_io.write_csv(top_recommendations(_factors(spark, args), _movies(spark, args), 5), args.out)


def new_user_top5(spark, args):
    from reelrank.plans.new_users import new_user_recommendations

    users, items = tables.read_user_factors(spark, args.user_factors), tables.read_item_factors(spark, args.item_factors)
    csv_io.write_csv(new_user_recommendations(_ratings(spark, args), _movies(spark, args), users, items), args.out)


def implicit_top5(spark, args):
    from reelrank.plans.implicit import implicit_recommendations

    csv_io.write_csv(implicit_recommendations(_ratings(spark, args), _movies(spark, args)), args.out)


def fixed_hybrid(spark, args):
    from reelrank.plans.fixed_model import hybrid_top

    csv_io.write_csv(hybrid_top(_factors(spark, args), _movies(spark, args), seed_id=args.seed), args.out)


def ingest_ratings(spark, args):
    from reelrank.sources.uploads import ingest_counts, parse_rating_lines, write_ingest

    lines = tables.read_upload_lines(spark, args.lines)
    parsed = parse_rating_lines(lines)
    write_ingest(parsed, args.valid_out, args.quarantine_out, lines)
    for row in ingest_counts(lines, parsed, "ratings").collect():
        print(f"valid\t{row.valid}\ninvalid\t{row.invalid}\nskipped\t{row.skipped}")


def ingest_movies(spark, args):
    from reelrank.sources.uploads import ingest_counts, parse_movie_lines, write_ingest

    lines = tables.read_upload_lines(spark, args.lines)
    parsed = parse_movie_lines(lines)
    write_ingest(parsed, args.valid_out, args.quarantine_out, lines)
    for row in ingest_counts(lines, parsed, "movies").collect():
        print(f"valid\t{row.valid}\ninvalid\t{row.invalid}\nskipped\t{row.skipped}")


def merge_catalogue(spark, args):
    """Write the merged catalogue (catalogue rows plus valid feed rows, newest version wins)."""
    from reelrank.operators.merge import merge_catalogue as merged
    from reelrank.sources.uploads import parse_movie_lines

    lines = tables.read_upload_lines(spark, args.lines)
    merged(_movies(spark, args), parse_movie_lines(lines), lines).write.mode("overwrite").parquet(args.out)


def merge_ratings(spark, args):
    from reelrank.plans.batches import merge_daily_loads

    merge_daily_loads(_ratings(spark, args), args.root, max_steps=args.max_steps)


def publish_snapshot(spark, args):
    from reelrank.plans.snapshot import publish, retrain_all

    print(publish(retrain_all(_ratings(spark, args)), args.root))


def stream_ratings(spark, args):
    from reelrank.streaming import ratings as rs

    start = {"current": rs.start_current_ratings, "movie-stats": rs.start_movie_stats,
             "daily": rs.start_daily_counts}[args.view]
    start(spark, args.source, args.out, args.checkpoint, args.files_per_batch, args.continuous).awaitTermination()


def stream_uploads(spark, args):
    from reelrank.streaming.uploads import start_rating_uploads

    start_rating_uploads(spark, args.source, args.out, args.checkpoint, args.files_per_batch,
                         args.continuous).awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, *opts):
        p = sub.add_parser(name)
        p.set_defaults(fn=fn)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        for opt in opts:
            p.add_argument(f"--{opt}", required=opt not in ("seed", "max-steps", "files-per-batch"),
                           type=int if opt in ("seed", "max-steps", "files-per-batch") else str,
                           default=1 if opt == "seed" else None)
        return p

    job("content-similar", content_similar, "movies", "out", "seed")
    job("als-top5", als_top5, "ratings", "movies", "out")
    job("hybrid-top10", hybrid_top10, "ratings", "movies", "out")
    job("als-evaluate", als_evaluate, "ratings").add_argument("--out")
    job("fixed-top5", fixed_top5, "user-factors", "item-factors", "movies", "out")
    job("new-user-top5", new_user_top5, "ratings", "user-factors", "item-factors", "movies", "out")
    job("implicit-top5", implicit_top5, "ratings", "movies", "out")
    job("fixed-hybrid", fixed_hybrid, "user-factors", "item-factors", "movies", "out", "seed")
    job("ingest-ratings", ingest_ratings, "lines", "valid-out", "quarantine-out")
    job("ingest-movies", ingest_movies, "lines", "valid-out", "quarantine-out")
    job("merge-catalogue", merge_catalogue, "movies", "lines", "out")
    job("merge-ratings", merge_ratings, "ratings", "root", "max-steps")
    job("publish-snapshot", publish_snapshot, "ratings", "root")
    s = job("stream-ratings", stream_ratings, "source", "out", "checkpoint", "files-per-batch")
    s.add_argument("--view", choices=["current", "movie-stats", "daily"], default="current")
    s.add_argument("--continuous", action="store_true")
    u = job("stream-uploads", stream_uploads, "source", "out", "checkpoint", "files-per-batch")
    u.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = _session(args.job)
    args.fn(spark, args)


if __name__ == "__main__":
    main()
