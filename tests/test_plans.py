"""Plan shapes that matter at scale: group limits before the single ranking step,
broadcasts by measured size, pushed filters, partial aggregation and no Python stages in
jobs built from Spark expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith.operators import joins, ranking
from rowsmith.plans import quotes, ratings, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_top_k_limits_each_task_first(spark, sf_small):
    counts = spark.read.parquet(f"{sf_small}/ratings.parquet").groupBy("user_id").count()
    top = ranking.top_k_with_ties(counts, [F.col("count").desc()], 25)
    assert "WindowGroupLimit" in _optimized(top)


def test_lookup_join_leaves_the_strategy_to_measured_size(spark, sf_small):
    counts = spark.read.parquet(f"{sf_small}/ratings.parquet").groupBy("movie_id").count()
    movies = spark.read.parquet(f"{sf_small}/movies.parquet")
    assert "BroadcastHashJoin" in _optimized(joins.lookup_join(counts, movies, "movie_id"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "SortMergeJoin" in _optimized(joins.lookup_join(counts, movies, "movie_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lookup_filters_reach_the_scan(spark, sf_small, tmp_path):
    found = quotes.cluster_quotes(spark, sf_small, out_dir=str(tmp_path / "clustered"))
    plan = _optimized(found)
    assert "PushedFilters" in plan and "EqualTo(stock_symbol,NAN)" in plan


def test_counts_aggregate_partially(spark, sf_small):
    plan = _optimized(ratings.ratings_per_movie(spark, sf_small))
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _optimized(quotes.highest_open_per_symbol(spark, sf_small))
    assert "ReadSchema: struct<stock_symbol:string,stock_price_open:double>" in plan


def test_log_lines_are_parsed_once(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/weblog.parquet")
    plan = _optimized(weblog.access_events(lines))
    assert plan.count("Jan|Feb") == 1
