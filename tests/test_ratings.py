"""Rating jobs against DuckDB statements of the same results, plus small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import distributions, ranking
from rowsmith.plans import ratings as R

from frames import assert_same_rows, check_against_sql, rows_of_spark

CASES = [
    ("ratings_per_movie", R.ratings_per_movie, R.RATINGS_PER_MOVIE_SQL),
    ("ratings_per_user", R.ratings_per_user, R.RATINGS_PER_USER_SQL),
    ("users_per_gender", R.users_per_gender, R.USERS_PER_GENDER_SQL),
    ("most_rated_movies", R.most_rated_movies, R.MOST_RATED_MOVIES_SQL),
    ("top_users_with_ties", R.top_users_with_ties, R.TOP_USERS_WITH_TIES_SQL),
    ("movie_rating_median_stddev", R.movie_rating_median_stddev, R.MOVIE_RATING_MEDIAN_STDDEV_SQL),
    ("movie_rating_histogram", R.movie_rating_histogram, R.MOVIE_RATING_HISTOGRAM_SQL),
    ("merge_rating_histograms", R.merge_rating_histograms, R.MERGE_RATING_HISTOGRAMS_SQL),
    ("movie_rating_histogram_stats", R.movie_rating_histogram_stats, R.MOVIE_RATING_HISTOGRAM_STATS_SQL),
    ("movie_rating_nth", R.movie_rating_nth, R.MOVIE_RATING_NTH_SQL),
    ("mean_rating_by_genre", R.mean_rating_by_genre, R.MEAN_RATING_BY_GENRE_SQL),
    ("rating_by_gender_per_movie", R.rating_by_gender_per_movie, R.RATING_BY_GENDER_PER_MOVIE_SQL),
    ("export_movie_counts_tsv", R.export_movie_counts_tsv, R.EXPORT_MOVIE_COUNTS_TSV_SQL),
    ("replace_result_table", R.replace_result_table, R.RATINGS_PER_MOVIE_SQL),
    ("title_words", R.title_words, R.TITLE_WORDS_SQL),
    ("custom_mean_rating_map_reduce", R.custom_mean_rating_map_reduce, R.MEAN_RATING_SQL),
    ("shrunk_mean_ratings", R.shrunk_mean_ratings, R.SHRUNK_MEAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, duck, name, job, sql):
    check_against_sql(job(spark, sf_small), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


def test_most_rated_keeps_ties(spark):
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([9, 7, 7, 4, 4, 4, 1])], "id long, score long")
    for k, expected in [(1, 1), (2, 3), (3, 3), (5, 6)]:
        got = ranking.top_k_with_ties(scores, [F.col("score").desc()], k).count()
        assert got == expected, (k, got)


def test_top_k_plans_group_limit(spark, sf_small):
    plan = R.top_users_with_ties(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_median_stddev_small_cases(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (1, 5), (2, 4), (2, 4), (2, 5), (2, 5), (3, 2), (3, None)],
                               "k long, v int")
    got = {r[0]: (r[1], r[2], round(r[3], 6)) for r in distributions.median_stddev(df, ["k"], "v").collect()}
    assert got == {1: (3, 3.0, 1.527525), 2: (4, 4.5, 0.57735), 3: (1, 2.0, 0.0)}


def test_histogram_stats_agree_with_raw(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (1, 5), (2, 4), (2, 4), (2, 5), (2, 5), (3, 2)], "k long, v int")
    raw = {r[0]: (r[1], r[2], r[3]) for r in distributions.median_stddev(df, ["k"], "v").collect()}
    hist = distributions.value_histogram(df, ["k"], "v")
    stats = {r[0]: (r[1], r[2], r[4]) for r in distributions.histogram_stats(hist, ["k"], "v").collect()}
    assert raw == stats


def test_histogram_nth_small_case(spark):
    hist = spark.createDataFrame([(1, 1, 2), (1, 4, 1), (1, 5, 3)], "m long, v int, freq long")
    out = distributions.histogram_nth(hist, ["m"], "v", [0, 2, 3, -3, -4, 7])
    got = {r["k"]: r["value"] for r in out.collect()}
    assert got == {0: 1, 2: 1, 3: 4, -3: 5, -4: 4, 7: None}


def test_merge_histograms_adds(spark):
    a = spark.createDataFrame([(1, 1, 2)], "k long, v int, freq long")
    b = spark.createDataFrame([(1, 1, 3), (1, 2, 1)], "k long, v int, freq long")
    merged = distributions.merge_histograms([a, b], ["k"], "v")
    assert sorted(rows_of_spark(merged)) == [(1, 1, 5), (1, 2, 1)]
    again = distributions.merge_histograms([merged.where("v = 1"), merged.where("v = 2")], ["k"], "v")
    assert sorted(rows_of_spark(again)) == [(1, 1, 5), (1, 2, 1)]


def test_approx_median_within_rank_error(spark, sf_small, duck):
    got = {r[0]: (r[1], r[2]) for r in R.approx_median_rating(spark, sf_small).collect()}
    rows = duck.execute("SELECT movie_id, list(rating) FROM ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for movie, vals in rows:
        n, v = got[movie]
        assert n == len(vals)
        assert v in vals
        lo = sum(1 for x in vals if x <= v)
        hi = sum(1 for x in vals if x >= v)
        assert lo >= (0.5 - 0.01) * n and hi >= (0.5 - 0.01) * n


def test_export_lines_are_in_numeric_order(spark, sf_small):
    lines = [r[0] for r in R.export_movie_counts_tsv(spark, sf_small).collect()]
    ids = [int(x.split("\t")[0]) for x in lines]
    assert ids == sorted(ids)


def test_export_refuses_existing_folder(spark, sf_small, tmp_path):
    target = str(tmp_path / "out")
    R.export_movie_counts_tsv(spark, sf_small, target)
    with pytest.raises(Exception):
        R.export_movie_counts_tsv(spark, sf_small, target)


def test_map_reduce_counts(spark, sf_small, duck):
    from rowsmith.operators import custom
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet").select("movie_id", "rating")
    result, counts = custom.map_reduce(
        ratings.repartition(7), R.mean_rating_map, R.mean_rating_reduce, ["movie_id"],
        "movie_id long, sum long, n long", R.mean_rating_finalize, "movie_id long, n long, mean_rating double")
    assert_same_rows(rows_of_spark(result), duck.execute(R.MEAN_RATING_SQL).fetchall())
    c = counts.get()
    total, nonnull = duck.execute("SELECT count(*), count(rating) FROM ratings").fetchall()[0]
    assert c == {"input_rows": total, "emitted_pairs": nonnull, "output_rows": len(result.collect())}
