"""Inputs that are empty, unusual or repeated, and tables stored as folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows, check_against_sql, rows_of_spark
from rowsmith.functions.numeric import stddev_from_moments
from rowsmith.plans import documents, quotes, ratings, weblog
from rowsmith.sources.text import scan_csv_inferred
from rowsmith.streaming import activity

LINES = "file_name string, line_no long, line string"


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_deviation_of_two_billion_ratings(spark):
    n = 1_000_000_000  # of 1 and of 5 stars each
    row = spark.range(1).select(stddev_from_moments(F.lit(2 * n), F.lit(6 * n), F.lit(26 * n)).alias("s")).first()
    assert abs(row["s"] - 2.0) < 1e-8


def test_clean_empty_and_invalid_logs(spark, tmp_path):
    good = '1.2.3.4 - - [01/Oct/2011:00:00:00 +0000] "GET / HTTP/1.1" 200 5'
    for name, rows, n_good in (("clean", [("a", 1, good)], 1), ("empty", [], 0), ("invalid", [("a", 1, "x")], 0)):
        folder = _table(spark, tmp_path / name, "weblog", rows, LINES)
        out = str(tmp_path / f"{name}-parsed")
        assert weblog.parse_access_log(spark, folder, out).count() == n_good
        assert weblog.quarantined_lines(spark, out).count() == len(rows) - n_good
        assert weblog.error_lines(spark, folder).count() == len(rows)


def test_dedupe_of_an_empty_price_table(spark, sf_tiny, tmp_path):
    spark.read.parquet(f"{sf_tiny}/quotes.parquet").limit(0).write.parquet(f"{tmp_path}/quotes.parquet")
    assert quotes.dedupe_quotes(spark, str(tmp_path)).count() == 0


def test_address_with_a_carriage_return(spark, tmp_path):
    folder = _table(spark, tmp_path, "weblog", [("a", 1, "\r"), ("a", 2, "1.2.3.4\rx - -")], LINES)
    assert_same_rows(rows_of_spark(weblog.hits_per_ip(spark, folder)), [("\r", 1), ("1.2.3.4\rx", 1)])


def test_emails_lose_all_surrounding_white_space(spark, tmp_path):
    # Made-up addresses.
    folder = _table(spark, tmp_path, "contacts", [("1", "\tA@example.com\n"), ("2", "a@example.com"), ("3", " \t")],
                    "_id string, email string")
    assert [r["email"] for r in documents.duplicate_contacts(spark, folder).collect()] == ["a@example.com"]


def test_csv_files_with_and_without_a_header(spark, tmp_path):
    for name, lines in (("a", ["k,v", "x,1"]), ("b", ["y,2", "z,"]), ("c", ["k,v"])):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(str(tmp_path / name))
    rows = scan_csv_inferred(spark, str(tmp_path / "*"), ["k", "v"])
    assert dict(rows.dtypes) == {"k": "string", "v": "int"}
    assert_same_rows(rows_of_spark(rows), [("x", 1), ("y", 2), ("z", None)])


def test_streams_read_tables_stored_as_folders(spark, sf_tiny, tmp_path):
    for name in ("weblog", "ratings", "movies"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream in (activity.hourly_hits_stream, activity.ip_activity_stream, activity.most_rated_stream):
        assert_same_rows(rows_of_spark(stream(spark, str(tmp_path))), rows_of_spark(stream(spark, sf_tiny)))


def test_shares_retention_returns_and_months(spark, sf_small, duck):
    check_against_sql(weblog.status_share_per_hour(spark, sf_small), duck, weblog.STATUS_SHARE_PER_HOUR_SQL)
    check_against_sql(weblog.visitor_retention(spark, sf_small), duck, weblog.VISITOR_RETENTION_SQL)
    check_against_sql(quotes.symbol_daily_returns(spark, sf_small), duck, quotes.SYMBOL_DAILY_RETURNS_SQL)
    check_against_sql(ratings.rating_time_histogram(spark, sf_small), duck, ratings.RATING_TIME_HISTOGRAM_SQL)
