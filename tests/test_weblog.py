"""Access-log jobs against DuckDB statements of the same results, plus hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import logs
from rowsmith.operators import ranking, sessions
from rowsmith.plans import weblog as W

from frames import assert_same_rows, check_against_sql, rows_of_duck, rows_of_spark

CASES = [
    ("parse_access_log", W.parse_access_log, W.PARSE_ACCESS_LOG_SQL),
    ("hits_per_ip", W.hits_per_ip, W.HITS_PER_IP_SQL),
    ("ip_hits_and_latest", W.ip_hits_and_latest, W.IP_HITS_AND_LATEST_SQL),
    ("ip_events_newest_first", W.ip_events_newest_first, W.IP_EVENTS_NEWEST_FIRST_SQL),
    ("latest_two_events_per_ip", W.latest_two_events_per_ip, W.LATEST_TWO_EVENTS_PER_IP_SQL),
    ("log_line_batches", W.log_line_batches, W.LOG_LINE_BATCHES_SQL),
    ("write_log_sequence_file", W.write_log_sequence_file, W.LOG_SEQUENCE_FILE_SQL),
    ("error_lines", W.error_lines, W.ERROR_LINES_SQL),
    ("line_length_counts", W.line_length_counts, W.LINE_LENGTH_COUNTS_SQL),
    ("status_counts_per_day", W.status_counts_per_day, W.STATUS_COUNTS_PER_DAY_SQL),
    ("ip_daily_hits", W.ip_daily_hits, W.IP_DAILY_HITS_SQL),
    ("top_paths", W.top_paths, W.TOP_PATHS_SQL),
    ("ip_sessions", W.ip_sessions, W.IP_SESSIONS_SQL),
    ("log_audit", W.log_audit, W.LOG_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, duck, name, job, sql):
    check_against_sql(job(spark, sf_small), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


def test_distinct_ips_per_day_within_error(spark, sf_small, duck):
    got = dict(rows_of_spark(W.distinct_ips_per_day(spark, sf_small)))
    exact = dict(rows_of_duck(duck, W.DISTINCT_IPS_PER_DAY_EXACT_SQL))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf_small, duck):
    got = dict(rows_of_spark(W.heavy_hitter_ips(spark, sf_small)))
    exact = dict(rows_of_duck(duck, W.IP_HITS_EXACT_SQL))
    total = sum(exact.values())
    for ip, n in exact.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.005 * total:
            assert ip not in got
    for ip, n in got.items():
        assert abs(n - exact[ip]) <= 0.001 * total


def test_sequence_file_round_trip(spark, sf_small, duck):
    path = f"{spark.sparkContext.getCheckpointDir()}/seq-roundtrip"
    written = W.write_log_sequence_file(spark, sf_small, path)
    hits = W.hits_per_ip_from_sequence_file(spark, path)
    check_against_sql(hits, duck, W.HITS_PER_IP_SQL)
    assert written.count() == duck.execute("SELECT count(DISTINCT (file_name, line_no)) FROM weblog").fetchall()[0][0]


def test_split_log_files_caps_lines(spark, sf_small, duck):
    files = rows_of_spark(W.split_log_files(spark, sf_small, 1000))
    assert all(n <= 1000 for _, n in files)
    total = duck.execute("SELECT count(DISTINCT (file_name, line_no)) FROM weblog").fetchall()[0][0]
    assert sum(n for _, n in files) == total


# Hand-made log lines with known parses; the addresses and paths are made up for the test.
LINES = [
    ("a", 1, '10.0.0.1 - - [01/Mar/2020:23:30:00 -0400] "GET /x?y=1 HTTP/1.1" 404 12'),
    ("a", 2, '10.0.0.1 - - [02/Mar/2020:01:00:00 +0000] "GET /x HTTP/1.1" 200 5'),
    ("a", 2, '10.0.0.1 - - [02/Mar/2020:01:00:00 +0000] "GET /x HTTP/1.1" 200 5'),
    ("a", 3, '10.0.0.2 - - [31/Nov/2020:01:00:00 +0000] "GET / HTTP/1.1" 200 5'),
    ("a", 4, '10.0.0.2 - - [01/Dez/2020:01:00:00 +0000] "GET / HTTP/1.1" 200 5'),
    ("a", 5, ' - - [01/Mar/2020:01:00:00 +0000] "GET / HTTP/1.1" 200 5'),
    ("a", 6, ''),
    ("a", 7, '10.0.0.3 - - [01/Mar/2020 01:00:00 +0000] "GET / HTTP/1.1" 200 5'),
    ("a", 8, '10.0.0.3 - - [01/Mar/2020:01:00:00 +0000] "GET /only"'),
    ("a", 9, '10.0.0.4'),
]


@pytest.fixture(scope="module")
def hand_log(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_parse_hand_lines(spark, hand_log):
    events = W.access_events(hand_log, logs.status_code(F.col("line")).alias("status"),
                             logs.request_path(F.col("line")).alias("path"))
    got = {r["line_no"]: (r["ip"], r["epoch"], r["status"], r["path"]) for r in events.collect()}
    utc = dt.timezone.utc
    assert set(got) == {1, 2, 8}
    assert got[1] == ("10.0.0.1", int(dt.datetime(2020, 3, 2, 3, 30, tzinfo=utc).timestamp()), 404, "/x")
    assert got[2][1] == int(dt.datetime(2020, 3, 2, 1, 0, tzinfo=utc).timestamp())
    assert got[8][2] is None and got[8][3] == "/only"


def test_hits_and_latest_hand_lines(spark, hand_log):
    out = W.hits_and_latest(W.access_events(hand_log)).where("ip = '10.0.0.1'").collect()[0]
    assert out["hits"] == 2
    assert out["latest"] == dt.datetime(2020, 3, 2, 3, 30)


def test_hits_per_ip_counts_unparsed_lines(spark, hand_log):
    got = dict(rows_of_spark(W.hits_per_ip_frame(hand_log)))
    assert got == {"10.0.0.1": 2, "10.0.0.2": 2, "10.0.0.3": 2, "10.0.0.4": 1}


def test_position_within_matches_plain_window(spark):
    from pyspark.sql import Window
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", i, i) for i in range(5)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    order = [F.col("t").desc(), F.col("id").asc()]
    split = ranking.position_within(df, ["k"], order, -F.floor(F.col("t") / 10), "pos")
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    assert_same_rows(rows_of_spark(split.select("k", "t", "id", "pos")), rows_of_spark(plain))


def test_gap_sessions_across_buckets(spark):
    # events at 0, 1000, 2800 (gap 1800 continues), 4601 (gap 1801 breaks), 4602
    df = spark.createDataFrame([("a", 0), ("a", 1000), ("a", 2800), ("a", 4601), ("a", 4602), ("b", 7)],
                               "ip string, t long")
    got = sorted(rows_of_spark(sessions.gap_sessions(df, ["ip"], "t", 1800, bucket_seconds=1000)))
    assert got == [("a", 1, 0, 2800, 3), ("a", 2, 4601, 4602, 2), ("b", 1, 7, 7, 1)]


def test_quarantine_holds_the_unparsed_lines(spark, sf_small, duck, tmp_path):
    path = str(tmp_path / "parsed")
    parsed = W.parse_access_log(spark, sf_small, path)
    bad = W.quarantined_lines(spark, path)
    total = duck.execute("SELECT count(DISTINCT (file_name, line_no)) FROM weblog").fetchall()[0][0]
    assert parsed.count() + bad.count() == total
    assert bad.count() > 0 and bad.where("line IS NULL").count() == 0


def test_parse_ignores_session_zone_and_timestamp_type(spark, hand_log):
    expected = sorted(rows_of_spark(W.access_events(hand_log).select("line_no", "epoch")))
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_type = spark.conf.get("spark.sql.timestampType", "TIMESTAMP_LTZ")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        got = sorted(rows_of_spark(W.access_events(hand_log).select("line_no", "epoch")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.timestampType", old_type)
    assert got == expected


def test_odd_offsets_and_seconds(spark):
    # made-up lines with edge values: second 60, offset beyond 18 hours, offset 18:00 exactly
    rows = [("f", 1, '1.1.1.1 - - [01/Mar/2020:10:00:60 +0000] "GET / HTTP/1.1" 200 1'),
            ("f", 2, '1.1.1.1 - - [01/Mar/2020:10:00:00 +1900] "GET / HTTP/1.1" 200 1'),
            ("f", 3, '1.1.1.1 - - [01/Mar/2020:10:00:00 +1800] "GET / HTTP/1.1" 200 1'),
            ("f", 4, '1.1.1.1 - - [29/Feb/2021:10:00:00 +0000] "GET / HTTP/1.1" 200 1'),
            ("f", 5, '1.1.1.1 - - [29/Feb/2020:24:00:00 +0000] "GET / HTTP/1.1" 200 1')]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: r["epoch"] for r in W.access_events(df).collect()}
    assert got == {3: 1583056800 - 18 * 3600}
