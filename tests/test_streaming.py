"""Streaming jobs: results equal the batch jobs, across stops, restarts and arrival order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowsmith.plans import ratings as R
from rowsmith.plans import weblog as W
from rowsmith.sinks.catalog import Catalog
from rowsmith.streaming import activity as S

from frames import assert_same_rows, check_against_sql, rows_of_spark


def _stage_parts(spark, src, dst, n_parts, seed):
    """Write a table as n files in a shuffled order, to arrive as separate micro-batches."""
    df = spark.read.parquet(src).withColumn("_part", (F.rand(seed) * n_parts).cast("int"))
    for p in range(n_parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(dst, f"part{p:02d}"))


def _arrive(src_dir, dst_dir, i, copy=0):
    """Link the i-th staged part into the watched folder (``copy`` > 0 delivers it again)."""
    part = os.path.join(src_dir, f"part{i:02d}")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(dst_dir, f"p{i:02d}-{copy}-{name}"))


def test_hourly_hits_equals_batch(spark, sf_small, duck):
    check_against_sql(S.hourly_hits_stream(spark, sf_small), duck, S.HOURLY_HITS_SQL)


def test_activity_survives_restarts(spark, sf_small, tmp_path):
    staged, watched = str(tmp_path / "staged"), str(tmp_path / "watched")
    os.makedirs(watched)
    _stage_parts(spark, f"{sf_small}/weblog.parquet", staged, 4, seed=7)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(4):
        _arrive(staged, watched, i)
        if i == 1:
            _arrive(staged, watched, i, copy=1)  # the same lines again: they must count once
        result = S.ip_activity(spark, watched, out, ckpt)
    expected = W.hits_and_latest(W.access_events(spark.read.parquet(f"{sf_small}/weblog.parquet")))
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_most_rated_stream_equals_batch(spark, sf_small, tmp_path):
    staged, watched = str(tmp_path / "staged"), str(tmp_path / "watched")
    os.makedirs(watched)
    _stage_parts(spark, f"{sf_small}/ratings.parquet", staged, 3, seed=3)
    movies = spark.read.parquet(f"{sf_small}/movies.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(3):
        _arrive(staged, watched, i)
        result = S.most_rated(spark, watched, movies, out, ckpt)
    expected = R.most_rated(spark.read.parquet(f"{sf_small}/ratings.parquet"), movies)
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_events_stay_numbered_after_every_batch(spark, sf_tiny, tmp_path):
    staged, watched = str(tmp_path / "staged"), str(tmp_path / "watched")
    os.makedirs(watched)
    _stage_parts(spark, f"{sf_tiny}/weblog.parquet", staged, 3, seed=5)
    for i in range(3):  # parts hold lines of all times, so most lines are late; each run resumes after a stop
        _arrive(staged, watched, i)
        if i == 1:
            _arrive(staged, watched, 0, copy=1)
        result = S.ip_events_newest_first(spark, watched, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        expected = W.events_newest_first(W.access_events(spark.read.parquet(watched)))
        assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_streams_over_empty_tables(spark, sf_tiny, tmp_path):
    for name in ("weblog", "ratings", "movies"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (S.hourly_hits_stream, S.ip_activity_stream, S.most_rated_stream, S.ip_events_newest_first_stream):
        assert job(spark, str(tmp_path)).count() == 0


def test_result_tables_hold_one_row_per_key(spark, sf_tiny, tmp_path):
    staged, watched = str(tmp_path / "staged"), str(tmp_path / "watched")
    os.makedirs(watched)
    _stage_parts(spark, f"{sf_tiny}/weblog.parquet", staged, 2, seed=9)
    for i in range(2):
        _arrive(staged, watched, i)
        S.ip_activity(spark, watched, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    stored = Catalog(spark, str(tmp_path / "out")).open("ip_activity")
    assert stored.count() == stored.select("ip").distinct().count() > 0
