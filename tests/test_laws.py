"""Laws: results do not depend on partitioning, and the bucketed orderings equal their
brute-force definitions on random inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators import ranking, sessions
from rowsmith.plans import quotes, ratings, weblog

from frames import rows_of_spark

JOBS = [quotes.symbol_mean_high_docs, quotes.monthly_to_yearly_means, quotes.symbol_mean_with_overall,
        ratings.movie_rating_histogram_stats, weblog.ip_sessions, weblog.log_line_batches,
        weblog.latest_two_events_per_ip]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partitioning(spark, sf_small, job):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(sorted(rows_of_spark(job(spark, sf_small)), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        n = 0
        start = prev = None
        hits = 0
        for t in ts:
            if prev is None or t - prev > gap:
                if prev is not None:
                    out.append((k, n, start, prev, hits))
                n += 1
                start, hits = t, 0
            hits += 1
            prev = t
        out.append((k, n, start, prev, hits))
    return sorted(out)


@pytest.mark.parametrize("seed,bucket", [(1, 50), (2, 500), (3, 7)])
def test_sessions_equal_brute_force(spark, seed, bucket):
    rng = random.Random(seed)
    events = [("hot", rng.randrange(0, 20000)) for _ in range(3000)]
    events += [(f"k{rng.randrange(20)}", rng.randrange(0, 20000)) for _ in range(300)]
    df = spark.createDataFrame(events, "k string, t long").repartition(5)
    got = sorted(rows_of_spark(sessions.gap_sessions(df, ["k"], "t", 60, bucket_seconds=bucket)))
    assert got == _brute_sessions(events, 60)


@pytest.mark.parametrize("seed,width", [(4, 10), (5, 1000)])
def test_positions_equal_plain_window(spark, seed, width):
    rng = random.Random(seed)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randrange(0, 5000), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, t long, id long").repartition(7)
    order = [F.col("t").asc(), F.col("id").desc()]
    split = ranking.position_within(df, ["k"], order, F.floor(F.col("t") / width), "pos")
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    assert sorted(rows_of_spark(split), key=str) == sorted(rows_of_spark(plain), key=str)
