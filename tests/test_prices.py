"""Stock price jobs (stored documents and raw CSV lines) against DuckDB statements,
plus hand-made lines for validation, ties and merge laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import summaries
from rowsmith.plans import quotes as Q

from frames import  rows_of_spark


def test_symbols_stay_text(spark, sf_small):
    symbols = {r[0] for r in Q.rows_per_symbol(spark, sf_small).collect()}
    assert "NAN" in symbols
    assert all(isinstance(s, str) for s in symbols)


def test_merge_means_shape(spark):
    parts = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 2.0)], "k string, n long, mean double")
    out = summaries.merge_means(parts, ["k"]).collect()[0]
    assert (out["n"], out["mean"]) == (4, 4.0)


def test_mean_with_overall_is_not_mean_of_means(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)], "k string, v double")
    got = {r[0]: (r[1], r[2]) for r in summaries.mean_with_overall(df, ["k"], "v").collect()}
    assert got == {"a": (10.0, 4.0), "b": (2.0, 4.0)}


def test_true_mean_keeps_fractions(spark):
    df = spark.createDataFrame([("2000", 0.25), ("2000", 0.75)], "y string, v double")
    out = summaries.mean_by(df, ["y"], "v", "mean", "n").collect()[0]
    assert (out["n"], out["mean"]) == (2, 0.5)


def test_max_with_negatives(spark):
    df = spark.createDataFrame([("x", -5.0), ("x", -2.0)], "k string, v double")
    assert summaries.max_by_key(df, ["k"], "v").collect()[0][1] == -2.0


def test_monthly_rollup_equals_direct(spark, sf_small, duck):
    rolled = {(r[0], r[1]): (r[2], r[3]) for r in Q.monthly_to_yearly_means(spark, sf_small).collect()}
    direct = duck.execute("""SELECT stock_symbol, CAST(year(date) AS INTEGER), count(*), avg(stock_price_adj_close)
                             FROM quotes WHERE stock_price_adj_close IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(rolled) == len(direct)
    for s, y, n, m in direct:
        assert rolled[(s, y)][0] == n
        assert rolled[(s, y)][1] == pytest.approx(m, rel=1e-9)


def test_cluster_layout_is_sorted(spark, sf_small, tmp_path):
    path = str(tmp_path / "clustered")
    Q.cluster_quotes(spark, sf_small, out_dir=path)
    stored = spark.read.parquet(path)
    assert stored.count() == spark.read.parquet(f"{sf_small}/quotes.parquet").count()
    plan = Q.cluster_quotes(spark, sf_small, out_dir=str(tmp_path / "again"))._jdf.queryExecution()\
        .executedPlan().toString()
    assert "PushedFilters" in plan and "stock_symbol" in plan


def test_dedupe_laws(spark, sf_small, duck):
    rows = Q.dedupe_quotes(spark, sf_small)
    kept = rows.where("kept")
    assert kept.count() == kept.select("stock_symbol", "date").distinct().count()
    assert rows.count() == duck.execute("SELECT count(*) FROM quotes").fetchall()[0][0]


def test_corrections_replace_rows(spark):
    cols = Q.QUOTE_COLUMNS
    base = [("NYSE", "A", "2020-01-01", 1.0, 2.0, 0.5, 1.5, 10, 1.5),
            ("NYSE", "B", "2020-01-01", 1.0, 2.0, 0.5, 1.5, 10, 1.5)]
    fix = [("NYSE", "A", "2020-01-01", 1.0, 2.0, 0.5, 1.7, 10, 1.7),
           ("NYSE", "C", "2020-01-01", 1.0, 2.0, 0.5, 1.5, 10, 1.5)]
    schema = ("exchange string, stock_symbol string, d string, stock_price_open double, stock_price_high double, "
              "stock_price_low double, stock_price_close double, stock_volume long, stock_price_adj_close double")

    def frame(rows):
        df = spark.createDataFrame(rows, schema)
        return df.withColumn("date", F.to_date("d")).select(*cols)
    out = {r["stock_symbol"]: r["stock_price_close"] for r in Q.quote_corrections(frame(base), frame(fix)).collect()}
    assert out == {"A": 1.7, "B": 1.5, "C": 1.5}


def test_first_per_key_with_a_hugely_copied_key(spark):
    from rowsmith.operators import records
    # one key copied many times over many partitions, with exact copies of its best row
    rows = [("hot", i % 50, i % 7) for i in range(5000)] + [("cold", 3, 1), ("cold", 2, 9), ("nul", None, 4)]
    df = spark.createDataFrame(rows, "k string, a long, b long").repartition(9)
    got = sorted(rows_of_spark(records.first_per_key(df, ["k"], ["a", "b"])), key=str)
    assert got == sorted([("cold", 2, 9), ("hot", 0, 0), ("nul", None, 4)], key=str)
