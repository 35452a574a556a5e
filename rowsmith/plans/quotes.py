"""Jobs over stored daily stock prices.

Table ``quotes`` (exchange, stock_symbol, date, stock_price_open/high/low/close,
stock_volume, stock_price_adj_close).  (stock_symbol, date) is not unique: some days
and a whole symbol history were loaded twice, sometimes with a corrected close.
Symbols are text ('NAN', 'INF' stay strings).  Means are exact decimal sums over
counts, so they do not depend on how rows are split into partials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import ranking, records, summaries
from rowsmith.operators.ordered import scan_groups
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import cluster_table, store_and_read, store_split
from rowsmith.sources.tables import read_table

QUOTE_COLUMNS = ["exchange", "stock_symbol", "date", "stock_price_open", "stock_price_high", "stock_price_low",
                 "stock_price_close", "stock_volume", "stock_price_adj_close"]
LOOKUP_SYMBOL = "NAN"
LOOKUP_MIN_VOLUME = 1_000_000
TOP_VOLUME_SYMBOLS = 10


def _quotes(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "quotes", list(cols) or None)


def count_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents, repeats included."""
    return summaries.count_rows(_quotes(spark, folder, "stock_symbol"), "documents")


def rows_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents per symbol."""
    return summaries.count_by(_quotes(spark, folder, "stock_symbol"), ["stock_symbol"], "documents")


def symbol_mean_high_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean high per symbol from (sum, count) partials per (symbol, year), merged and divided once.

    A symbol whose highs are all null keeps a row with n 0 and null total and mean.
    """
    q = _quotes(spark, folder, "stock_symbol", "date", "stock_price_high")
    partials = summaries.sum_count_by(q, ["stock_symbol", F.year("date").alias("year")], "stock_price_high")
    merged = summaries.mean_from_sums(partials, ["stock_symbol"], name="mean_high")
    return merged.select("stock_symbol", "total", "n", "mean_high")


def mean_high_one_symbol(spark: SparkSession, folder: str, symbol: str = LOOKUP_SYMBOL) -> DataFrame:
    """Mean high of one symbol (exact text match): filter, then group."""
    q = _quotes(spark, folder, "stock_symbol", "stock_price_high").where(F.col("stock_symbol") == symbol)
    return summaries.mean_by(q, ["stock_symbol"], "stock_price_high", "mean_high")


def overall_mean_high(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of all non-null highs."""
    return summaries.mean_overall(_quotes(spark, folder, "stock_price_high"), "stock_price_high", "mean_high")


def symbol_mean_with_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's mean high beside the mean high of all rows."""
    q = _quotes(spark, folder, "stock_symbol", "stock_price_high")
    return summaries.mean_with_overall(q, ["stock_symbol"], "stock_price_high", "mean_high", "overall_mean_high")


def highest_open_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Largest opening price per symbol, also when all are negative."""
    return summaries.max_by_key(_quotes(spark, folder, "stock_symbol", "stock_price_open"), ["stock_symbol"],
                                "stock_price_open", "max_open")


def monthly_to_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly (count, mean) adjusted-close pairs per symbol, rolled up to yearly pairs."""
    q = _quotes(spark, folder, "stock_symbol", "date", "stock_price_adj_close").where(
        F.col("stock_price_adj_close").isNotNull())
    monthly = summaries.mean_by(q, ["stock_symbol", F.year("date").alias("year"), F.month("date").alias("month")],
                                "stock_price_adj_close", "mean", count_name="n")
    return summaries.merge_means(monthly, ["stock_symbol", "year"], "n", "mean", "n", "mean_adj_close")


def price_range_per_symbol_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly high, low, trading days, last date and last close per symbol.

    The last close is the smallest close on the latest date, since copies may
    disagree; it is read from one struct maximum (latest date, then smallest close).
    """
    q = _quotes(spark, folder, "stock_symbol", "date", "stock_price_high", "stock_price_low", "stock_price_close")
    last = F.max(F.struct(F.col("date"), (-F.col("stock_price_close")).alias("neg_close")))
    agg = q.groupBy("stock_symbol", F.year("date").alias("year")).agg(
        F.max("stock_price_high").alias("high"), F.min("stock_price_low").alias("low"),
        F.count_distinct("date").alias("days"), last.alias("_last"))
    return agg.select("stock_symbol", "year", "high", "low", "days", F.col("_last.date").alias("last_date"),
                      (-F.col("_last.neg_close")).alias("last_close"))


def top_volume_symbols_per_year(spark: SparkSession, folder: str, k: int = TOP_VOLUME_SYMBOLS) -> DataFrame:
    """Per year, the k symbols with the largest summed volume over distinct rows, ties kept."""
    q = _quotes(spark, folder).distinct().where(F.col("stock_volume").isNotNull())
    volume = q.groupBy(F.year("date").alias("year"), "stock_symbol").agg(
        F.sum("stock_volume").alias("volume"))
    top = ranking.top_k_with_ties(volume, [F.col("volume").desc()], k, partition_by=["year"])
    return top.select("year", "stock_symbol", F.col("volume").cast("bigint").alias("volume"),
                      F.col("rank").cast("int").alias("rank"))


# Columns that order the copies of one (symbol, date), compared ascending with nulls first.
COPY_ORDER = [c for c in QUOTE_COLUMNS if c not in ("stock_symbol", "date")]


def dedupe_order(df: DataFrame) -> list:
    return [F.col(c).asc_nulls_first() for c in COPY_ORDER]


def dedupe_quotes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One document per (symbol, date): the first by the other columns is kept.

    All rows are written once, partitioned by ``kept``: the kept part is the unique
    table and the other part holds the rejects.
    """
    path = out_dir or fresh_dir(spark, "dedupe_quotes")
    q = _quotes(spark, folder)
    flagged = records.mark_first_per_key(q, ["stock_symbol", "date"], dedupe_order(q))
    return store_split(spark, flagged, path, "kept").select(*QUOTE_COLUMNS, "kept")


def largest_fall(days: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole-group function: the largest fall of one symbol, from its days in date order.

    Only the highest price so far and the largest fall are kept between frames.
    """
    top, top_date, best = 0.0, None, None
    for frame in days:
        price, date = frame["price"].to_numpy(), frame["date"].to_numpy()
        tops = np.maximum.accumulate(np.append(top, price))
        risen = np.maximum.accumulate(np.where(price > tops[:-1], np.arange(len(price)), -1))
        fall = 1 - price / tops[1:]
        low = int(np.argmax(fall))
        if best is None or fall[low] > best[1]:
            best = (frame["stock_symbol"].iloc[0], fall[low], date[risen[low]] if risen[low] >= 0 else top_date, date[low])
        top, top_date = tops[-1], date[risen[-1]] if risen[-1] >= 0 else top_date
    yield pd.DataFrame([best], columns=["stock_symbol", "fall", "peak_date", "low_date"])


def largest_price_fall(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fall of the adjusted close from an earlier day per symbol, with both days.

    Ties go to the earlier low, then to the earlier peak.  Days without a price above 0 are skipped.
    """
    price = F.col("stock_price_adj_close")
    days = unique_quotes(_quotes(spark, folder)).where((price > 0) & (price < float("inf"))).select(
        "stock_symbol", "date", price.alias("price"))
    return scan_groups(days, ["stock_symbol"], ["date"], largest_fall,
                       "stock_symbol string, fall double, peak_date date, low_date date")


def cluster_quotes(spark: SparkSession, folder: str, symbol: str = LOOKUP_SYMBOL,
                   min_volume: int = LOOKUP_MIN_VOLUME, out_dir: str | None = None) -> DataFrame:
    """Rewrite quotes range-clustered and sorted on (symbol, volume), then look one up.

    The look-up's filters are pushed to the Parquet scan, where file and row-group
    min/max statistics on the clustered columns skip everything else.
    """
    path = out_dir or fresh_dir(spark, "clustered_quotes")
    cluster_table(_quotes(spark, folder), path, ["stock_symbol", "stock_volume"])
    clustered = spark.read.parquet(path)
    return clustered.where((F.col("stock_symbol") == symbol) & (F.col("stock_volume") >= min_volume))


def unique_quotes(quotes: DataFrame) -> DataFrame:
    """The first row per (symbol, date) by the other columns, as in ``dedupe_quotes``."""
    return records.first_per_key(quotes, ["stock_symbol", "date"], COPY_ORDER)


def corrected_quotes(spark: SparkSession, folder: str, corrections: DataFrame, out_dir: str | None = None
                     ) -> DataFrame:
    """Build the unique price table from quotes, apply a batch of corrections by
    (symbol, date), and store the result as a new table."""
    table = quote_corrections(unique_quotes(_quotes(spark, folder)), corrections.select(*QUOTE_COLUMNS))
    return store_and_read(spark, table, out_dir or fresh_dir(spark, "corrected_quotes"))


def symbol_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return of each symbol's close over its close on the trading day before, as a fraction.

    Copies of a day count once; days without a finite close are skipped.  The return is null
    on a symbol's first day and after a close of 0.
    """
    close = F.col("stock_price_close")
    days = unique_quotes(_quotes(spark, folder)).where(close.isNotNull() & ~F.isnan(close) & (F.abs(close) < float("inf")))
    before = F.lag("close").over(Window.partitionBy("stock_symbol").orderBy("date"))
    return days.select("stock_symbol", "date", close.alias("close")).withColumn(
        "daily_return", F.try_divide("close", before) - 1)


def quote_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrected daily prices to a table unique on (symbol, date): a correction
    replaces the stored row of its key, and new keys are inserted."""
    return records.replace_by_key(current, corrections, ["stock_symbol", "date"]).select(*QUOTE_COLUMNS)


# Expected results in DuckDB SQL over views named after the tables.

EXACT = "DECIMAL(38,10)"

COUNT_QUOTES_SQL = "SELECT count(*) AS documents FROM quotes"

ROWS_PER_SYMBOL_SQL = "SELECT stock_symbol, count(*) AS documents FROM quotes GROUP BY stock_symbol"

SYMBOL_MEAN_HIGH_DOCS_SQL = f"""
SELECT stock_symbol, CAST(sum(CAST(stock_price_high AS {EXACT})) AS DOUBLE) AS total,
       count(stock_price_high) AS n,
       CAST(sum(CAST(stock_price_high AS {EXACT})) AS DOUBLE) / count(stock_price_high) AS mean_high
FROM quotes GROUP BY stock_symbol
"""

MEAN_HIGH_ONE_SYMBOL_SQL = f"""
SELECT stock_symbol, CAST(sum(CAST(stock_price_high AS {EXACT})) AS DOUBLE) / count(stock_price_high) AS mean_high
FROM quotes WHERE stock_symbol = 'NAN' GROUP BY stock_symbol
"""

OVERALL_MEAN_HIGH_SQL = f"""
SELECT count(stock_price_high) AS n,
       CAST(sum(CAST(stock_price_high AS {EXACT})) AS DOUBLE) / count(stock_price_high) AS mean_high
FROM quotes
"""

SYMBOL_MEAN_WITH_OVERALL_SQL = f"""
WITH per AS (SELECT stock_symbol, sum(CAST(stock_price_high AS {EXACT})) AS total, count(stock_price_high) AS n
             FROM quotes WHERE stock_price_high IS NOT NULL GROUP BY stock_symbol)
SELECT stock_symbol, CAST(total AS DOUBLE) / n AS mean_high,
       (SELECT CAST(sum(total) AS DOUBLE) / sum(n) FROM per) AS overall_mean_high
FROM per
"""

HIGHEST_OPEN_PER_SYMBOL_SQL = """
SELECT stock_symbol, max(stock_price_open) AS max_open FROM quotes
WHERE stock_price_open IS NOT NULL GROUP BY stock_symbol
"""

MONTHLY_TO_YEARLY_MEANS_SQL = f"""
WITH monthly AS (
  SELECT stock_symbol, year(date) AS year, month(date) AS month, count(*) AS n,
         CAST(sum(CAST(stock_price_adj_close AS {EXACT})) AS DOUBLE) / count(*) AS mean
  FROM quotes WHERE stock_price_adj_close IS NOT NULL GROUP BY 1, 2, 3)
SELECT stock_symbol, CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS n,
       CAST(sum(CAST(n AS DECIMAL(10,0)) * CAST(mean AS DECIMAL(27,10))) AS DOUBLE) / sum(n) AS mean_adj_close
FROM monthly GROUP BY 1, 2
"""

PRICE_RANGE_PER_SYMBOL_YEAR_SQL = """
WITH agg AS (
  SELECT stock_symbol, CAST(year(date) AS INTEGER) AS year, max(stock_price_high) AS high,
         min(stock_price_low) AS low, count(DISTINCT date) AS days, max(date) AS last_date
  FROM quotes GROUP BY 1, 2)
SELECT a.stock_symbol, a.year, a.high, a.low, a.days, a.last_date,
       (SELECT min(q.stock_price_close) FROM quotes q
        WHERE q.stock_symbol = a.stock_symbol AND q.date = a.last_date) AS last_close
FROM agg a
"""

TOP_VOLUME_SYMBOLS_PER_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM quotes WHERE stock_volume IS NOT NULL),
v AS (SELECT CAST(year(date) AS INTEGER) AS year, stock_symbol, CAST(sum(stock_volume) AS BIGINT) AS volume
      FROM d GROUP BY 1, 2)
SELECT year, stock_symbol, volume, CAST(rank() OVER (PARTITION BY year ORDER BY volume DESC) AS INTEGER) AS rank
FROM v QUALIFY rank <= 10
"""

DEDUPE_QUOTES_SQL = """
SELECT *, row_number() OVER (PARTITION BY stock_symbol, date
    ORDER BY exchange NULLS FIRST, stock_price_open NULLS FIRST, stock_price_high NULLS FIRST,
             stock_price_low NULLS FIRST, stock_price_close NULLS FIRST, stock_volume NULLS FIRST,
             stock_price_adj_close NULLS FIRST) = 1 AS kept
FROM quotes
"""

SYMBOL_DAILY_RETURNS_SQL = f"""
SELECT stock_symbol, date, stock_price_close AS close,
       stock_price_close / nullif(lag(stock_price_close) OVER (PARTITION BY stock_symbol ORDER BY date), 0) - 1 AS daily_return
FROM ({DEDUPE_QUOTES_SQL}) WHERE kept AND isfinite(stock_price_close)
"""

CLUSTER_QUOTES_SQL = """
SELECT * FROM quotes WHERE stock_symbol = 'NAN' AND stock_volume >= 1000000
"""

LARGEST_PRICE_FALL_SQL = f"""
WITH days AS (SELECT stock_symbol, date, stock_price_adj_close AS price FROM ({DEDUPE_QUOTES_SQL})
              WHERE kept AND stock_price_adj_close > 0 AND isfinite(stock_price_adj_close)),
tops AS (SELECT *, max(price) OVER (PARTITION BY stock_symbol ORDER BY date) AS top FROM days),
falls AS (SELECT *, 1 - price / top AS fall FROM tops
          QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY 1 - price / top DESC, date) = 1)
SELECT f.stock_symbol, f.fall, min(d.date) AS peak_date, f.date AS low_date
FROM falls f JOIN days d ON d.stock_symbol = f.stock_symbol AND d.price = f.top AND d.date <= f.date GROUP BY 1, 2, 4
"""
