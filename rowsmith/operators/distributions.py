"""Distributions per key: exact medians and deviations, value histograms and their statistics.

A histogram (key, value, freq) is the compact form of a group's values: its size
grows with the distinct values of a group, not with its rows, so merging, medians and
k-th values over histograms stay cheap for keys with millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.numeric import mean_from_moments, stddev_from_moments


def median_stddev(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median and sample standard deviation of a whole-number column per key.

    Nulls are ignored.  The median is the middle value, or the mean of the two middle
    values for an even count; Spark's ``median`` keeps a value-to-count map per group,
    so its buffer grows with distinct values only.  The deviation divides by n - 1 and
    is 0.0 for a single value; it is computed from exact integer moments.
    """
    v = F.col(value).cast("bigint")
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.sum(v).alias("_s1"), F.sum(v * v).alias("_s2"),
        F.median(v).cast("double").alias("median"))
    return agg.select(*keys, "n", "median",
                      stddev_from_moments(F.col("n"), F.col("_s1"), F.col("_s2")).alias("stddev"))


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, freq: str = "freq") -> DataFrame:
    """Frequency of each value per key; a null value is its own entry."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(freq))


def merge_histograms(histograms: Sequence[DataFrame], keys: Sequence[str], value: str,
                     freq: str = "freq") -> DataFrame:
    """Add partial histograms value by value.  Associative: safe to repeat on partials."""
    stacked = histograms[0]
    for h in histograms[1:]:
        stacked = stacked.unionByName(h)
    return stacked.groupBy(*keys, value).agg(F.sum(freq).cast("bigint").alias(freq))


def histogram_stats(hist: DataFrame, keys: Sequence[str], value: str, freq: str = "freq") -> DataFrame:
    """n, median, mean and sample deviation per key from (value, freq) rows.

    Agrees with ``median_stddev`` on the raw values: the median interpolates between
    the two middle values, and the deviation uses exact weighted integer moments.
    """
    h = hist.where(F.col(value).isNotNull())
    v = F.col(value).cast("bigint")
    f = F.col(freq).cast("bigint")
    agg = h.groupBy(*keys).agg(
        F.sum(f).alias("n"), F.sum(v * f).alias("_s1"), F.sum(v * v * f).alias("_s2"),
        F.percentile(v, F.lit(0.5), f).cast("double").alias("median"))
    return agg.select(
        *keys, "n", "median",
        mean_from_moments(F.col("n"), F.col("_s1")).alias("mean"),
        stddev_from_moments(F.col("n"), F.col("_s1"), F.col("_s2")).alias("stddev"))


def histogram_nth(hist: DataFrame, keys: Sequence[str], value: str, ks: Sequence[int],
                  freq: str = "freq", k_name: str = "k", out: str = "value") -> DataFrame:
    """The k-th value of each key's sorted values (repeats included), for each k in ``ks``.

    k >= 1 is the k-th smallest, 0 the smallest, k <= -1 the |k|-th largest; null when
    |k| exceeds the key's count.  Running frequency sums over the histogram in both
    directions locate each k without expanding the values.
    """
    h = hist.where(F.col(value).isNotNull())
    up = Window.partitionBy(*keys).orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = h.select(*keys, value, F.sum(freq).over(up).alias("_up"), F.sum(freq).over(down).alias("_down"))
    picks = []
    for i, k in enumerate(ks):
        target = 1 if k == 0 else abs(k)
        if k >= 0:
            picks.append(F.min(F.when(F.col("_up") >= target, F.col(value))).alias(f"_k{i}"))
        else:
            picks.append(F.max(F.when(F.col("_down") >= target, F.col(value))).alias(f"_k{i}"))
    wide = cum.groupBy(*keys).agg(*picks)
    pairs = F.array(*[F.struct(F.lit(k).cast("int").alias(k_name), F.col(f"_k{i}").alias(out))
                      for i, k in enumerate(ks)])
    return wide.select(*keys, F.inline(pairs))


def approx_median(df: DataFrame, keys: Sequence[str], value: str, rank_error: float = 0.01,
                  name: str = "median", count_name: str = "n") -> DataFrame:
    """A value of each group whose rank is within ``rank_error`` * n of the middle.

    ``percentile_approx`` keeps a bounded summary per group and returns a value that
    occurs in the data; its accuracy parameter is the inverse of the relative rank
    error, set here ten times tighter than requested.
    """
    accuracy = int(max(100, round(10 / rank_error)))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias(count_name),
        F.percentile_approx(value, 0.5, accuracy).alias(name))
