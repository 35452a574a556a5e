"""Keyed summaries: counts, means, extremes and mergeable (count, mean) pairs.

All of these are single ``groupBy().agg()`` plans, so Spark aggregates partially
before the shuffle: a hot key is combined inside each map task and sends one row per
task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.numeric import exact_mean, exact_sum


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Number of rows, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str | Column], value: str, name: str = "mean",
            count_name: str | None = None) -> DataFrame:
    """Mean of non-null ``value`` per key, from an exact sum over the count."""
    aggs = [exact_mean(F.col(value)).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def mean_overall(df: DataFrame, value: str, name: str = "mean", count_name: str = "n") -> DataFrame:
    """Count and mean of non-null ``value`` over all rows, as one row."""
    return df.agg(F.count(value).alias(count_name), exact_mean(F.col(value)).alias(name))


def sum_count_by(df: DataFrame, keys: Sequence[str | Column], value: str) -> DataFrame:
    """Mergeable partials per key: ``total`` (exact sum of non-null values) and ``n``."""
    return df.groupBy(*keys).agg(exact_sum(F.col(value)).alias("total"), F.count(value).alias("n"))


def mean_from_sums(partials: DataFrame, keys: Sequence[str | Column], total: str = "total", n: str = "n",
                   name: str = "mean") -> DataFrame:
    """Merge (total, n) partials per key and divide once.

    ``total`` must be an exact decimal so that the merge order cannot change the result.
    """
    merged = partials.groupBy(*keys).agg(F.sum(total).alias(total), F.sum(n).alias(n))
    return merged.select(
        *keys,
        merged[total].cast("double").alias(total),
        merged[n].cast("bigint").alias(n),
        F.try_divide(merged[total].cast("double"), merged[n].cast("double")).alias(name),
    )


def mean_with_overall(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean",
                      overall_name: str = "overall_mean") -> DataFrame:
    """Each group's mean beside the mean of all counted rows (not the mean of means).

    The overall figure is derived from the per-group partials, whose row count is the
    number of groups; it is one row and is joined to every group.
    """
    parts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        exact_sum(F.col(value)).alias("_total"), F.count(value).alias("_n"))
    overall = parts.agg(
        F.try_divide(F.sum("_total").cast("double"), F.sum("_n").cast("double")).alias(overall_name))
    return parts.crossJoin(F.broadcast(overall)).select(
        *keys,
        F.try_divide(F.col("_total").cast("double"), F.col("_n").cast("double")).alias(name),
        overall_name,
    )


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "max") -> DataFrame:
    """Largest non-null ``value`` per key; groups with only nulls are left out."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.max(value).alias(name))


def merge_means(partials: DataFrame, keys: Sequence[str | Column], n: str = "n", mean: str = "mean",
                out_n: str = "n", out_mean: str = "mean") -> DataFrame:
    """Roll (count, mean) pairs up into a pair of the same shape.

    Each partial is turned back into its exact sum (count times mean, as a decimal),
    so merging in any grouping gives the same result.
    """
    # decimal(10,0) x decimal(27,10) fits 38 digits, so the product keeps all 10 decimals.
    weighted = (F.col(n).cast("decimal(10,0)") * F.col(mean).cast("decimal(27,10)"))
    merged = partials.groupBy(*keys).agg(F.sum(n).alias("_n"), F.sum(weighted).alias("_sum"))
    return merged.select(
        *keys,
        F.col("_n").cast("bigint").alias(out_n),
        F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias(out_mean),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; a column missing from a frame is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
