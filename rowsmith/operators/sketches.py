"""Bounded-memory estimates: distinct counts per group and frequent values.

``distinct_per_group`` keeps a HyperLogLog++ sketch per group (a few kilobytes each,
merged across tasks), then recounts exactly the groups whose estimate is small, where
a sketch's absolute error would matter; only those groups' rows reach the exact
count (a semi-join on the list of small groups, whose strategy the planner picks
from its measured size).

``heavy_hitters`` finds values holding at least a given share of rows.  The count per
value is aggregated partially inside each task, so the shuffle carries one row per
distinct value per task and the counts are exact, which satisfies any error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
SKETCH_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 1000


def distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, name: str,
                       rsd: float = SKETCH_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct non-null ``value`` per group; exact for small groups."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (df.join(small, list(keys), "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("_exact")))
    merged = est.join(exact, list(keys), "left")
    return merged.select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, value: str, share: float, name: str = "count") -> DataFrame:
    """Values whose row count is at least ``share`` of all rows, with their counts."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col(name) >= F.lit(share) * F.col("_total"))
            .select(value, name))
