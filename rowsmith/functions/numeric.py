"""Aggregate expressions whose results do not depend on summation order.

Floating-point sums change in the last bits with the order in which partial
aggregates are merged, and so with partitioning.  Prices carry cents, so means
over prices are computed from an exact decimal sum divided once by the count.
Deviations of whole numbers are computed from exact integer moments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact sums of price-like doubles: 10 fractional digits, 28 integer digits.
EXACT_DECIMAL = "decimal(38,10)"


def exact_sum(col: Column) -> Column:
    """Sum of a double column as an exact decimal (null when all inputs are null)."""
    return F.sum(col.cast(EXACT_DECIMAL))


def exact_mean(col: Column) -> Column:
    """Mean of non-null values from an exact decimal sum over their count."""
    return F.try_divide(exact_sum(col).cast("double"), F.count(col).cast("double"))


def stddev_from_moments(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact moments; 0.0 for a single value.

    var = (n * s2 - s1^2) / (n * (n - 1)); numerator and denominator are exact
    whole numbers of up to 38 digits, so one division and one square root give a
    reproducible double however many values there are.
    """
    n, s1, s2 = (x.cast("decimal(38,0)") for x in (n, s1, s2))
    num = (n * s2 - s1 * s1).cast("double")
    den = (n * (n - 1)).cast("double")
    return F.when(n == 1, F.lit(0.0)).when(n > 1, F.sqrt(num / den))


def mean_from_moments(n: Column, s1: Column) -> Column:
    return F.try_divide(s1.cast("double"), n.cast("double"))
