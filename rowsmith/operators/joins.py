"""Dimension look-ups.

How the join runs is left to Spark: it broadcasts a dimension whose measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Attach dimension columns to ``df`` by key; rows without a match keep nulls."""
    return df.join(dim, on, how)
