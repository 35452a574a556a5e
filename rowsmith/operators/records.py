"""Record hygiene: first-row-per-key uniqueness, keyed upserts and extreme rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mark_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                       flag: str = "kept") -> DataFrame:
    """Flag the first row of each key in ``order_by`` order; every other row is a reject.

    ``order_by`` should cover every returned column so that exact copies are the only
    ties, and for those it does not matter which copy is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(flag, F.row_number().over(w) == 1)


def enforce_unique(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
                   ) -> tuple[DataFrame, DataFrame]:
    """Keep the first row per key in ``order_by`` order; return (kept, rejected)."""
    flagged = mark_first_per_key(df, keys, order_by, "_kept")
    return flagged.where("_kept").drop("_kept"), flagged.where(~F.col("_kept")).drop("_kept")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order_by`` order.

    ``order_by`` holds plain columns compared ascending with nulls first (negate a
    number, or put ``col.isNull()`` before it, for other orders).  The pick is the
    minimum of a struct (ordering values, then the row) per key, so it aggregates
    partially inside every task: a key with a huge number of copies sends one
    candidate per task, never all of its rows to one place.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ordering, *[F.col(c) for c in payload])).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) if c in payload else F.col(c) for c in df.columns])


def upsert(current: DataFrame | None, updates: DataFrame, keys: Sequence[str],
           priority: Sequence[Column | str]) -> DataFrame:
    """Merge ``updates`` into ``current`` by key: one row per key, the first by ``priority``.

    ``priority`` orders rows of one key, best first, as in ``first_per_key``; rows of
    ``current`` and ``updates`` compete alike, so applying the same updates again
    changes nothing.
    """
    merged = updates if current is None else current.unionByName(updates)
    return first_per_key(merged, keys, priority)


def replace_by_key(current: DataFrame, replacements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key and insert rows with new keys; fields missing from a
    replacement become null."""
    kept = current.join(replacements.select(*keys), list(keys), "left_anti")
    return kept.unionByName(replacements, allowMissingColumns=True)


def extreme_rows(df: DataFrame, keys: Sequence[str], picks: dict[str, Sequence[Column]],
                 payload: Sequence[str], kind: str = "kind") -> DataFrame:
    """Several labelled extreme rows per key in one aggregation.

    ``picks`` maps a label to an ordering written as columns whose *largest* value
    wins (negate a column to prefer its smallest value); the payload columns of the
    winning row are returned, one row per (key, label).
    """
    aggs = []
    for i, (label, ordering) in enumerate(picks.items()):
        ranked = F.struct(*[c.alias(f"_o{j}") for j, c in enumerate(ordering)],
                          *[F.col(p).alias(p) for p in payload])
        aggs.append(F.max(ranked).alias(f"_pick{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(label).alias(kind), *[F.col(f"_pick{i}.{p}").alias(p) for p in payload])
                     for i, label in enumerate(picks)])
    return wide.select(*keys, F.inline(rows))


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for data whose rows sharing a key are exact copies.

    Variable-width columns (text, binary) join the grouping keys and fixed-width ones
    are taken with ``max``; both pick the one value of each key, and the plan stays a
    hash aggregation with partial de-duplication inside each task.  Filters on the
    aggregated columns go after this step, where they read stored values instead of
    being pushed below it to re-evaluate the expressions that produced them.
    """
    fixed = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
             T.DateType, T.TimestampType, T.TimestampNTZType)
    by_value = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, fixed)]
    group = [*keys, *[c for c in df.columns if c not in keys and c not in by_value]]
    if not by_value:
        return df.select(*group).distinct()
    return df.groupBy(*group).agg(*[F.max(c).alias(c) for c in by_value]).select(*df.columns)
