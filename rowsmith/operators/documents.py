"""Changes to collections of sparse documents.

A collection is a DataFrame whose columns are the union of its documents' fields; an
absent field is null.  Each change returns a new DataFrame (store it under a new path:
never overwrite a path that the same plan reads) and, where useful, a lazy one-row
DataFrame of counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowsmith.operators.records import replace_by_key


def matches(where: Column) -> Column:
    """A predicate where an absent field (null) does not match."""
    return F.coalesce(where, F.lit(False))


def find(df: DataFrame, where: Column) -> DataFrame:
    return df.where(matches(where))


def all_of(conditions: Mapping[str, object]) -> Column:
    """Every field equals its value."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (F.col(name) == F.lit(value))
    return matches(cond)


def any_of(conditions: Mapping[str, object]) -> Column:
    """At least one field equals its value."""
    cond = F.lit(False)
    for name, value in conditions.items():
        cond = cond | matches(F.col(name) == F.lit(value))
    return cond


def remove(df: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """Delete every match; documents lacking the field stay.  Returns (kept, removed count)."""
    hit = matches(where)
    return df.where(~hit), df.agg(F.count_if(hit).alias("removed"))


def _fresh_prefix(existing: DataFrame, id_col: str) -> str:
    """An 8-hex-digit prefix that no stored id starts with."""
    while True:
        prefix = uuid.uuid4().hex[:8]
        if existing.where(F.col(id_col).startswith(prefix)).limit(1).count() == 0:
            return prefix


def insert(df: DataFrame, new: DataFrame, id_col: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Append documents, admitting new fields and generating missing ids.

    A generated id is 24 lower-case hex digits: a prefix that no stored id has, then
    the row's unique 64-bit row id, so generated ids neither repeat nor meet a stored
    one.  Returns (grown collection, inserted count).
    """
    prefix = _fresh_prefix(df, id_col)
    generated = F.concat(F.lit(prefix), F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0"))
    if id_col not in new.columns:
        new = new.withColumn(id_col, F.lit(None).cast("string"))
    batch = new.withColumn(id_col, F.coalesce(F.col(id_col), generated))
    grown = df.unionByName(batch, allowMissingColumns=True)
    return grown, batch.agg(F.count(F.lit(1)).alias("inserted"))


def update_first(df: DataFrame, where: Column, values: Mapping[str, Column], id_col: str = "_id",
                 observation: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Set or add fields on the first matching document (smallest id).

    Returns (collection, counts) where counts has ``matched`` (0 or 1) and
    ``modified`` (1 when a value actually changed).  The chosen id is found by an
    aggregate and joined back as a one-row broadcast side.  With ``observation`` the
    same counts are also collected while the collection itself is computed, so a job
    that stores the collection needs no second pass to report them.
    """
    for name in values:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(df.select(values[name]).schema[0].dataType))
    first = df.where(matches(where)).agg(F.min(id_col).alias("_first")).where(F.col("_first").isNotNull())
    marked = df.join(F.broadcast(first), F.col(id_col) == F.col("_first"), "left").withColumn(
        "_hit", F.col("_first").isNotNull()).drop("_first")
    changed = F.lit(False)
    for name, value in values.items():
        changed = changed | ~F.col(name).eqNullSafe(value)
    marked = marked.withColumn("_changed", F.col("_hit") & changed)
    if observation is not None:
        marked = marked.observe(observation, F.count_if("_hit").alias("matched"),
                                F.count_if("_changed").alias("modified"))
    updated = marked.select(*[F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values
                              else F.col(c) for c in df.columns])
    counts = marked.agg(F.count_if("_hit").alias("matched"), F.count_if("_changed").alias("modified"))
    return updated, counts


def save(df: DataFrame, docs: DataFrame, id_col: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Replace whole documents by id, or insert them; omitted fields become null.

    Returns (collection, counts) with ``replaced`` and ``inserted``.
    """
    ids = df.select(id_col).distinct().withColumn("_known", F.lit(True))
    flagged = docs.select(id_col).join(ids, id_col, "left")
    counts = flagged.agg(F.count_if(F.col("_known").isNotNull()).alias("replaced"),
                         F.count_if(F.col("_known").isNull()).alias("inserted"))
    return replace_by_key(df, docs, [id_col]).select(*df.columns), counts
