"""Ordering operators: top-k with ties, sorted limits and positions within a key.

Top-k uses ``rank()`` under a window so that Spark plans a ``WindowGroupLimit``:
each map task keeps only its own top rows (and their ties) before the rows meet in
one place, so the final single-partition step sees a few rows per task, never the
table.

``position_within`` numbers rows inside very large key groups without sending a whole
group to one task: rows are first numbered inside (key, bucket) pieces, where the
bucket is a coarse, order-preserving part of the sort key (an hour of a timestamp, a
block of line numbers), and each piece is then shifted by the sizes of the pieces
before it.  A key that holds a third of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; keeps the left key columns only."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def top_k_with_ties(df: DataFrame, order_by: Sequence[Column], k: int, partition_by: Sequence[str] = (),
                    rank_name: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, where rank is 1 plus the number of rows ordered
    strictly before (``RANK()``); every row tied with the k-th stays.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.rank().over(w))
    return ranked.where(F.col(rank_name) <= k)


def sort_limit(df: DataFrame, order_by: Sequence[Column], n: int, pos_name: str | None = None) -> DataFrame:
    """At most ``n`` rows in ``order_by`` order; ties beyond ``n`` are cut.

    The order must be total (end it with a unique column) for a stable answer.  Plans
    as ``TakeOrderedAndProject``: each task keeps its best ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    if pos_name:
        top = top.withColumn(pos_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return top


def first_rows(df: DataFrame, id_col: str = "_id", n: int = 1, pos_name: str | None = "pos") -> DataFrame:
    """The first ``n`` documents, where first means the smallest id."""
    return sort_limit(df, [F.col(id_col).asc()], n, pos_name)


def _filled(col: Column, dtype: T.DataType) -> Column | None:
    """The column with nulls replaced by a fixed value of its type, or None if the type
    has no such value here."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(col, F.lit(""))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        return F.coalesce(col, F.lit(0).cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.coalesce(col, F.to_date(F.lit("1970-01-01")))
    return None


def position_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], bucket: Column,
                    name: str = "pos") -> DataFrame:
    """1-based position of each row inside its ``keys`` group in ``order_by`` order.

    ``bucket`` must not decrease along ``order_by`` within a group (for a descending
    time order use a negated time bucket).  Rows are numbered inside (keys, bucket)
    pieces by a window, and the sizes of earlier pieces of the same key are added.
    Piece sizes are counted from the input with partial aggregation, and the offset
    table has one row per piece.  The window and the join use the same columns (each
    key with nulls filled, plus a null flag, and the bucket), so the join reuses the
    window's partitioning and only the offset table moves; null keys form one group.
    """
    b, local, off = "_pw_bucket", "_pw_local", "_pw_offset"
    helpers: dict[str, Column] = {}
    fallback = False
    for i, k in enumerate(keys):
        filled = _filled(F.col(k), df.schema[k].dataType)
        if filled is None:
            fallback = True
            break
        helpers[f"_pw_k{i}"] = filled
        helpers[f"_pw_n{i}"] = F.col(k).isNull()
    part = list(keys) if fallback else list(helpers)
    keyed = df.withColumns({} if fallback else helpers).withColumn(b, bucket)
    numbered = keyed.withColumn(local, F.row_number().over(Window.partitionBy(*part, b).orderBy(*order_by)))
    sizes = keyed.groupBy(*part, b).agg(F.count(F.lit(1)).alias("_pw_n"))
    by_key = Window.partitionBy(*part).orderBy(b) if part else Window.orderBy(b)
    earlier = F.sum("_pw_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*part, b, F.coalesce(earlier, F.lit(0)).alias(off))
    if fallback:
        joined = _null_safe_join(numbered, offsets, [*part, b])
    else:
        joined = numbered.join(offsets, [*part, b])
    extra = [] if fallback else list(helpers)
    return joined.withColumn(name, (F.col(off) + F.col(local)).cast("bigint")).drop(b, local, off, *extra)


def range_positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], path: str,
                    name: str = "pos", size_name: str | None = None) -> DataFrame:
    """1-based position of each row inside its ``keys`` group in ``order_by`` order, from one range shuffle.

    Rows are dealt by range over (keys, order) and stored at ``path`` in that order, so
    partitions hold equal shares whatever the sizes of the groups are: a group with most of
    the rows lies in many of them.  A row's place in the whole table is its place in its
    partition plus the sizes of the partitions before it; subtracting the place of its
    group's first row gives the position.  The order must be total for a stable answer, and
    null keys form one group.  ``size_name`` also adds the number of rows of the group.
    """
    spark = df.sparkSession
    order = [*[F.col(k).asc_nulls_first() for k in keys], *order_by]
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition's number above bit 33 and the row's place in it below.
    dealt.withColumn("_rp_id", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(path)
    placed = spark.read.parquet(path).withColumn("_rp_part", F.shiftright("_rp_id", 33))
    sizes = placed.groupBy("_rp_part").agg(F.count(F.lit(1)).alias("_rp_n"))
    before = Window.orderBy("_rp_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_rp_part", F.coalesce(F.sum("_rp_n").over(before), F.lit(0)).alias("_rp_start"))
    # One row per written partition, so this side's size is bounded by the number of tasks.
    placed = placed.join(F.broadcast(starts), "_rp_part").withColumn(
        "_rp_at", F.col("_rp_start") + F.col("_rp_id").bitwiseAND((1 << 33) - 1))
    groups = placed.groupBy(*keys).agg(F.min("_rp_at").alias("_rp_first"), F.count(F.lit(1)).alias("_rp_size"))
    joined = _null_safe_join(placed, groups, keys) if keys else placed.crossJoin(groups)
    added = {name: F.col("_rp_at") - F.col("_rp_first") + 1}
    if size_name:
        added[size_name] = F.col("_rp_size")
    return joined.select(*df.columns, *[value.alias(new) for new, value in added.items()])
