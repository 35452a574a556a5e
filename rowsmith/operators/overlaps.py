"""How many members two sets have in common, for all pairs of sets that share enough.

Sets are given by rows (member, item): the raters of movies, the buyers of goods.  Each
member adds one to every pair of its items, which for a member of thousands of sets is
millions of pairs.  Those pairs are never moved.  Items are dealt into blocks, and every two
blocks are counted in one place, in a table with a cell for each pair.  A member's items go to
the pairs of blocks that it has items in, so what moves is a few short lists per member.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.ordered import scan_groups
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read

# Items in a block on average, and pairs that members add to the table of two blocks.
BLOCK_ITEMS = 4096
BLOCK_PAIRS = 300_000_000
# Members with at most this many pairs in a table are added together.
FEW_PAIRS = 256


def by_common(common, members_a, members_b) -> list:
    """Scores that put pairs with more common members first; takes columns or arrays."""
    return [common]


def by_similarity(common, members_a, members_b) -> list:
    """Scores by the share of common members among those of either set, then by their number."""
    return [common / (members_a + members_b - common), common]


def _best(counts: np.ndarray, rows: np.ndarray, columns: np.ndarray, least: int, best: int, scores: Callable) -> np.ndarray:
    """Which cells are among the ``best`` of their row; equal ones count from the left."""
    kept = np.zeros(counts.shape, dtype=bool)
    for start in range(0, len(counts), 256):
        part, own = counts[start:start + 256], rows[start:start + 256]
        enough = part >= least
        if best < len(columns):
            score = np.where(enough, scores(part, own[:, None], columns[None, :])[0], -np.inf)
            enough &= score >= np.partition(score, -best, axis=1)[:, -best, None]
        i, j = np.nonzero(enough)
        keys = [-score for score in scores(part[i, j], own[i], columns[j])]
        order = np.lexsort((*keys[::-1], i))
        top = order[np.arange(len(i)) - np.searchsorted(i, i) < best]
        kept[start + i[top], j[top]] = True
    return kept


def _add_members(counts: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Add one to the cell of every pair of each member's items; ``x`` and ``y`` have a list for each member."""
    n_x, n_y = (np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (x, y))
    few = n_x * n_y <= FEW_PAIRS
    for rows, columns in zip(x[~few], y[~few]):
        if len(columns) * 32 < counts.shape[1]:
            counts[rows[:, None], columns] += 1
        else:
            # Adding to whole rows is faster than to many single cells.
            line = np.zeros(counts.shape[1], dtype=counts.dtype)
            line[columns] = 1
            for row in rows:
                counts[row] += line
    if few.any():
        x, y, n_x, n_y = np.concatenate(x[few]), np.concatenate(y[few]), n_x[few], n_y[few]
        # Each item in x meets the n_y items that its member has in y, which lie together.
        times = np.repeat(n_y, n_x)
        first = np.repeat(np.cumsum(n_y) - n_y, n_x) - (np.cumsum(times) - times)
        cells = np.repeat(x.astype(np.int64) * counts.shape[1], times) + y[np.repeat(first, times) + np.arange(times.sum())]
        np.add.at(counts.reshape(-1), cells, 1)


def _count_blocks(least: int, best: int | None, scores: Callable):
    """Count the pairs of two blocks.  The first row has their items, the others those of one member each."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for frame in frames:
            if counts is None:
                head, frame = frame.iloc[0], frame.iloc[1:]
                counts = np.zeros((len(head["items_x"]), len(head["items_y"])), dtype=np.int32)
            _add_members(counts, frame["x"].to_numpy(), frame["y"].to_numpy())
        same = head["block_x"] == head["block_y"]
        n_x, n_y = np.asarray(head["members_x"]), np.asarray(head["members_y"])
        if same:
            np.fill_diagonal(counts, 0)
        kept = counts >= least
        if best is not None:
            kept = _best(counts, n_x, n_y, least, best, scores)
            kept |= kept.T if same else _best(counts.T, n_y, n_x, least, best, scores).T
        for start in range(0, len(counts), 256):
            i, j = np.nonzero(kept[start:start + 256])
            i += start
            if same:
                i, j = i[i < j], j[i < j]
            yield pd.DataFrame({"x": np.asarray(head["items_x"])[i], "y": np.asarray(head["items_y"])[j],
                                "common": counts[i, j].astype(np.int64), "members_x": n_x[i], "members_y": n_y[j]})
    return count


def common_members(rows: DataFrame, member: str, item: str, least: int = 1, best: int | None = None,
                   scores: Callable = by_common) -> DataFrame:
    """Pairs of items with at least ``least`` members in common: a, b (a < b), common, members_a, members_b.

    Repeated rows count once, and rows with a null member or item not at all.  With ``best``,
    pairs may be left out that are not among that many best of either item, by ``scores`` and
    then by the smaller partner.
    """
    spark, least = rows.sparkSession, max(least, 1)
    rows = rows.select(F.col(member).alias("member"), F.col(item).alias("item")).where(
        F.col("member").isNotNull() & F.col("item").isNotNull()).repartition("member").distinct()
    rows = store_and_read(spark, rows, fresh_dir(spark, "members"))
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= least)
    n_items = sizes.count()
    n_pairs = rows.groupBy("member").agg(F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0]
    n_blocks = max(math.ceil(n_items / BLOCK_ITEMS), math.ceil(math.sqrt(2 * (n_pairs or 0) / BLOCK_PAIRS)), 1)
    place = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    items = store_and_read(spark, sizes.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")).withColumn(
        "place", place), fresh_dir(spark, "items"))

    lists = rows.join(items.select("item", "block", "place"), "item").groupBy("member", "block").agg(
        F.collect_list("place").alias("places")).groupBy("member").agg(F.collect_list(F.struct("block", "places")).alias("blocks"))
    met = lists.select("blocks", F.explode("blocks").alias("x")).select("x", F.explode("blocks").alias("y")).where(
        (F.col("x.block") < F.col("y.block")) | ((F.col("x.block") == F.col("y.block")) & (F.size("x.places") > 1)))
    lists = met.select(F.col("x.block").alias("block_x"), F.col("y.block").alias("block_y"), F.lit(1).alias("turn"),
                       F.col("x.places").alias("x"), F.col("y.places").alias("y"))
    whole = items.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "item", "members"))).alias("own"))
    one, two = (whole.select(F.col("block").alias(f"block_{side}"), F.col("own.item").alias(f"items_{side}"),
                             F.col("own.members").alias(f"members_{side}")) for side in "xy")
    heads = one.join(two, F.col("block_x") <= F.col("block_y")).withColumn("turn", F.lit(0))
    kind = rows.schema["item"].dataType
    schema = T.StructType([T.StructField("x", kind), T.StructField("y", kind),
                           *[T.StructField(name, T.LongType()) for name in ("common", "members_x", "members_y")]])
    counted = scan_groups(heads.unionByName(lists, allowMissingColumns=True), ["block_x", "block_y"], ["turn"],
                          _count_blocks(least, best, scores), schema)
    ordered = F.col("x") < F.col("y")
    return counted.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "common",
                          F.when(ordered, F.col("members_x")).otherwise(F.col("members_y")).alias("members_a"),
                          F.when(ordered, F.col("members_y")).otherwise(F.col("members_x")).alias("members_b"))


def most_similar(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar partners of every item: item, other, common, similarity, rank.

    Similarity is the share of common members among the members of either set; ties go to
    more common members, then to the smaller partner.
    """
    from rowsmith.operators.ranking import top_k_with_ties

    similarity = by_similarity(F.col("common"), F.col("members_a"), F.col("members_b"))[0]
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other"), "common", similarity.alias("similarity")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("other"), "common", similarity.alias("similarity")))))
    order = [F.col("similarity").desc(), F.col("common").desc(), F.col("other").asc()]
    return top_k_with_ties(both, order, k, ["item"])
