"""Near-duplicate vectors: all pairs of one label whose cosine reaches a threshold, by cover trees.

Vectors of unit length whose cosine is at least c are at most sqrt(2 - 2c) apart.  The
vectors of a label are dealt into blocks, and each pair of blocks is searched by a dual
traversal of their cover trees.  A cover tree has nested levels with halving radii: the
centers of a level stay centers below it, and each vector lies within the radius of its
center.  The traversal starts at the roots and goes down both trees at once; a pair of nodes
whose centers are farther apart than both covering radii and the threshold allow is cut off
with all below it.  What is left at the bottom is compared exactly.

Equal vectors are one node with a count, so thousands of copies cost as much as one.  A
block pair returns counts of links per vector and a spanning forest of them, never the
pairs themselves.

Vectors that are null, zero or not finite, and those without a label, link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import connected_components
from rowsmith.llm.vectors import matrix, usable
from rowsmith.operators.custom import ship_package
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

LEAST_COSINE = 0.98
# Distinct vectors of one label in a block, on average.
BLOCK_ROWS = 1000
# Room for rounding in distances; the exact comparison decides.
_SLACK = 1e-6


class CoverTree:
    """Levels of centers with halving radii over the rows of a matrix of unit vectors."""

    def __init__(self, rows: np.ndarray, smallest: float) -> None:
        apart = _distances(rows, rows)
        radius, parents = 2.0, np.zeros(len(rows), dtype=np.int64)
        self.centers = [np.zeros(1, dtype=np.int64)]
        self.children: list[list[np.ndarray]] = []
        self.covers = [np.array([apart[0].max()])]
        while radius > smallest and len(self.centers[-1]) < len(rows):
            radius /= 2
            owner = np.full(len(rows), -1, dtype=np.int64)
            alone = (apart <= radius).sum(axis=1) <= 1
            centers = np.flatnonzero(alone).tolist()
            owner[centers] = np.arange(len(centers))
            # Centers of the level above come first, so that levels are nested.
            for row in np.concatenate((self.centers[-1], np.flatnonzero(~alone))):
                if owner[row] < 0:
                    near = (owner < 0) & (apart[row] <= radius) & (parents == parents[row])
                    near[row] = True
                    owner[near] = len(centers)
                    centers.append(row)
            centers = np.array(centers)
            above = parents[centers]
            order = np.argsort(above, kind="stable")
            self.children.append(np.split(order, np.cumsum(np.bincount(above, minlength=len(self.centers[-1])))[:-1]))
            reach = np.zeros(len(centers))
            np.maximum.at(reach, owner, apart[centers[owner], np.arange(len(rows))])
            self.centers.append(centers)
            self.covers.append(reach)
            parents = owner
        order = np.argsort(parents, kind="stable")
        self.members = np.split(order, np.cumsum(np.bincount(parents, minlength=len(self.centers[-1])))[:-1])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _below(groups: list[np.ndarray], nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All children of the nodes, and how many each node has."""
    parts = [groups[k] for k in nodes.tolist()]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _expand(left: np.ndarray, right: np.ndarray, left_groups, right_groups) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of children of each pair of nodes."""
    if left_groups is not None:
        children, n = _below(left_groups, left)
        left, right = children, np.repeat(right, n)
    if right_groups is not None:
        children, n = _below(right_groups, right)
        left, right = np.repeat(left, n), children
    return left, right


def pairs_within(a: np.ndarray, b: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``a`` and ``b`` (unit vectors) that may reach the cosine, by dual traversal."""
    limit = math.sqrt(max(2 - 2 * least_cosine, 0)) + _SLACK
    one = CoverTree(a, limit)
    two = one if b is a else CoverTree(b, limit)
    left = right = np.zeros(1, dtype=np.int64)
    for level in range(max(len(one.centers), len(two.centers))):
        i, j = min(level, len(one.centers) - 1), min(level, len(two.centers) - 1)
        if level:
            left, right = _expand(left, right, one.children[i - 1] if i == level else None,
                                  two.children[j - 1] if j == level else None)
        # All centers of the level against each other are one product of matrices.
        apart = _distances(a[one.centers[i]], b[two.centers[j]])[left, right]
        near = apart <= limit + one.covers[i][left] + two.covers[j][right]
        left, right = left[near], right[near]
        if not len(left):
            return left, right
    return _expand(left, right, one.members, two.members)


def _link_blocks(pdf: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between two blocks, or within one: per vector their number and one linked vector."""
    first, second = pdf["x"].iat[0], pdf["y"].iat[0]
    own, other = pdf[pdf["block"] == first], pdf[pdf["block"] == second]
    links = []
    widths = set(own["embedding"].map(len)) & set(other["embedding"].map(len))
    for width in sorted(widths):  # vectors of different lengths don't compare
        a, b = (part[part["embedding"].map(len) == width] for part in (own, other))
        x = matrix(a["embedding"])
        y = x if first == second else matrix(b["embedding"])
        unit_x = x / np.sqrt((x * x).sum(axis=1))[:, None]
        unit_y = unit_x if first == second else y / np.sqrt((y * y).sum(axis=1))[:, None]
        i, j = pairs_within(unit_x, unit_y, least_cosine)
        if first == second:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), 100_000):
            p, q = i[start:start + 100_000], j[start:start + 100_000]
            cosine = (x[p] * y[q]).sum(axis=1) / np.sqrt((x[p] ** 2).sum(axis=1) * (y[q] ** 2).sum(axis=1))
            p, q = p[cosine >= least_cosine], q[cosine >= least_cosine]
            links.append(pd.DataFrame({"a": a["vec_id"].to_numpy()[p], "b": b["vec_id"].to_numpy()[q],
                                       "n_a": a["copies"].to_numpy()[p], "n_b": b["copies"].to_numpy()[q]}))
    columns = ["vec_id", "to", "n_links"]
    if not links:
        return pd.DataFrame(columns=columns)
    found = pd.concat(links)
    both = pd.concat([found[["a", "b", "n_b"]].set_axis(columns, axis=1),
                      found[["b", "a", "n_a"]].set_axis(columns, axis=1)])
    sums = both.groupby("vec_id", as_index=False)["n_links"].sum()
    return sums.merge(_forest(found["a"].to_numpy(), found["b"].to_numpy()), on="vec_id")[columns]


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Each linked vector with the smallest one of its component among these links."""
    parent = {x: x for x in {*a.tolist(), *b.tolist()}}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return pd.DataFrame([(x, root(x)) for x in parent], columns=["vec_id", "to"])


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` has unique vec_id, embedding and label.  Returns vec_id, n_links, component_id
    (the smallest vec_id that links lead to) and kept (whether that is the vector itself)."""
    spark = vectors.sparkSession
    ship_package(vectors)
    compared = vectors.where(usable("embedding") & F.col("label").isNotNull())
    nodes = compared.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = store_and_read(spark, nodes, fresh_dir(spark, "vectors"))
    blocks = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blocks"))
    dealt = nodes.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    # A block goes to every pair of blocks that it is part of.
    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    sent = dealt.select("label", F.col("node").alias("vec_id"), "embedding", "copies", "block", others).select(
        "*", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).drop("other")
    links = sent.groupBy("label", "x", "y").applyInPandas(
        lambda pdf: _link_blocks(pdf, least_cosine), "vec_id long, to long, n_links long")
    links = store_and_read(spark, links, fresh_dir(spark, "links"))

    found = connected_components(links.select("vec_id", "to"))
    counts = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n_links").alias("n_linked"))
    named = nodes.join(found, "node", "left").join(counts, "node", "left").select(
        "label", "embedding", F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_linked", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = vectors.select("vec_id", "label", "embedding").join(named, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``embeddings`` table, label by label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))
