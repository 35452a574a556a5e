"""Nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one per random direction: the side on which
the vector lies.  A tree is the sorted array of these strings.  A query goes down every
tree to the longest prefix that its own string shares with any entry, then up all trees at
once, one bit at a time, taking in the entries under ever shorter prefixes until it has
enough candidates.  Candidates are ranked by their exact inner product.

Vectors are dealt into blocks that each hold a forest; a chunk of queries visits every
block, and the best of all blocks are merged.  Every row is indexed.  ``CANDIDATE_SHARE``
sets how much of a block a query looks at: nearest neighbours among vectors without any
structure share few bits, and a recall of 0.9 among those takes more than half of the rows.

Vectors that are null, zero or not finite take no part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.vectors import matrix, usable
from rowsmith.operators.custom import ship_package
from rowsmith.sources.tables import read_table

N_NEAREST = 20
QUERY_STEP = 20
BLOCK_ROWS = 1024
CHUNK_QUERIES = 1024
N_TREES, HASH_BITS = 32, 32
CANDIDATE_SHARE = 0.7


class PrefixForest:
    """Sorted hash strings of one block's vectors, one array per tree."""

    def __init__(self, rows: np.ndarray, trees: int = N_TREES, bits: int = HASH_BITS) -> None:
        self._directions = np.random.default_rng(11).standard_normal((rows.shape[1], trees * bits))
        self._trees, self._bits = trees, bits
        strings = self.strings(rows)
        order = np.argsort(strings, axis=1, kind="stable")
        self._entries = np.take_along_axis(strings, order, axis=1)
        self._place = np.argsort(order, axis=1).astype(np.int32)  # of each vector in each tree

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """One number per tree (rows) and vector (columns); its bits, from the top, are the string."""
        side = (rows @ self._directions > 0).reshape(len(rows), self._trees, self._bits)
        return (side @ (1.0 * (1 << np.arange(self._bits - 1, -1, -1)))).astype(np.int64).T

    def candidates(self, queries: np.ndarray, share: float) -> np.ndarray:
        """For each query (rows), which vectors (columns) it meets going down every tree to its
        longest prefix match and then up all trees at once.

        It stops at the first prefix length at which the trees together hold as many entries
        as meet ``share`` of the vectors when spread evenly.
        """
        strings = self.strings(queries)
        enough = -math.log(1 - share) * self._entries.shape[1] if share < 1 else math.inf
        starts = np.zeros((self._trees, len(queries)), dtype=np.int32)
        stops = np.full_like(starts, self._entries.shape[1])
        below = np.arange(len(queries))  # queries that have not met enough
        for length in range(self._bits, 0, -1):
            rest = self._bits - length
            low = strings[:, below] >> rest << rest
            first = np.array([np.searchsorted(e, x) for e, x in zip(self._entries, low)])
            last = np.array([np.searchsorted(e, x + (1 << rest)) for e, x in zip(self._entries, low)])
            done = (last - first).sum(axis=0) >= enough
            starts[:, below[done]], stops[:, below[done]] = first[:, done], last[:, done]
            below = below[~done]
            if not len(below):
                break
        met = np.zeros((len(queries), self._entries.shape[1]), dtype=bool)
        for place, start, stop in zip(self._place, starts, stops):
            met |= (place >= start[:, None]) & (place < stop[:, None])
        return met


def _search(pdf: pd.DataFrame, nearest: int, share: float) -> pd.DataFrame:
    """The best candidates of one block for one chunk of queries, nearest first."""
    found = []
    widths = pdf["embedding"].map(len)
    for width in sorted(set(widths)):  # vectors of different lengths don't compare
        part = pdf[widths == width].sort_values("vec_id")
        rows, queries = part[~part["is_query"]], part[part["is_query"]]
        if not len(rows) or not len(queries):
            continue
        x, q = matrix(rows["embedding"]), matrix(queries["embedding"])
        ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        met = PrefixForest(x).candidates(q, share) & (own[:, None] != ids)
        scores = np.where(met, q @ x.T, -np.inf)
        k = min(nearest, len(x)) - 1
        least = -np.partition(-scores, k, axis=1)[:, k]
        # Rounding must not decide between equal vectors, so near ties are scored again, one way for all.
        for query, vector, row, bound in zip(own, q, scores, least):
            best = np.flatnonzero((row >= bound - 1e-9 * max(1.0, abs(bound)) if np.isfinite(bound) else row > -np.inf))
            exact = (x[best] * vector).sum(axis=1)
            order = np.argsort(-exact, kind="stable")[:nearest]
            found.append((query, ids[best[order]], -exact[order]))
    return pd.DataFrame(found, columns=["query_id", "ids", "far"])


def _merge(lists: DataFrame, keys: list[str | Column], nearest: int) -> DataFrame:
    return lists.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, nearest).alias("found"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = N_NEAREST, share: float = CANDIDATE_SHARE,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` has unique vec_id and embedding; rows with ``is_query`` are searched for among
    all others.  Returns query_id, rank (from 1), vec_id and score (the inner product)."""
    ship_package(vectors)
    rows = vectors.where(usable("embedding")).select("vec_id", "embedding", is_query.alias("is_query"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries")).first()
    blocks, chunks = -(-size["n"] // block_rows) or 1, -(-size["queries"] // CHUNK_QUERIES) or 1

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    # Each block of rows meets each chunk of queries once.
    own = F.xxhash64("vec_id")
    indexed = rows.select("vec_id", "embedding", F.lit(False).alias("is_query"), F.pmod(own, F.lit(blocks)).alias("block"),
                          F.explode(numbers(chunks)).alias("chunk"))
    asked = rows.where("is_query").select(
        "vec_id", "embedding", "is_query", F.explode(numbers(blocks)).alias("block"),
        F.pmod(own, F.lit(chunks)).alias("chunk"))
    found = indexed.unionByName(asked).groupBy("block", "chunk").applyInPandas(
        lambda key, pdf: _search(pdf, nearest, share).assign(block=int(key[0])),
        "query_id long, ids array<long>, far array<double>, block long")
    lists = found.select("query_id", "block", F.arrays_zip(F.col("far").alias("far"), F.col("ids").alias("vec_id")).alias("found"))
    # Merged in two steps, so that no task holds the lists of all blocks.
    shares = math.isqrt(blocks) + 1
    merged = _merge(lists.withColumn("part", F.pmod("block", F.lit(shares))), ["query_id", "part"], nearest)
    best = _merge(merged, ["query_id"], nearest).select("query_id", F.posexplode("found").alias("at", "hit"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector of the ``embeddings`` table among all others."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STEP == 0)
