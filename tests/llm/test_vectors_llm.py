"""Vector operators against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rowsmith.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def some_vectors(spark):
    """Near copies around a few centers, exact copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((12, 16))
    rows = [(i, (centers[i % 12] + rng.standard_normal(16) * (0.02 + i % 5 * 0.06)).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[7][1], rows[7][2]) for i in range(40)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [1.0, None] * 8, 1),
             (404, rows[0][1], None), (405, [float("inf")] * 16, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def usable_rows(table):
    rows = [r for r in table.orderBy("vec_id").collect() if r["embedding"] and None not in r["embedding"]]
    return [r for r in rows if np.isfinite(r["embedding"]).all() and any(r["embedding"])]


def test_vector_duplicates_equal_all_pairs(spark):
    table = some_vectors(spark)
    rows = [r for r in usable_rows(table) if r["label"] is not None]
    x = np.array([r["embedding"] for r in rows], dtype=float)
    cosine = (x @ x.T) / np.sqrt((x * x).sum(1)[:, None] * (x * x).sum(1))
    label = np.array([r["label"] for r in rows])
    linked = (cosine >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
    expected = {r["vec_id"]: (int(n), rows[c]["vec_id"]) for r, n, c in zip(rows, linked.sum(axis=1), component)}
    for block_rows in (1000, 40):  # one block per label, and pairs of blocks
        found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table, block_rows=block_rows).collect()}
        assert len(found) == table.count()
        for key, r in found.items():
            assert (r["n_links"], r["component_id"]) == expected.get(key, (0, key))
            assert r["kept"] == (r["component_id"] == key)


def test_blocks_without_any_near_pair_have_no_links(spark):
    rng = np.random.default_rng(5)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.standard_normal((2, 200, 64)))
    assert [len(found) for found in vector_dedup.pairs_within(a, b, 0.98)] == [0, 0]
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(a)], SCHEMA)
    found = vector_dedup.near_duplicate_vectors(table, block_rows=40).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0, i, True) for i in range(200)]


def test_neighbours_are_exact_when_all_are_candidates(spark):
    table = some_vectors(spark).drop("label")
    rows = usable_rows(table)
    ids = np.array([r["vec_id"] for r in rows])
    x = np.array([r["embedding"] for r in rows], dtype=float)
    found: dict[int, list] = {}
    hits = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, share=1.0, block_rows=100)
    for r in hits.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in ids if i % 20 == 0}
    for query, own in found.items():
        scores = (x * x[ids == query][0]).sum(axis=1)
        others = ids != query
        order = np.lexsort((ids[others], -scores[others]))[:20]
        assert [i for i, _ in own] == ids[others][order].tolist()
        assert np.allclose([s for _, s in own], scores[others][order], rtol=1e-12)


def test_recall_on_stored_vectors(spark, sf_small):
    rows = usable_rows(spark.read.parquet(f"{sf_small}/embeddings.parquet"))
    ids, x = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=float)
    found: dict[int, set] = {}
    for r in vector_search.embedding_neighbours(spark, sf_small).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    met = 0
    for query, own in found.items():
        scores = np.where(ids == query, -np.inf, x @ x[ids == query][0])
        met += len(own & set(ids[np.argsort(-scores)[:20]].tolist()))
    assert met >= 0.9 * 20 * len(found)
