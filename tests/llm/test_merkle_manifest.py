"""The manifest against a plain recursive tree, over rows with nulls, repeats and odd sources."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import merkle_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, rank int, node string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields])


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree, and for each leaf the digests before and after it at every level."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
    top, above = plain_tree([digest(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1:])), *path] for run, path in zip(runs, above) for i in range(len(run))]


def plain_manifest(rows, received) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r, r["text"])))
        leaves = [leaf_of(r, r["text"]) for r in own]
        trees.append((own, leaves, *plain_tree(leaves)))
    root, above = plain_tree([top for _, _, top, _ in trees])
    out = []
    for (own, leaves, top, paths), upper in zip(trees, above):
        for row, leaf, path in zip(own, leaves, paths):
            path, got = path + upper, leaf_of(row, received(row["text"]))
            for before, after in path:
                got = digest(before, got, after)
            out.append((row["doc_id"], leaf, top, root, digest(*[b + a for b, a in path]), got, got == root))
    return out


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 3, "": 1, "a": 28, "ä": 9, "z": 10, "Z": 2}
    rows = [(100 * k + i, source, None if i % 4 else "en", i or None, None if i % 5 == 1 else f"line {i}\né" * (i % 3), "x", 7, "y")
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "a", None, None, None, "x", 7, "y"), rows[20], rows[20], (rows[20][0], "a", "fr", 1, "other", "x", 7, "y")]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = merkle_manifest.manifest(documents, F.translate("text", "\n", "")).collect()
    expected = plain_manifest(documents.collect(), lambda t: t and t.replace("\n", ""))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r["verified"] for r in found} == {True, False}
    assert all(r["verified"] for r in merkle_manifest.manifest(documents).collect())


def test_manifest_of_an_empty_table_and_of_one_document(spark):
    documents = spark.createDataFrame([(1, None, None, None, "a\n", "x", 7, "y")], COLUMNS)
    assert merkle_manifest.manifest(documents.limit(0)).count() == 0
    row = merkle_manifest.manifest(documents).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == digest()


def test_document_manifest_over_a_folder(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = merkle_manifest.document_manifest(spark, odd_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    lost = documents.where("crc32(string(doc_id)) % 2 = 0 and text like '%\n%'")
    assert found.where("not verified").count() == lost.count() > 0
    assert found.count() == documents.count()
