"""A tamper-evident manifest: hash trees over every source's documents, and a proof for each document.

A document's leaf is a hash of its fields.  The leaves of a source stand in order of their
ids, and every three neighbours become the hash of their three digests until one is left;
the sources' digests are joined the same way.  The last digest, the root, changes with any
document.  A proof is the list of digests that lead from one leaf to the root.

The tree is built as a rollup.  A leaf's rank is written in digits to the base of the
fan-out, and grouping the lowest digit away turns neighbours into one row that holds them
as nested structs.  This is done ``BLOCK_LEVELS`` times inside blocks of neighbouring
ranks, so a row never holds more than one block and a source with most of the documents is
spread over many tasks.  The digests of the blocks are the leaves of the next, far smaller
round.  On the way back each block is unfolded with transforms and explodes, which emit
the digests beside every node; only a block as a whole is joined, with the path above it.

Null and repeated values: a null field counts as the mark ``-``, null sources are one
source and come first, and a null id comes first in its source.  Rows with one id are
ordered by their leaves, and equal rows are leaves of their own.  An empty table has no
root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ranking import range_positions
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

FAN_OUT = 3
# Levels that one round rolls up: a block has FAN_OUT ** BLOCK_LEVELS nodes, 729.
BLOCK_LEVELS = 6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: list[Column]) -> Column:
    """Hash of the fields, each as its byte count, a colon and its text, or ``-`` for null."""
    def coded(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(coded, fields)), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, rank, size, node): tree, block, size, digest and the nested nodes.

    ``rank`` counts from 0 in a tree of ``size`` nodes; ``node`` is a struct with a digest.
    """
    block = FAN_OUT ** BLOCK_LEVELS
    digits = {f"_d{k}": F.expr(f"rank div {FAN_OUT ** k} % {FAN_OUT}") for k in range(BLOCK_LEVELS)}
    rows = nodes.withColumns({"block": F.expr(f"rank div {block}"), **digits}).repartition("tree", "block")
    for k in range(BLOCK_LEVELS):
        left = [f"_d{i}" for i in range(k + 1, BLOCK_LEVELS)]
        rows = rows.groupBy("tree", "block", "size", *left).agg(
            F.sort_array(F.collect_list(F.struct(F.col(f"_d{k}").alias("digit"), "node"))).alias("_run"))
        run = F.col("_run.node")
        # A tree that is down to one node at this level keeps it as it is.
        digest = F.when(F.col("size") > FAN_OUT ** k, _joined(run["digest"])).otherwise(run[0]["digest"])
        rows = rows.select("tree", "block", "size", *left, F.struct(digest.alias("digest"), run.alias("nodes")).alias("node"))
    return rows.select("tree", "block", "size", "node.digest", "node.nodes")


def _unfold(blocks: DataFrame) -> DataFrame:
    """The lowest nodes of ``blocks`` (size, nodes, path), each with its path: from the node
    up, the digests before and after it at every level."""
    rows = blocks
    for k in reversed(range(BLOCK_LEVELS)):
        def beside(node: Column, i: Column) -> Column:
            digests = F.col("nodes")["digest"]
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                            F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("after"))
            return F.struct(node.alias("node"), step.alias("step"))
        rows = rows.select("size", "path", *[c for c in rows.columns if c not in ("size", "path", "nodes")],
                           F.explode(F.transform("nodes", beside)).alias("_at"))
        path = F.when(F.col("size") > FAN_OUT ** k, F.concat(F.array("_at.step"), "path")).otherwise(F.col("path"))
        rows = rows.withColumn("path", path)
        below = F.col("_at.node.nodes") if k else F.col("_at.node")
        rows = rows.withColumn("nodes" if k else "node", below).drop("_at", *([] if k else ["nodes"]))
    return rows


def tree_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build one tree per value of ``tree`` over ``nodes`` (tree, rank, size, node).

    Returns the trees' tops (tree, digest) and every node with its path (tree, node, path).
    """
    spark = nodes.sparkSession
    blocks = store_and_read(spark, _roll_up(nodes), fresh_dir(spark, "merkle-blocks"))
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    if blocks.where(F.col("block") > 0).isEmpty():
        return blocks.select("tree", "digest"), _unfold(blocks.withColumn("path", no_path).drop("digest", "block"))
    up = F.ceil(F.col("size") / FAN_OUT ** BLOCK_LEVELS).cast("long")
    tops, above = tree_paths(blocks.select("tree", F.col("block").alias("rank"), up.alias("size"),
                                           F.struct("digest", "block").alias("node")))
    above = above.select("tree", "node.block", "path")
    return tops, _unfold(blocks.drop("digest").join(above, ["tree", "block"]).drop("block"))


def fold(leaf: Column, path: Column) -> Column:
    """The digest that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda got, step: F.sha2(F.concat(step["before"], got, step["after"]), 256))


def manifest(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """Every document's leaf, its source's subroot, the root, and the check of its proof.

    ``received`` is the text as it arrived elsewhere (by default unchanged): the root is
    recomputed from its leaf and the proof, and ``verified`` tells whether it is still the root.
    ``proof_sha256`` is a hash of the proof's digests in order.  Further columns are ignored.
    """
    spark = documents.sparkSession
    fields = [F.col(name) for name in FIELDS]
    leaves = documents.select("source", "doc_id", leaf_digest(fields).alias("leaf"), (
        F.lit(None).cast("string") if received is None else leaf_digest([*fields[:-1], received])).alias("arrived"))
    leaves = store_and_read(spark, leaves, fresh_dir(spark, "merkle-leaves"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("arrived")]
    ranked = range_positions(leaves, ["source"], order, fresh_dir(spark, "merkle-order"), "rank", "size")
    names = leaves.groupBy("source").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    trees = range_positions(names, [], [F.col("source").asc_nulls_first()], fresh_dir(spark, "merkle-sources"), "tree", "trees")
    trees = store_and_read(spark, trees, fresh_dir(spark, "merkle-trees"))
    keyed = ranked.join(trees.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    subroots, paths = tree_paths(keyed.select(
        "tree", (F.col("rank") - 1).alias("rank"), "size", F.struct(F.col("leaf").alias("digest"), "doc_id", "arrived").alias("node")))
    tops = subroots.join(trees.select("tree", "trees"), "tree").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("rank"), F.col("trees").alias("size"),
        F.struct("digest", "tree").alias("node"))
    root, above = tree_paths(tops)
    above = above.select("node.tree", F.col("node.digest").alias("subroot"), F.col("path").alias("_above"))
    full = paths.join(above, "tree").crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))).select(
        "node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "node.arrived",
        F.concat("path", "_above").alias("path"))
    proof = F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), ""), 256)
    found = full.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"),
                        fold(F.coalesce("arrived", "leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the ``documents`` table, checked against copies of which about half lost their line breaks."""
    documents = read_table(spark, folder, "documents", FIELDS)
    damaged = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 2 == 0
    return manifest(documents, F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text")))
