"""Connected components of a large graph given by its edges.

Edges are rewired in two alternating steps until every node points straight at the
smallest node of its component: each node links its larger neighbours to its smallest
one, then its smaller neighbours to the smallest of them.  Every step is an aggregation
and a join, so a node with a great many edges is combined in all tasks first.  Each round
is written to the shared folder and read back, which keeps plans short and lets lost
executors' work be redone from files.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps.

    They stay on disk until the session's JVM finds that nothing refers to them any more,
    which may take longer than the next step needs to fill the disk.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of node numbers.  Returns node and component (its smallest
    node) for every node that has an edge to another and is not itself the smallest."""
    spark = edges.sparkSession
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links = store_and_read(spark, links, fresh_dir(spark, "links"))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("to", "component")
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        raised = both.where(F.col("to") > F.col("node")).join(least, "node").select(
            F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        least = raised.groupBy("node").agg(F.min("to").alias("least"))
        lowered = raised.join(least, "node").where(F.col("to") != F.col("least")).select(
            F.col("to").alias("node"), F.col("least").alias("to"))
        links = store_and_read(spark, lowered.unionByName(least.withColumnRenamed("least", "to")).distinct(),
                               fresh_dir(spark, "links"))
