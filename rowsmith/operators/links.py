"""Groups of records that are linked directly or through others.

``link_by_shared_keys`` turns equal match keys into links: every record of a key is linked
to the key's smallest record, so a key shared by a great many records adds one link for
each of them and never all their pairs.  ``connected_groups`` follows chains of links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read


def link_by_shared_keys(records: DataFrame, id_column: str, match_keys: Sequence[Column]) -> DataFrame:
    """Links (node, to) between records that agree in one of ``match_keys``; null keys match nothing."""
    keyed = records.select(F.col(id_column).alias("node"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("kind"), key.alias("value")) for i, key in enumerate(match_keys)])).alias("_key"))
    keyed = keyed.select("node", "_key.kind", "_key.value").where(F.col("value").isNotNull())
    first = keyed.groupBy("kind", "value").agg(F.min("node").alias("to"))
    return keyed.join(first, ["kind", "value"]).where(F.col("node") != F.col("to")).select("node", "to").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest record that each linked record can reach: (node, root), for all but the roots.

    Links always lead to a smaller record.  Each pass points the neighbours of a record at
    the smallest of them and at what that one points to, which shortens chains by more than
    half; a pass is stored, so plans stay short and lost work is redone from files.
    """
    spark = links.sparkSession
    node, to = links.columns
    links = links.select(F.greatest(node, to).alias("node"), F.least(node, to).alias("root")).where("node != root").distinct()
    links = store_and_read(spark, links, fresh_dir(spark, "links"))
    while True:
        least = links.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n"))
        further = least.select(F.col("node").alias("least"), F.col("least").alias("_next"))
        ahead = least.join(further, "least", "left").select("node", "n", "least", F.coalesce("_next", "least").alias("_ahead"))
        if ahead.where((F.col("n") > 1) | (F.col("_ahead") != F.col("least"))).isEmpty():
            return links
        # A record's other links are carried over to the smallest one, so none is lost.
        passed = links.join(ahead.select("node", "least"), "node").where(F.col("root") != F.col("least")).select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        kept = ahead.select("node", F.col("_ahead").alias("root"))
        links = store_and_read(spark, passed.unionByName(kept).distinct(), fresh_dir(spark, "links"))
