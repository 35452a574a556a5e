"""Gap-based sessions per key, split so that a very busy key is spread over many tasks.

A session of a key is a maximal run of its events, in time order, in which no two
consecutive events are more than ``gap`` seconds apart.

Events are first counted per key and second, then cut into (key, time bucket) pieces, so
an hour holds at most 3,600 rows however busy its key is.  Inside a piece a window finds
the local runs ("fragments").  Fragments are few: a key has at most one fragment per
bucket plus one per session, and sessions of a key are at most (time span / gap) + 1.
A second window over the fragments of each key joins a bucket's first fragment to
the previous fragment when the gap between them is small enough, and numbers the
sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, keys: Sequence[str], seconds: str, gap: int,
                 bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: keys, session_no (1-based in time order), start, end, hits.

    ``seconds`` is an epoch-seconds column; a gap of exactly ``gap`` continues a session.
    """
    t = F.col(seconds)
    per_second = events.select(*keys, t.alias("_t")).groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_n"))
    bucketed = per_second.withColumn("_b", F.floor(F.col("_t") / bucket_seconds))
    inside = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(inside)
    opens = (prev.isNull() | (F.col("_t") - prev > gap)).cast("int")
    flagged = bucketed.withColumn("_open", opens)
    numbered = flagged.withColumn("_frag", F.sum("_open").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = numbered.groupBy(*keys, "_b", "_frag").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.sum("_n").alias("_hits"))
    across = Window.partitionBy(*keys).orderBy("_b", "_frag")
    prev_end = F.lag("_end").over(across)
    is_new = (prev_end.isNull() | (F.col("_start") - prev_end > gap)).cast("long")
    chained = fragments.withColumn("_new", is_new).withColumn(
        "session_no", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy(*keys, "session_no").agg(
        F.min("_start").alias("start"), F.max("_end").alias("end"), F.sum("_hits").alias("hits"))
