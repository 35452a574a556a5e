"""Jobs over binary files: fixed-width permission-string records.

Table ``perm_files`` (file_name, body): each body is concatenated 10-byte ASCII records
such as ``drwxr-xr-x`` with no separator.  A body whose length is not a multiple of the
width ends in a partial record; such files are quarantined whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import summaries
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.binary import fixed_width_records
from rowsmith.sources.tables import read_table

log = logging.getLogger(__name__)

RECORD_WIDTH = 10


def fixed_width_record_count(spark: SparkSession, folder: str, width: int = RECORD_WIDTH,
                             out_dir: str | None = None) -> DataFrame:
    """Count each distinct record over well-formed files; write the quarantine of files
    with a partial final record (file_name, length) beside the counts."""
    path = out_dir or fresh_dir(spark, "fixed_width_counts")
    records, quarantine = fixed_width_records(read_table(spark, folder, "perm_files", ["file_name", "body"]), width)
    quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
    counts = store_and_read(spark, summaries.count_by(records, ["record"], "count"), f"{path}/counts")
    log.info("quarantined files: %d", spark.read.parquet(f"{path}/quarantine").count())
    return counts


FIXED_WIDTH_RECORD_COUNT_SQL = """
WITH good AS (SELECT decode(body) AS text FROM perm_files
              WHERE octet_length(body) % 10 = 0 AND octet_length(body) > 0),
cut AS (SELECT substring(text, i * 10 + 1, 10) AS record
        FROM (SELECT text, unnest(range(0, CAST(length(text) / 10 AS BIGINT))) AS i FROM good))
SELECT record, count(*) AS count FROM cut GROUP BY record
"""
