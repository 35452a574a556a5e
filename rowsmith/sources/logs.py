"""Access-log text files: one Common Log Format line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions import logs


def scan_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse log files into (ip, ts, line) for lines with an address and a complete
    timestamp; other lines are left out (see ``plans.weblog.parse_access_log`` for a
    quarantine of them)."""
    lines = spark.read.text(path)
    stamped = lines.select(F.col("value").alias("line"), logs.client_address(F.col("value")).alias("ip"),
                           logs.log_stamp(F.col("value")).alias("_stamp"))
    parsed = stamped.select("line", "ip", logs.stamp_epoch_seconds(F.col("_stamp")).alias("_epoch"))
    valid = parsed.where((F.col("ip") != "") & F.col("_epoch").isNotNull())
    return valid.select("ip", logs.instant(F.col("_epoch")).alias("ts"), "line")
