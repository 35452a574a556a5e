"""Reading the stored tables of a data folder.

Each table is Parquet at ``<folder>/<name>.parquet``.  Readers select only the columns
a job uses, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
