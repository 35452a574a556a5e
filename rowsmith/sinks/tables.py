"""Table sinks: stored results, clustered layouts, copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import table_path

def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


def store_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return the stored rows, so later actions read the result
    instead of recomputing its plan."""
    write_table(df, path)
    return spark.read.parquet(path)


def store_split(spark: SparkSession, df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` once, in one folder per value of ``by``, and return the stored rows.
    An empty table, or one without some value, reads back as such."""
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _storage(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    storage, target = _storage(spark, path)
    return storage.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    storage, target = _storage(spark, path)
    return storage.getFileStatus(target).isDirectory()


def cluster_table(df: DataFrame, path: str, keys: Sequence[str], n_files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file then covers a narrow key range and its Parquet row groups carry tight
    min/max statistics, so a look-up on a key prefix skips most files and row groups.
    """
    parts = df.repartitionByRange(n_files, *keys) if n_files else df.repartitionByRange(*keys)
    parts.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def copy_table(spark: SparkSession, src_folder: str, dst_folder: str, name: str) -> DataFrame:
    """Copy a table file by file, so that the copy has the source's files with their rows in
    order, and with them any clustering.  Returns the copy as read from its new place.

    Spark splits large files and joins small ones by size when it plans a read.  For the
    copy the limits are raised until every file is one task, and restored afterwards.
    """
    source, target = table_path(src_folder, name), table_path(dst_folder, name)
    largest = spark.read.parquet(source).agg(F.max("_metadata.file_size")).first()[0] or 1
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    saved = {key: spark.conf.get(key) for key in keys}
    for key in keys:
        spark.conf.set(key, str(largest))
    try:
        spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    return spark.read.parquet(target)


def rows_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Files, bytes and rows of a stored table, from the scan's file metadata."""
    df = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return df.groupBy("file", "bytes").agg(F.count(F.lit(1)).alias("rows"))


def dataset_stats(spark: SparkSession, path: str) -> DataFrame:
    """Files, bytes and rows of a stored Parquet table, as one row (non-empty files only)."""
    per_file = rows_by_file(spark, path)
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
                        F.sum("rows").alias("rows"))
