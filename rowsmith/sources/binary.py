"""Binary sources: fixed-width records and SequenceFiles of (int, text) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read an (int, text) SequenceFile folder as rows (key int, value string)."""
    rdd = spark.sparkContext.sequenceFile(path, INT_WRITABLE, TEXT)
    return spark.createDataFrame(rdd, f"{key} int, {value} string")


def fixed_width_records(files: DataFrame, width: int, body: str = "body", name: str = "file_name",
                        record: str = "record") -> tuple[DataFrame, DataFrame]:
    """Cut each binary body into consecutive ``width``-byte records decoded as ASCII.

    Returns (records, quarantine).  A body whose length is not a multiple of
    ``width`` ends in a partial record: the whole file is quarantined with its name
    and length and contributes no records.  Records are generated with ``sequence``
    and ``substring`` inside the JVM; a file's records never leave its task.
    """
    sized = files.select(name, body, F.octet_length(body).alias("_len"))
    good = sized.where(F.col("_len") % width == 0)
    quarantine = sized.where(F.col("_len") % width != 0).select(name, F.col("_len").alias("length"))
    starts = F.sequence(F.lit(0), (F.col("_len") / width).cast("int") - 1)
    cut = good.where(F.col("_len") > 0).select(F.explode(starts).alias("_i"), F.col(body))
    records = cut.select(F.decode(F.substring(F.col(body), F.col("_i") * width + 1, F.lit(width)),
                                  "US-ASCII").alias(record))
    return records, quarantine
