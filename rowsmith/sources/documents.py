"""Document collections stored as JSON lines: one object per document, absent fields omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON object per row; null fields are left out of each object."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)


def scan_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines documents; columns are the union of all field names and a field
    absent from a document is null.  Without a schema the types are inferred (whole
    numbers as bigint)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)
