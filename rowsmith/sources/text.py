"""Text sources: line files, literal-separator records, key/value lines and typed CSV.

All of these are ``spark.read.text`` or ``spark.read.csv`` followed by built-in
expressions, so splitting and typing run inside the JVM and a folder of many files is
read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.functions.text import split_first, split_literal


def scan_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of a file or folder of files; empty files add nothing."""
    return spark.read.text(path).select(F.col("value").alias(column))


def split_records(lines: DataFrame, sep: str, names: Sequence[str], column: str = "line",
                  strict: bool = True) -> DataFrame:
    """Split lines at a literal (possibly multi-character) separator into named text fields.

    Fields beyond ``names`` are ignored.  With ``strict``, a line with fewer fields
    fails the job with an error naming the line.
    """
    parts = split_literal(F.col(column), sep)
    short = F.size(parts) < len(names)
    fields = []
    for i, name in enumerate(names):
        value = F.get(parts, i)
        if strict:
            value = F.when(short, F.raise_error(F.concat(F.lit("record has too few fields: "), F.col(column)))
                           ).otherwise(value)
        fields.append(value.alias(name))
    return lines.select(*fields)


def scan_delimited(spark: SparkSession, path: str, sep: str, names: Sequence[str]) -> DataFrame:
    """Records with a literal separator and no quoting, every value text."""
    return split_records(scan_lines(spark, path), sep, names)


def scan_headed(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Records whose files name their own fields in the first line, every value text (empty: null).

    Fields are split at ``sep``, which may be several characters, without quoting.  All
    files of a folder must name the same fields.
    """
    return spark.read.csv(path, sep=sep, header=True, quote="", enforceSchema=False)


def project_fields(lines: DataFrame, sep: str, picks: Mapping[str, tuple[int, str]], column: str = "line"
                   ) -> DataFrame:
    """Pick fields by 1-based position and type them; empty or unparsable fields are null."""
    parts = split_literal(F.col(column), sep)
    return lines.select(*[F.get(parts, pos - 1).try_cast(dtype).alias(name) for name, (pos, dtype) in picks.items()])


def key_value(lines: DataFrame, sep: str = "\t", column: str = "line") -> DataFrame:
    """Split each line at the first separator into (key, value); without one the value is empty."""
    k, v = split_first(F.col(column), sep)
    return lines.select(k.alias("key"), v.alias("value"))


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless comma records with typed positions; no quoting; a bad value fails the job."""
    return spark.read.csv(path, schema=schema, quote="", mode="FAILFAST")


# Column types that inference tries, narrowest first; text fits everything.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def scan_csv_inferred(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Many CSV files loaded as one table with the given columns, types inferred from the values.

    Files may start with a header line or not: lines that repeat ``names`` are dropped
    wherever they stand, and all others are data.  Inference reads the data once more
    before the load; prefer ``scan_csv_typed`` when the layout is known.
    """
    rows = spark.read.csv(path, schema=", ".join(f"`{name}` string" for name in names))
    rows = rows.where(~F.array(*[F.coalesce(F.trim(name), F.lit("")) for name in names]).eqNullSafe(
        F.array(*[F.lit(name) for name in names])))
    misfits = rows.agg(*[F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull()).alias(f"{name} {kind}")
                         for name in names for kind in INFERRED_TYPES]).first()
    types = {name: next((kind for kind in INFERRED_TYPES if not misfits[f"{name} {kind}"]), "string") for name in names}
    return rows.withColumns({name: F.col(name).try_cast(kind) for name, kind in types.items()})


def scan_small_files(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines of a folder of many small text files, with the file each line came from.

    Spark packs small files into shared read tasks: each file is charged
    ``spark.sql.files.openCostInBytes`` on top of its size and files are grouped up to
    ``spark.sql.files.maxPartitionBytes`` per task.  For thousands of tiny files set a
    small open cost on the session (see ``plans.prices.mean_high_from_text_files``).
    """
    return spark.read.text(path).select(F.col("value").alias(column),
                                        F.col("_metadata.file_path").alias("file_path"))


def filter_lines(lines: DataFrame, pattern: str, invert: bool = False, column: str = "line") -> DataFrame:
    """Lines matching a Java regular expression, or with ``invert`` those that do not
    (a null line matches nothing and is kept by the inverted filter)."""
    hit = F.coalesce(F.col(column).rlike(pattern), F.lit(False))
    return lines.where(~hit if invert else hit)
