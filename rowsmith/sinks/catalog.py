"""Named tables that outlive the session that wrote them.

A catalog is a folder with one folder per table.  Rows lie in data folders, which never
change once they are written.  A table's version is a commit: one small file that lists the
data folders it consists of.  It appears in one step, after all its rows are in place, so
readers see the old table or the new one.  A job that stops halfway leaves data folders
that no commit names; it can simply run again.  Of two jobs that change a table at the same
time, the second one to commit fails and changes nothing.

Commits also allow cheap changes: ``append`` adds a folder, and ``replace_parts`` rewrites
only those parts of a table, such as days, that new rows fall into.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_PART = "_part"


class Catalog:
    """The tables under ``root``, a folder in any storage that Spark reads and writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        """Names of all tables, in order."""
        return sorted(name for name in self._list(self.root) if self.version(name))

    def version(self, name: str) -> int:
        """Number of the latest commit, 0 if there is no such table."""
        return max((int(file[:-5]) for file in self._list(self._folder(name, "commits")) if file.endswith(".json")), default=0)

    def open(self, name: str, parts: Iterable[object] | None = None) -> DataFrame:
        """The current rows of a table, or only those of some ``parts``."""
        commit = self._commit(name)
        wanted = None if parts is None else {str(part) for part in parts}
        folders = [self._folder(name, folder) for part, folder in commit["folders"] if wanted is None or part in wanted]
        schema = T.StructType.fromJson(commit["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def create(self, name: str, schema: T.StructType) -> None:
        """Make an empty table, unless there is one of this name."""
        if not self.version(name):
            self._publish(name, 0, schema, [])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` under ``name``; nothing of an earlier table of that name remains."""
        version = self.version(name)
        self._publish(name, version, rows.schema, [(None, self._write(name, rows.write))])

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows``, which have the table's columns, to a table."""
        self.append_stored(name, rows.select(self.open(name).columns), None)

    def append_stored(self, name: str, rows: DataFrame, split_by: str | None, value: object = None) -> DataFrame | None:
        """Add rows in one write that also stores rows which don't belong to the table.

        With ``split_by``, all ``rows`` are written in one folder per value of that column,
        and only those of ``value`` join the table.  Returns all rows as stored.
        """
        version, commit = self.version(name), self._commit(name)
        if split_by is None:
            folder = added = self._write(name, rows.write)
        else:
            folder = self._write(name, rows.write.partitionBy(split_by))
            added = f"{folder}/{split_by}={value}"
        folders = commit["folders"]
        if split_by is None or f"{split_by}={value}" in self._list(self._folder(name, folder)):
            folders = [*folders, (None, added)]
        self._publish(name, version, T.StructType.fromJson(commit["schema"]), folders)
        return self.spark.read.schema(rows.schema).parquet(self._folder(name, folder)) if split_by else None

    def replace_parts(self, name: str, rows: DataFrame, part: Column) -> None:
        """Put ``rows`` in place of all rows whose part they share; other parts stay as they are.

        ``part`` gives a short number, date or name for each row.
        """
        version, commit = self.version(name), self._commit(name)
        folder = self._write(name, rows.withColumn(_PART, part.cast("string")).write.partitionBy(_PART))
        new = {found.partition("=")[2]: f"{folder}/{found}" for found in self._list(self._folder(name, folder))
               if found.startswith(f"{_PART}=")}
        kept = [(old, where) for old, where in commit["folders"] if old not in new]
        self._publish(name, version, rows.schema, [*kept, *new.items()])

    def _folder(self, name: str, inner: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}/{inner}"

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _list(self, folder: str) -> list[str]:
        path = self._path(folder)
        storage = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [found.getPath().getName() for found in storage.listStatus(path)] if storage.exists(path) else []

    def _write(self, name: str, writer) -> str:
        """Write to a new data folder and return its place within the table's folder."""
        folder = f"data/{uuid.uuid4().hex}"
        writer.mode("errorifexists").parquet(self._folder(name, folder))
        return folder

    def _commit(self, name: str) -> dict:
        version = self.version(name)
        if not version:
            raise LookupError(f"no table named {name!r} in {self.root}")
        text = self.spark.read.text(self._folder(name, f"commits/{version:012d}.json"), wholetext=True)
        return json.loads(text.first()[0])

    def _publish(self, name: str, version: int, schema: T.StructType, folders: list) -> None:
        """Write the commit that follows ``version``, complete under another name first."""
        context = self.spark.sparkContext
        draft = self._path(self._folder(name, f"drafts/{uuid.uuid4().hex}"))
        final = self._path(self._folder(name, f"commits/{version + 1:012d}.json"))
        storage = final.getFileSystem(context._jsc.hadoopConfiguration())
        storage.mkdirs(final.getParent())
        stream = storage.create(draft, False)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}).encode()))
        stream.close()
        jvm = context._jvm
        options = context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(storage.getUri(), context._jsc.hadoopConfiguration())
        files.rename(draft, final, options)  # fails if another job has committed this version
