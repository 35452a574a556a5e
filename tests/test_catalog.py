"""Named tables: versions, parts, sessions that come later, and jobs that stop halfway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowsmith.sinks.catalog import Catalog

from frames import rows_of_spark


def numbers(spark, *values):
    return spark.createDataFrame([(v, v % 3) for v in values], "n long, rest long")


def held(catalog, name, **options):
    return sorted(n for n, _ in rows_of_spark(catalog.open(name, **options)))


def test_tables_open_by_name_in_a_later_session(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.replace("first", numbers(spark, 1, 2))
    catalog.replace("second", numbers(spark))
    catalog.append("first", numbers(spark, 2, 5))
    later = Catalog(spark.newSession(), str(tmp_path))
    assert later.names() == ["first", "second"]
    assert held(later, "first") == [1, 2, 2, 5] and held(later, "second") == []
    later.replace("first", spark.createDataFrame([("a",)], "letter string"))
    assert rows_of_spark(catalog.open("first")) == [("a",)]
    with pytest.raises(LookupError):
        catalog.open("third")
    with pytest.raises(ValueError):
        catalog.replace("../outside", numbers(spark, 1))


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.create("parts", numbers(spark).schema)
    assert held(catalog, "parts") == []
    catalog.replace_parts("parts", numbers(spark, 1, 2, 3, 4), F.col("rest"))
    files = {f.split("/data/")[1] for f in catalog.open("parts", [1]).inputFiles()}
    catalog.replace_parts("parts", numbers(spark, 5, 9), F.col("rest"))
    assert held(catalog, "parts") == [1, 4, 5, 9]
    assert held(catalog, "parts", parts=[0, 2]) == [5, 9]
    assert files == {f.split("/data/")[1] for f in catalog.open("parts", [1]).inputFiles()}


def test_a_job_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    catalog = Catalog(spark, str(tmp_path))
    catalog.replace("kept", numbers(spark, 1))

    def stopped(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(Catalog, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            catalog.append("kept", numbers(spark, 2))
    assert len(os.listdir(tmp_path / "kept" / "data")) == 2
    assert held(catalog, "kept") == [1]
    catalog.append("kept", numbers(spark, 2))
    assert held(catalog, "kept") == [1, 2]


def test_of_two_changes_at_once_the_second_fails(spark, tmp_path, monkeypatch):
    catalog, other = Catalog(spark, str(tmp_path)), Catalog(spark, str(tmp_path))
    catalog.replace("shared", numbers(spark, 1))
    write = Catalog._write

    def overtaken(self, name, writer):
        monkeypatch.setattr(Catalog, "_write", write)
        other.append("shared", numbers(spark, 2))
        return write(self, name, writer)
    monkeypatch.setattr(Catalog, "_write", overtaken)
    with pytest.raises(Exception, match="exist"):
        catalog.append("shared", numbers(spark, 3))
    assert held(catalog, "shared") == [1, 2]
