"""Readers and writers: typed CSV, literal-separator records, key/value lines, TSV round
trips, clustered layouts, file statistics and size-capped splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.sinks import tables as ST
from rowsmith.sources import text as TX

from frames import rows_of_spark


def _write(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("".join(f"{x}\n" for x in lines))
    return str(path)


def test_scan_csv_typed_reads_symbols_as_text(spark, tmp_path):
    path = _write(tmp_path, "stocks.csv", ["NYSE,NAN,2010-02-08,1.5,2,1,1.5,100,1.5", "NYSE,AA,2010-02-09,1,2,1,1,50,1"])
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("exchange", T.StringType()), ("stock_symbol", T.StringType()), ("date", T.DateType()),
        ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()),
        ("volume", T.LongType()), ("adj_close", T.DoubleType())]])
    rows = TX.scan_csv_typed(spark, path, schema).collect()
    assert {r["stock_symbol"] for r in rows} == {"NAN", "AA"}
    assert rows[0]["volume"] in (100, 50)


def test_double_colon_records_keep_titles(spark, tmp_path):
    path = _write(tmp_path, "movies.dat", ["7::Night: Part II, The (1990)::Drama", "8::Plain (1991)::"])
    got = rows_of_spark(TX.scan_delimited(spark, path, "::", ["movie_id", "title", "genres"]))
    assert sorted(got) == [("7", "Night: Part II, The (1990)", "Drama"), ("8", "Plain (1991)", "")]


def test_short_record_fails(spark, tmp_path):
    path = _write(tmp_path, "bad.dat", ["9::only two"])
    with pytest.raises(Exception):
        TX.scan_delimited(spark, path, "::", ["movie_id", "title", "genres"]).collect()


def test_key_value_split_at_first_separator(spark):
    lines = spark.createDataFrame([("x,1,2",), ("y",), (",z",)], "line string")
    assert sorted(rows_of_spark(TX.key_value(lines, ","))) == [("", "z"), ("x", "1,2"), ("y", "")]


def test_project_fields_types_and_nulls(spark):
    lines = spark.createDataFrame([("1::10::4::99",), ("2::11::::",), ("3::x::5::1",)], "line string")
    got = rows_of_spark(TX.project_fields(lines, "::", {"movie_id": (2, "bigint"), "rating": (3, "int")}))
    assert sorted(got, key=str) == sorted([(10, 4), (11, None), (None, 5)], key=str)


def test_cluster_table_sorts_within_files(spark, tmp_path):
    df = spark.range(5000).select((F.col("id") % 13).cast("string").alias("s"), (F.col("id") * 7 % 1000).alias("v"))
    path = str(tmp_path / "clustered")
    ST.cluster_table(df, path, ["s", "v"], n_files=4)
    stored = spark.read.parquet(path)
    assert stored.count() == 5000
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, f)).collect()]
            assert rows == sorted(rows)


def test_rows_by_file_audits_a_table(spark, tmp_path):
    df = spark.range(300).repartition(3)
    path = str(tmp_path / "audit")
    df.write.parquet(path)
    stats = ST.rows_by_file(spark, path).collect()
    assert sum(r["rows"] for r in stats) == 300 and all(r["bytes"] > 0 for r in stats)


def test_copies_keep_sorted_files(spark, tmp_path):
    source, target = str(tmp_path / "from"), str(tmp_path / "to")
    spark.range(4000).repartitionByRange(40, "id").sortWithinPartitions("id").write.parquet(f"{source}/t.parquet")

    def ranges(folder):
        rows = spark.read.parquet(f"{folder}/t.parquet").select("_metadata.file_path", "_metadata.row_index", "id").collect()
        files = {}
        for path, _, number in sorted(rows):
            files.setdefault(path, []).append(number)
        assert all(numbers == sorted(numbers) for numbers in files.values())
        return sorted((numbers[0], numbers[-1]) for numbers in files.values())
    ST.copy_table(spark, source, target, "t")
    assert len(ranges(source)) == 40 and ranges(target) == ranges(source)


def test_headed_files_name_their_fields(spark, tmp_path):
    _write(tmp_path, "a.txt", ["id::name::year", '1::"Quoted, title::1999', "2::::"])
    _write(tmp_path, "b.txt", ["id::name::year", "3:: spaced ::2001"])
    rows = TX.scan_headed(spark, str(tmp_path), "::")
    assert rows.columns == ["id", "name", "year"]
    assert sorted(map(tuple, rows.collect())) == [("1", '"Quoted, title', "1999"), ("2", None, None), ("3", " spaced ", "2001")]


def test_filter_lines_and_inverse(spark):
    lines = spark.createDataFrame([('a "GET /" 404 1',), ('b "GET /" 200 1',), (None,)], "line string")
    assert TX.filter_lines(lines, '" 404 ').count() == 1
    assert TX.filter_lines(lines, '" 404 ', invert=True).count() == 2


def test_scan_access_log_reads_files(spark, tmp_path):
    # made-up log lines for the test
    path = _write(tmp_path, "access.log", ['10.0.0.1 - - [01/Mar/2020:23:30:00 -0400] "GET / HTTP/1.1" 200 1',
                                           'broken line', ''])
    from rowsmith.sources.logs import scan_access_log
    rows = scan_access_log(spark, path).collect()
    assert [(r["ip"], str(r["ts"])) for r in rows] == [("10.0.0.1", "2020-03-02 03:30:00")]


def test_documents_round_trip_with_absent_fields(spark, tmp_path):
    from rowsmith.sources.documents import scan_documents, write_documents
    df = spark.createDataFrame([("a", 1, None), ("b", None, 2)], "_id string, x long, y long")
    path = str(tmp_path / "docs")
    write_documents(df, path)
    assert all('"y"' not in line for line in [r[0] for r in spark.read.text(path).collect()] if '"a"' in line)
    assert sorted(rows_of_spark(scan_documents(spark, path).select("_id", "x", "y")), key=str) == \
        sorted(rows_of_spark(df), key=str)


def test_enforce_unique_and_stats(spark, tmp_path):
    from rowsmith.operators.records import enforce_unique
    df = spark.createDataFrame([("k", 2), ("k", 1), ("j", 5)], "k string, v long")
    kept, rejected = enforce_unique(df, ["k"], [F.col("v").asc()])
    assert sorted(rows_of_spark(kept)) == [("j", 5), ("k", 1)] and rows_of_spark(rejected) == [("k", 2)]
    path = str(tmp_path / "t")
    df.repartition(2).write.parquet(path)
    stats = ST.dataset_stats(spark, path).collect()[0]
    assert stats["rows"] == 3 and stats["files"] >= 1


def test_union_all_keeps_duplicates(spark):
    from rowsmith.operators.summaries import union_all
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(1,)], "id long")
    assert sorted(rows_of_spark(union_all([a, b, a])), key=str) == sorted([(1, "x"), (1, None), (1, "x")], key=str)


def test_sequence_file_header_is_block_compressed(spark, tmp_path):
    from rowsmith.sinks.binary import write_sequence_file
    pairs = spark.createDataFrame([(100 + i, f"line {i}") for i in range(50)], "key int, value string")
    path = str(tmp_path / "seq")
    write_sequence_file(pairs, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    header = open(os.path.join(path, parts[0]), "rb").read(200)
    assert header.startswith(b"SEQ")
    assert b"org.apache.hadoop.io.IntWritable" in header and b"org.apache.hadoop.io.Text" in header
    assert b"org.apache.hadoop.io.compress.DefaultCodec" in header
    # version byte, two class names, then the record-compressed and block-compressed flags
    after = header.split(b"org.apache.hadoop.io.Text", 1)[1]
    assert after[0:2] == b"\x01\x01"


def test_copy_keeps_clustering(spark, tmp_path):
    df = spark.range(3000).select((F.col("id") % 11).cast("string").alias("s"), (F.col("id") * 7 % 500).alias("v"))
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    ST.cluster_table(df, os.path.join(src, "t.parquet"), ["s", "v"], n_files=3)
    copied = ST.copy_table(spark, src, dst, "t")
    assert copied.count() == 3000
    for f in os.listdir(os.path.join(dst, "t.parquet")):
        if f.endswith(".parquet"):
            rows = [tuple(r) for r in spark.read.parquet(os.path.join(dst, "t.parquet", f)).collect()]
            assert rows == sorted(rows)
