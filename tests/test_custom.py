"""Caller-function operators against brute-force pandas results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from rowsmith.operators import custom

from frames import assert_same_rows, rows_of_spark


def top_two(group: pd.DataFrame) -> pd.DataFrame:
    """Whole-group function: the two largest values of a key, ranked."""
    top = group.sort_values(["v", "id"], ascending=[False, True]).head(2)
    return top.assign(rank=pd.Series(range(1, len(top) + 1), index=top.index, dtype="int32"))


def top_two_per_key(frame: pd.DataFrame) -> pd.DataFrame:
    """Combine step: the two largest values of every key in a frame."""
    return frame.sort_values(["k", "v", "id"], ascending=[True, False, True]).groupby("k", sort=False).head(2)


def test_reduce_groups_with_hot_key_matches_brute_force(spark):
    # one key holds most rows and is spread over every input partition
    rows = [("hot", (i * 7919) % 10007, i) for i in range(20000)] + [(f"k{i % 50}", i % 13, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long, id long").repartition(16)
    out = custom.reduce_groups(df, ["k"], top_two, "k string, v long, id long, rank int", combine=top_two_per_key)
    frame = pd.DataFrame(rows, columns=["k", "v", "id"])
    expected = pd.concat([top_two(g) for _, g in frame.groupby("k")])
    assert_same_rows(rows_of_spark(out), [tuple(r) for r in expected[["k", "v", "id", "rank"]].itertuples(index=False)])


def test_reduce_groups_without_combine(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 5, 2), ("a", 3, 3), ("b", 2, 4)], "k string, v long, id long")
    out = custom.reduce_groups(df, ["k"], top_two, "k string, v long, id long, rank int")
    assert sorted(rows_of_spark(out)) == [("a", 3, 3, 2), ("a", 5, 2, 1), ("b", 2, 4, 1)]


def test_flat_map_rows_emits_any_number(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, text string")

    def words(frame: pd.DataFrame) -> pd.DataFrame:
        out = [(i, w) for i, t in zip(frame["id"], frame["text"]) for w in t.split()]
        return pd.DataFrame(out, columns=["id", "word"]).astype({"id": "int64"})

    got = sorted(rows_of_spark(custom.flat_map_rows(df, words, "id long, word string")))
    assert got == [(1, "a"), (1, "b"), (3, "c")]


def test_map_reduce_any_grouping_of_partials(spark):
    df = spark.range(10000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).repartition(9)

    def emit(frame):
        return pd.DataFrame({"k": frame["k"].astype("int64"), "s": frame["v"].astype("int64"),
                             "n": pd.Series(1, index=frame.index, dtype="int64")})

    def add(pairs):
        return pairs.groupby("k", as_index=False, sort=False)[["s", "n"]].sum()

    result, counts = custom.map_reduce(df, emit, add, ["k"], "k long, s long, n long")
    got = sorted(rows_of_spark(result))
    expected = sorted((k, sum(v for v in range(10000) if v % 7 == k), len(range(k, 10000, 7))) for k in range(7))
    assert got == expected
    assert counts.get() == {"input_rows": 10000, "emitted_pairs": 10000, "output_rows": 7}


def test_map_reduce_with_decimals(spark):
    df = spark.sql("SELECT id % 2 AS k, CAST(id AS decimal(10,2)) AS v FROM range(10)")

    def add(pairs):
        return pairs.groupby("k", as_index=False, sort=False)["v"].agg(lambda values: sum(values))

    result, _ = custom.map_reduce(df, lambda frame: frame, add, ["k"], "k long, v decimal(10,2)")
    assert sorted((k, float(v)) for k, v in rows_of_spark(result)) == [(0, 20.0), (1, 25.0)]


def test_map_reduce_with_shared_values_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, 6), ("b", 9)], "k string, v long").repartition(3)

    def scaled(rows, scope):
        return rows.assign(v=rows["v"] * scope["factor"])

    def add(pairs, scope):
        return pairs.groupby("k", as_index=False, sort=False, dropna=False)["v"].sum()

    def shifted(reduced, scope):
        return reduced.assign(v=reduced["v"] + scope["shift"])

    result, counts = custom.map_reduce(df, scaled, add, ["k"], "k string, v long", shifted,
                                       scope={"factor": 10, "shift": 1})
    assert sorted(rows_of_spark(result), key=str) == [("a", 31), ("b", 91), (None, 111)]
    assert counts.get() == {"input_rows": 5, "emitted_pairs": 5, "output_rows": 3}


def sum_per_key(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.groupby("k", as_index=False, sort=False, dropna=False)["v"].sum()


def test_folding_many_keys_holds_one_buffer():
    batches = [pd.DataFrame({"k": range(i * 50, i * 50 + 100), "v": 1}) for i in range(40)]
    largest = 0

    def watched(frame):
        nonlocal largest
        largest = max(largest, len(frame))
        return sum_per_key(frame)

    parts = list(custom._fold(watched, buffer_rows=300)(iter(batches)))
    assert len(parts) > 1 and largest <= 400
    whole = sum_per_key(pd.concat(batches))
    assert sum_per_key(pd.concat(parts)).sort_values("k").to_numpy().tolist() == whole.sort_values("k").to_numpy().tolist()


def test_folding_sorted_rows_finishes_each_key_once():
    keys = [None] * 7 + ["a"] * 25 + ["b"] + ["c"] * 3 + ["d"] * 14
    frame = pd.DataFrame({"k": keys, "v": range(len(keys))})
    for rows in (1, 4, 10, 100):
        batches = (frame[i:i + rows] for i in range(0, len(frame), rows))
        parts = list(custom._fold_sorted(sum_per_key, ["k"])(batches))
        out = pd.concat(parts, ignore_index=True)
        assert out["k"].isna().sum() == 1 and out["k"].dropna().tolist() == ["a", "b", "c", "d"]
        assert out["v"].tolist() == sum_per_key(frame)["v"].tolist()
