"""Document collection jobs against DuckDB statements, plus hand-made documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import documents as D
from rowsmith.plans import documents as J
from rowsmith.plans import files as FL

from frames import check_against_sql, rows_of_spark

CASES = [
    ("remove_master_games", J.remove_master_games, J.REMOVE_MASTER_GAMES_SQL),
    ("update_first_contact", J.update_first_contact, J.UPDATE_FIRST_CONTACT_SQL),
    ("find_games_by_genre", J.find_games_by_genre, J.FIND_GAMES_BY_GENRE_SQL),
    ("find_games_both_flags", J.find_games_both_flags, J.FIND_GAMES_BOTH_FLAGS_SQL),
    ("find_games_either_flag", J.find_games_either_flag, J.FIND_GAMES_EITHER_FLAG_SQL),
    ("first_games", J.first_games, J.FIRST_GAMES_SQL),
    ("top_rated_games", J.top_rated_games, J.TOP_RATED_GAMES_SQL),
    ("union_game_slices", J.union_game_slices, J.UNION_GAME_SLICES_SQL),
    ("read_game_documents_json", J.read_game_documents_json, J.READ_GAME_DOCUMENTS_JSON_SQL),
    ("copy_tables", J.copy_tables, J.COPY_TABLES_SQL),
    ("collection_counts", J.collection_counts, J.COLLECTION_COUNTS_SQL),
    ("contacts_per_state", J.contacts_per_state, J.CONTACTS_PER_STATE_SQL),
    ("duplicate_contacts", J.duplicate_contacts, J.DUPLICATE_CONTACTS_SQL),
    ("fixed_width_record_count", FL.fixed_width_record_count, FL.FIXED_WIDTH_RECORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, duck, name, job, sql):
    check_against_sql(job(spark, sf_small), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


@pytest.fixture(scope="module")
def four_games(spark):
    rows = [("a", "both", 1, 1), ("b", "first", 1, None), ("c", "second", None, 1), ("d", "neither", 0, None)]
    return spark.createDataFrame(rows, "_id string, name string, game_master int, speed_demon int")


def test_and_or_remove(four_games):
    assert D.find(four_games, D.all_of({"game_master": 1, "speed_demon": 1})).count() == 1
    assert D.find(four_games, D.any_of({"game_master": 1, "speed_demon": 1})).count() == 3
    kept, removed = D.remove(four_games, F.col("game_master") == 1)
    assert kept.count() == 2 and removed.first()["removed"] == 2


def test_update_twice(spark):
    df = spark.createDataFrame([("2", "NJ", "X"), ("1", "NJ", "Y"), ("3", "NY", "Z")],
                               "_id string, state string, company_name string")
    values = {"company_name": F.lit("Renamed Co"), "flagged": F.lit(1).cast("int")}
    once, c1 = D.update_first(df, F.col("state") == "NJ", values)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, c2 = D.update_first(once, F.col("state") == "NJ", values)
    assert c1.first().asDict() == {"matched": 1, "modified": 1}
    assert c2.first().asDict() == {"matched": 1, "modified": 0}
    changed = {r["_id"]: (r["company_name"], r["flagged"]) for r in twice.collect()}
    assert changed == {"1": ("Renamed Co", 1), "2": ("X", None), "3": ("Z", None)}
    none, c3 = D.update_first(df, F.col("state") == "CA", values)
    assert c3.first().asDict() == {"matched": 0, "modified": 0} and none.count() == 3


def test_save_replaces_whole_documents(spark):
    games = spark.createDataFrame([("a", "x", "Racing", 90), ("b", "y", "Sports", 10)],
                                  "_id string, name string, genre string, rating int")
    docs = spark.createDataFrame([("a", "x", 100), ("new", "z", None)], "_id string, name string, rating int")
    saved, counts = D.save(games, docs)
    got = {r["_id"]: (r["genre"], r["rating"]) for r in saved.collect()}
    assert got == {"a": (None, 100), "b": ("Sports", 10), "new": (None, None)}
    assert counts.first().asDict() == {"replaced": 1, "inserted": 1}


def test_insert_generates_unique_ids(spark, sf_small):
    contacts = spark.read.parquet(f"{sf_small}/contacts.parquet")
    batch = contacts.where("state = 'TX'").drop("_id").withColumn("tag", F.lit("import"))
    grown, inserted = D.insert(contacts, batch)
    ids = [r["_id"] for r in grown.collect()]
    assert len(ids) == len(set(ids)) == contacts.count() + batch.count()
    new_ids = [r["_id"] for r in grown.where("tag = 'import'").collect()]
    assert all(len(i) == 24 and all(c in "0123456789abcdef" for c in i) for i in new_ids)
    assert inserted.first()["inserted"] == batch.count()


def test_fixed_width_small_case(spark):
    from rowsmith.sources.binary import fixed_width_records
    files = spark.createDataFrame([("ok", bytearray(b"abcdefabc")), ("bad", bytearray(b"abcdefab"))],
                                  "file_name string, body binary")
    records, quarantine = fixed_width_records(files, 3)
    assert sorted(rows_of_spark(records.groupBy("record").count())) == [("abc", 2), ("def", 1)]
    assert rows_of_spark(quarantine) == [("bad", 8)]


def test_update_counts_observed_during_write(spark):
    from pyspark.sql import Observation
    df = spark.createDataFrame([("2", "NJ", "X"), ("1", "NJ", "Y")], "_id string, state string, company_name string")
    obs = Observation("update")
    values = {"company_name": F.lit("Renamed Co"), "flagged": F.lit(1).cast("int")}
    updated, _ = D.update_first(df, F.col("state") == "NJ", values, observation=obs)
    updated.write.format("noop").mode("overwrite").save()
    assert obs.get == {"matched": 1, "modified": 1}
