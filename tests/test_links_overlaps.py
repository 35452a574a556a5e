"""Linked records, overlapping sets and ordered groups against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from rowsmith.operators import links, ordered, overlaps, ranking
from rowsmith.plans import documents, recommendations
from rowsmith.sinks.catalog import Catalog

from frames import check_against_sql, rows_of_spark


def plain_groups(pairs) -> dict:
    root = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {x: r for x, r in root.items() if x != r}


def test_connected_groups_of_chains_stars_and_random_links(spark):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    shuffled = draw.sample(range(1000, 1100), 100)
    pairs = [*chain, *zip(shuffled, shuffled[1:]), *[(500, 500 + i) for i in range(1, 50)], (7, 7),
             *[(draw.randint(2000, 2400), draw.randint(2000, 2400)) for _ in range(250)]]
    found = links.connected_groups(spark.createDataFrame(pairs, "a long, b long"))
    assert dict(rows_of_spark(found)) == plain_groups(pairs)
    assert links.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_persons_chain_over_email_and_phone(spark):
    # Made-up people: 1-2 share an address, 2-3 a phone number, 4 has another first name.
    rows = [("3", "ann", "lee", None, "555", "x"), ("1", "Ann ", "Lee", "A@b.c", None, None), ("2", " ANN", "lee", "a@B.c ", "555", "y"),
            ("4", "Al", "Lee", "a@b.c", "555", None), ("5", None, "Lee", "a@b.c", "555", None), ("6", "", "", "", "", None)]
    contacts = spark.createDataFrame(rows, "_id string, first_name string, last_name string, email string, phone1 string, city string")
    merged = documents.merge_persons(contacts)
    found = {r["_id"]: r.asDict() for r in merged.collect()}
    assert {k: r["documents"] for k, r in found.items()} == {"1": 3, "4": 1, "5": 1, "6": 1}
    assert (found["1"]["first_name"], found["1"]["phone1"], found["1"]["city"]) == ("Ann ", "555", "y")
    again = documents.merge_persons(merged.drop("documents"))
    assert again.where("documents > 1").count() == 0 and again.count() == 4


def test_persons_over_the_table(spark, sf_small, odd_dir, duck, duck_odd):
    for folder, con in ((sf_small, duck), (odd_dir, duck_odd)):
        check_against_sql(documents.merge_person_contacts(spark, folder), con, documents.MERGE_PERSON_CONTACTS_SQL)


def test_common_members_with_busy_members(spark):
    draw = random.Random(4)
    rows = [("busy", i) for i in range(400)] + [(f"m{draw.randint(0, 60)}", draw.randint(0, 40)) for _ in range(900)]
    rows += [rows[-1], (None, 3), ("m1", None)]
    sets = defaultdict(set)
    for member, item in rows:
        if member is not None and item is not None:
            sets[item].add(member)
    expected = {(a, b): (len(sets[a] & sets[b]), len(sets[a]), len(sets[b])) for a, b in combinations(sorted(sets), 2)}
    for least in (1, 3):
        found = rows_of_spark(overlaps.common_members(spark.createDataFrame(rows, "who string, what long"), "who", "what", least))
        assert {(a, b): tuple(n) for a, b, *n in found} == {k: v for k, v in expected.items() if v[0] >= least}
        assert len(found) == len({row[:2] for row in found})


def test_best_partners_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_ITEMS", 9)
    draw = random.Random(6)
    rows = spark.createDataFrame([(draw.randint(0, 90), int(draw.random() ** 2 * 60)) for _ in range(1500)], "who long, what long")
    pairs = overlaps.common_members(rows, "who", "what", 2)
    fewer = overlaps.common_members(rows, "who", "what", 2, 3, overlaps.by_similarity)
    assert fewer.count() < pairs.count()
    assert set(rows_of_spark(overlaps.most_similar(fewer, 3))) == set(rows_of_spark(overlaps.most_similar(pairs, 3)))


def test_similar_movies_equal_a_count_of_all_pairs(spark, sf_small, duck):
    check_against_sql(recommendations.similar_movies(spark, sf_small), duck, recommendations.SIMILAR_MOVIES_SQL)


def test_recommendations_are_unseen_and_beat_half_of_popularity(spark, sf_small, tmp_path):
    found = recommendations.recommend_movies(spark, sf_small, str(tmp_path)).collect()
    catalog = Catalog(spark, str(tmp_path))
    seen = {tuple(r) for r in rows_of_spark(catalog.open("seen"))}
    hidden = dict(rows_of_spark(catalog.open("hidden")))
    by_user = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["user_id"], r["rank"])):
        by_user[r["user_id"]].append(r)
    assert by_user.keys() == hidden.keys()
    catalog_size = spark.read.parquet(f"{sf_small}/movies.parquet").count()
    for user, rows in by_user.items():
        unseen = catalog_size - len({movie for who, movie in seen if who == user})
        assert [r["rank"] for r in rows] == list(range(1, min(10, unseen) + 1)) and len({r["movie_id"] for r in rows}) == len(rows)
        assert all((user, r["movie_id"]) not in seen for r in rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    shares = catalog.open("hit_shares").first()
    hits = sum(any(r["movie_id"] == hidden[user] for r in rows) for user, rows in by_user.items())
    assert shares["users"] == len(hidden) and abs(shares["found_by_taste"] - hits / len(hidden)) < 1e-9
    assert shares["found_by_taste"] >= shares["found_by_popularity"] / 2


def test_groups_arrive_whole_and_in_order(spark):
    rows = [(k, n) for k, size in ((None, 30), ("a", 25_000), ("b", 1), ("c", 3)) for n in range(size)]
    table = spark.createDataFrame(rows, "k string, n long").repartition(7)

    def check(frames):
        sizes, last, key = 0, -1, None
        for frame in frames:
            assert frame["n"].tolist() == list(range(last + 1, last + 1 + len(frame)))
            sizes, last, key = sizes + len(frame), int(frame["n"].iloc[-1]), frame["k"].iloc[0]
        yield pd.DataFrame({"k": [key], "size": [sizes]})
    found = ordered.scan_groups(table, ["k"], ["n"], check, "k string, size long")
    assert sorted(rows_of_spark(found), key=str) == sorted([(None, 30), ("a", 25_000), ("b", 1), ("c", 3)], key=str)

    def first(frames):
        yield next(frames).head(1)
    assert ordered.scan_groups(table, ["k"], [F.col("n").desc()], first, "k string, n long").agg(F.sum("n")).first()[0] == 29 + 24_999 + 0 + 2


def test_positions_by_range_equal_a_sort(spark, tmp_path):
    draw = random.Random(1)
    rows = [(draw.choice(("hot", "hot", "hot", "a", None)), draw.randint(0, 9), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "k string, v long, i long").repartition(9)
    found = ranking.range_positions(table, ["k"], [F.col("v").desc(), F.col("i")], str(tmp_path / "t"), "at", "size")
    groups = defaultdict(list)
    for k, v, i in rows:
        groups[k].append((-v, i))
    expected = {(k, -v, i, at, len(group)) for k, group in groups.items() for at, (v, i) in enumerate(sorted(group), 1)}
    assert set(rows_of_spark(found)) == expected and found.count() == len(rows)
