"""Jobs over sparse document collections: contacts (an address book) and games.

Fields absent from a document are null.  Collections are small next to the logs, but
every job is a plain DataFrame plan, so it scales the same way.  Changes are written
to new folders; nothing overwrites a path it reads.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import normalized_email
from rowsmith.operators import documents, ranking, summaries
from rowsmith.operators.links import connected_groups, link_by_shared_keys
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import copy_table, store_and_read
from rowsmith.sources.documents import scan_documents, write_documents
from rowsmith.sources.tables import read_table

log = logging.getLogger(__name__)

GAME_COLUMNS = ["_id", "name", "genre", "rating", "game_master", "speed_demon"]
CONTACT_COLUMNS = ["_id", "first_name", "last_name", "company_name", "address", "city", "county", "state", "zip",
                   "phone1", "phone2", "email", "web"]
COLLECTIONS = ["contacts", "games", "quotes", "users", "movies"]
GENRE = "Racing"
FIRST_N = 3
TOP_N = 3
SLICE_MIN_RATING = 50
UPDATE_STATE = "NJ"


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "games", GAME_COLUMNS)


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts", CONTACT_COLUMNS)


def find_games_by_genre(spark: SparkSession, folder: str, genre: str = GENRE) -> DataFrame:
    """Games whose genre equals the value exactly (case and spaces matter)."""
    return documents.find(_games(spark, folder), F.col("genre") == genre)


def find_games_both_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Games that earned both achievements (flag equal to 1)."""
    return documents.find(_games(spark, folder), documents.all_of({"game_master": 1, "speed_demon": 1}))


def find_games_either_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Games that earned at least one achievement; each appears once."""
    return documents.find(_games(spark, folder), documents.any_of({"game_master": 1, "speed_demon": 1}))


def first_games(spark: SparkSession, folder: str, n: int = FIRST_N) -> DataFrame:
    """The first n games by id, with their position."""
    return ranking.first_rows(_games(spark, folder), "_id", n, "pos")


def top_rated_games(spark: SparkSession, folder: str, n: int = TOP_N, descending: bool = True) -> DataFrame:
    """The n best (or worst) rated games; ties are cut by id."""
    rated = _games(spark, folder).where(F.col("rating").isNotNull())
    by_rating = F.col("rating").desc() if descending else F.col("rating").asc()
    top = ranking.sort_limit(rated, [by_rating, F.col("_id").asc()], n, "pos")
    return top.select("_id", "name", "rating", "pos")


def union_game_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Games of the genre, followed by games rated at least 50; both copies are kept."""
    games = _games(spark, folder)
    first = documents.find(games, F.col("genre") == GENRE).withColumn("slice", F.lit(1))
    second = documents.find(games, F.col("rating") >= SLICE_MIN_RATING).withColumn("slice", F.lit(2))
    return summaries.union_all([first, second])


def remove_master_games(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete games whose game_master flag is 1; write the rest and log the removed count,
    observed while the collection is written."""
    removed = Observation("removed_games")
    hit = F.col("game_master") == 1
    games = _games(spark, folder).observe(removed, F.count_if(documents.matches(hit)).alias("removed"))
    kept, _ = documents.remove(games, hit)
    stored = store_and_read(spark, kept, out_dir or fresh_dir(spark, "games_without_masters"))
    log.info("removed games: %d", removed.get["removed"])
    return stored


def update_first_contact(spark: SparkSession, folder: str, state: str = UPDATE_STATE,
                         out_dir: str | None = None) -> DataFrame:
    """Rename the company of the first contact in a state and flag it; write the collection
    to a new folder and log the matched and modified counts observed during the write."""
    values = {"company_name": F.lit("Renamed Co"), "flagged": F.lit(1).cast("int")}
    counts = Observation("contact_update")
    updated, _ = documents.update_first(_contacts(spark, folder), F.col("state") == state, values,
                                        observation=counts)
    stored = store_and_read(spark, updated, out_dir or fresh_dir(spark, "contacts_updated"))
    log.info("update matched %d, modified %d", counts.get["matched"], counts.get["modified"])
    return stored.select(*CONTACT_COLUMNS, "flagged")


def insert_contacts_batch(spark: SparkSession, folder: str, batch: DataFrame, out_dir: str | None = None
                          ) -> DataFrame:
    """Append a batch of contact documents (new fields allowed, ids generated when
    missing); write the grown collection and log the number inserted."""
    inserted = Observation("inserted_contacts")
    batch = batch.observe(inserted, F.count(F.lit(1)).alias("inserted"))
    grown, _ = documents.insert(_contacts(spark, folder), batch)
    stored = store_and_read(spark, grown, out_dir or fresh_dir(spark, "contacts_grown"))
    log.info("inserted contacts: %d", inserted.get["inserted"])
    return stored


def save_games_batch(spark: SparkSession, folder: str, docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Save whole game documents by id (replace or insert); log replaced and inserted
    counts, taken from the batch against the stored ids."""
    saved, counts = documents.save(_games(spark, folder), docs)
    stored = store_and_read(spark, saved, out_dir or fresh_dir(spark, "games_saved"))
    c = counts.first()
    log.info("saved games: replaced %d, inserted %d", c["replaced"], c["inserted"])
    return stored.select(*GAME_COLUMNS)


def read_game_documents_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write games as JSON lines (null fields omitted) and read the folder back.

    The reader infers the union of field names over all documents; fields absent
    from a document come back null.
    """
    path = out_dir or fresh_dir(spark, "games_json")
    write_documents(_games(spark, folder), path)
    docs = scan_documents(spark, path)
    present = set(docs.columns)
    return docs.select(*[(F.col(c) if c in present else F.lit(None)).cast("bigint" if c in (
        "rating", "game_master", "speed_demon") else "string").alias(c) for c in GAME_COLUMNS])


def merge_persons(contacts: DataFrame) -> DataFrame:
    """One document per person, from contact documents that describe the same people.

    Documents are linked when both names and the e-mail address or the first phone number
    agree, white space around them and letter case aside; links chain.  The merged document
    has the group's smallest _id and takes each field from the first document that has it.
    """
    def plain(name: str) -> Column:
        text = F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))
        return F.when(text != "", text)

    def match_key(name: str) -> Column:
        fields = [plain("first_name"), plain("last_name"), plain(name)]
        return F.when(fields[0].isNotNull() & fields[1].isNotNull() & fields[2].isNotNull(),
                      F.struct(*[field.alias(f"f{i}") for i, field in enumerate(fields)]))

    groups = connected_groups(link_by_shared_keys(contacts, "_id", [match_key("email"), match_key("phone1")]))
    people = contacts.join(groups.withColumnRenamed("node", "_id"), "_id", "left").withColumn("root", F.coalesce("root", "_id"))
    fields = [c for c in contacts.columns if c != "_id"]
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.struct("_id", F.col(c).alias("value"))))["value"].alias(c) for c in fields}
    return people.groupBy("root").agg(F.count(F.lit(1)).alias("documents"), *first.values()).withColumnRenamed("root", "_id")


def merge_person_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact documents merged into one per person, with the number of documents of each."""
    return merge_persons(read_table(spark, folder, "contacts"))


def copy_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                tables: tuple[str, ...] = ("contacts", "games")) -> DataFrame:
    """Copy tables to a new folder under the same names and audit the row counts."""
    target = out_dir or fresh_dir(spark, "copied_tables")
    tallies = []
    for name in tables:
        copied = copy_table(spark, folder, target, name)
        source = read_table(spark, folder, name)
        tallies.append(source.select(F.lit(name).alias("table_name"), F.lit(1).alias("_src"), F.lit(0).alias("_dst")))
        tallies.append(copied.select(F.lit(name).alias("table_name"), F.lit(0).alias("_src"), F.lit(1).alias("_dst")))
    stacked = tallies[0]
    for t in tallies[1:]:
        stacked = stacked.unionByName(t)
    return stacked.groupBy("table_name").agg(F.sum("_src").cast("bigint").alias("source_rows"),
                                             F.sum("_dst").cast("bigint").alias("copied_rows"))


def collection_counts(spark: SparkSession, folder: str, names: tuple[str, ...] = tuple(COLLECTIONS)) -> DataFrame:
    """Documents per stored collection."""
    counts = [summaries.count_rows(read_table(spark, folder, n, [_first_column(n)]), "documents").select(
        F.lit(n).alias("table_name"), "documents") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _first_column(name: str) -> str:
    return {"contacts": "_id", "games": "_id", "quotes": "stock_symbol", "users": "user_id",
            "movies": "movie_id"}.get(name, "*")


def contacts_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Contact documents per state exactly as stored; null is one group."""
    return summaries.count_by(read_table(spark, folder, "contacts", ["state"]), ["state"], "contacts")


def duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by two or more contact documents."""
    c = read_table(spark, folder, "contacts", ["_id", "email"]).select(
        "_id", normalized_email(F.col("email")).alias("email")).where(F.col("email").isNotNull())
    agg = c.groupBy("email").agg(F.count(F.lit(1)).alias("documents"), F.min("_id").alias("first_id"))
    return agg.where(F.col("documents") >= 2)


# Expected results in DuckDB SQL over views named after the tables.

FIND_GAMES_BY_GENRE_SQL = "SELECT * FROM games WHERE genre = 'Racing'"
FIND_GAMES_BOTH_FLAGS_SQL = "SELECT * FROM games WHERE game_master = 1 AND speed_demon = 1"
FIND_GAMES_EITHER_FLAG_SQL = "SELECT * FROM games WHERE game_master = 1 OR speed_demon = 1"
FIRST_GAMES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS pos FROM games ORDER BY _id LIMIT 3
"""
TOP_RATED_GAMES_SQL = """
SELECT _id, name, rating, CAST(row_number() OVER (ORDER BY rating DESC, _id) AS INTEGER) AS pos
FROM games WHERE rating IS NOT NULL ORDER BY rating DESC, _id LIMIT 3
"""
UNION_GAME_SLICES_SQL = """
SELECT *, 1 AS slice FROM games WHERE genre = 'Racing'
UNION ALL
SELECT *, 2 AS slice FROM games WHERE rating >= 50
"""
REMOVE_MASTER_GAMES_SQL = "SELECT * FROM games WHERE game_master IS DISTINCT FROM 1"
UPDATE_FIRST_CONTACT_SQL = """
WITH f AS (SELECT min(_id) AS id FROM contacts WHERE state = 'NJ')
SELECT _id, first_name, last_name,
       CASE WHEN _id = (SELECT id FROM f) THEN 'Renamed Co' ELSE company_name END AS company_name,
       address, city, county, state, zip, phone1, phone2, email, web,
       CASE WHEN _id = (SELECT id FROM f) THEN 1 END AS flagged
FROM contacts
"""
READ_GAME_DOCUMENTS_JSON_SQL = """
SELECT _id, name, genre, CAST(rating AS BIGINT) AS rating, CAST(game_master AS BIGINT) AS game_master,
       CAST(speed_demon AS BIGINT) AS speed_demon FROM games
"""
COPY_TABLES_SQL = """
SELECT 'contacts' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM contacts
UNION ALL
SELECT 'games', count(*), count(*) FROM games
"""
COLLECTION_COUNTS_SQL = """
SELECT 'contacts' AS table_name, count(*) AS documents FROM contacts
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'quotes', count(*) FROM quotes
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'movies', count(*) FROM movies
"""
CONTACTS_PER_STATE_SQL = "SELECT state, count(*) AS contacts FROM contacts GROUP BY state"
DUPLICATE_CONTACTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, count(*) AS documents, min(_id) AS first_id
FROM contacts WHERE email SIMILAR TO '(.|\\n)*\\S(.|\\n)*'
GROUP BY 1 HAVING count(*) >= 2
"""

MERGE_PERSON_CONTACTS_SQL = f"""
WITH RECURSIVE plain AS (
  SELECT _id, nullif(lower(trim(first_name)), '') AS f, nullif(lower(trim(last_name)), '') AS l,
         nullif(lower(trim(email)), '') AS e, nullif(lower(trim(phone1)), '') AS p FROM contacts),
links AS (SELECT a._id AS a, b._id AS b FROM plain a JOIN plain b ON a.f = b.f AND a.l = b.l AND (a.e = b.e OR a.p = b.p)),
reached AS (SELECT _id AS a, _id AS b FROM contacts UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
person AS (SELECT a AS _id, min(b) AS root FROM reached GROUP BY 1)
SELECT root AS _id, count(*) AS documents,
       {", ".join(f"arg_min({c}, c._id) FILTER ({c} IS NOT NULL) AS {c}" for c in CONTACT_COLUMNS[1:])}
FROM contacts c JOIN person USING (_id) GROUP BY root
"""
