"""Jobs that learn from who rated what: similar movies and recommendations.

Both rest on how many people rated two movies (``operators.overlaps``).  Recommendations
are tested on themselves: each rater's latest movie is hidden before anything is learned,
and the share of hidden movies that are recommended is compared with what the most-rated
movies alone would reach.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import overlaps, ranking
from rowsmith.session import fresh_dir
from rowsmith.sinks.catalog import Catalog
from rowsmith.sources.tables import read_table

log = logging.getLogger(__name__)

LEAST_COMMON = 5
PARTNERS = 10
RECOMMENDED = 10
# Followers that the taste model keeps for a movie, and raters that are added to its own
# when their share is taken, so that movies with few raters say little.
FOLLOWERS, SMOOTHING = 40, 10


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie the ten others whose raters overlap most with its own.

    Similarity is the number of people who rated both, divided by those who rated either;
    pairs with fewer than ``LEAST_COMMON`` common raters are left out.
    """
    ratings = read_table(spark, folder, "ratings", ["user_id", "movie_id"])
    titles = read_table(spark, folder, "movies", ["movie_id", "title"])
    pairs = overlaps.common_members(ratings, "user_id", "movie_id", LEAST_COMMON, PARTNERS, overlaps.by_similarity)
    best = overlaps.most_similar(pairs, PARTNERS)
    named = best.join(titles.select(F.col("movie_id").alias("other"), F.col("title").alias("other_title")), "other", "left")
    return named.select(F.col("item").alias("movie_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("other").alias("other_id"), "other_title", "common", "similarity")


def hide_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings (user_id, movie_id, rated_at) into what may be learned from and what is hidden.

    Everyone with two or more movies has the latest one hidden, with all rows they gave it.
    Unknown times count as the oldest, and ties go to the greater movie_id.
    """
    latest = ratings.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("_last"),
                                            F.min("movie_id").alias("_least"), F.max("movie_id").alias("_most"))
    hidden = latest.where(F.col("_least") != F.col("_most")).select("user_id", F.col("_last.movie_id").alias("movie_id"))
    return ratings.join(hidden, ["user_id", "movie_id"], "left_anti"), hidden


def learn_taste(catalog: Catalog, ratings: DataFrame, movies: DataFrame) -> None:
    """Store the model learned from ``ratings`` as two tables.

    ``popularity`` has every movie's share of all rows and its place by that share;
    ``followers`` has, for each movie, those that its raters most often rated too, with the
    share of them that did.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    shares = movies.select("movie_id").join(counts, "movie_id", "left").select(
        "movie_id", (F.coalesce("n", F.lit(0)) / total).alias("share"))
    catalog.replace("popularity", ranking.range_positions(
        shares, [], [F.col("share").desc(), F.col("movie_id")], fresh_dir(catalog.spark, "popular_movies"), "place"))
    pairs = overlaps.common_members(ratings, "user_id", "movie_id", 2, FOLLOWERS, overlaps.by_common)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("follower"), "common", F.col("members_a").alias("raters")),
        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("follower"), "common", F.col("members_b").alias("raters")))))
    top = ranking.top_k_with_ties(both, [F.col("common").desc(), F.col("follower")], FOLLOWERS, ["movie_id"])
    catalog.replace("followers", top.select("movie_id", "follower", (F.col("common") / (F.col("raters") + SMOOTHING)).alias("weight")))


def recommend(catalog: Catalog, rated: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` movies with the highest scores that each user hasn't rated: user_id, movie_id, score, rank.

    ``rated`` has distinct (user_id, movie_id).  A score is the movie's share of all ratings
    plus its weights as a follower of what the user rated.  Candidates are all those
    followers, and as many of the most-rated movies as surely hold ``k`` unseen ones.
    """
    popular = catalog.open("popularity")
    shares = popular.select(F.col("movie_id").alias("follower"), "share").distinct()
    entry = F.struct(F.col("follower").alias("movie_id"), "weight", "share")
    lists = catalog.open("followers").join(shares, "follower").groupBy("movie_id").agg(F.collect_list(entry).alias("entries"))
    # A merge join puts equal lists side by side, where they compress well on their way to the users.
    followed = rated.join(lists.hint("merge"), "movie_id").select("user_id", "entries")
    reach = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n") + k)).alias("place"))
    known = reach.join(popular, "place").select("user_id", F.array(F.struct("movie_id", F.lit(0.0).alias("weight"), "share")).alias("entries"))
    # Rated movies have no weight, which leaves them out below.
    nothing = F.lit(None).cast("double")
    seen = rated.select("user_id", F.array(F.struct("movie_id", nothing.alias("weight"), nothing.alias("share"))).alias("entries"))
    candidates = followed.unionByName(known).unionByName(seen).repartition("user_id").select("user_id", F.inline("entries"))
    scored = candidates.groupBy("user_id", "movie_id").agg(
        F.sum("weight").alias("weight"), F.max("share").alias("share"), F.bool_or(F.col("weight").isNull()).alias("seen")).where(
        ~F.col("seen")).select("user_id", "movie_id", (F.col("weight") + F.col("share")).alias("score"))
    return ranking.top_k_with_ties(scored, [F.col("score").desc(), F.col("movie_id")], k, ["user_id"])


def hit_shares(catalog: Catalog, rated: DataFrame, hidden: DataFrame, found: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """Shares of hidden movies found by ``found`` and by the ``k`` most-rated movies that a user lacks.

    A hidden movie is among those if fewer than ``k`` movies stand before it by popularity
    that the user hasn't rated.
    """
    places = catalog.open("popularity").select("movie_id", "place")
    target = hidden.join(places, "movie_id").select("user_id", "movie_id", F.col("place").alias("_hidden"))
    before = rated.join(places, "movie_id").join(target.drop("movie_id"), "user_id").where(
        F.col("place") < F.col("_hidden")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    popular = F.col("_hidden") - 1 - F.coalesce("_seen", F.lit(0)) < k
    hits = target.join(before, "user_id", "left").join(
        found.select("user_id", "movie_id", F.lit(True).alias("_found")), ["user_id", "movie_id"], "left")
    return hits.agg(F.count(F.lit(1)).alias("users"),
                    F.avg(F.coalesce("_found", F.lit(False)).cast("int")).alias("found_by_taste"),
                    F.avg(popular.cast("int")).alias("found_by_popularity"))


def recommend_movies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ten unseen movies for everyone who rated at least two, from a model of everyone's ratings.

    The model, the recommendations and the test on hidden movies are stored as named tables
    of the catalog at ``target``.
    """
    catalog = Catalog(spark, target or fresh_dir(spark, "recommendations"))
    movies = read_table(spark, folder, "movies", ["movie_id", "title"])
    ratings = read_table(spark, folder, "ratings").where(F.col("rating").isNotNull())
    seen, hidden = hide_latest(ratings.join(movies, "movie_id", "left_semi").select("user_id", "movie_id", "rated_at"))
    catalog.replace("hidden", hidden)
    catalog.replace("seen", seen.select("user_id", "movie_id"))
    hidden, seen = catalog.open("hidden"), catalog.open("seen")
    learn_taste(catalog, seen, movies)
    rated = seen.join(hidden.select("user_id"), "user_id", "left_semi").distinct()
    catalog.replace("recommended", recommend(catalog, rated))
    found = catalog.open("recommended")
    catalog.replace("hit_shares", hit_shares(catalog, rated, hidden, found))
    log.info("hidden movies found: %s", catalog.open("hit_shares").first())
    # Scores are sums of fractions: a running minimum keeps equal ones from rising in the last digit.
    steady = F.min("score").over(Window.partitionBy("user_id").orderBy("rank"))
    return found.withColumn("score", steady).join(movies, "movie_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "score")


SIMILAR_MOVIES_SQL = f"""
WITH rated AS (SELECT DISTINCT user_id, movie_id FROM ratings),
sizes AS (SELECT movie_id, count(*) AS n FROM rated GROUP BY 1),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common
          FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY 1, 2 HAVING count(*) >= {LEAST_COMMON}),
scored AS (SELECT p.*, p.common / (s.n + t.n - p.common) AS similarity
           FROM pairs p JOIN sizes s USING (movie_id) JOIN sizes t ON t.movie_id = p.other_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common DESC, other_id)::INT AS rank
           FROM scored)
SELECT r.movie_id, r.rank, r.other_id, m.title AS other_title, r.common, r.similarity
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.other_id WHERE r.rank <= {PARTNERS}
"""
