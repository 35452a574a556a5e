"""Jobs over the movie ratings, raters and catalog.

Tables: ``ratings`` (user_id, movie_id, rating, rated_at), ``users`` (user_id, gender,
...), ``movies`` (movie_id, title, genres).  One blockbuster movie holds a large share
of ratings and some users rate thousands of movies; every job below aggregates
partially before its shuffle, so those keys never gather their raw rows in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import ASCII_SPACE_RUN
from rowsmith.operators import custom, distributions, joins, ranking, summaries
from rowsmith.session import fresh_dir
from rowsmith.sinks.catalog import Catalog
from rowsmith.sinks.tables import store_and_read
from rowsmith.sinks.text import write_tsv
from rowsmith.sources.tables import read_table
from rowsmith.sources.text import scan_headed

log = logging.getLogger(__name__)

TOP_MOVIES = 25
TOP_USERS = 25
TOP_PER_OCCUPATION = 10
NTH_KS = (0, 1, 3, -3, 1000)


def _ratings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "ratings", list(cols))


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per movie, repeats and null ratings included."""
    return summaries.count_by(_ratings(spark, folder, "movie_id"), ["movie_id"], "ratings")


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per user: a user rating one movie twice counts 2."""
    return summaries.count_by(_ratings(spark, folder, "user_id"), ["user_id"], "ratings")


def users_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Users per gender value exactly as stored; null is one group."""
    return summaries.count_by(read_table(spark, folder, "users", ["gender"]), ["gender"], "users")


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """The k movies with the most rating rows, ties at the cut kept, titled.

    Count per movie (partial aggregation), keep rank <= k (a ``WindowGroupLimit``
    trims each task's candidates before the single ranking step), then attach title and
    genres from the catalog by a look-up join.
    """
    counts = summaries.count_by(ratings.select("movie_id"), ["movie_id"], "ratings")
    top = ranking.top_k_with_ties(counts, [F.col("ratings").desc()], k)
    titled = joins.lookup_join(top, movies.select("movie_id", "title", "genres"), "movie_id")
    return titled.select("movie_id", "ratings", F.col("rank").cast("int").alias("rank"), "title", "genres")


def most_rated_movies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 25 most-rated movies with title and genres, written as a table and read back."""
    result = most_rated(_ratings(spark, folder, "movie_id"), read_table(spark, folder, "movies"))
    return store_and_read(spark, result, out_dir or fresh_dir(spark, "most_rated_movies"))


def top_users_with_ties(spark: SparkSession, folder: str, k: int = TOP_USERS) -> DataFrame:
    """The k users with the most rating rows, ties at the cut kept."""
    counts = summaries.count_by(_ratings(spark, folder, "user_id"), ["user_id"], "ratings")
    top = ranking.top_k_with_ties(counts, [F.col("ratings").desc()], k)
    return top.select("user_id", "ratings", F.col("rank").cast("int").alias("rank"))


def movie_rating_median_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and sample deviation of star ratings per movie."""
    return distributions.median_stddev(_ratings(spark, folder, "movie_id", "rating"), ["movie_id"], "rating")


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each star value per movie; a null rating is its own value."""
    return distributions.value_histogram(_ratings(spark, folder, "movie_id", "rating"), ["movie_id"], "rating")


def merge_rating_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms built separately from even and odd users, then added value by value."""
    r = _ratings(spark, folder, "user_id", "movie_id", "rating").where(F.col("rating").isNotNull())
    even = distributions.value_histogram(r.where(F.col("user_id") % 2 == 0), ["movie_id"], "rating")
    odd = distributions.value_histogram(r.where(F.col("user_id") % 2 != 0), ["movie_id"], "rating")
    return distributions.merge_histograms([even, odd], ["movie_id"], "rating")


def _nonnull_histogram(spark: SparkSession, folder: str) -> DataFrame:
    r = _ratings(spark, folder, "movie_id", "rating").where(F.col("rating").isNotNull())
    return distributions.value_histogram(r, ["movie_id"], "rating")


def movie_rating_histogram_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean and sample deviation per movie from its rating frequencies."""
    return distributions.histogram_stats(_nonnull_histogram(spark, folder), ["movie_id"], "rating")


def movie_rating_nth(spark: SparkSession, folder: str, ks: tuple[int, ...] = NTH_KS) -> DataFrame:
    """The k-th smallest (k >= 1; 0 = smallest) or |k|-th largest (k < 0) rating per movie."""
    return distributions.histogram_nth(_nonnull_histogram(spark, folder), ["movie_id"], "rating", ks)


def approx_median_rating(spark: SparkSession, folder: str, rank_error: float = 0.01) -> DataFrame:
    """A median rating per movie within the given rank error, with the exact count."""
    out = distributions.approx_median(_ratings(spark, folder, "movie_id", "rating"), ["movie_id"], "rating",
                                      rank_error, name="median_rating")
    return out.select("movie_id", "n", F.col("median_rating").cast("int").alias("median_rating"))


def rating_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie and calendar month (UTC) of rating, to follow attention over time.
    Ratings without a time form the month null."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    rated = read_table(spark, folder, "ratings", ["movie_id", "rated_at"])
    return summaries.count_by(rated.select("movie_id", F.trunc(day, "month").alias("month")), ["movie_id", "month"], "ratings")


def mean_rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean stars per genre; a rating counts once for each genre of its movie.

    Ratings are first reduced to (movie_id, n, sum) with partial aggregation, so the
    join to the catalog and the genre explode work on one row per movie.
    """
    per_movie = (_ratings(spark, folder, "movie_id", "rating").where(F.col("rating").isNotNull())
                 .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"),
                                          F.sum(F.col("rating").cast("bigint")).alias("_s")))
    movies = read_table(spark, folder, "movies", ["movie_id", "genres"])
    genres = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    joined = per_movie.join(genres, "movie_id")
    agg = joined.groupBy("genre").agg(F.sum("_n").alias("ratings"), F.sum("_s").alias("_s"))
    return agg.select("genre", F.col("ratings").cast("bigint").alias("ratings"),
                      F.try_divide(F.col("_s").cast("double"), F.col("ratings").cast("double")).alias("mean_rating"))


def rating_by_gender_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean per movie and rater gender (trimmed, upper-cased; else 'U').

    The rater table is joined by a look-up; above Spark's size threshold it is a
    shuffled join whose skewed partitions adaptive execution splits.
    """
    ratings = _ratings(spark, folder, "user_id", "movie_id", "rating").where(F.col("rating").isNotNull())
    users = read_table(spark, folder, "users", ["user_id", "gender"])
    g = F.upper(F.trim(F.col("gender")))
    users = users.select("user_id", F.when(g.isNull() | (g == ""), F.lit("U")).otherwise(g).alias("gender"))
    joined = joins.lookup_join(ratings, users, "user_id", how="inner")
    agg = joined.groupBy("movie_id", "gender").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum(F.col("rating").cast("bigint")).alias("_s"))
    return agg.select("movie_id", "gender", "ratings",
                      F.try_divide(F.col("_s").cast("double"), F.col("ratings").cast("double")).alias("mean_rating"))


def export_movie_counts_tsv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ratings per movie as 'movie_id<TAB>count' lines in numeric id order; return the lines.

    The write fails if the folder exists.
    """
    path = out_dir or fresh_dir(spark, "movie_counts_tsv")
    write_tsv(ratings_per_movie(spark, folder), path, order_by=["movie_id"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def replace_result_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store ratings per user under 'result', replace it with ratings per movie, read it back."""
    catalog = Catalog(spark, out_dir or fresh_dir(spark, "named_tables"))
    catalog.replace("result", ratings_per_user(spark, folder))
    catalog.replace("result", ratings_per_movie(spark, folder))
    return catalog.open("result")


def import_headed_files(catalog: Catalog, files: dict[str, str], sep: str = "::") -> dict[str, int]:
    """Store each folder of delimited files that name their own fields as a named collection.

    ``files`` maps the collection's name to the folder.  Returns the documents imported per collection.
    """
    for name, path in files.items():
        catalog.replace(name, scan_headed(catalog.spark, path, sep))
    counts = {name: catalog.open(name).count() for name in files}
    log.info("documents imported: %s", counts)
    return counts


def top_movies_by_occupation(catalog: Catalog, movies: DataFrame, k: int = TOP_PER_OCCUPATION) -> DataFrame:
    """The most-rated movies of every occupation, from the stored collections ratings and users.

    Every rating counts; those of unknown users belong to no occupation.  Ties at ``k`` stay.
    """
    users = catalog.open("users").select("user_id", F.col("occupation").cast("int").alias("occupation"))
    rated = catalog.open("ratings").select("user_id", F.col("movie_id").cast("long").alias("movie_id")).join(users, "user_id")
    counts = rated.groupBy("occupation", "movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = ranking.top_k_with_ties(counts, [F.col("ratings").desc()], k, ["occupation"])
    return joins.lookup_join(top, movies.select("movie_id", "title"), "movie_id").select(
        "occupation", "movie_id", "title", "ratings", F.col("rank").cast("int").alias("rank"))


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each movie title, with their 1-based position, via a row-to-rows function."""
    movies = read_table(spark, folder, "movies", ["movie_id", "title"])
    return custom.flat_map_rows(movies, split_title, "movie_id long, pos int, word string")


def split_title(rows):
    """Row-to-rows function: one output row per white-space separated word of a title."""
    import re

    import pandas as pd

    splitter = re.compile(ASCII_SPACE_RUN)
    out_ids, out_pos, out_words = [], [], []
    for movie_id, title in zip(rows["movie_id"], rows["title"]):
        if title is None:
            continue
        words = [w for w in splitter.split(title) if w]
        out_ids.extend([movie_id] * len(words))
        out_pos.extend(range(1, len(words) + 1))
        out_words.extend(words)
    return pd.DataFrame({"movie_id": pd.Series(out_ids, dtype="int64"),
                         "pos": pd.Series(out_pos, dtype="int32"),
                         "word": pd.Series(out_words, dtype="object")})


def mean_rating_map(rows):
    """Map: one (movie_id, sum, n) pair per row with a rating."""
    import pandas as pd

    kept = rows[rows["rating"].notna()]
    return pd.DataFrame({"movie_id": kept["movie_id"].astype("int64"),
                         "sum": kept["rating"].astype("int64"),
                         "n": pd.Series(1, index=kept.index, dtype="int64")})


def mean_rating_reduce(pairs):
    """Reduce: add sums and counts per movie.  Associative and commutative."""
    return pairs.groupby("movie_id", as_index=False, sort=False)[["sum", "n"]].sum()


def mean_rating_finalize(reduced):
    """Finalize: mean = sum / n."""
    import pandas as pd

    return pd.DataFrame({"movie_id": reduced["movie_id"].astype("int64"),
                         "n": reduced["n"].astype("int64"),
                         "mean_rating": reduced["sum"].astype("float64") / reduced["n"].astype("float64")})


def custom_mean_rating_map_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per movie through caller-supplied map, reduce and finalize functions.

    Input, emitted and output row counts are collected as observed metrics while the
    result is written, and logged.
    """
    ratings = _ratings(spark, folder, "movie_id", "rating")
    result, counts = custom.map_reduce(
        ratings, mean_rating_map, mean_rating_reduce, keys=["movie_id"],
        pair_schema="movie_id long, sum long, n long",
        finalize=mean_rating_finalize, out_schema="movie_id long, n long, mean_rating double")
    stored = store_and_read(spark, result, fresh_dir(spark, "mean_rating_map_reduce"))
    counts.log("custom_mean_rating_map_reduce")
    return stored


def shrunk_mean_finalize(reduced, scope):
    """Finalize: the movie's mean, drawn towards the mean of all ratings by ``scope["weight"]`` ratings of it."""
    import pandas as pd

    total, n = reduced["sum"].astype("float64"), reduced["n"].astype("float64")
    return pd.DataFrame({"movie_id": reduced["movie_id"].astype("int64"),
                         "n": reduced["n"].astype("int64"),
                         "mean_rating": total / n,
                         "overall_mean": pd.Series(scope["overall_mean"], index=reduced.index, dtype="float64"),
                         "shrunk_mean": (total + scope["weight"] * scope["overall_mean"]) / (n + scope["weight"])})


def shrunk_mean_ratings(spark: SparkSession, folder: str, weight: int = 10) -> DataFrame:
    """Mean rating per movie beside the overall mean, and a mean that few ratings can't carry far.

    Each movie counts as if it had ``weight`` more ratings, all equal to the overall mean,
    so a movie with one top rating doesn't lead the list.  The overall mean and the weight
    are shared values of a map, reduce and finalize job.  Null ratings don't count; movies
    without any rating give no row.
    """
    ratings = _ratings(spark, folder, "movie_id", "rating")
    overall = ratings.agg(F.sum("rating").alias("total"), F.count("rating").alias("n")).first()
    scope = {"overall_mean": float(overall["total"] or 0) / max(overall["n"], 1), "weight": weight}
    result, counts = custom.map_reduce(
        ratings, lambda rows, _: mean_rating_map(rows), lambda pairs, _: mean_rating_reduce(pairs),
        keys=["movie_id"], pair_schema="movie_id long, sum long, n long", finalize=shrunk_mean_finalize,
        out_schema="movie_id long, n long, mean_rating double, overall_mean double, shrunk_mean double", scope=scope)
    stored = store_and_read(spark, result, fresh_dir(spark, "shrunk_mean_ratings"))
    counts.log("shrunk_mean_ratings")
    return stored


# Expected results in DuckDB SQL over views named after the tables; tests compare
# each job with its statement.

RATINGS_PER_MOVIE_SQL = """
SELECT movie_id, count(*) AS ratings FROM ratings GROUP BY movie_id
"""

RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS ratings FROM ratings GROUP BY user_id
"""

USERS_PER_GENDER_SQL = """
SELECT gender, count(*) AS users FROM users GROUP BY gender
"""

MOST_RATED_MOVIES_SQL = """
WITH counted AS (SELECT movie_id, count(*) AS ratings FROM ratings GROUP BY movie_id),
ranked AS (SELECT movie_id, ratings, rank() OVER (ORDER BY ratings DESC) AS rnk FROM counted)
SELECT r.movie_id, r.ratings, CAST(r.rnk AS INTEGER) AS rank, m.title, m.genres
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rnk <= 25
"""

TOP_USERS_WITH_TIES_SQL = """
WITH counted AS (SELECT user_id, count(*) AS ratings FROM ratings GROUP BY user_id),
ranked AS (SELECT user_id, ratings, rank() OVER (ORDER BY ratings DESC) AS rnk FROM counted)
SELECT user_id, ratings, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 25
"""

MOVIE_RATING_MEDIAN_STDDEV_SQL = """
SELECT movie_id, count(rating) AS n, CAST(median(rating) AS DOUBLE) AS median,
       CASE WHEN count(rating) = 1 THEN 0.0
            ELSE sqrt(CAST(count(rating) * sum(CAST(rating AS BIGINT) * rating) - sum(rating) * sum(rating) AS DOUBLE)
                      / CAST(count(rating) * (count(rating) - 1) AS DOUBLE)) END AS stddev
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS freq FROM ratings GROUP BY movie_id, rating
"""

MERGE_RATING_HISTOGRAMS_SQL = """
SELECT movie_id, rating, count(*) AS freq FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""

MOVIE_RATING_HISTOGRAM_STATS_SQL = """
SELECT movie_id, count(rating) AS n, CAST(median(rating) AS DOUBLE) AS median,
       CAST(sum(rating) AS DOUBLE) / CAST(count(rating) AS DOUBLE) AS mean,
       CASE WHEN count(rating) = 1 THEN 0.0
            ELSE sqrt(CAST(count(rating) * sum(CAST(rating AS BIGINT) * rating) - sum(rating) * sum(rating) AS DOUBLE)
                      / CAST(count(rating) * (count(rating) - 1) AS DOUBLE)) END AS stddev
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_NTH_SQL = """
WITH sorted AS (SELECT movie_id, list_sort(list(rating)) AS vals FROM ratings
                WHERE rating IS NOT NULL GROUP BY movie_id),
ks AS (SELECT unnest([0, 1, 3, -3, 1000]) AS k)
SELECT movie_id, CAST(k AS INTEGER) AS k,
       CASE WHEN k = 0 THEN vals[1]
            WHEN k > 0 AND k <= len(vals) THEN vals[k]
            WHEN k < 0 AND -k <= len(vals) THEN vals[len(vals) + k + 1] END AS value
FROM sorted, ks
"""

RATING_TIME_HISTOGRAM_SQL = """
SELECT movie_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month, count(*) AS ratings
FROM ratings GROUP BY 1, 2
"""

MEAN_RATING_BY_GENRE_SQL = """
WITH genres AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS ratings, CAST(sum(r.rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_rating
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY g.genre
"""

RATING_BY_GENDER_PER_MOVIE_SQL = """
SELECT r.movie_id,
       CASE WHEN u.gender IS NULL OR trim(u.gender) = '' THEN 'U' ELSE upper(trim(u.gender)) END AS gender,
       count(*) AS ratings, CAST(sum(r.rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_rating
FROM ratings r JOIN users u ON u.user_id = r.user_id
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""

EXPORT_MOVIE_COUNTS_TSV_SQL = """
SELECT CAST(movie_id AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM ratings GROUP BY movie_id
"""

TITLE_WORDS_SQL = """
WITH split AS (SELECT movie_id, list_filter(regexp_split_to_array(title, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS w
               FROM movies)
SELECT movie_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word FROM split
"""

MEAN_RATING_SQL = """
SELECT movie_id, count(rating) AS n, CAST(sum(rating) AS DOUBLE) / CAST(count(rating) AS DOUBLE) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

SHRUNK_MEAN_SQL = """
WITH overall AS (SELECT CAST(sum(rating) AS DOUBLE) / count(rating) AS m FROM ratings)
SELECT movie_id, count(rating) AS n, CAST(sum(rating) AS DOUBLE) / count(rating) AS mean_rating,
       any_value(m) AS overall_mean, (CAST(sum(rating) AS DOUBLE) + 10 * any_value(m)) / (count(rating) + 10) AS shrunk_mean
FROM ratings, overall WHERE rating IS NOT NULL GROUP BY movie_id
"""


def import_movie_lines(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load 'movie_id::title::genres' text records as a text-valued collection.

    The separator is the literal two characters '::' with no quoting, so titles keep
    single colons and commas; fields beyond the third are ignored and a line with
    fewer than three fields fails the load.  The rows are stored and their number logged.
    """
    from rowsmith.sources.text import scan_delimited

    loaded = scan_delimited(spark, path, "::", ["movie_id", "title", "genres"])
    stored = store_and_read(spark, loaded, out_dir or fresh_dir(spark, "movies_collection"))
    log.info("loaded movie records: %d", stored.count())
    return stored


def rating_fields_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """movie_id (field 2, 64-bit) and rating (field 3) from 'user::movie::rating::time' lines."""
    from rowsmith.sources.text import project_fields, scan_lines

    return project_fields(scan_lines(spark, path), "::", {"movie_id": (2, "bigint"), "rating": (3, "int")})


IMPORT_MOVIE_LINES_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS movie_id, title, coalesce(genres, '') AS genres FROM movies
"""

PROJECT_RATING_FIELDS_SQL = "SELECT movie_id, rating FROM ratings"

TOP_MOVIES_PER_OCCUPATION_SQL = f"""
SELECT occupation, movie_id, title, ratings, rank::INT AS rank FROM (
  SELECT occupation, r.movie_id, count(*) AS ratings, rank() OVER (PARTITION BY occupation ORDER BY count(*) DESC) AS rank
  FROM ratings r JOIN users USING (user_id) GROUP BY 1, 2)
LEFT JOIN movies USING (movie_id) WHERE rank <= {TOP_PER_OCCUPATION}
"""
