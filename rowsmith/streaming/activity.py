"""Incremental versions of the log and rating jobs with Structured Streaming.

Each job reads its table as a stream of files and keeps its result as a named table of a
catalog, in which every key has one row.  A micro-batch rewrites only the parts of the
table that its rows fall into and commits them in one step.  Changed rows carry their full
running values, so a batch that is replayed after a failure writes the same rows again.
Progress (source offsets) and running aggregates live in the checkpoint folder: a stopped
job resumes where it left off, and no line is lost or counted twice.

Results are exact however late a line arrives, so no watermark drops state: the state
grows with the number of keys (and, for duplicate suppression, with distinct lines).
On a cluster, run with the RocksDB state store so that state spills to local disk.
``ip_events_newest_first`` needs no such state: its table of events is the state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions import logs
from rowsmith.operators import joins, ranking, records
from rowsmith.plans import ratings as rating_jobs
from rowsmith.plans import weblog as weblog_jobs
from rowsmith.session import fresh_dir
from rowsmith.sinks.catalog import Catalog
from rowsmith.sinks.tables import is_folder
from rowsmith.sources.tables import read_table, table_path

# Parts of a result table whose keys have no natural order.
RESULT_PARTS = 32
DAY_SECONDS = 24 * 3600


def stream_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of them, read as a stream; files added to the
    folder later arrive in later batches.  A batch takes all new files unless limited."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    # Streams watch folders, so a single file is picked out of its own.
    folder, _, name = path.rpartition("/")
    return stream.option("pathGlobFilter", name).parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keep_current(rows: DataFrame, catalog: Catalog, name: str, keys: Sequence[str], part: Column | None = None,
                 after: Callable[[], None] | None = None):
    """A stream writer that keeps one row per key in a table: changed rows replace earlier ones.

    ``part`` deals keys out over the table's parts (by default by a hash).  ``after`` runs
    when a batch has been committed.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(RESULT_PARTS)) if part is None else part
    catalog.create(name, rows.schema)

    def write(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        touched = [row[0] for row in batch.select(part.cast("string")).distinct().collect()]
        if touched:
            catalog.replace_parts(name, records.replace_by_key(catalog.open(name, touched), batch, keys), part)
            if after:
                after()
        batch.unpersist()
    return rows.writeStream.outputMode("update").foreachBatch(write)


def parsed_events(spark: SparkSession, source: str) -> DataFrame:
    """Valid access events from a stream of weblog files; lines shipped twice appear twice."""
    parsed = weblog_jobs.parsed_lines(stream_table(spark, source))
    return parsed.where((F.col("ip") != "") & F.col("epoch").isNotNull())


def stream_events(spark: SparkSession, source: str) -> DataFrame:
    """Valid, de-duplicated access events from a stream of weblog files."""
    return parsed_events(spark, source).dropDuplicates(["file_name", "line_no"])


def hourly_hits(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run (or resume) the hits per address and UTC hour stream over the files of ``source``."""
    catalog = Catalog(spark, out_dir)
    counts = stream_events(spark, source).groupBy("ip", logs.utc_hour_epoch(F.col("epoch")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"))
    day = F.floor(F.col("hour") / DAY_SECONDS)
    run_to_end(keep_current(counts, catalog, "hourly_hits", ["ip", "hour"], day), checkpoint)
    return catalog.open("hourly_hits").select("ip", logs.instant(F.col("hour")).alias("hour"), "hits")


def hourly_hits_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Hits per address per UTC hour, kept current as weblog files arrive."""
    base = fresh_dir(spark, "hourly_hits_stream")
    return hourly_hits(spark, table_path(folder, "weblog"), out_dir or f"{base}/result",
                       checkpoint or f"{base}/checkpoint")


def ip_activity(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run (or resume) the hits and latest access per address stream over the files of ``source``."""
    catalog = Catalog(spark, out_dir)
    activity = stream_events(spark, source).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"), F.max("epoch").alias("latest"))
    run_to_end(keep_current(activity, catalog, "ip_activity", ["ip"]), checkpoint)
    return catalog.open("ip_activity").select("ip", "hits", logs.instant(F.col("latest")).alias("latest"))


def ip_activity_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Hits and latest access per address, kept current as weblog files arrive."""
    base = fresh_dir(spark, "ip_activity_stream")
    return ip_activity(spark, table_path(folder, "weblog"), out_dir or f"{base}/result",
                       checkpoint or f"{base}/checkpoint")


def most_rated(spark: SparkSession, source: str, movies: DataFrame, out_dir: str, checkpoint: str,
               k: int = rating_jobs.TOP_MOVIES) -> DataFrame:
    """Run (or resume) the running count per movie and rewrite the ranked list after every batch."""
    catalog = Catalog(spark, out_dir)
    titles = movies.select("movie_id", "title", "genres")

    def rank() -> None:
        top = ranking.top_k_with_ties(catalog.open("movie_ratings"), [F.col("ratings").desc()], k)
        catalog.replace("most_rated", joins.lookup_join(top, titles, "movie_id").select(
            "movie_id", "ratings", F.col("rank").cast("int").alias("rank"), "title", "genres"))

    counts = stream_table(spark, source).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    writer = keep_current(counts, catalog, "movie_ratings", ["movie_id"], after=rank)
    if not catalog.version("most_rated"):
        rank()
    run_to_end(writer, checkpoint)
    return catalog.open("most_rated")


def most_rated_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """The most-rated list, rewritten after every micro-batch of arriving ratings."""
    base = fresh_dir(spark, "most_rated_stream")
    movies = read_table(spark, folder, "movies")
    return most_rated(spark, table_path(folder, "ratings"), movies, out_dir or f"{base}/result",
                      checkpoint or f"{base}/checkpoint")


PLACED_EVENTS = "ip string, epoch long, file_name string, line_no long, day long, place long, of_day long"


def place_events(catalog: Catalog, name: str):
    """A batch writer that keeps all events with their place among those of their address and day.

    Only days that new lines fall into are rewritten.  A line that arrives again has its
    day's time stamp, so it meets its copy there and is dropped.
    """
    catalog.create(name, catalog.spark.createDataFrame([], PLACED_EVENTS).schema)
    columns = ["ip", "epoch", "file_name", "line_no", "day"]

    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("day", F.floor(F.col("epoch") / DAY_SECONDS)).select(*columns).persist()
        days = [row["day"] for row in batch.select("day").distinct().collect()]
        if days:
            known = catalog.open(name, days).select(*columns)
            events = records.dedupe_copies(known.unionByName(batch), ["file_name", "line_no"])
            placed = ranking.range_positions(events, ["day", "ip"], weblog_jobs.newest_first_order(),
                                             fresh_dir(spark, "placed_events"), "place", "of_day")
            catalog.replace_parts(name, placed, F.col("day"))
        batch.unpersist()
    return write


def numbered_events(placed: DataFrame) -> DataFrame:
    """Events with their position within their address, newest first.

    It is the place within the day plus the address's events of all later days, of which
    there is one row per address and day.
    """
    days = placed.where("place = 1").select("ip", "day", "of_day")
    later = Window.partitionBy("ip").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ip", "day", F.coalesce(F.sum("of_day").over(later), F.lit(0)).alias("_later"))
    return placed.join(days, ["ip", "day"]).select(
        "ip", logs.instant(F.col("epoch")).alias("ts"), "file_name", "line_no", (F.col("_later") + F.col("place")).alias("pos"))


def ip_events_newest_first(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run (or resume) the numbering of every address's events over the files of ``source``."""
    catalog = Catalog(spark, out_dir)
    run_to_end(parsed_events(spark, source).writeStream.foreachBatch(place_events(catalog, "events")), checkpoint)
    return numbered_events(catalog.open("events"))


def ip_events_newest_first_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Every address's events numbered newest first, right after each batch of weblog files."""
    base = fresh_dir(spark, "ip_events_newest_first_stream")
    return ip_events_newest_first(spark, table_path(folder, "weblog"), out_dir or f"{base}/result",
                                  checkpoint or f"{base}/checkpoint")


HOURLY_HITS_SQL = weblog_jobs.VALID_EVENTS_CTE + """
SELECT ip, make_timestamp((epoch - epoch % 3600) * 1000000) AS hour, count(*) AS hits FROM events GROUP BY 1, 2
"""
