"""Jobs over raw web server access-log lines.

Table ``weblog`` (file_name, line_no, line): one row per shipped line.  Some files
were shipped twice, so a (file_name, line_no) pair may repeat; repeats are exact
copies and count once wherever lines are counted.  One crawler address sends about a
tenth of all lines, so per-address orderings use the range and bucket operators in
``operators.ranking`` and ``operators.sessions`` instead of one window per address.

A line is *valid* when it has a non-empty address (text before the first space) and
a complete bracketed timestamp with offset; its instant is local time minus offset.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.functions import logs
from rowsmith.operators import custom, ranking, records, sessions, sketches, summaries
from rowsmith.session import fresh_dir
from rowsmith.sinks.binary import write_sequence_file
from rowsmith.sinks.tables import store_split
from rowsmith.sinks.text import file_line_counts, read_tsv, split_into_files, write_tsv
from rowsmith.sources.binary import read_sequence_file
from rowsmith.sources.tables import read_table

KEY = ["file_name", "line_no"]
SESSION_GAP_SECONDS = 30 * 60
TOP_PATHS = 20
LINES_PER_BATCH = 128
LINES_PER_FILE = 1000
SEQUENCE_FIRST_KEY = 100
# Rows per piece when numbering lines within a file, and seconds per piece when
# ordering an address's events: bounds on what one window task holds for one key.
LINE_BLOCK = 1 << 16
TIME_BLOCK_SECONDS = 3600


def _weblog(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "weblog", list(cols) or None)


def distinct_lines(weblog: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per (file_name, line_no) with the given columns.

    Repeated rows of a (file_name, line_no) are exact copies (a promise of the
    table), so the columns are de-duplicated with ``records.dedupe_copies``; filters
    on them belong after this step.
    """
    return records.dedupe_copies(weblog.select(*KEY, *cols), KEY)


def parsed_lines(weblog: DataFrame, *extra: Column) -> DataFrame:
    """Every row with its address and the epoch seconds of its timestamp (null when the
    timestamp does not parse), plus extra columns computed from ``line``.

    The timestamp text is matched in one projection and converted in the next, so
    the pattern runs once per line.
    """
    line = F.col("line")
    stamped = weblog.select(*KEY, "line", logs.client_address(line).alias("ip"), logs.log_stamp(line).alias("_stamp"))
    return stamped.select(*KEY, "ip", logs.stamp_epoch_seconds(F.col("_stamp")).alias("epoch"), *extra)


def access_events(weblog: DataFrame, *extra: Column) -> DataFrame:
    """Valid distinct lines: file_name, line_no, ip, epoch and any extra columns of ``line``.

    Each line is parsed once; lines are de-duplicated, then the invalid ones dropped.
    """
    parsed = records.dedupe_copies(parsed_lines(weblog, *extra), KEY)
    return parsed.where((F.col("ip") != "") & F.col("epoch").isNotNull())


def _events(spark: SparkSession, folder: str, *extra: Column) -> DataFrame:
    return access_events(_weblog(spark, folder, *KEY, "line"), *extra)


def parse_access_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse lines into (file_name, line_no, ip, ts); invalid lines go to a quarantine.

    One pass writes both outcomes into one table partitioned by ``outcome``
    ('parsed' or 'quarantine'); the parsed part is returned.
    """
    path = out_dir or fresh_dir(spark, "parsed_access_log")
    rows = records.dedupe_copies(parsed_lines(_weblog(spark, folder, *KEY, "line"), "line"), KEY)
    rows = rows.withColumn("valid", (F.col("ip") != "") & F.col("epoch").isNotNull())
    out = rows.select(
        *KEY,
        F.when(F.col("valid"), F.col("ip")).alias("ip"),
        F.when(F.col("valid"), logs.instant(F.col("epoch"))).alias("ts"),
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        F.when(F.col("valid"), F.lit("parsed")).otherwise(F.lit("quarantine")).alias("outcome"))
    return store_split(spark, out, path, "outcome").where("outcome = 'parsed'").select(*KEY, "ip", "ts")


def quarantined_lines(spark: SparkSession, parsed_dir: str) -> DataFrame:
    """Lines that ``parse_access_log`` could not parse: file_name, line_no, line."""
    stored = spark.read.schema("file_name string, line_no long, line string, outcome string").parquet(parsed_dir)
    return stored.where("outcome = 'quarantine'").select(*KEY, "line")


HITS_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("hits", T.LongType())])


def hits_per_ip_frame(weblog: DataFrame) -> DataFrame:
    """Requests per address over distinct lines with a non-empty address; timestamps unchecked."""
    lines = distinct_lines(weblog, logs.client_address(F.col("line")).alias("ip")).where(F.col("ip") != "")
    return summaries.count_by(lines, ["ip"], "hits")


def hits_per_ip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hits per address, written as tab-separated text sorted by address and read back."""
    path = out_dir or fresh_dir(spark, "hits_per_ip")
    write_tsv(hits_per_ip_frame(_weblog(spark, folder, *KEY, "line")), path, order_by=["ip"])
    return read_tsv(spark, path, HITS_SCHEMA)


LATEST_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("hits", T.LongType()),
                              T.StructField("latest", T.TimestampType())])


def hits_and_latest(events: DataFrame) -> DataFrame:
    return events.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"), F.max("epoch").alias("_latest")).select(
        "ip", "hits", logs.instant(F.col("_latest")).alias("latest"))


def ip_hits_and_latest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid hits and the latest instant per address; written as 'ip, hits, latest' text."""
    path = out_dir or fresh_dir(spark, "ip_hits_and_latest")
    write_tsv(hits_and_latest(_events(spark, folder)), path, order_by=["ip"])
    return read_tsv(spark, path, LATEST_SCHEMA)


NEWEST_FIRST_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("pos", T.LongType())])


def newest_first_order() -> list[Column]:
    """Newest first; ties in time go to file_name, then line_no."""
    return [F.col("epoch").desc(), F.col("file_name").asc(), F.col("line_no").asc()]


def events_newest_first(events: DataFrame) -> DataFrame:
    """Each event with its 1-based position within its address, newest first.

    Events are dealt out by range in that order, so the events of a busy address lie in as
    many tasks as their number asks for, however they are spread over time.
    """
    ranked = ranking.range_positions(events.select("ip", "epoch", "file_name", "line_no"), ["ip"], newest_first_order(),
                                     fresh_dir(events.sparkSession, "ordered_events"))
    return ranked.select("ip", logs.instant(F.col("epoch")).alias("ts"), "file_name", "line_no", "pos")


def ip_events_newest_first(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every valid event grouped by address, newest first, written as text ordered by
    address descending then position; the written rows are returned."""
    path = out_dir or fresh_dir(spark, "ip_events_newest_first")
    ranked = events_newest_first(_events(spark, folder))
    write_tsv(ranked, path, order_by=[F.col("ip").desc(), F.col("pos").asc()])
    return read_tsv(spark, path, NEWEST_FIRST_SCHEMA)


def _latest_first(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["epoch", "file_name", "line_no"], ascending=[False, True, True], kind="mergesort")


def keep_latest_two(group: pd.DataFrame) -> pd.DataFrame:
    """Whole-group function: the two most recent events of one address, ranked 1 and 2."""
    top = _latest_first(group).head(2)
    return top.assign(rank=pd.Series(range(1, len(top) + 1), index=top.index, dtype="int32"))


def latest_two_in_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Combine step: the two most recent events of each address within one batch."""
    ordered = batch.sort_values(["ip", "epoch", "file_name", "line_no"], ascending=[True, False, True, True],
                                kind="mergesort")
    return ordered.groupby("ip", sort=False).head(2)


def latest_two_events_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """The two most recent valid events of each address, picked by a whole-group function.

    Each input batch is first reduced to its two newest events per address, so the
    crawler's group reaches the final step as two rows per batch.
    """
    events = _events(spark, folder).select("ip", "epoch", "file_name", "line_no")
    top = custom.reduce_groups(events, ["ip"], keep_latest_two,
                               "ip string, epoch long, file_name string, line_no long, rank int",
                               combine=latest_two_in_batch)
    return top.select("ip", logs.instant(F.col("epoch")).alias("ts"), "file_name", "line_no", "rank")


def log_line_batches(spark: SparkSession, folder: str, n: int = LINES_PER_BATCH) -> DataFrame:
    """Deal each file's distinct lines, in line order, into consecutive batches of n.

    Line positions are numbered per (file, block of line numbers) and shifted by the
    sizes of earlier blocks, so one huge file is numbered by many tasks.
    """
    lines = distinct_lines(_weblog(spark, folder, *KEY))
    bucket = F.floor(F.col("line_no") / LINE_BLOCK)
    numbered = ranking.position_within(lines, ["file_name"], [F.col("line_no").asc()], bucket, "_pos")
    batched = numbered.withColumn("batch_no", F.floor((F.col("_pos") - 1) / n).cast("bigint"))
    return batched.groupBy("file_name", "batch_no").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))


def numbered_lines(weblog: DataFrame, first: int = SEQUENCE_FIRST_KEY) -> DataFrame:
    """Distinct lines in (file_name, line_no) order, numbered from ``first`` without gaps.

    The global position is computed per (file, block of lines) piece plus the sizes of
    all earlier pieces; only the small piece-size table is ordered in one task.
    """
    lines = distinct_lines(weblog, "line")
    piece = F.struct(F.col("file_name"), F.floor(F.col("line_no") / LINE_BLOCK).alias("block"))
    order = [F.col("file_name").asc(), F.col("line_no").asc()]
    numbered = ranking.position_within(lines, [], order, piece, "_pos")
    return numbered.select((F.col("_pos") + (first - 1)).cast("int").alias("key"),
                           F.coalesce(F.col("line"), F.lit("")).alias("value"))


def write_log_sequence_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct lines as a block-compressed SequenceFile keyed from 100; read it back."""
    path = out_dir or fresh_dir(spark, "log_sequence_file")
    write_sequence_file(numbered_lines(_weblog(spark, folder, *KEY, "line")), path)
    return read_sequence_file(spark, path)


def hits_per_ip_from_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Hits per address over the log lines stored as values of a SequenceFile."""
    values = read_sequence_file(spark, path).select(logs.client_address(F.col("value")).alias("ip"))
    return summaries.count_by(values.where(F.col("ip") != ""), ["ip"], "hits")


def error_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct lines flagged by whether their status is 404, stored split by the flag."""
    path = out_dir or fresh_dir(spark, "error_lines")
    line = F.col("line")
    matched = line.contains('" 404 ') | line.endswith('" 404')
    flagged = distinct_lines(_weblog(spark, folder, *KEY, "line"), "line").withColumn("matched", matched)
    return store_split(spark, flagged, path, "matched").select(*KEY, "line", "matched")


def line_length_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per line length in characters, every shipped row counted."""
    lengths = _weblog(spark, folder, "line").select(F.length("line").cast("int").alias("length"))
    return summaries.count_by(lengths, ["length"], "lines")


def distinct_ips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per UTC day (within 1% typical error; exact when small).

    The sketch pass and the exact recount of small days share the de-duplication
    shuffle of the parsed events, which Spark reuses instead of re-parsing.
    """
    events = _events(spark, folder).select("ip", logs.utc_day(F.col("epoch")).alias("day"))
    return sketches.distinct_per_group(events, ["day"], "ip", "ips")


def heavy_hitter_ips(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all valid distinct requests, with their counts."""
    return sketches.heavy_hitters(_events(spark, folder).select("ip"), "ip", share, "hits")


def status_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per UTC day and status code; a missing status is its own group."""
    events = _events(spark, folder, logs.status_code(F.col("line")).alias("status"))
    keyed = events.select(logs.utc_day(F.col("epoch")).alias("day"), "status")
    return summaries.count_by(keyed, ["day", "status"], "requests")


def status_share_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of client errors (4xx) and server errors (5xx) among the requests of each UTC hour,
    for spotting bursts of errors.  Requests without a status are left out."""
    events = _events(spark, folder, logs.status_code(F.col("line")).alias("status")).where(F.col("status").isNotNull())
    counts = events.groupBy(logs.utc_hour_epoch(F.col("epoch")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("_client"),
        F.count_if(F.col("status").between(500, 599)).alias("_server"))
    return counts.select(logs.instant(F.col("_hour")).alias("hour"), "requests",
                         (F.col("_client") / F.col("requests")).alias("share_4xx"),
                         (F.col("_server") / F.col("requests")).alias("share_5xx"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the addresses first seen in each week, how many come back in each later week.

    Weeks start on Monday, 00:00 UTC.  Events are first reduced to one row per address and
    week, so an address with very many requests weighs no more than any other.
    """
    day = logs.utc_day(F.col("epoch"))
    seen = _events(spark, folder).select("ip", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = seen.groupBy("ip").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    back = cohorts.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(
        F.count(F.lit(1)).alias("addresses"))
    sizes = back.where(F.col("week") == F.col("cohort")).select("cohort", F.col("addresses").alias("size"))
    last = back.agg(F.max("week").alias("last"))
    every = sizes.join(F.broadcast(last)).select("cohort", "size", F.explode(F.sequence(
        F.lit(0), F.floor(F.date_diff("last", "cohort") / 7).cast("int"))).alias("weeks_later"))
    found = back.select("cohort", F.floor(F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_later"), "addresses")
    addresses = F.coalesce("addresses", F.lit(0))
    return every.join(found, ["cohort", "weeks_later"], "left").select(
        "cohort", "weeks_later", addresses.cast("long").alias("addresses"), "size", (addresses / F.col("size")).alias("share"))


def ip_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per address and UTC day."""
    keyed = _events(spark, folder).select("ip", logs.utc_day(F.col("epoch")).alias("day"))
    return summaries.count_by(keyed, ["ip", "day"], "hits")


def top_paths(spark: SparkSession, folder: str, k: int = TOP_PATHS) -> DataFrame:
    """The most requested paths (query strings dropped), top k with ties."""
    events = _events(spark, folder, logs.request_path(F.col("line")).alias("path"))
    counts = summaries.count_by(events.where(F.col("path").isNotNull()), ["path"], "requests")
    top = ranking.top_k_with_ties(counts, [F.col("requests").desc()], k)
    return top.select("path", "requests", F.col("rank").cast("int").alias("rank"))


def ip_sessions(spark: SparkSession, folder: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per address, broken where the silence between events exceeds ``gap``."""
    found = sessions.gap_sessions(_events(spark, folder), ["ip"], "epoch", gap, TIME_BLOCK_SECONDS)
    return found.select("ip", F.col("session_no").cast("bigint").alias("session_no"),
                        logs.instant(F.col("start")).alias("started"), logs.instant(F.col("end")).alias("ended"),
                        F.col("hits").cast("bigint").alias("hits"))


def split_log_files(spark: SparkSession, folder: str, n: int = LINES_PER_FILE,
                    out_dir: str | None = None) -> DataFrame:
    """Rewrite distinct lines, in file and line order, as files of at most n lines.

    Returns one row per written file: file and lines.
    """
    path = out_dir or fresh_dir(spark, "split_log_files")
    lines = distinct_lines(_weblog(spark, folder, *KEY, "line"), "line")
    split_into_files(lines, path, n, order_by=KEY)
    return file_line_counts(spark, path)


def log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, distinct lines, repeated rows and bytes of distinct lines per server folder."""
    weblog = _weblog(spark, folder, *KEY, "line")
    per_line = weblog.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies"),
                                        F.max(F.octet_length("line") + 1).alias("_bytes"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_lines"), F.sum("_bytes").alias("_bytes"))
    folder_of = F.substring_index(F.col("file_name"), "/", 1)
    audit = per_file.groupBy(folder_of.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"), F.sum("_lines").alias("lines"),
        F.sum("_bytes").alias("bytes"))
    return audit.select("folder", "files", F.col("rows").cast("bigint").alias("rows"),
                        F.col("lines").cast("bigint").alias("lines"),
                        (F.col("rows") - F.col("lines")).cast("bigint").alias("repeated"),
                        F.col("bytes").cast("bigint").alias("bytes"))


# Expected results in DuckDB SQL over views named after the tables; tests compare
# each job with its statement.  ``VALID_EVENTS_CTE`` restates the validity rule.

VALID_EVENTS_CTE = r"""
WITH stamped AS (
  SELECT DISTINCT file_name, line_no, line, split_part(line, ' ', 1) AS ip,
         regexp_extract(line, '^[^\[]*\[([0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})', 1) AS stamp
  FROM weblog),
events AS (
  SELECT file_name, line_no, line, ip,
         CAST(epoch(try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) AS epoch
  FROM stamped
  WHERE ip <> '' AND stamp <> '' AND try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)
"""

PARSE_ACCESS_LOG_SQL = VALID_EVENTS_CTE + """
SELECT file_name, line_no, ip, make_timestamp(epoch * 1000000) AS ts FROM events
"""

HITS_PER_IP_SQL = """
SELECT ip, count(*) AS hits
FROM (SELECT DISTINCT file_name, line_no, split_part(line, ' ', 1) AS ip FROM weblog)
WHERE ip <> '' GROUP BY ip
"""

IP_HITS_AND_LATEST_SQL = VALID_EVENTS_CTE + """
SELECT ip, count(*) AS hits, make_timestamp(max(epoch) * 1000000) AS latest FROM events GROUP BY ip
"""

IP_EVENTS_NEWEST_FIRST_SQL = VALID_EVENTS_CTE + """
SELECT ip, make_timestamp(epoch * 1000000) AS ts, file_name, line_no,
       row_number() OVER (PARTITION BY ip ORDER BY epoch DESC, file_name, line_no) AS pos
FROM events
"""

LATEST_TWO_EVENTS_PER_IP_SQL = VALID_EVENTS_CTE + """
SELECT ip, make_timestamp(epoch * 1000000) AS ts, file_name, line_no,
       CAST(row_number() OVER (PARTITION BY ip ORDER BY epoch DESC, file_name, line_no) AS INTEGER) AS rank
FROM events
QUALIFY rank <= 2
"""

LOG_LINE_BATCHES_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no FROM weblog),
numbered AS (SELECT file_name, line_no,
                    (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 128 AS batch_no
             FROM lines)
SELECT file_name, CAST(batch_no AS BIGINT) AS batch_no, count(*) AS lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM numbered GROUP BY file_name, batch_no
"""

LOG_SEQUENCE_FILE_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM weblog)
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) + 99 AS INTEGER) AS key, coalesce(line, '') AS value
FROM lines
"""

ERROR_LINES_SQL = """
SELECT DISTINCT file_name, line_no, line, (contains(line, '" 404 ') OR suffix(line, '" 404')) AS matched
FROM weblog
"""

LINE_LENGTH_COUNTS_SQL = """
SELECT CAST(length(line) AS INTEGER) AS length, count(*) AS lines FROM weblog GROUP BY 1
"""

DISTINCT_IPS_PER_DAY_EXACT_SQL = VALID_EVENTS_CTE + """
SELECT CAST(make_timestamp(epoch * 1000000) AS DATE) AS day, count(DISTINCT ip) AS ips FROM events GROUP BY 1
"""

IP_HITS_EXACT_SQL = VALID_EVENTS_CTE + """
SELECT ip, count(*) AS hits FROM events GROUP BY ip
"""

STATUS_COUNTS_PER_DAY_SQL = VALID_EVENTS_CTE + r"""
SELECT CAST(make_timestamp(epoch * 1000000) AS DATE) AS day,
       CAST(nullif(regexp_extract(line, '^[^\[]*\[[^\]]*\][^"]*"[^"]*" ([0-9]{3})([^0-9]|$)', 1), '') AS INTEGER) AS status,
       count(*) AS requests
FROM events GROUP BY 1, 2
"""

STATUS_SHARE_PER_HOUR_SQL = VALID_EVENTS_CTE + r"""
SELECT make_timestamp((epoch - epoch % 3600) * 1000000) AS hour, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) / count(*) AS share_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS share_5xx
FROM (SELECT epoch, TRY_CAST(regexp_extract(line, '^[^\[]*\[[^\]]*\][^"]*"[^"]*" ([0-9]{3})([^0-9]|$)', 1) AS INTEGER) AS status
      FROM events) WHERE status IS NOT NULL GROUP BY 1
"""

VISITOR_RETENTION_SQL = VALID_EVENTS_CTE + """,
seen AS (SELECT DISTINCT ip, CAST(date_trunc('week', make_timestamp(epoch * 1000000)) AS DATE) AS week FROM events),
cohorts AS (SELECT ip, min(week) AS cohort FROM seen GROUP BY ip),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort),
every AS (SELECT cohort, size, unnest(range((((SELECT max(week) FROM seen) - cohort) // 7 + 1)::BIGINT)) AS weeks_later FROM sizes),
back AS (SELECT cohort, (week - cohort) // 7 AS weeks_later, count(*) AS addresses
         FROM seen JOIN cohorts USING (ip) GROUP BY 1, 2)
SELECT cohort, weeks_later, coalesce(addresses, 0) AS addresses, size, coalesce(addresses, 0) / size AS share
FROM every LEFT JOIN back USING (cohort, weeks_later)
"""

IP_DAILY_HITS_SQL = VALID_EVENTS_CTE + """
SELECT ip, CAST(make_timestamp(epoch * 1000000) AS DATE) AS day, count(*) AS hits FROM events GROUP BY 1, 2
"""

TOP_PATHS_SQL = VALID_EVENTS_CTE + """,
paths AS (
  SELECT split_part(string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2], '?', 1) AS path
  FROM events WHERE regexp_matches(line, '^[^"]*"([^"]*)"')),
counted AS (SELECT path, count(*) AS requests FROM paths WHERE path IS NOT NULL GROUP BY path)
SELECT path, requests, CAST(rank() OVER (ORDER BY requests DESC) AS INTEGER) AS rank
FROM counted QUALIFY rank <= 20
"""

IP_SESSIONS_SQL = VALID_EVENTS_CTE + """,
gaps AS (SELECT ip, epoch, epoch - lag(epoch) OVER (PARTITION BY ip ORDER BY epoch) AS gap FROM events),
numbered AS (SELECT ip, epoch,
                    sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY ip ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
             FROM gaps)
SELECT ip, CAST(s AS BIGINT) AS session_no, make_timestamp(min(epoch) * 1000000) AS started,
       make_timestamp(max(epoch) * 1000000) AS ended, count(*) AS hits
FROM numbered GROUP BY ip, s
"""

LOG_AUDIT_SQL = """
WITH per_line AS (SELECT file_name, line_no, count(*) AS copies, max(strlen(line) + 1) AS bytes
                  FROM weblog GROUP BY file_name, line_no),
per_file AS (SELECT file_name, sum(copies) AS rows, count(*) AS lines, sum(bytes) AS bytes
             FROM per_line GROUP BY file_name)
SELECT split_part(file_name, '/', 1) AS folder, count(*) AS files, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(rows) - sum(lines) AS BIGINT) AS repeated,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM per_file GROUP BY 1
"""
