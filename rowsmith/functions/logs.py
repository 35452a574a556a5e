"""Column expressions for web server access-log lines (Common Log Format).

A line looks like::

    <ip> - <user> [dd/Mon/yyyy:HH:mm:ss +hhmm] "<method> <path> HTTP/1.1" <status> <bytes>

Everything here is a built-in Spark expression, so parsing stays inside whole-stage
code generation.  Instants are carried as epoch seconds (``bigint``): derived days and
hours are computed from them arithmetically, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in access-log timestamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Timestamp right after the first '[': dd/Mon/yyyy:HH:mm:ss, one space, a signed hhmm offset.
STAMP_PATTERN = r"^[^\[]*\[(\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})"

# Three-digit status right after the quoted request that follows the timestamp.
STATUS_PATTERN = r"^[^\[]*\[[^\]]*\][^\"]*\"[^\"]*\" ([0-9]{3})(?:[^0-9]|$)"

# Text inside the first pair of double quotes: the request line.
REQUEST_PATTERN = r"^[^\"]*\"([^\"]*)\""


def client_address(line: Column) -> Column:
    """Text before the first space; the whole line when it has no space."""
    return F.substring_index(line, " ", 1)


def log_stamp(line: Column) -> Column:
    """The bracketed timestamp text ``dd/Mon/yyyy:HH:mm:ss +hhmm``, or '' when absent."""
    return F.regexp_extract(line, STAMP_PATTERN, 1)


def stamp_epoch_seconds(stamp: Column) -> Column:
    """Epoch seconds of a timestamp text from ``log_stamp`` (local time minus its offset).

    Null for '' and for dates or times that do not exist (31/Nov, 29/Feb of a common
    year, hour 24, second 60, year 0) or offsets beyond 18 hours.  The text has fixed
    positions, so its parts are cut by position and the instant is plain integer
    arithmetic (days since the epoch from the first of the month, plus the day, the
    time of day, minus the offset): no per-row parser, and no dependence on the
    session's time zone or default timestamp type.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(stamp, pos, n).try_cast("int")

    year, day = part(8, 4), part(1, 2)
    hour, minute, second = part(13, 2), part(16, 2), part(19, 2)
    off_h, off_m = part(23, 2), part(25, 2)
    month = ((F.instr(F.lit("".join(MONTHS)), F.substring(stamp, 4, 3)) + 2) / 3).cast("int")
    first = F.make_date(year, month, F.lit(1))
    ok = ((stamp != "") & (year >= 1) & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
          & (hour < 24) & (minute < 60) & (second < 60)
          & (off_m < 60) & ((off_h < 18) | ((off_h == 18) & (off_m == 0))))
    sign = F.when(F.substring(stamp, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    days = F.unix_date(first).cast("long") + day - 1
    seconds = days * 86400 + hour * 3600 + minute * 60 + second - sign * (off_h * 3600 + off_m * 60)
    return F.when(ok, seconds.cast("long"))


def log_epoch_seconds(line: Column) -> Column:
    """Epoch seconds of a log line's bracketed timestamp; null when it does not parse.

    In a projection with other columns prefer ``log_stamp`` in one select and
    ``stamp_epoch_seconds`` in the next, so the pattern is matched once per line.
    """
    return stamp_epoch_seconds(log_stamp(line))


def status_code(line: Column) -> Column:
    """HTTP status after the quoted request, as an int; null when absent."""
    text = F.regexp_extract(line, STATUS_PATTERN, 1)
    return F.when(text != "", text.cast("int"))


def request_path(line: Column) -> Column:
    """Second word of the first quoted part, cut at the first '?'; null when absent."""
    request = F.regexp_extract(line, REQUEST_PATTERN, 1)
    has_quotes = line.rlike(REQUEST_PATTERN)
    word = F.get(F.split(request, " "), 1)
    return F.when(has_quotes, F.substring_index(word, "?", 1))


def instant(epoch: Column) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(epoch)


def utc_day(epoch: Column) -> Column:
    """Calendar date in UTC of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / 86400).cast("int"))


def utc_hour_epoch(epoch: Column) -> Column:
    """Epoch seconds truncated to the UTC hour."""
    return epoch - F.pmod(epoch, F.lit(3600))


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant as UTC wall-clock text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)
