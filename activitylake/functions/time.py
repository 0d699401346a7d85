"""Time expressions: ISO-8601 parsing, UTC dates and months, archive file times.

All of them are built-in Catalyst expressions, so they stay inside
whole-stage code generation. Dates, months, hours and week starts are
computed from epoch seconds, so they are UTC whatever the session time zone;
only text without a zone is read in the session zone, which
``activitylake.session.ensure_utc`` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T', hours and minutes, optional seconds with
# an optional fraction, and an optional zone ('Z', +hh, +hhmm or +hh:mm).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Spark's cast needs seconds; a minute-precision time gets ":00" inserted.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?![:\d])"

# Hourly archive files are named YYYY-MM-DD-H.json.gz, the hour unpadded.
ARCHIVE_FILE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def parse_event_time(text: Column) -> Column:
    """The instant an ISO-8601 text denotes, offset applied, whole seconds.

    The fraction of a second is truncated. Missing, empty or non date-time
    text gives NULL instead of an error (ANSI mode makes a plain cast throw).
    """
    trimmed = F.trim(text)
    with_seconds = F.regexp_replace(trimmed, _NO_SECONDS, "$1:00")
    parsed = F.date_trunc("second", with_seconds.try_cast("timestamp"))
    return F.when(trimmed.rlike(ISO_DATE_TIME), parsed)


SECONDS_PER_DAY = 86400


def event_date(ts: Column) -> Column:
    """UTC calendar date of an event time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def month_key(day: Column) -> Column:
    """Month key year*100+month of a date, for example 202403."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def event_month(ts: Column) -> Column:
    """Month key year*100+month of an event time in UTC, for example 202403."""
    return month_key(event_date(ts))


def event_hour(ts: Column) -> Column:
    """Hour 0-23 of an event time in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before a date (weeks start on Monday)."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def day_start_seconds(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def archive_day(source_file: Column) -> Column:
    """The archive day named in an hourly file name."""
    return F.regexp_extract(source_file, ARCHIVE_FILE_NAME, 1).try_cast("date")


def archive_hour(source_file: Column) -> Column:
    """The hour 0-23 named in an hourly file name."""
    return F.regexp_extract(source_file, ARCHIVE_FILE_NAME, 2).try_cast("int")


def archive_hour_start(source_file: Column) -> Column:
    """Start of the UTC hour an archive file covers."""
    return F.timestamp_seconds(day_start_seconds(archive_day(source_file)) + archive_hour(source_file) * 3600)
