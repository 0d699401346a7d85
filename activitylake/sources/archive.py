"""Raw archive readers.

Archives arrive as hourly files of JSON lines named ``YYYY-MM-DD-H.json.gz``.
They can be read straight from storage (``scan_archive_day``,
``scan_archive_range``), or from a table that already holds one raw event per
row together with its ``source_file`` (``read_raw_events``). Either way the
result has the raw nested columns and ``source_file``, and the archive day is
chosen by file name, never by ``created_at``.

A gzip file cannot be split, so a JSON scan runs one task per file; hourly
files keep that parallel enough. Day selection on a raw table is a string
range on ``source_file``, which Parquet can push into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake.functions.time import archive_day
from activitylake.schema import RAW_EVENT_SCHEMA

DEFAULT_FILE_PATTERN = "{day}-*.json.gz"


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw nested events, read with the explicit raw schema."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def archive_days_filter(first: str | dt.date, last: str | dt.date) -> Column:
    """Rows whose ``source_file`` names a day from ``first`` to ``last``.

    The plain string bounds reach the Parquet scan as pushed filters; the
    exact day check then drops any name outside the pattern.
    """
    lo = _as_date(first)
    hi = _as_date(last)
    upper = (hi + dt.timedelta(days=1)).isoformat()
    sf = F.col("source_file")
    return (
        (sf >= F.lit(lo.isoformat()))
        & (sf < F.lit(upper))
        & archive_day(sf).between(F.lit(lo), F.lit(hi))
    )


def select_archive_days(raw: DataFrame, first: str | dt.date, last: str | dt.date | None = None) -> DataFrame:
    """The raw rows of the archive days ``first`` .. ``last`` (inclusive)."""
    return raw.where(archive_days_filter(first, last if last is not None else first))


def _json_schema() -> T.StructType:
    return T.StructType([f for f in RAW_EVENT_SCHEMA.fields if f.name != "source_file"])


# Layout where each hourly file's lines sit in a folder named after the file.
PARTITIONED_FILE_PATTERN = "source_file={day}-*.json.gz"


def _scan_json(spark: SparkSession, paths: list[str], root: str | None = None) -> DataFrame:
    if root is not None:
        return spark.read.schema(RAW_EVENT_SCHEMA).option("basePath", root).json(paths)
    df = spark.read.schema(_json_schema()).json(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def scan_archive_day(
    spark: SparkSession,
    root: str,
    day: str | dt.date,
    pattern: str = DEFAULT_FILE_PATTERN,
    partitioned: bool = False,
) -> DataFrame:
    """All hourly files of one archive day under ``root``.

    With ``partitioned`` the lines of each hourly file sit in a folder
    ``source_file=<file name>`` and the name comes from the folder.
    A day without files raises Spark's ``PATH_NOT_FOUND`` when the plan is
    analysed, so a load of a missing day fails before anything is written.
    """
    d = _as_date(day).isoformat()
    base = root.rstrip("/")
    if partitioned:
        return _scan_json(spark, [f"{base}/{PARTITIONED_FILE_PATTERN.format(day=d)}"], root=base)
    return _scan_json(spark, [f"{base}/{pattern.format(day=d)}"])


def scan_archive_range(
    spark: SparkSession,
    root: str,
    first: str | dt.date,
    last: str | dt.date,
    pattern: str = DEFAULT_FILE_PATTERN,
    partitioned: bool = False,
) -> DataFrame:
    """One read over every archive day of an inclusive range under ``root``.

    The days form one brace glob, listed once; days without files simply
    match nothing and are skipped (``day_coverage`` reports them). A range
    without any file raises ``PATH_NOT_FOUND``.
    """
    lo, hi = _as_date(first), _as_date(last)
    days = [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]
    alternatives = "{" + ",".join(days) + "}"
    base = root.rstrip("/")
    if partitioned:
        return _scan_json(spark, [f"{base}/{PARTITIONED_FILE_PATTERN.format(day=alternatives)}"], root=base)
    return _scan_json(spark, [f"{base}/{pattern.format(day=alternatives)}"])


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw archive text: ``source_file``, ``line_no`` and ``line``."""
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(path)
