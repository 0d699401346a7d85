"""Validation of raw events: the reason a row cannot be stored, or NULL.

Reasons, first match wins:

* ``malformed`` - text input only: the line is not one JSON object, or a used
  field has the wrong kind (text where a number or list belongs, an integer
  beyond the signed 64-bit range).
* ``missing_id`` - no event id.
* ``bad_created_at`` - ``created_at`` missing, empty or not a date-time.
* ``out_of_range`` - a negative actor, repository or push id, or more commits
  than the unsigned 16-bit counter holds.

Defaults (actor 0 and so on) are valid values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.functions.time import archive_day
from activitylake.operators.flatten import flat_columns
from activitylake.schema import CORRUPT_COLUMN, MAX_COMMIT_AMOUNT, LINE_SCHEMA

REASONS = ("malformed", "missing_id", "bad_created_at", "out_of_range")


def reject_reason(malformed: Column | None = None) -> Column:
    """The reason expression over flat columns (``id``, ``created_at``, ...)."""
    out_of_range = (
        (F.col("actor_id") < 0)
        | (F.col("repo_id") < 0)
        | (F.col("push_id") < 0)
        | (F.col("commit_amount") > MAX_COMMIT_AMOUNT)
    )
    chain = F.when(F.col("id").isNull(), F.lit("missing_id"))
    if malformed is not None:
        chain = F.when(malformed, F.lit("malformed")).when(F.col("id").isNull(), F.lit("missing_id"))
    return (
        chain.when(F.col("created_at").isNull(), F.lit("bad_created_at"))
        .when(out_of_range, F.lit("out_of_range"))
        .otherwise(F.lit(None).cast("string"))
    )


def judge_events(raw: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Flat columns, ``load_date``, the reject ``reason`` and the ``keep`` columns.

    A single projection: the raw row is flattened once and the reason is
    computed from the flat values, so validation and loading agree by
    construction.
    """
    malformed = F.col("_malformed") if "_malformed" in raw.columns else None
    flat = raw.select(
        *flat_columns(raw.schema),
        archive_day(F.col("source_file")).alias("load_date"),
        *[F.col(c) for c in keep],
        *([malformed.alias("_malformed")] if malformed is not None else []),
    )
    judged = flat.withColumn("reason", reject_reason(F.col("_malformed") if malformed is not None else None))
    return judged.drop("_malformed") if malformed is not None else judged


def validate_events(raw: DataFrame) -> DataFrame:
    """One row per raw event: ``source_file``, ``id`` and ``reason`` (NULL if valid)."""
    return judge_events(raw).select("source_file", "id", "reason")


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parses raw archive text lines with the fixed flattening schema.

    Lines holding only white space are skipped. The result has the raw
    nested columns flattening reads, ``source_file``, ``line_no``, the raw
    ``line`` and ``_malformed``. ``from_json`` runs in permissive mode with a
    corrupt-record column, so one bad line never fails the job. Each line is
    read as the elements of a list, which must come out as one object, and a
    hash of the line behind the list must come out too: the parser would
    ignore text behind a complete object otherwise.
    """
    end = F.hex(F.xxhash64("line"))
    parsed = lines.where(F.col("line").rlike(r"\S")).select(
        "source_file",
        "line_no",
        "line",
        F.from_json(
            F.concat(F.lit('{"e":['), F.col("line"), F.lit('],"end":"'), end, F.lit('"}')),
            LINE_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"},
        ).alias("parsed"),
    )
    event = F.get("parsed.e", F.lit(0))
    single = F.col(f"parsed.{CORRUPT_COLUMN}").isNull() & (F.size("parsed.e") == 1) & event.isNotNull() & (F.col("parsed.end") == end)
    return parsed.select(
        "source_file",
        "line_no",
        "line",
        event["id"].alias("id"),
        event["type"].alias("type"),
        event["created_at"].alias("created_at"),
        event["actor"].alias("actor"),
        event["repo"].alias("repo"),
        event["payload"].alias("payload"),
        (~F.coalesce(single, F.lit(False))).alias("_malformed"),
    )


def judge_archive_lines(lines: DataFrame) -> DataFrame:
    """Flat columns, ``load_date``, ``reason``, ``source_file``, ``line_no`` and ``line``."""
    return judge_events(parse_archive_lines(lines), keep=("source_file", "line_no", "line"))


# Reference SQL (DuckDB dialect) over a table named gh_events, used by the
# tests to check ``validate_events``.
VALIDATE_EVENTS_SQL = r"""
SELECT source_file, id,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN NOT coalesce(regexp_matches(trim(created_at),
                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$'), false)
                 OR try_cast(trim(created_at) AS TIMESTAMPTZ) IS NULL THEN 'bad_created_at'
            WHEN coalesce(actor.id, 0) < 0 OR coalesce(repo.id, 0) < 0
                 OR coalesce(payload.push_id, 0) < 0
                 OR coalesce(len(payload.commits), 0) > 65535 THEN 'out_of_range'
       END AS reason
FROM gh_events
"""
