"""Flattening of raw nested events into the eight flat columns.

One ``select`` of column expressions: nested fields are read with struct
access (a NULL parent gives NULL), then defaults replace what is missing.
The row count never changes, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake.functions.events import commit_count, id_or_zero, text_or_empty
from activitylake.functions.time import archive_day, event_date, event_month, parse_event_time
from activitylake.schema import FLAT_COLUMNS


def commits_column(raw_schema: T.StructType | None = None) -> Column:
    """The commit list, reduced to one small field per entry when entries are objects.

    Only the length of the list is used. Selecting a single leaf (the first
    field, the commit hash) keeps one entry per commit, null entries
    included, and lets Parquet's nested column pruning skip the commit
    messages, which can be kilobytes each.
    """
    commits = F.col("payload.commits")
    if raw_schema is None or "payload" not in raw_schema.fieldNames():
        return commits
    payload = raw_schema["payload"].dataType
    if not isinstance(payload, T.StructType) or "commits" not in payload.fieldNames():
        return commits
    element = payload["commits"].dataType
    if isinstance(element, T.ArrayType) and isinstance(element.elementType, T.StructType):
        return commits.getField(element.elementType.fields[0].name)
    return commits


def flat_columns(raw_schema: T.StructType | None = None) -> list[Column]:
    """The flat columns as expressions over the raw nested columns."""
    return [
        F.col("id").alias("id"),
        parse_event_time(F.col("created_at")).alias("created_at"),
        text_or_empty(F.col("type")).alias("type"),
        id_or_zero(F.col("actor.id")).alias("actor_id"),
        id_or_zero(F.col("repo.id")).alias("repo_id"),
        text_or_empty(F.col("payload.ref_type")).alias("ref_type"),
        id_or_zero(F.col("payload.push_id")).alias("push_id"),
        commit_count(commits_column(raw_schema)).alias("commit_amount"),
    ]


def extract_nested_fields(raw: DataFrame) -> DataFrame:
    """The nested values flattening reads, without defaults.

    Struct access tolerates an absent parent: a missing ``actor`` gives a
    NULL ``actor_id`` rather than an error. ``commit_entries`` is the length
    of ``payload.commits`` (NULL when the list is missing).
    """
    return raw.select(
        "source_file",
        "id",
        "type",
        "created_at",
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("payload.ref_type").alias("ref_type"),
        F.col("payload.push_id").alias("push_id"),
        F.array_size(commits_column(raw.schema)).cast("int").alias("commit_entries"),
    )


def fill_defaults(extracted: DataFrame) -> DataFrame:
    """Replaces missing ids by 0, texts by '' and commit counts by 0."""
    return extracted.select(
        "source_file",
        "id",
        text_or_empty(F.col("type")).alias("type"),
        "created_at",
        id_or_zero(F.col("actor_id")).alias("actor_id"),
        id_or_zero(F.col("repo_id")).alias("repo_id"),
        text_or_empty(F.col("ref_type")).alias("ref_type"),
        id_or_zero(F.col("push_id")).alias("push_id"),
        F.coalesce(F.col("commit_entries"), F.lit(0)).cast("int").alias("commit_amount"),
    )


def flatten_events(raw: DataFrame) -> DataFrame:
    """One flat row per raw event, with ``load_date`` from its ``source_file``.

    ``created_at`` is NULL when the text is not an ISO-8601 date-time; every
    other column has a default. Out-of-range values pass unchanged, leaving
    their judgement to validation.
    """
    return raw.select(*flat_columns(raw.schema), archive_day(F.col("source_file")).alias("load_date"))


def with_details(raw: DataFrame) -> DataFrame:
    """Raw events with the columns that only an extended table holds, taken as they are."""
    return raw.withColumns({"commit_total": F.col("payload.size"), "org_id": F.col("org.id")})


def with_partition_columns(flat: DataFrame) -> DataFrame:
    """Adds ``event_month`` and ``event_date`` (UTC) derived from ``created_at``."""
    return flat.withColumn("event_month", event_month(F.col("created_at"))).withColumn(
        "event_date", event_date(F.col("created_at"))
    )


def stored_rows(flat: DataFrame) -> DataFrame:
    """Flat rows in stored-table column order, partition columns last."""
    if "event_month" not in flat.columns or "event_date" not in flat.columns:
        flat = with_partition_columns(flat)
    return flat.select(*FLAT_COLUMNS, "event_month", "event_date", "load_date")


# Reference SQL (DuckDB dialect) over a table named gh_events, used by the
# tests to check the extraction, the defaults and ``flatten_events``.
EXTRACT_NESTED_FIELDS_SQL = """
SELECT source_file, id, type, created_at, actor.id AS actor_id, repo.id AS repo_id,
       payload.ref_type AS ref_type, payload.push_id AS push_id,
       CAST(len(payload.commits) AS INTEGER) AS commit_entries
FROM gh_events
"""

FILL_DEFAULTS_SQL = """
SELECT source_file, id, coalesce(type, '') AS type, created_at, coalesce(actor.id, 0) AS actor_id,
       coalesce(repo.id, 0) AS repo_id, coalesce(payload.ref_type, '') AS ref_type,
       coalesce(payload.push_id, 0) AS push_id, CAST(coalesce(len(payload.commits), 0) AS INTEGER) AS commit_amount
FROM gh_events
"""

FLATTEN_EVENTS_SQL = r"""
SELECT id,
       CASE WHEN regexp_matches(trim(created_at),
                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
            THEN date_trunc('second', try_cast(trim(created_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
       END AS created_at,
       coalesce(type, '') AS type,
       coalesce(actor.id, 0) AS actor_id,
       coalesce(repo.id, 0) AS repo_id,
       coalesce(payload.ref_type, '') AS ref_type,
       coalesce(payload.push_id, 0) AS push_id,
       CAST(coalesce(len(payload.commits), 0) AS INTEGER) AS commit_amount,
       CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-\d{1,2}\.json\.gz$', 1) AS DATE) AS load_date
FROM gh_events
"""
