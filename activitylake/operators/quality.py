"""Data-quality and load-health reports over raw archives and the event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake.functions.time import (
    archive_day,
    archive_hour,
    day_start_seconds,
    event_date,
    event_month,
    month_key,
)
from activitylake.operators.validate import judge_archive_lines, judge_events
from activitylake.sources.archive import select_archive_days

BOT_SUFFIX = "[bot]"


def late_event_report(raw: DataFrame) -> DataFrame:
    """Per archive day: valid rows, rows from earlier or later days or another month, worst lag."""
    valid = judge_events(raw).where(F.col("reason").isNull())
    d = event_date(F.col("created_at"))
    lag = day_start_seconds(F.col("load_date")) - F.unix_seconds("created_at")
    return valid.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d < F.col("load_date"), F.lit(1))).alias("late_rows"),
        F.count(F.when(d > F.col("load_date"), F.lit(1))).alias("early_rows"),
        F.count(
            F.when(event_month(F.col("created_at")) != month_key(F.col("load_date")), F.lit(1))
        ).alias("other_month_rows"),
        F.max(F.when(d < F.col("load_date"), lag)).cast("bigint").alias("max_lag_seconds"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct load days, and whether all copies are equal.

    Ids are counted first, so that only rows of repeated ids are compared.
    """
    repeated = events.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    rows = events.join(repeated, "id", "left_semi").groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count_distinct("load_date").alias("load_days"),
        (F.count(F.lit(1)) == 1).alias("identical"),
    )


def bot_activity_share(raw: DataFrame) -> DataFrame:
    """Share of each day's valid events sent by accounts whose login ends in ``[bot]``."""
    valid = judge_events(raw, keep=("source_file", "actor")).where(F.col("reason").isNull())
    bot = F.coalesce(F.col("actor.login").endswith(BOT_SUFFIX), F.lit(False))
    return (
        valid.groupBy(event_date(F.col("created_at")).alias("events_date"))
        .agg(F.count(F.lit(1)).alias("all_events"), F.count(F.when(bot, F.lit(1))).alias("bot_events"))
        .withColumn("bot_share", F.col("bot_events") / F.col("all_events"))
    )


def org_activity_daily(raw: DataFrame) -> DataFrame:
    """Per owning organization and UTC day: valid events, distinct actors and repositories, pushes, commits.

    Reads the raw ``org`` field, which the flat table does not keep; events
    without an organization are left out.
    """
    valid = judge_events(raw, keep=("source_file", "org")).where(
        F.col("reason").isNull() & F.col("org.id").isNotNull()
    )
    push = F.col("type") == "PushEvent"
    return valid.groupBy(F.col("org.id").alias("org_id"), event_date(F.col("created_at")).alias("events_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_id").alias("actors"),
        F.count_distinct("repo_id").alias("repos"),
        F.count(F.when(push, F.lit(1))).alias("pushes"),
        F.coalesce(F.sum(F.when(push, F.col("commit_amount"))), F.lit(0)).cast("bigint").alias("commits"),
    )


def _day_spine(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    lo = dt.date.fromisoformat(str(first))
    hi = dt.date.fromisoformat(str(last))
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("load_date"))


def day_coverage(
    events: DataFrame, first: str | dt.date = "2024-02-01", last: str | dt.date = "2024-03-31"
) -> DataFrame:
    """Each day of a range with its stored row count by ``load_date`` and a loaded flag.

    The range filter sits on ``load_date``, a partition column of the stored
    table, so only the range's folders are listed and read.
    """
    spark = events.sparkSession
    lo = dt.date.fromisoformat(str(first))
    hi = dt.date.fromisoformat(str(last))
    counts = (
        events.where(F.col("load_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    spine = _day_spine(spark, lo, hi)
    return spine.join(counts, "load_date", "left").select(
        "load_date",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        (F.coalesce("event_count", F.lit(0)) > 0).alias("is_loaded"),
    )


def archive_file_coverage(
    raw: DataFrame, first: str | dt.date = "2024-03-01", last: str | dt.date = "2024-03-28"
) -> DataFrame:
    """Per day of a range: hourly files present, the missing hours, rows, and completeness."""
    spark = raw.sparkSession
    lo = dt.date.fromisoformat(str(first))
    hi = dt.date.fromisoformat(str(last))
    files = select_archive_days(raw, lo, hi).select(
        archive_day(F.col("source_file")).alias("load_date"), archive_hour(F.col("source_file")).alias("hour")
    ).where(F.col("load_date").between(F.lit(lo), F.lit(hi)))
    per_hour = files.groupBy("load_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy("load_date").agg(
        F.collect_set(F.when(F.col("hour").between(0, 23), F.col("hour"))).alias("hours"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    spine = _day_spine(spark, lo, hi)
    hours = F.coalesce(F.col("hours"), F.array().cast("array<int>"))
    return spine.join(per_day, "load_date", "left").select(
        "load_date",
        F.size(hours).cast("int").alias("files"),
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)), hours)).alias("missing_hours"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.size(hours) == 24).alias("complete"),
    )


def reject_reason_counts(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected rows per archive day, input kind (``nested`` or ``text``) and reason."""
    nested = judge_events(raw).select("load_date", F.lit("nested").alias("source"), "reason")
    text = judge_archive_lines(lines).select("load_date", F.lit("text").alias("source"), "reason")
    return (
        nested.unionByName(text)
        .where(F.col("reason").isNotNull())
        .groupBy("load_date", "source", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def load_readiness(runs: DataFrame, events: DataFrame, job_name: str = "events_daily_load") -> DataFrame:
    """Per archive day with a load attempt: attempts, final state, stored rows and readiness."""
    attempts = (
        runs.where(F.col("job_name") == job_name)
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("state", F.struct("try_number", "run_id")).alias("final_state"),
        )
    )
    stored = events.groupBy("load_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = attempts.join(stored, "load_date", "left").withColumn(
        "stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "load_date",
        "attempts",
        "final_state",
        "stored_rows",
        ((F.col("final_state") == "success") & (F.col("stored_rows") > 0)).alias("ready"),
    )


# Reference SQL (DuckDB dialect) over the tables under their own names, used by
# the tests to check the reports above.

_RAW_FLAT = r"""
SELECT source_file, id, actor, coalesce(type, '') AS type, org.id AS org_id,
       CASE WHEN regexp_matches(trim(created_at),
                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
            THEN date_trunc('second', try_cast(trim(created_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
       END AS ts,
       coalesce(actor.id, 0) AS actor_id, coalesce(repo.id, 0) AS repo_id,
       coalesce(payload.push_id, 0) AS push_id, coalesce(len(payload.commits), 0) AS commit_amount,
       CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-\d{1,2}\.json\.gz$', 1) AS DATE) AS load_date
FROM gh_events
"""

_VALID = f"""
SELECT * FROM ({_RAW_FLAT}) AS f
WHERE id IS NOT NULL AND ts IS NOT NULL AND actor_id >= 0 AND repo_id >= 0 AND push_id >= 0
  AND commit_amount <= 65535
"""

ORG_ACTIVITY_DAILY_SQL = f"""
SELECT org_id, CAST(ts AS DATE) AS events_date, count(*) AS events,
       count(DISTINCT actor_id) AS actors, count(DISTINCT repo_id) AS repos,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(commit_amount) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits
FROM ({_VALID}) AS v
WHERE org_id IS NOT NULL
GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ts AS DATE) < load_date) AS late_rows,
       count(*) FILTER (WHERE CAST(ts AS DATE) > load_date) AS early_rows,
       count(*) FILTER (WHERE year(ts) * 100 + month(ts) <> year(load_date) * 100 + month(load_date)) AS other_month_rows,
       CAST(max(epoch(CAST(load_date AS TIMESTAMP)) - epoch(ts)) FILTER (WHERE CAST(ts AS DATE) < load_date) AS BIGINT)
         AS max_lag_seconds
FROM ({_VALID}) AS v GROUP BY load_date
"""

BOT_ACTIVITY_SHARE_SQL = f"""
SELECT CAST(ts AS DATE) AS events_date, count(*) AS all_events,
       count(*) FILTER (WHERE coalesce(ends_with(actor.login, '[bot]'), false)) AS bot_events,
       (count(*) FILTER (WHERE coalesce(ends_with(actor.login, '[bot]'), false))) / count(*) AS bot_share
FROM ({_VALID}) AS v GROUP BY 1
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT load_date) AS load_days,
       count(DISTINCT (created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount, load_date)) = 1
         AS identical
FROM archive_events GROUP BY id HAVING count(*) > 1
"""

DAY_COVERAGE_SQL = """
WITH spine AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE)
               AS load_date),
c AS (SELECT load_date, count(*) AS n FROM archive_events GROUP BY 1)
SELECT s.load_date, coalesce(c.n, 0) AS event_count, coalesce(c.n, 0) > 0 AS is_loaded
FROM spine s LEFT JOIN c USING (load_date)
"""

ARCHIVE_FILE_COVERAGE_SQL = r"""
WITH spine AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY)) AS DATE)
               AS load_date),
f AS (SELECT CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$', 1) AS DATE) AS load_date,
             CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$', 2) AS INTEGER) AS hour
      FROM gh_events),
d AS (SELECT load_date, count(DISTINCT hour) AS files, list(DISTINCT hour) AS hours, count(*) AS n
      FROM f GROUP BY 1)
SELECT s.load_date, CAST(coalesce(d.files, 0) AS INTEGER) AS files,
       list_sort(list_filter(range(0, 24), lambda h: NOT list_contains(coalesce(d.hours, []), h))) AS missing_hours,
       coalesce(d.n, 0) AS rows, coalesce(d.files, 0) = 24 AS complete
FROM spine s LEFT JOIN d USING (load_date)
"""

LOAD_READINESS_SQL = """
WITH r AS (
  SELECT load_date, count(*) AS attempts,
         arg_max(state, struct_pack(t := try_number, r := run_id)) AS final_state
  FROM import_runs WHERE job_name = 'events_daily_load' GROUP BY 1
), s AS (SELECT load_date, count(*) AS n FROM archive_events GROUP BY 1)
SELECT r.load_date, r.attempts, r.final_state, coalesce(s.n, 0) AS stored_rows,
       r.final_state = 'success' AND coalesce(s.n, 0) > 0 AS ready
FROM r LEFT JOIN s USING (load_date)
"""
