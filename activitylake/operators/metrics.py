"""The four metric views, the dashboard series and their close relatives.

Each metric is a ``DataFrame -> DataFrame`` function over the flat event
table (stored or freshly flattened). Grouping runs as partial aggregation
before the shuffle, so a hot actor or repository is pre-combined on every
map task and never gathered row by row into one task. ``events_date`` is the
UTC date of ``created_at``; when the input carries the stored ``event_date``
partition column it is used instead, so that date filters prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from activitylake.functions.time import event_date
from activitylake.operators.ranking import global_rank

PUSH = "PushEvent"
CREATE = "CreateEvent"


def events_date(df: DataFrame) -> Column:
    """The UTC date of each event, from the partition column when present."""
    if "event_date" in df.columns:
        return F.col("event_date")
    return event_date(F.col("created_at"))


def is_push() -> Column:
    return F.col("type") == F.lit(PUSH)


def is_repo_creation() -> Column:
    return (F.col("type") == F.lit(CREATE)) & (F.col("ref_type") == F.lit("repository"))


def filter_push_events(events: DataFrame) -> DataFrame:
    """Rows of type exactly 'PushEvent' (case-sensitive)."""
    return events.where(is_push())


def filter_repo_creations(events: DataFrame) -> DataFrame:
    """Rows creating a repository: type 'CreateEvent' and ref_type 'repository'."""
    return events.where(is_repo_creation())


def count_by_actor(events: DataFrame, name: str = "events") -> DataFrame:
    """Rows per actor."""
    return events.groupBy("actor_id").agg(F.count(F.lit(1)).alias(name))


def distinct_actors_by_repo(events: DataFrame, name: str = "count_distinct_actors") -> DataFrame:
    """Exact distinct actors per repository (never the approximate count, as thresholds follow)."""
    return events.groupBy("repo_id").agg(F.count_distinct("actor_id").alias(name))


def having_threshold(groups: DataFrame, column: str, op: str, n: int) -> DataFrame:
    """Keeps groups whose aggregate ``column`` is strictly above (``>``) or below (``<``) ``n``."""
    if op == ">":
        return groups.where(F.col(column) > n)
    if op == "<":
        return groups.where(F.col(column) < n)
    raise ValueError(f"unsupported comparison {op!r}; use '>' or '<'")


def daily_commit_sums(events: DataFrame) -> DataFrame:
    """``(events_date, actor_id, daily_commits)``: commits per actor and day."""
    return events.groupBy(events_date(events).alias("events_date"), "actor_id").agg(
        F.sum("commit_amount").cast("bigint").alias("daily_commits")
    )


def devs_own_more_than_one_repo(events: DataFrame, n: int = 1) -> DataFrame:
    """Actors with more than ``n`` repository-creation events over all time.

    Creation events are counted, not distinct repositories: a repeated row
    or repository counts again.
    """
    return (
        events.where(is_repo_creation())
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("repo_created_count"))
        .where(F.col("repo_created_count") > n)
    )


def devs_more_than_one_commit_daily(events: DataFrame, n: int = 1, ordered: bool = True) -> DataFrame:
    """Actor-days with more than ``n`` pushed commits.

    Sorted by actor, commit count and date; the date breaks ties so the
    order is total.
    """
    out = daily_commit_sums(events.where(is_push())).where(F.col("daily_commits") > n)
    out = out.select("events_date", "actor_id", "daily_commits")
    if ordered:
        out = out.orderBy("actor_id", "daily_commits", "events_date")
    return out


def devs_less_than_one_commit_daily(events: DataFrame) -> DataFrame:
    """Actor-days with rows of any type but no commits (``daily_commits`` 0)."""
    return (
        daily_commit_sums(events)
        .where(F.col("daily_commits") < 1)
        .select("events_date", "actor_id", "daily_commits")
    )


def repo_more_than_ten_members(events: DataFrame, n: int = 10) -> DataFrame:
    """Repositories with more than ``n`` distinct pushers, empty pushes included.

    The exact distinct count is planned as two partial aggregations, first on
    ``(repo_id, actor_id)``, so duplicates collapse before the shuffle.
    """
    return (
        events.where(is_push())
        .groupBy("repo_id")
        .agg(F.count_distinct("actor_id").alias("count_distinct_actors"))
        .where(F.col("count_distinct_actors") > n)
    )


def zero_commit_devs_per_day(events: DataFrame) -> DataFrame:
    """The dashboard series: zero-commit actors per day; no row for a day without any."""
    return (
        devs_less_than_one_commit_daily(events)
        .groupBy("events_date")
        .agg(F.count("actor_id").alias("dev_number"))
        .select("dev_number", "events_date")
    )


def sort_by_actor_commits(events: DataFrame, n: int = 1) -> DataFrame:
    """The committer-days metric with its order as a 1-based ``rank``.

    The rank comes from a range-partitioned sort (``global_rank``), not from
    an unpartitioned window that would pull every row into one task.
    """
    base = devs_more_than_one_commit_daily(events, n=n, ordered=False)
    ranked = global_rank(base, [F.col("actor_id"), F.col("daily_commits"), F.col("events_date")])
    return ranked.select("events_date", "actor_id", "daily_commits", "rank")


def daily_commits_in_range(
    events: DataFrame,
    first: str | dt.date = "2024-02-05",
    last: str | dt.date = "2024-02-18",
    n: int = 1,
) -> DataFrame:
    """Committer-days of a date window only, as a dashboard reads them.

    The window filter sits on the grouping key, so Catalyst pushes it below
    the aggregation (and into the scan as a partition filter on a stored
    table) without changing any day's sum. The same window over
    ``created_at`` lets a Parquet scan skip row groups.
    """
    lo = dt.date.fromisoformat(str(first))
    hi = dt.date.fromisoformat(str(last))
    d = events_date(events)
    start, end = (
        F.timestamp_seconds(F.lit(int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp())))
        for day in (lo, hi + dt.timedelta(days=1))
    )
    windowed = events.where(d.between(F.lit(lo), F.lit(hi)) & (F.col("created_at") >= start) & (F.col("created_at") < end))
    return devs_more_than_one_commit_daily(windowed, n=n)


def zero_commit_share_daily(events: DataFrame) -> DataFrame:
    """Per day: active actors, zero-commit actors and their share.

    One aggregation over actor-days gives both counts, so the table is read
    and shuffled once.
    """
    per_actor = daily_commit_sums(events)
    return (
        per_actor.groupBy("events_date")
        .agg(
            F.count(F.lit(1)).alias("active_actors"),
            F.count(F.when(F.col("daily_commits") < 1, F.lit(1))).alias("zero_commit_actors"),
        )
        .select(
            "events_date",
            "active_actors",
            "zero_commit_actors",
            (F.col("zero_commit_actors") / F.col("active_actors")).alias("share"),
        )
    )


def devs_created_distinct_repos(events: DataFrame, n: int = 1) -> DataFrame:
    """Actors who created more than ``n`` distinct repositories."""
    return (
        events.where(is_repo_creation())
        .groupBy("actor_id")
        .agg(
            F.count_distinct("repo_id").alias("distinct_repos"),
            F.count(F.lit(1)).alias("creations"),
        )
        .where(F.col("distinct_repos") > n)
    )


def metrics_invariant_check(events: DataFrame) -> DataFrame:
    """One row checking the metric laws over the table.

    The per actor-day sums are computed once, over all rows and over pushes
    only, so both committer metrics come from one aggregation: an actor-day
    is in both when its push commits exceed 1 while its commits over all
    rows stay below 1. ``m5_total`` is computed from the dashboard series
    itself and enters as a scalar subquery.
    """
    d = events_date(events).alias("events_date")
    per_day = events.groupBy(d, "actor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("commit_amount").cast("bigint").alias("all_commits"),
        F.sum(F.when(is_push(), F.col("commit_amount"))).cast("bigint").alias("push_commits"),
        F.count(F.when(is_push(), F.lit(1))).alias("pushes"),
    )
    summary = per_day.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("table_rows"),
        F.count(F.when(F.col("all_commits") < 1, F.lit(1))).alias("m3_rows"),
        F.count(
            F.when((F.col("all_commits") < 1) & (F.col("pushes") > 0) & (F.col("push_commits") > 1), F.lit(1))
        ).alias("m2_m3_overlap"),
    )
    m5_total = zero_commit_devs_per_day(events).agg(F.coalesce(F.sum("dev_number"), F.lit(0))).scalar()
    return summary.select(
        "table_rows",
        "m2_m3_overlap",
        "m3_rows",
        m5_total.cast("bigint").alias("m5_total"),
        ((F.col("m2_m3_overlap") == 0) & (m5_total == F.col("m3_rows"))).alias("ok"),
    )


# Reference SQL (DuckDB dialect) over a table named archive_events, used by the
# tests to check the DataFrame plans above.

_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"

DEVS_OWN_MORE_THAN_ONE_REPO_SQL = """
SELECT actor_id, count(*) AS repo_created_count
FROM archive_events
WHERE type = 'CreateEvent' AND ref_type = 'repository'
GROUP BY actor_id
HAVING count(*) > 1
"""

DEVS_MORE_THAN_ONE_COMMIT_DAILY_SQL = f"""
SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
FROM archive_events
WHERE type = 'PushEvent'
GROUP BY 1, 2
HAVING sum(commit_amount) > 1
ORDER BY actor_id, daily_commits, events_date
"""

DEVS_LESS_THAN_ONE_COMMIT_DAILY_SQL = f"""
SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
FROM archive_events
GROUP BY 1, 2
HAVING sum(commit_amount) < 1
"""

REPO_MORE_THAN_TEN_MEMBERS_SQL = """
SELECT repo_id, count(DISTINCT actor_id) AS count_distinct_actors
FROM archive_events
WHERE type = 'PushEvent'
GROUP BY repo_id
HAVING count(DISTINCT actor_id) > 10
"""

ZERO_COMMIT_DEVS_PER_DAY_SQL = f"""
SELECT count(*) AS dev_number, events_date
FROM (
  SELECT {_DAY} AS events_date, actor_id
  FROM archive_events
  GROUP BY 1, 2
  HAVING sum(commit_amount) < 1
) AS zero_commit_days
GROUP BY events_date
"""

SORT_BY_ACTOR_COMMITS_SQL = f"""
SELECT events_date, actor_id, daily_commits,
       row_number() OVER (ORDER BY actor_id, daily_commits, events_date) AS rank
FROM (
  SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
  FROM archive_events
  WHERE type = 'PushEvent'
  GROUP BY 1, 2
  HAVING sum(commit_amount) > 1
) AS committer_days
"""

METRICS_INVARIANT_CHECK_SQL = f"""
WITH all_days AS (
  SELECT {_DAY} AS events_date, actor_id, sum(commit_amount) AS s
  FROM archive_events GROUP BY 1, 2
), push_days AS (
  SELECT {_DAY} AS events_date, actor_id, sum(commit_amount) AS s
  FROM archive_events WHERE type = 'PushEvent' GROUP BY 1, 2
), m2 AS (SELECT * FROM push_days WHERE s > 1),
m3 AS (SELECT * FROM all_days WHERE s < 1),
m5 AS (SELECT events_date, count(*) AS dev_number FROM m3 GROUP BY 1)
SELECT (SELECT count(*) FROM archive_events) AS table_rows,
       (SELECT count(*) FROM m2 JOIN m3 USING (events_date, actor_id)) AS m2_m3_overlap,
       (SELECT count(*) FROM m3) AS m3_rows,
       (SELECT CAST(coalesce(sum(dev_number), 0) AS BIGINT) FROM m5) AS m5_total,
       (SELECT count(*) FROM m2 JOIN m3 USING (events_date, actor_id)) = 0
         AND (SELECT coalesce(sum(dev_number), 0) FROM m5) = (SELECT count(*) FROM m3) AS ok
"""

DAILY_COMMITS_IN_RANGE_SQL = f"""
SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
FROM archive_events
WHERE type = 'PushEvent'
  AND {_DAY} BETWEEN DATE '2024-02-05' AND DATE '2024-02-18'
GROUP BY 1, 2
HAVING sum(commit_amount) > 1
"""

ZERO_COMMIT_SHARE_DAILY_SQL = f"""
SELECT events_date, count(*) AS active_actors,
       count(*) FILTER (WHERE s < 1) AS zero_commit_actors,
       (count(*) FILTER (WHERE s < 1)) / count(*) AS share
FROM (
  SELECT {_DAY} AS events_date, actor_id, sum(commit_amount) AS s
  FROM archive_events GROUP BY 1, 2
) AS actor_days
GROUP BY events_date
"""

FILTER_PUSH_EVENTS_SQL = "SELECT * FROM archive_events WHERE type = 'PushEvent'"

FILTER_REPO_CREATIONS_SQL = "SELECT * FROM archive_events WHERE type = 'CreateEvent' AND ref_type = 'repository'"

COUNT_BY_ACTOR_SQL = "SELECT actor_id, count(*) AS events FROM archive_events GROUP BY actor_id"

DAILY_COMMIT_SUM_SQL = f"""
SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
FROM archive_events GROUP BY 1, 2
"""

DISTINCT_ACTORS_BY_REPO_SQL = """
SELECT repo_id, count(DISTINCT actor_id) AS count_distinct_actors FROM archive_events GROUP BY repo_id
"""

HAVING_THRESHOLD_SQL = "SELECT actor_id, count(*) AS events FROM archive_events GROUP BY actor_id HAVING count(*) > 1"

DEVS_CREATED_DISTINCT_REPOS_SQL = """
SELECT actor_id, count(DISTINCT repo_id) AS distinct_repos, count(*) AS creations
FROM archive_events
WHERE type = 'CreateEvent' AND ref_type = 'repository'
GROUP BY actor_id
HAVING count(DISTINCT repo_id) > 1
"""
