"""Named views over the event table, published from a registry.

A view stores only its query; Catalyst inlines it into every read, so a view
always reflects rows appended after it was created and costs nothing to
refresh. The metric views read the stored ``event_date`` partition column, so
a consumer's date filter prunes partitions through the view.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake.operators.metrics import zero_commit_devs_per_day
from activitylake.plans.table import EventTable

# The four published metric views: name -> Spark SQL over {table}.
METRIC_VIEWS = {
    "devs_own_more_than_one_repo": """
        SELECT actor_id, count(*) AS repo_created_count
        FROM {table}
        WHERE type = 'CreateEvent' AND ref_type = 'repository'
        GROUP BY actor_id
        HAVING repo_created_count > 1
    """,
    "devs_more_than_one_commit_daily": """
        SELECT event_date AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
        FROM {table}
        WHERE type = 'PushEvent'
        GROUP BY event_date, actor_id
        HAVING daily_commits > 1
        ORDER BY actor_id, daily_commits, events_date
    """,
    "devs_less_than_one_commit_daily": """
        SELECT event_date AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
        FROM {table}
        GROUP BY event_date, actor_id
        HAVING daily_commits < 1
    """,
    "repo_more_than_ten_members": """
        SELECT repo_id, count(DISTINCT actor_id) AS count_distinct_actors
        FROM {table}
        WHERE type = 'PushEvent'
        GROUP BY repo_id
        HAVING count_distinct_actors > 10
    """,
}


def create_view(spark: SparkSession, database: str, view_name: str, query: str) -> str:
    """Creates or replaces the view ``database.view_name`` from SQL text."""
    full = f"{database}.{view_name}"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {query}")
    return full


def register_metric_views(table: EventTable, registry: dict[str, str] | None = None) -> DataFrame:
    """Publishes every registry entry as a view over ``table``; safe to repeat.

    Returns ``(view_name, row_count)`` with the number of rows each view
    returns now, computed in one job over the views.
    """
    table.create()
    spark = table.spark
    entries = registry if registry is not None else METRIC_VIEWS
    counts = []
    for view_name, template in entries.items():
        full = create_view(spark, table.database, view_name, template.format(table=table.full_name))
        counts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(view_name).alias("view_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


#: The column of each metric view that its total adds up.
VALUE_COLUMNS = {
    "devs_own_more_than_one_repo": "repo_created_count",
    "devs_more_than_one_commit_daily": "daily_commits",
    "devs_less_than_one_commit_daily": "daily_commits",
    "repo_more_than_ten_members": "count_distinct_actors",
}


def metric_totals(table: EventTable) -> DataFrame:
    """Rows and summed values of each published metric view and of the dashboard series."""
    series = {name: (table.spark.table(f"{table.database}.{name}"), value) for name, value in VALUE_COLUMNS.items()}
    series["zero_commit_devs_per_day"] = (zero_commit_devs_per_day(table.read()), "dev_number")
    totals = [
        rows.agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("value_sum")
        ).select(F.lit(name).alias("metric"), "row_count", "value_sum")
        for name, (rows, value) in series.items()
    ]
    return reduce(DataFrame.unionByName, totals)


class ImportFailed(RuntimeError):
    """The import of the day to publish has failed."""


def refresh_outcomes(readiness: DataFrame) -> DataFrame:
    """What a refresh does for each day of the ``load_readiness`` report: ``refreshed``, ``failed`` or ``waiting``."""
    outcome = F.when(F.col("ready"), "refreshed").when(F.col("final_state") == "failed", "failed").otherwise("waiting")
    return readiness.select("load_date", outcome.alias("outcome"))


def refresh_metrics_when_ready(
    table: EventTable,
    readiness: Callable[[], DataFrame],
    load_date: str,
    limit_seconds: float = 3600,
    pause_seconds: float = 60,
) -> DataFrame:
    """Publishes the metric views once the import of ``load_date`` has succeeded and its rows are stored.

    ``readiness`` gives the current ``load_readiness`` report. A failed import
    raises ``ImportFailed`` at once; a day that still waits after
    ``limit_seconds`` raises ``TimeoutError``. Either way no view changes.
    """
    deadline = time.monotonic() + limit_seconds
    while True:
        day = refresh_outcomes(readiness()).where(F.col("load_date") == F.lit(load_date).cast("date")).collect()
        outcome = day[0].outcome if day else "waiting"
        if outcome == "refreshed":
            return register_metric_views(table)
        if outcome == "failed":
            raise ImportFailed(f"the import of {load_date} failed")
        if time.monotonic() + pause_seconds > deadline:
            raise TimeoutError(f"{load_date} was not imported within {limit_seconds} seconds")
        time.sleep(pause_seconds)
