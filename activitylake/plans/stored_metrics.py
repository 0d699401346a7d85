"""Daily developer metrics kept in a table and brought up to date for the dates a load touches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.operators.metrics import events_date, is_push
from activitylake.plans.table import EventTable, _session_conf

NAME = "daily_developer_metrics"
COUNTS = ("active_actors", "multi_commit_devs", "zero_commit_devs")


def daily_developer_metrics(events: DataFrame) -> DataFrame:
    """Per UTC date: active actors, those who pushed more than one commit, and those with no commit at all."""
    commits = F.col("commit_amount")
    per_actor = events.groupBy(events_date(events).alias("events_date"), "actor_id").agg(
        F.sum(F.when(is_push(), commits)).alias("pushed"), F.sum(commits).alias("commits")
    )
    return per_actor.groupBy("events_date").agg(
        F.count(F.lit(1)).alias("active_actors"),
        F.count_if(F.col("pushed") > 1).alias("multi_commit_devs"),
        F.count_if(F.col("commits") < 1).alias("zero_commit_devs"),
    )


def dates_of_loads(table: EventTable, load_days: Iterable[str]) -> set[str]:
    """The event dates for which the given archive days hold rows, from the partition names alone."""
    return {p["event_date"] for day in load_days for p in table.partitions(day)}


def update_daily_metrics(table: EventTable, dates: Iterable[str]) -> DataFrame:
    """Recomputes the stored metrics of ``dates`` only and returns all stored metrics.

    Before a reload that may leave a date without rows, take
    ``dates_of_loads`` and pass its dates as well: such a date is stored with
    zeros and no longer returned. Repeating an update changes nothing.
    """
    spark, name = table.spark, f"{table.database}.{NAME}"
    columns = ", ".join(f"{c} BIGINT" for c in COUNTS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, events_date DATE) USING parquet PARTITIONED BY (events_date)")
    touched = sorted(set(dates))
    if touched:
        days = spark.createDataFrame([(d,) for d in touched], "d string").select(F.to_date("d").alias("events_date"))
        wanted = [F.lit(d).cast("date") for d in touched]
        fresh = daily_developer_metrics(table.read().where(F.col("event_date").isin(*wanted)))
        rows = days.join(fresh, "events_date", "left").select(
            *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], "events_date"
        )
        with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.coalesce(1).write.insertInto(name, overwrite=True)
    return spark.table(name).where("active_actors > 0").select("events_date", *COUNTS)
