"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``gh_events``, ``archive_lines``, ``archive_events``,
``import_runs``) and returns the job's result as a DataFrame. Loads and views
need an event table of their own: see ``activitylake.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake.functions import events as _events_fn
from activitylake.functions import time as _time
from activitylake.operators import activity, approx, directory, graph, metrics, models, quality, timelines
from activitylake.operators import flatten as _flatten_mod
from activitylake.operators.flatten import flatten_events as _flatten
from activitylake.operators.validate import validate_events as _validate
from activitylake.session import checkpoint_root, ensure_utc, work_dir
from activitylake.sources.archive import read_archive_lines, read_raw_events
from activitylake.sources.tables import read_event_table, read_import_runs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_event_table(spark, table_path(tables_dir, "archive_events"))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw_events(spark, table_path(tables_dir, "gh_events"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_archive_lines(spark, table_path(tables_dir, "archive_lines"))


def import_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_import_runs(spark, table_path(tables_dir, "import_runs"))


# Flattening and validation


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(raw_events(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validate(raw_events(spark, tables_dir))


# Metrics


def devs_own_more_than_one_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.devs_own_more_than_one_repo(event_table(spark, tables_dir))


def devs_more_than_one_commit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.devs_more_than_one_commit_daily(event_table(spark, tables_dir))


def devs_less_than_one_commit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.devs_less_than_one_commit_daily(event_table(spark, tables_dir))


def repo_more_than_ten_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.repo_more_than_ten_members(event_table(spark, tables_dir))


def zero_commit_devs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.zero_commit_devs_per_day(event_table(spark, tables_dir))


def sort_by_actor_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sort_by_actor_commits(event_table(spark, tables_dir))


def metrics_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.metrics_invariant_check(event_table(spark, tables_dir))


def daily_commits_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_commits_in_range(event_table(spark, tables_dir))


def zero_commit_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.zero_commit_share_daily(event_table(spark, tables_dir))


def devs_created_distinct_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.devs_created_distinct_repos(event_table(spark, tables_dir))


# Activity analytics


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_type_counts(event_table(spark, tables_dir))


def daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_actors(event_table(spark, tables_dir))


def daily_push_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_push_summary(event_table(spark, tables_dir))


def actor_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_activity_profile(event_table(spark, tables_dir))


def repo_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_activity_profile(event_table(spark, tables_dir))


def new_repos_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_repos_daily(event_table(spark, tables_dir))


def create_to_first_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.create_to_first_push(event_table(spark, tables_dir))


def weekly_active_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_active_developers(event_table(spark, tables_dir))


def actor_push_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_push_streaks(event_table(spark, tables_dir))


def top_committers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_committers_daily(event_table(spark, tables_dir))


def top_repos_by_pushers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_repos_by_pushers(event_table(spark, tables_dir))


def event_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.event_type_rollup(event_table(spark, tables_dir))


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_activity_profile(event_table(spark, tables_dir))


def commit_amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.commit_amount_histogram(event_table(spark, tables_dir))


def actor_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_retention_weekly(event_table(spark, tables_dir))


# Quality and load health


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(raw_events(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_report(event_table(spark, tables_dir))


def bot_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bot_activity_share(raw_events(spark, tables_dir))


def day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.day_coverage(event_table(spark, tables_dir))


def archive_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.archive_file_coverage(raw_events(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_reason_counts(raw_events(spark, tables_dir), archive_lines(spark, tables_dir))


def load_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_readiness(import_runs(spark, tables_dir), event_table(spark, tables_dir))


# Approximate aggregates


def approx_repo_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_repo_members(event_table(spark, tables_dir))


def approx_daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_actors(event_table(spark, tables_dir))


def approx_daily_commit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_commit_quantiles(event_table(spark, tables_dir))


def approx_top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_repos(event_table(spark, tables_dir))


# Graph analytics


def repo_pusher_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.repo_pusher_overlap(event_table(spark, tables_dir))


def repo_contributor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.repo_contributor_components(event_table(spark, tables_dir))


def collaboration_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.collaboration_cores(event_table(spark, tables_dir))


def repo_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.repo_rank(event_table(spark, tables_dir))


# Learned and statistical analytics


def bot_actor_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.bot_actor_classifier(raw_events(spark, tables_dir))


def daily_activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_activity_forecast(event_table(spark, tables_dir))


def actor_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.actor_anomaly_days(event_table(spark, tables_dir))


# Building blocks of the flattening and the metrics, each over the real tables


def extract_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten_mod.extract_nested_fields(raw_events(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten_mod.fill_defaults(_flatten_mod.extract_nested_fields(raw_events(spark, tables_dir)))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = _time.parse_event_time(F.col("created_at"))
    return raw_events(spark, tables_dir).select(
        "id", F.col("created_at").alias("created_at_text"), ts.alias("created_at"), F.unix_seconds(ts).alias("epoch_seconds")
    )


def commit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_events(spark, tables_dir)
    return raw.select(
        "source_file", "id", _events_fn.commit_count(_flatten_mod.commits_column(raw.schema)).alias("commit_amount")
    )


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_table(spark, tables_dir).select("id", "created_at", _time.event_date(F.col("created_at")).alias("event_date"))


def event_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_table(spark, tables_dir).select(
        "id", "created_at", _time.event_month(F.col("created_at")).alias("event_month")
    )


def filter_push_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filter_push_events(event_table(spark, tables_dir))


def filter_repo_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filter_repo_creations(event_table(spark, tables_dir))


def count_by_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.count_by_actor(event_table(spark, tables_dir))


def daily_commit_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_commit_sums(event_table(spark, tables_dir))


def distinct_actors_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.distinct_actors_by_repo(event_table(spark, tables_dir))


def having_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.having_threshold(metrics.count_by_actor(event_table(spark, tables_dir)), "events", ">", 1)


def actor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_sessions(event_table(spark, tables_dir))


def repo_churn_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_churn_weekly(event_table(spark, tables_dir))


def org_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.org_activity_daily(raw_events(spark, tables_dir))


def name_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.name_directory(raw_events(spark, tables_dir))


def commit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.commit_catalog(raw_events(spark, tables_dir))


def archive_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.archive_field_inventory(archive_lines(spark, tables_dir))


# Matching events in time


def events_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.events_with_names(event_table(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "repo_names")))


def last_push_before_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.last_push_before_star(event_table(spark, tables_dir))


def repo_launch_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.repo_launch_funnel(event_table(spark, tables_dir))


def trending_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.trending_repos(event_table(spark, tables_dir))


def active_actors_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily summaries first; the ranges are then answered from those alone."""
    path = work_dir(spark, "daily-actors")
    timelines.daily_actor_sketches(event_table(spark, tables_dir)).write.parquet(path)
    return timelines.active_actors_any_range(spark.read.parquet(path))
