"""Column expressions shared by the operators."""

from activitylake.functions.events import commit_count, id_or_zero, text_or_empty
from activitylake.functions.time import (
    archive_day,
    archive_hour,
    archive_hour_start,
    day_start_seconds,
    event_date,
    event_hour,
    event_month,
    month_key,
    parse_event_time,
    week_start,
)

__all__ = [
    "archive_day",
    "archive_hour",
    "archive_hour_start",
    "commit_count",
    "day_start_seconds",
    "event_date",
    "event_hour",
    "event_month",
    "id_or_zero",
    "month_key",
    "parse_event_time",
    "text_or_empty",
    "week_start",
]
