"""Readers for raw archives, raw archive text and the stored event table."""

from activitylake.sources.archive import (
    archive_days_filter,
    read_archive_lines,
    read_raw_events,
    scan_archive_day,
    scan_archive_range,
    select_archive_days,
)
from activitylake.sources.tables import read_event_table, read_import_runs

__all__ = [
    "archive_days_filter",
    "read_archive_lines",
    "read_event_table",
    "read_import_runs",
    "read_raw_events",
    "scan_archive_day",
    "scan_archive_range",
    "select_archive_days",
]
