"""Spark-native analytics over developer-platform activity archives.

The package reads hourly archives of nested public events, validates and
flattens them into a partitioned Parquet event table, and computes developer
and repository metrics as lazy DataFrame plans. Every operator is a function
from DataFrames to a DataFrame, so Catalyst sees one plan per job and can
prune columns, push filters into the scans and choose the physical strategy.

Subpackages:

* ``functions`` - column expressions (time parsing, dates, defaults).
* ``sources`` - readers for raw archives, raw text lines and the event table.
* ``operators`` - flattening, validation, metrics and analytics.
* ``plans`` - the event table, its views and the load jobs.
* ``streaming`` - Structured Streaming versions of the loads and counters.
"""

from activitylake.session import ensure_utc, work_dir

__all__ = ["ensure_utc", "work_dir"]
