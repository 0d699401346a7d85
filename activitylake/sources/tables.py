"""Readers for the stored event table and the load run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from activitylake.schema import FLAT_TABLE_SCHEMA

IMPORT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The flat event table stored as Parquet (all loaded days).

    A partitioned table written by ``plans.table`` is read with partition
    discovery, so filters on ``event_date`` or ``load_date`` prune folders.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(FLAT_TABLE_SCHEMA).parquet(path)
    return spark.read.parquet(path)


def read_import_runs(spark: SparkSession, path: str) -> DataFrame:
    """The run log of the daily loads, one row per attempt."""
    return spark.read.schema(IMPORT_RUNS_SCHEMA).parquet(path)
