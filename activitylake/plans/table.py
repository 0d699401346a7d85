"""The partitioned event table.

Layout: Parquet, partitioned by ``event_month``, ``event_date`` and
``load_date`` (the archive day a row was loaded from), each file ordered by
``id`` as text. ``load_date`` is part of the key so that replacing one
archive day never touches rows another day's load stored under the same
event date or month (late events make those overlap).

The table is a managed table of the catalog, inside a database whose
location is given, so Spark itself deletes the files of a replaced or
dropped partition. Appends go through ``insertInto`` after the columns are
selected by name, so the position-based insert can never mix columns up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activitylake.operators.flatten import stored_rows, with_partition_columns
from activitylake.schema import DETAIL_COLUMNS, FLAT_COLUMNS, PARTITION_COLUMNS, TABLE_DDL


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def sorted_for_write(rows: DataFrame) -> DataFrame:
    """Rows clustered by partition and ordered by ``id`` within each file.

    Range partitioning on the partition columns and ``id`` splits a large
    day over several tasks by id range instead of sending it to one task,
    and every written file then holds one contiguous, sorted id range.
    """
    keys = [*PARTITION_COLUMNS, "id"]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_monthly_sorted(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Writes flat rows under ``path`` partitioned by month, event day and load day."""
    sorted_for_write(stored_rows(rows)).write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


@dataclass
class EventTable:
    """A handle on the event table ``database.name`` stored under ``location``."""

    spark: SparkSession
    database: str
    name: str
    location: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    def create(self) -> "EventTable":
        """Creates the database and the table when absent; an existing table is left as it is."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({TABLE_DDL}) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
        )
        return self

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        """Every stored row of all loaded days; partition filters prune folders."""
        return self.spark.table(self.full_name)

    def details(self) -> list[str]:
        """The detail columns that the table has been extended by."""
        return [c for c in self.read().columns if c in DETAIL_COLUMNS]

    def _laid_out(self, flat: DataFrame) -> DataFrame:
        """Flat rows with the table's columns in its order; details that they lack are null."""
        if not {"event_month", "event_date"} <= set(flat.columns):
            flat = with_partition_columns(flat)
        absent = {c: F.lit(None).cast(DETAIL_COLUMNS[c]) for c in self.details() if c not in flat.columns}
        return flat.withColumns(absent).select(*FLAT_COLUMNS, *self.details(), *PARTITION_COLUMNS)

    def append(self, flat: DataFrame, observation: Observation | None = None) -> None:
        """Appends flat rows, keeping every earlier row and every duplicate."""
        self.create()
        rows = sorted_for_write(self._laid_out(flat))
        if observation is not None:
            rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        rows.write.insertInto(self.full_name)

    def partitions(self, load_date: str | None = None) -> list[dict[str, str]]:
        """The stored partitions (optionally of one load day) as column-to-value mappings."""
        where = f" PARTITION (load_date = DATE'{load_date}')" if load_date else ""
        specs = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.full_name}{where}").collect():
            specs.append(dict(part.split("=", 1) for part in row[0].split("/")))
        return specs

    def replace_load_days(self, flat: DataFrame, days: list[str]) -> int:
        """Replaces everything stored for the archive days ``days`` by ``flat``.

        The new rows are written with dynamic partition overwrite, which
        swaps only the partitions they land in; the write also records which
        partitions it filled. Partitions of those days that the new load no
        longer fills are then dropped. Both steps are repeatable, so running
        the replacement again gives the same table, and the day is never
        missing in between. Returns the number of rows written.
        """
        self.create()
        filled = Observation("filled_partitions")
        key = F.concat_ws("/", *[F.col(c).cast("string") for c in PARTITION_COLUMNS])
        rows = sorted_for_write(self._laid_out(flat))
        rows = rows.observe(filled, F.count(F.lit(1)).alias("rows"), F.collect_set(key).alias("keys"))
        with _session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.insertInto(self.full_name, overwrite=True)
        result = filled.get
        fresh = set(result["keys"] or [])
        stored = [spec for day in days for spec in self.partitions(day)]
        for spec in stored:
            spec_key = "/".join(spec[c] for c in PARTITION_COLUMNS)
            if spec_key not in fresh:
                self.spark.sql(
                    f"ALTER TABLE {self.full_name} DROP IF EXISTS PARTITION "
                    f"(event_month = {spec['event_month']}, event_date = DATE'{spec['event_date']}', "
                    f"load_date = DATE'{spec['load_date']}')"
                )
        return int(result["rows"])

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replaces the partitions that ``rows`` fall into, with their files and order as given."""
        with _session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self._laid_out(rows).write.insertInto(self.full_name, overwrite=True)

    def overwrite_all(self, rows: DataFrame) -> None:
        """Replaces the whole content by ``rows`` (which must not read this table)."""
        self.create()
        out = sorted_for_write(self._laid_out(rows))
        with _session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            out.write.insertInto(self.full_name, overwrite=True)
