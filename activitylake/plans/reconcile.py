"""Compare the event table with the raw archive day by day, and reload the days that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.operators.validate import judge_events
from activitylake.plans.jobs import reload_day
from activitylake.plans.table import EventTable
from activitylake.schema import FLAT_COLUMNS


def stored_on(table: EventTable, days: DataFrame) -> DataFrame:
    """The stored rows of the archive days in ``days``, which are few, so the table isn't shuffled to find them."""
    return table.read().join(F.broadcast(days), "load_date", "left_semi")


def compare_with_archive(table: EventTable, raw: DataFrame, path: str) -> DataFrame:
    """For each archive day: valid rows, stored rows, and how many of either have no partner.

    Rows pair off one to one when they are equal in all flat columns. Those
    without a partner are written to ``path``/rows, once for each distinct
    row, with how often it is ``missing`` from the table or in ``surplus``
    there; the report itself goes to ``path``/days.
    """
    spark = table.spark
    judged = judge_events(raw).where(F.col("load_date").isNotNull())
    valid = F.col("reason").isNull()
    days = judged.groupBy("load_date").agg(F.count_if(valid).alias("source_rows")).checkpoint()
    stored = stored_on(table, days)

    columns = ["load_date", *FLAT_COLUMNS]
    sides = judged.where(valid).select(*columns, F.lit(1).alias("more")).unionByName(stored.select(*columns, F.lit(-1).alias("more")))
    # Hardly any two rows of one side are equal, so they meet before they are counted.
    unequal = sides.repartition(*columns).groupBy(*columns).agg(F.sum("more").alias("more")).where("more != 0")
    found = {"missing": F.greatest("more", F.lit(0)), "surplus": F.greatest(-F.col("more"), F.lit(0))}
    unequal.withColumns(found).drop("more").write.parquet(f"{path}/rows")

    by_day = spark.read.parquet(f"{path}/rows").groupBy("load_date")
    without = by_day.agg(F.sum("missing").alias("missing_rows"), F.sum("surplus").alias("surplus_rows"))
    counts = stored.groupBy("load_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    report = days.join(counts, "load_date", "left").join(without, "load_date", "left").na.fill(0)
    report.select("load_date", "source_rows", "stored_rows", "missing_rows", "surplus_rows").write.parquet(f"{path}/days")
    return spark.read.parquet(f"{path}/days")


def reconcile_event_table(table: EventTable, rejects_path: str, raw: DataFrame, report_path: str) -> DataFrame:
    """Reload the archive days whose stored rows differ from the raw archive, and no others.

    Returns the comparison as it was before the repair. It is kept below
    ``report_path``, a new folder for each run, next to the one made after
    the repair; the job fails if that one still finds a difference.
    """
    differs = F.col("missing_rows") + F.col("surplus_rows") > 0
    report = compare_with_archive(table, raw, f"{report_path}/before")
    for day in report.where(differs).orderBy("load_date").collect():
        reload_day(table, rejects_path, raw, day.load_date)
    left = compare_with_archive(table, raw, f"{report_path}/after").where(differs).count()
    if left:
        raise RuntimeError(f"{left} archive days still differ after they were reloaded")
    return report
