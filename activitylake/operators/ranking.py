"""A distributed global rank (1-based row position in a total order).

``row_number`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order keys and sorted within each
partition; every partition numbers its rows locally, and a prefix sum over
the (few) per-partition counts turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a ``name`` column holding each row's 1-based position in ``order``.

    The order must be total (unique keys), otherwise tied rows get distinct
    ranks in an arbitrary order.
    """
    # The numbered rows are a checkpoint: planned anew for the counts, the
    # range partitioning would sample other bounds than for the numbers.
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id holds the partition index in the upper
    # 31 bits and the position inside the partition in the lower 33 bits.
    local = local.withColumn("_local", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_part", "_pos", "_local", "_offset"
    )
