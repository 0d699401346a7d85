"""Approximate aggregates with bounded memory per group.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``). Small
  sets stay in the sketch's exact coupon list, so counts up to a few hundred
  are exact; larger ones have a relative standard error of about
  1.04 / sqrt(2^lg_k) (0.8 % at the default ``lg_k`` of 14). Sketches are
  mergeable, so daily sketches could be stored and unioned later.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions), rank error at most n / accuracy.
* Heavy hitters use Spark's ``approx_top_k``, a frequent-items sketch that
  tracks at most ``max_tracked`` items per partial aggregate; sketches merge
  across partitions, and counts are exact while fewer distinct items than
  the sketch holds have been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.operators.metrics import events_date, is_push

DEFAULT_LG_K = 14


def approx_repo_members(events: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct pushers per repository."""
    return (
        events.where(is_push())
        .groupBy("repo_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)).cast("double").alias("approx_pushers"))
    )


def approx_daily_active_actors(events: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct actors per day, with the exact row count."""
    return events.groupBy(events_date(events).alias("events_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)).cast("double").alias("approx_actors"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_daily_commit_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-actor daily pushed commits."""
    per_actor = events.where(is_push()).groupBy(events_date(events).alias("events_date"), "actor_id").agg(
        F.sum("commit_amount").cast("bigint").alias("c")
    )
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_actor.groupBy("events_date").agg(F.count(F.lit(1)).alias("actor_days"), q.alias("q")).select(
        "events_date",
        "actor_days",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_repos(events: DataFrame, k: int = 20, max_tracked: int = 100_000) -> DataFrame:
    """The ``k`` repositories with most pushes, from a bounded frequent-items sketch.

    One global aggregation: every map task builds a sketch of at most
    ``max_tracked`` items, the sketches are merged, and the ``k`` heaviest
    items come out with their estimated counts (ties by smaller id).
    """
    sketch = events.where(is_push()).agg(
        F.call_function("approx_top_k", F.col("repo_id"), F.lit(k), F.lit(max_tracked)).alias("top")
    )
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("repo_id"), F.col("t.count").cast("double").alias("approx_pushes")
    )
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("approx_pushes").desc(), F.col("repo_id").asc())
    return items.select(F.row_number().over(order).cast("int").alias("rank"), "repo_id", "approx_pushes")
