"""Mix sources to target weights by repeating or dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.session import work_dir


def source_rates(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None, exponent: float = 0.7, repeats: float = 1.0) -> DataFrame:
    """How often a document of each source should appear on average: source, n_docs, rate.

    The mix has ``repeats`` times the corpus's number of documents. Each
    source gets its share of them by weight: by ``weights`` (a source left out
    gets none) or else by its size to the power of ``exponent``, which lifts
    small sources. Documents without source are a source of their own, with no
    place in ``weights``.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(exponent))
    else:
        listed = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(listed, F.col("source")), F.lit(0.0))
    counts = counts.withColumn("weight", weight.cast("double"))
    total = counts.agg(F.sum("n_docs").alias("all_docs"), F.sum("weight").alias("all_weights"))
    rate = F.lit(repeats) * F.col("all_docs") * F.try_divide("weight", "all_weights") / F.col("n_docs")
    return counts.join(F.broadcast(total)).select("source", "n_docs", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest count at which the Poisson distribution with this mean reaches ``uniform``.

    The sum runs far enough beyond the mean that what is left is below the
    precision of a double.
    """
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int"))
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("count"))

    def step(s: Column, k: Column) -> Column:
        log_p = s["log_p"] + F.ln(rate / k)
        return F.struct(
            log_p.alias("log_p"), (s["below"] + F.exp(log_p)).alias("below"), F.when(s["below"] < uniform, k).otherwise(s["count"]).alias("count")
        )

    return F.when(rate > 0, F.aggregate(steps, start, step, lambda s: s["count"])).otherwise(0)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1, copy: str = "copy", **target) -> DataFrame:
    """Repeat each document a Poisson number of times, so that sources reach their target weights, in random order.

    The count comes from a hash of id, text and seed, so a rerun, or a task
    that runs twice, gives the same mix. Identical rows get the same count.
    Returns the columns of ``docs`` and ``copy`` (from 1), which replaces a
    column of that name. ``target`` holds the settings of ``source_rates``.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "source-rates")
    source_rates(docs, source, **target).write.parquet(path)
    rates = spark.read.parquet(path).select(F.col("source").alias("_of"), F.col("rate").alias("_rate"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), uniform.alias("_uniform"))
    mixed = rows.join(rates, F.col("_source").eqNullSafe(F.col("_of"))).withColumn("_count", poisson_count(F.col("_rate"), F.col("_uniform")))
    copies = mixed.where("_count > 0").select("_row", "_uniform", F.explode(F.sequence(F.lit(1), "_count")).alias("_copy"))
    place = F.xxhash64(F.lit(seed), "_uniform", "_copy")
    shuffled = copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != copy]
    return shuffled.select(*kept, F.col("_copy").alias(copy))
