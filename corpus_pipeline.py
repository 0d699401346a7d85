"""Turn crawled documents into a training corpus, one stage after the other.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` from a folder
of Parquet tables. Each stage is written to the shared checkpoint folder
before the next one starts, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake.llm.decontaminate import find_benchmark
from activitylake.llm.language import UNDETERMINED, LanguageModel, identify_language
from activitylake.llm.mixing import mix_sources
from activitylake.llm.pseudonyms import pseudonymize
from activitylake.llm.queries import PSEUDONYM_KEY
from activitylake.llm.simhash import drop_near_duplicates
from activitylake.llm.text import free_name, held_out, send_few_texts
from activitylake.session import work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter."""
    send_few_texts(spark)
    model = LanguageModel.fit(docs.where(~held_out()))
    found = free_name(docs, "found")
    return docs.withColumn(found, identify_language(model)).where(F.col(found)["lang"] != UNDETERMINED).drop(found)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    send_few_texts(spark)
    return drop_near_duplicates(docs, words=3, radius=3)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the benchmark's passages out of the documents; a document that is nothing else goes."""
    send_few_texts(spark)
    found = free_name(docs, "found")
    searched = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), into=found, cut=True)
    rest = F.col(found)["rest"]
    kept = searched.where(rest.isNull() | rest.rlike(r"[\p{L}\p{N}]"))
    return _recounted(kept.withColumn("text", F.coalesce(rest, "text")).drop(found))


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    return _recounted(pseudonymize(docs, spark.conf.get(*PSEUDONYM_KEY)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs, exponent=0.7)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", cut_benchmark_passages),
    ("personal_values", replace_personal_values),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
