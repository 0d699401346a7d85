"""The text operators applied to a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake.llm.ann import nearest_vectors
from activitylake.llm.decontaminate import covered_words, find_benchmark
from activitylake.llm.language import LanguageModel, identify_language
from activitylake.llm.license_scan import find_licenses
from activitylake.llm.metric_join import near_vectors
from activitylake.llm.mixing import mix_sources
from activitylake.llm.pseudonyms import pseudonymize
from activitylake.llm.repeated_text import remove_repeated_text
from activitylake.llm.simhash import simhash_groups
from activitylake.llm.text import held_out, send_few_texts
from activitylake.llm.token_alignment import TokenAlignment, TokenizerPair
from activitylake.llm.toxicity import ToxicityModel, labelled_sample
from activitylake.llm.url_filter import judge_urls

#: Session setting with the secret that pseudonyms depend on, and its value where it is unset.
PSEUDONYM_KEY = ("spark.activitylake.pseudonymKey", "not a secret")

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_few_texts(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    documents = _table(spark, tables_dir, "documents")
    model = LanguageModel.fit(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash group of every document: doc_id, fingerprint, component_id."""
    groups = simhash_groups(_table(spark, tables_dir, "documents"), words=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = find_benchmark(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"), into="found")
    n_hit, items = covered_words(F.col("found")), F.col("found.items")
    names = F.array_join(F.array_sort(items.cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms, and their number in ``n_replaced``."""
    return pseudonymize(_table(spark, tables_dir, "documents"), spark.conf.get(*PSEUDONYM_KEY), changed="n_replaced")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted: a source weighs its number of documents to the power of 0.7."""
    return mix_sources(_table(spark, tables_dir, "documents"), exponent=0.7)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is: doc_id, held_out, score, predicted."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = labelled_sample(documents.where(~held_out()), _table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), ToxicityModel.fit(labelled).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page by its address: page_id, host, path, rule, verdict, log_odds."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th embedding: query_id, rank, vec_id, score."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without repeated strings of 200 bytes: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    left = remove_repeated_text(_table(spark, tables_dir, "documents"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, run: n + run["ends"] - run["starts"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document: doc_id, n_licenses, licenses (sorted names), shares (of each notice's shingles)."""
    found = _table(spark, tables_dir, "documents").select("doc_id", find_licenses(F.col("text")).alias("found"))
    names = F.array_sort(F.map_keys("found"))
    shares = F.transform(names, lambda name: F.element_at("found", name))
    return found.select("doc_id", F.size("found").cast("long").alias("n_licenses"), names.alias("licenses"), shares.alias("shares"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.95 or more: vec_id, n_links, component_id, kept."""
    found = near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.
    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it is ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    figures = TokenAlignment(_table(spark, tables_dir, "documents"), pair).figures()
    return figures.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.col("groups_sha256")).otherwise(""))
