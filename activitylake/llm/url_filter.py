"""Allow or block web addresses by rules and, where none fits, by the words in them.

Names such as ``cheapflights`` are split into words by the likeliest sequence
under word frequencies. A multinomial naive Bayes model over the words of host
and path is learned from addresses with listed words or names that the rules bar.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.session import work_dir

#: Words whose addresses the model learns to block.
BLOCKED_WORDS = ("adult", "bet", "betting", "casino", "jackpot", "lottery", "poker", "porn", "pills", "sex", "slots", "viagra", "win", "xxx")
#: So often must a name stand in addresses that the rules block, before it counts like a blocked word.
LEAST_BARRED = 10
#: Letters by which words are looked up in names.
KEY_LETTERS = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all below it, if the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules.items(), key=lambda x: (len(x[0]), x[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(f"/{rule_path}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared work folder so that they are computed once."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """How often each word of ASCII letters stands in the pages' visible text: word, n. Blocked words count once more."""
    visible = F.lower(F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    found = pages.select(F.explode(F.split(visible, "[^a-z]+")).alias("word")).where("word != ''")
    blocked = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, BLOCKED_WORDS))).alias("word"))
    return found.union(blocked).groupBy("word").agg(F.count("*").alias("n"))


class Segmenter(dict):
    """Splits a run of letters into its likeliest words and remembers the result.

    ``total`` is the number of all words, if ``frequencies`` has only some.
    """

    def __init__(self, frequencies: dict[str, int], total: int | None = None):
        super().__init__()
        total = (total or sum(frequencies.values())) + 1
        self.costs = {word: np.log(total / n) for word, n in frequencies.items()}
        self.sizes = sorted({len(word) for word in frequencies}, reverse=True)
        self.unknown = np.log(total) + 3

    def __missing__(self, name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = [end - size for size in self.sizes if size <= end]
            ways = [(best[i][0] + self.costs[name[i:end]], i) for i in starts if name[i:end] in self.costs]
            best.append(min([*ways, (best[end - 1][0] + self.unknown, end - 1)]))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        self[name] = words[::-1]
        return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The likeliest words of each distinct ``name``: name, words.

    A name meets the words it contains by their first ``KEY_LETTERS`` letters,
    so no task holds more of the vocabulary than its names do.
    """
    total = counts.agg(F.sum("n")).first()[0]
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(KEY_LETTERS), F.length("name") - F.col("at") + 1))
    parts = starts.select("name", "at", F.explode(sizes).alias("size")).select("name", F.expr("substring(name, at, size)").alias("key"))
    keyed = counts.withColumn("key", F.substring("word", 1, KEY_LETTERS))
    held = parts.join(keyed, "key").where(F.col("name").contains(F.col("word")))
    own = names.join(held.groupBy("name").agg(F.collect_set(F.struct("word", "n")).alias("own")), "name", "left")

    def run(names: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        known = [dict(zip(w, n, strict=True)) if w is not None else {} for w, n in zip(words, counts, strict=True)]
        return pd.Series([Segmenter(k, total)[name] for name, k in zip(names, known, strict=True)], dtype=object)

    run.__annotations__ = {"names": pd.Series, "words": pd.Series, "counts": pd.Series, "return": pd.Series}
    return own.select("name", F.pandas_udf(run, "array<string>")("name", "own.word", "own.n").alias("words"))


def marked_names(host: Column, path: Column) -> Column:
    """Runs of letters in host and path, with a mark for where they stand; a number is ``0``."""

    def names(value: Column, mark: str) -> Column:
        found = F.regexp_extract_all(F.regexp_replace(F.lower(value), "[0-9]+", "0"), F.lit("[a-z]+|0"), F.lit(0))
        return F.transform(found, lambda name: F.struct(F.lit(mark).alias("mark"), name.alias("name")))

    return F.concat(names(host, "host:"), names(path, "path:"))


def barred_names(names: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Names that stand ``LEAST_BARRED`` times or more in addresses the rules block, and hardly ever in others: name.

    Names in the rules themselves only say where a rule holds.
    """
    uses = names.groupBy("name").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("barred"), F.col("n"))).alias("barred"))
    own = re.findall("[a-z]+", " ".join(rules).lower())
    return uses.where((F.col("barred") >= LEAST_BARRED) & (F.col("barred") >= 0.9 * F.col("n")) & ~F.col("name").isin(own)).select("name")


def learn_weights(known: DataFrame) -> DataFrame:
    """Log-odds of each word for being blocked: word, weight.

    ``known`` has ``word``, whether its address is ``listed``, and how often they meet, ``n``.
    """
    seen = [F.sum(F.when(F.col("listed") == x, F.col("n")).otherwise(0)).alias(name) for name, x in (("allow", False), ("block", True))]
    table = _stored(known.groupBy("word").agg(*seen), "url-word-counts")
    words, allow, block = table.agg(F.count("*"), *[F.coalesce(F.sum(x), F.lit(0)) for x in ("allow", "block")]).first()
    blocked = F.log((F.col("block") + 0.5) / (block + 0.5 * words + 1))
    return table.select("word", (blocked - F.log((F.col("allow") + 0.5) / (allow + 0.5 * words + 1))).alias("weight"))


def _sum(values: str) -> Column:
    """Sum of a group's values in a fixed order, so that it is the same in every run."""
    return F.aggregate(F.array_sort(F.collect_list(values)), F.lit(0.0), lambda total, x: total + x)


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Verdict on each page: its id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``log_odds`` of being blocked.

    The longest fitting rule decides, else the model does; it blocks at odds
    above even. It learns to block addresses that hold a listed word, or a name
    found hardly anywhere but where the rules block. A null address, or one
    without ``://``, has empty host and path and is judged by how many
    addresses it learns to block.
    """
    parts = pages.select(F.col(page_id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    addresses = ruled.groupBy("host", "path", F.col("_rule.verdict").eqNullSafe("block").alias("barred")).agg(F.count("*").alias("n"))
    names = addresses.withColumn("_name", F.explode(marked_names(F.col("host"), F.col("path")))).select("*", "_name.*").drop("_name")
    words = _stored(split_names(names.select("name").distinct(), _stored(word_counts(pages, html), "page-words")), "url-names")
    word = F.explode(F.transform("words", lambda w: F.concat("mark", w))).alias("word")

    bad = words.where(F.arrays_overlap("words", F.array(*map(F.lit, BLOCKED_WORDS)))).select("name").union(barred_names(names, rules)).distinct()
    bad = names.join(bad, "name", "left_semi").select("host", "path", F.lit(True).alias("listed")).distinct()
    labelled = names.join(bad, ["host", "path"], "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    uses = labelled.groupBy("mark", "name", "listed").agg(F.sum("n").alias("n"))
    weights = learn_weights(uses.join(words, "name").select(word, "listed", "n"))
    n_bad, n_all = addresses.join(bad, ["host", "path"], "left").agg(F.sum(F.when(F.col("listed"), F.col("n"))), F.sum("n")).first()
    prior = float(np.log(((n_bad or 0) + 1) / ((n_all or 0) - (n_bad or 0) + 2)))

    worded = names.select("mark", "name").distinct().join(words, "name").select("mark", "name", word)
    by_name = worded.join(weights, "word").groupBy("mark", "name").agg(_sum("weight").alias("weight"))
    by_address = names.join(by_name, ["mark", "name"]).groupBy("host", "path").agg(_sum("weight").alias("weight"))
    judged = ruled.join(by_address, ["host", "path"], "left").withColumn("log_odds", prior + F.coalesce("weight", F.lit(0.0)))
    own = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return judged.select(page_id, "host", "path", "_rule.rule", F.coalesce("_rule.verdict", own).alias("verdict"), "log_odds")
