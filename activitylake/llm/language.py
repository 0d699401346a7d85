"""Language identification as inference over a mixture of languages.

Every word of a document is taken to come from one language, and a language
makes a word with the product of the probabilities of the byte trigrams in
its letters. Expectation-maximisation finds the proportions of the languages that make
the document likeliest. More languages always fit better, so a set of
languages is chosen by its likelihood less a penalty for each member.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.llm.text import bounded_sample, offsets, pieces

UNDETERMINED = "und"
BUCKETS = 1 << 16
LETTERS = re.compile(r"[^\W\d_]+")
#: Distinct words whose likelihoods a task keeps before it starts afresh.
CACHED_WORDS = 100_000


def _trigrams(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte trigram of the words, blanks around them included, and each word's start.

    Whatever isn't a letter counts as one hyphen between letters and as
    nothing around them; a word without letters is a hyphen.
    """
    words = ["-".join(LETTERS.findall(word)) or "-" for word in words]
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), dtype=np.uint8)
    code = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    starts = np.flatnonzero(data[:-1] == 32)
    keep = data[1:-1] != 32
    before = np.cumsum(keep) - keep
    return (code[keep] * np.uint32(2654435761)) >> np.uint32(16), before[starts]


def count_trigrams(rows: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each trigram bucket occurs in the texts of each language: lang, bucket, n.

    Each task counts whole words first and takes them apart at its end.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}

        def totals() -> Iterator[pd.DataFrame]:
            for name, counter in words.items():
                if not counter:
                    continue
                buckets, starts = _trigrams(counter)
                times = np.fromiter(counter.values(), dtype=np.float64)
                per_gram = np.repeat(times, np.diff(np.append(starts, len(buckets))))
                n = np.bincount(buckets, per_gram, BUCKETS).astype(np.int64)
                used = np.flatnonzero(n)
                yield pd.DataFrame({"lang": name, "bucket": used.astype(np.int32), "n": n[used]})
            words.clear()

        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                words.setdefault(name, Counter()).update(value.lower().split())
            if sum(map(len, words.values())) > CACHED_WORDS:
                yield from totals()
        yield from totals()

    known = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of trigram buckets in each language.

    Its size is the number of languages times ``BUCKETS``, whatever the size
    of the corpus it is learned from.
    """

    def __init__(self, langs: list[str], logs: np.ndarray, rounds: int = 8, penalty: float = 2.0):
        self.langs, self.logs = langs, logs
        self.rounds, self.penalty = rounds, penalty

    @classmethod
    def fit(
        cls, rows: DataFrame, text: str = "text", lang: str = "lang", texts_per_lang: int = 5000, smoothing: float = 0.5, **settings
    ) -> LanguageModel:
        """Learn from about ``texts_per_lang`` texts of each language, picked by their hash, or from all if there are fewer.

        Rows without text or language are passed over.
        """
        known = bounded_sample(rows.where(F.col(text).isNotNull()), lang, texts_per_lang, text)
        counts = count_trigrams(known, text, lang).toPandas()
        langs = sorted(counts["lang"].unique())
        n = np.full((BUCKETS, len(langs)), smoothing)
        np.add.at(n, (counts["bucket"].to_numpy(), np.searchsorted(langs, counts["lang"])), counts["n"].to_numpy())
        return cls(langs, np.log(n / n.sum(axis=0)).astype(np.float32), **settings)

    def identify(self, texts: pd.Series, words: _Words) -> pd.DataFrame:
        """Main language, its proportion, and the proportions of all languages of the chosen set, for each text."""
        out = []
        for start, end in pieces(texts):
            found = [t.lower().split() if t and any(map(str.isalpha, t)) else [] for t in texts.iloc[start:end]]
            out.append(self._infer(found, words))
        shares = np.concatenate(out) if out else np.empty((0, len(self.langs)))
        held = [{self.langs[i]: float(row[i]) for i in np.flatnonzero(row)} for row in shares]
        main = [max(own, key=own.get) if own else UNDETERMINED for own in held]
        return pd.DataFrame({"lang": main, "score": [max(own.values(), default=0.0) for own in held], "shares": held})

    def _infer(self, found: list[list[str]], words: _Words) -> np.ndarray:
        """The proportion of each language in each text; zeros for texts without words."""
        out = np.zeros((len(found), len(self.langs)))
        rows = [i for i, w in enumerate(found) if w]
        if not rows or not self.langs:
            return out
        counts = np.array([len(found[i]) for i in rows])
        starts = offsets(counts)[:-1]
        ids = np.concatenate([words.ids(found[i]) for i in rows])
        logs = words.logs()[:, ids]
        # Below this single precision ends, and a word would belong to no language of a set.
        behind = np.maximum(logs - logs.max(axis=0), np.float32(-69))
        likely = np.exp(behind)

        def mixture(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Shares after some rounds from these, and each document's log-likelihood less that of its words' best languages."""
            for _ in range(self.rounds):
                parts = likely * np.repeat(shares, counts, axis=1)
                total = parts.sum(axis=0)
                parts /= total
                shares = np.add.reduceat(parts, starts, axis=1) / counts
            return shares, np.add.reduceat(np.log(total), starts)

        everything, _ = mixture(np.full((len(self.langs), len(rows)), 1 / len(self.langs), dtype=np.float32))
        order = np.argsort(-everything, axis=0, kind="stable")
        rank = np.argsort(order, axis=0, kind="stable")
        chosen = (rank == 0).astype(np.float32)
        fit = np.add.reduceat(behind[np.repeat(order[0], counts), np.arange(len(ids))], starts)
        growing = np.ones(len(rows), dtype=bool)
        for size in range(2, len(self.langs) + 1):
            held = np.where(rank < size, everything + 1e-3, 0)
            shares, reached = mixture((held / held.sum(axis=0)).astype(np.float32))
            reached = reached - self.penalty * (size - 1) * np.log(counts + 1)
            growing &= reached > fit
            if not growing.any():
                break
            chosen, fit = np.where(growing, shares, chosen), np.where(growing, reached, fit)
        out[rows] = np.clip(chosen, 0, 1).T
        return out


class _Words(dict):
    """Numbers of the words seen so far and, for each, its log-likelihood in every language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.fresh, self.known = model, [], np.empty((len(model.langs), 0), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = n = len(self)
        return n

    def ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))

    def logs(self) -> np.ndarray:
        if self.fresh:
            buckets, starts = _trigrams(self.fresh)
            logs = np.add.reduceat(self.model.logs[buckets], starts, axis=0).T
            logs[:, [not any(map(str.isalpha, word)) for word in self.fresh]] = 0
            self.known, self.fresh = np.concatenate([self.known, logs], axis=1), []
        return self.known


def identify_language(model: LanguageModel, text: str = "text") -> Column:
    """The languages of each text: a struct of ``lang``, ``score`` and ``shares``.

    ``shares`` maps each language of the chosen set to the share of the words
    it accounts for; languages join the set by their share, for as long as
    the penalised likelihood grows. ``lang`` is the main one and ``score`` its share. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if the model knows no language.
    """
    shared = F.pandas_udf(_identifier(model), "lang string, score double, shares map<string,double>")
    return shared(F.col(text))


def _identifier(model: LanguageModel):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _Words(model)
        for batch in batches:
            if len(words) > CACHED_WORDS:
                words = _Words(model)
            yield model.identify(batch, words)

    return run
