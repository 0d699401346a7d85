"""Toxicity of texts by a weighted grammar of clauses.

Words are read as symbols (insult, threat, target, negation, report). Four
finite-state transducers, composed into one, turn a threatening verb and its
object into a direct threat, and rewrite an insult or a threat by what stood
before it in its clause: aimed at someone, denied, reported from someone else,
or several of these. A text's score is a logistic function of how much of each it
holds. Insults are weighted stems learned from labelled texts, so inflected
forms and every language that the labels cover count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.llm.text import bounded_sample
from activitylake.session import work_dir

LETTERS = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;]\W*$")
STEM_LENGTHS = range(3, 9)
CACHED_WORDS = 100_000

#: Words in English, German, French and Spanish. Objects that follow their verb stand apart from those that precede it.
SYMBOLS = {
    "threat": "kill hurt destroy beat burn shoot töten umbringen verletzen tuer frapper matar golpear",
    "object after": "you u him her them",
    "object before": "dich euch te toi",
    "target": "your he she they his du dein ihr sie tu vous ton il elle tú usted él ella ellos",
    "negation": "not no never isn aren don nicht kein keine nie pas jamais non nunca jamás",
    "report": "said says called wrote quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
WORD_SYMBOLS = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}

Transducer = dict[tuple[int, str], tuple[int, str]]


#: A verb with its object, in either order, is a direct threat.
DIRECT: Transducer = {
    (0, "threat"): (1, "threat"),
    (1, "object after"): (0, "direct threat"),
    (1, "end"): (0, "end"),
    (0, "object before"): (2, "object before"),
    (2, "threat"): (2, "direct threat"),
    (2, "end"): (0, "end"),
}


def after(triggers: list[str], mark: str, matches: list[str]) -> Transducer:
    """Mark the matches that follow a trigger in a clause. What has no arc passes and keeps the state."""
    marked = {(1, x): (1, f"{mark} {x}") for x in matches}
    return {**{(0, x): (1, x) for x in triggers}, (1, "end"): (0, "end"), **marked}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``second``; its states are the pairs, numbered."""
    symbols = {"end", "insult", *SYMBOLS}
    firsts, seconds = ({s for s, _ in t} | {s for s, _ in t.values()} for t in (first, second))
    width, out = max(seconds) + 1, {}
    for a in firsts:
        for b in seconds:
            for symbol in symbols:
                next_a, written = first.get((a, symbol), (a, symbol))
                next_b, last = second.get((b, written), (b, written))
                out[a * width + b, symbol] = (next_a * width + next_b, last)
    return out


#: Insults and threats with every combination of marks; each transducer also marks what those before it have marked.
MATCHES = ["insult", "threat", "direct threat"]
GRAMMAR = DIRECT
for _mark, _triggers in {"aimed": ["target", "object after", "object before"], "denied": ["negation"], "reported": ["report"]}.items():
    GRAMMAR = compose(GRAMMAR, after(_triggers, _mark, MATCHES))
    MATCHES = [*MATCHES, *[f"{_mark} {x}" for x in MATCHES]]

#: Weights before anything is learned: a direct threat that is neither denied nor reported is toxic, however rare threats are among the labelled texts.
PRIOR = [12.0 if "direct" in x and "denied" not in x and "reported" not in x else 0.0 for x in MATCHES]


def stems(word: str) -> list[str]:
    """Beginnings of a word, and the word itself closed by a blank."""
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + " "]


def learn_insults(rows: DataFrame, text: str, label: str, least: int = 5, share: float = 0.01, odds: float = 30.0) -> dict[str, float]:
    """Stems that are typical of toxic texts, with the logarithm of their odds.

    A stem is kept if at least ``least`` toxic texts and ``share`` of them hold
    it, it is ``odds`` times as frequent there as in other texts, and no longer
    stem is in just as many toxic texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for value, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(LETTERS.findall(value.lower()))
                found[toxic].update({s for word in words for s in stems(word)})
        for toxic, counter in found.items():
            if not counter:
                continue
            yield pd.DataFrame({"stem": list(counter), "toxic": toxic, "n": list(counter.values())})

    known = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).dropna()
    n_good, n_bad = (known.where(F.col("toxic") == x).count() for x in (0, 1))
    counts = known.mapInPandas(count, "stem string, toxic int, n long").groupBy("stem")
    counts = counts.agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    typical = counts.where((F.col("bad") >= max(least, share * n_bad)) & (weight >= float(np.log(odds))))
    found = {stem: (bad, value) for stem, bad, value in typical.select("stem", "bad", weight).collect()}
    longer = {(stem[:-1], bad) for stem, (bad, _) in found.items()}
    return {stem: value for stem, (bad, value) in found.items() if (stem, bad) not in longer}


class _Reader(dict):
    """Symbol and weight of each word as it stands in a text, punctuation included; None for most."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults

    def __missing__(self, word: str) -> tuple[str, float, bool] | None:
        parts = LETTERS.findall(word)
        weight = max((self.insults.get(s, 0.0) for part in parts for s in stems(part)), default=0.0)
        symbol = "insult" if weight else next((WORD_SYMBOLS[p] for p in parts if p in WORD_SYMBOLS), "")
        ends = bool(CLAUSE_END.search(word))
        self[word] = found = (symbol, weight or 1.0, ends) if symbol or ends else None
        return found


def matched_weights(text: str | None, reader: _Reader) -> list[float]:
    """Sum of the weights of each kind of match, as logarithms of one more."""
    sums = dict.fromkeys(MATCHES, 0.0)
    state = 0
    for line in (text or "").lower().split("\n"):
        for symbol, weight, ends in filter(None, map(reader.__getitem__, line.split())):
            if symbol:
                state, written = GRAMMAR[state, symbol]
                if written in sums:
                    sums[written] += weight
            if ends:
                state, _ = GRAMMAR[state, "end"]
        state, _ = GRAMMAR[state, "end"]
    return np.log1p(list(sums.values())).tolist()


def clause_matches(text: Column, insults: dict[str, float]) -> Column:
    """``matched_weights`` of each text; a null or empty text has none."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = _Reader(insults)
        for batch in batches:
            if len(reader) > CACHED_WORDS:
                reader.clear()
            yield pd.Series([matched_weights(t, reader) for t in batch], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "array<double>")(text)


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: list[float], ridge: float = 1.0, rounds: int = 25) -> list[float]:
    """Weights of a logistic regression, drawn towards ``prior``, by Newton's method; the base comes last."""
    rows = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    expected = np.array([*prior, 0.0])
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (likely - labels) + penalty @ (weights - expected)
        curve = (rows * (likely * (1 - likely))[:, None]).T @ rows + penalty
        weights = weights - np.linalg.solve(curve, slope)
    return weights.tolist()


#: Texts of each label that a model learns from.
TEXTS_PER_LABEL = 4_000


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """``documents`` with their ``label``, for about ``TEXTS_PER_LABEL`` of each label.

    The sample is drawn from the labels of known documents before any text is
    read. Its size is bounded, so it can be sent to where the texts are.
    """
    known = labels.select(key, label).join(documents.select(key), key, "left_semi")
    return documents.join(F.broadcast(bounded_sample(known, label, TEXTS_PER_LABEL, key)), key)


class ToxicityModel:
    """Stems of insults and the weight of each kind of match."""

    def __init__(self, insults: dict[str, float], weights: list[float], base: float):
        self.insults, self.weights, self.base = insults, weights, base

    @classmethod
    def fit(cls, rows: DataFrame, text: str = "text", label: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
        """Learn from about ``texts_per_label`` texts of each label (0 or 1), or from all if there are fewer.

        If one label is missing, every text gets the same score: 1 if all
        known texts are toxic and 0 otherwise.
        """
        path = work_dir(rows.sparkSession, "toxicity-sample")
        bounded_sample(rows.where(F.col(text).isNotNull()), label, texts_per_label, text).select(text, label).write.parquet(path)
        sample = rows.sparkSession.read.parquet(path)
        labels = [x[0] for x in sample.select(F.col(label).cast("int")).distinct().collect()]
        if len(labels) < 2:
            return cls({}, [0.0] * len(MATCHES), 40.0 if labels == [1] else -40.0)
        insults = learn_insults(sample, text, label)
        known = sample.select(clause_matches(F.col(text), insults).alias("matches"), F.col(label).cast("double").alias("label")).toPandas()
        *weights, base = fit_logistic(np.stack(known["matches"]), known["label"].to_numpy(), PRIOR)
        return cls(insults, weights, base)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic."""
        terms = F.zip_with(clause_matches(text, self.insults), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(self.base)), lambda total, x: total + x)))
