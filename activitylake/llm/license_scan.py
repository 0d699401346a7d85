"""Find license notices in texts by MinHash over overlapping windows.

Templates are sorted into classes by their number of shingles. A class has
windows of twice its size that start every ``size`` shingles, so a notice lies
whole in one of them and makes up at least an eighth of it, or a little less
if some of its words differ. A window is a candidate if any of ``HASHES``
minimum hashes is that of a template, which misses such a notice about once in
200 times at worst. Candidates are then verified by how many of the template's
shingles the window holds. Neighbours such as two versions of a license share
most of their words: a match counts only if most of its place in the text
isn't taken by one with more shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from activitylake.llm.decontaminate import split_words
from activitylake.llm.license_notices import license_notices
from activitylake.llm.text import offsets, pieces

SHINGLE, CONTAINED = 5, 0.8
HASHES, SMALLEST = 48, 4
CACHED_WORDS = 100_000

#: A tag that names licenses outright, and what stands between them.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", re.IGNORECASE)
JOINTS = re.compile(r"[()\s]+|\b(?:AND|OR)\b|\bWITH\s+\S+")


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of the ``SHINGLE`` words from each place on, from the words' hashes."""
    out = np.zeros(max(0, len(words) - SHINGLE + 1), dtype=np.uint64)
    for i in range(SHINGLE if len(out) else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(out)]
    return out ^ out >> np.uint64(31)


def tagged_licenses(text: str | None) -> list[str]:
    """Licenses that SPDX tags in the text name, without ``-only`` and ``-or-later``."""
    names = [name for tag in TAG.findall(text or "") for name in JOINTS.split(tag)]
    return [re.sub(r"(-only|-or-later|\+)$", "", name).rstrip(".-") for name in names if name]


class LicenseIndex:
    """Minimum hashes and shingles of the templates, by class. Templates of fewer words than a shingle can't be found."""

    def __init__(self, notices: dict[str, list[str]]):
        rng = np.random.default_rng(7)
        self.factors = rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.classes: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        known = _Hashes()
        for name, texts in notices.items():
            for text in texts:
                own = np.unique(shingles(np.array([known[w] for w in split_words(text)], dtype=np.uint64)))
                if len(own):
                    size = max(SMALLEST, 1 << (len(own) - 1).bit_length())
                    least = np.array([self._hashed(own, f).min() for f in self.factors])
                    self.classes.setdefault(size, []).append((name, own, least))

    @staticmethod
    def _hashed(values: np.ndarray, factor: np.uint32) -> np.ndarray:
        return (values >> np.uint64(32)).astype(np.uint32) * factor

    def _candidates(self, values: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Class, template and window of every equal minimum hash."""
        largest = max(self.classes)
        short = (values >> np.uint64(32)).astype(np.uint32)
        short = np.concatenate([short, np.repeat(short[-1:], -len(short) % largest)])
        found = set()
        for i, factor in enumerate(self.factors):
            least = (short * factor).reshape(-1, SMALLEST).min(axis=1)
            size = SMALLEST
            while size <= largest:
                windows = np.minimum(least, np.append(least[1:], least[-1]))
                if size in self.classes:
                    own = np.array([least[i] for _, _, least in self.classes[size]])
                    likely = np.zeros(1 << 16, dtype=bool)
                    likely[own >> np.uint32(16)] = True
                    places = np.flatnonzero(likely[windows >> np.uint32(16)])
                    at, numbers = np.nonzero(windows[places][:, None] == own)
                    found.update((size, number, w) for number, w in zip(numbers.tolist(), places[at].tolist(), strict=True))
                least, size = np.minimum(least[::2], least[1::2]) if size < largest else least, size * 2
        yield from sorted(found)

    def scan(self, texts: list[str | None], known: _Hashes) -> list[dict[str, float]]:
        """Licenses of each text, with the largest share of a template's shingles that a window holds."""
        out: list[dict[str, float]] = [dict.fromkeys(tagged_licenses(t), 1.0) for t in texts]
        matches = []
        own = [shingles(np.fromiter(map(known.__getitem__, split_words(t)), dtype=np.uint64)) for t in texts]
        values, bounds = np.concatenate(own), offsets([len(x) for x in own])
        for size, number, window in self._candidates(values) if len(values) and self.classes else ():
            name, template, _ = self.classes[size][number]
            low, high = window * size, min((window + 2) * size, len(values))
            for text in range(np.searchsorted(bounds, low, side="right") - 1, np.searchsorted(bounds, high)):
                start = max(low, bounds[text])
                held = values[start : min(high, bounds[text + 1])]
                found = np.isin(template, held)
                if found.mean() >= CONTAINED:
                    matches.append((-int(found.sum()), -float(found.mean()), name, text, start + np.flatnonzero(np.isin(held, template))))
        taken = np.zeros(len(values), dtype=bool)
        for _, share, name, text, places in sorted(matches, key=lambda m: m[:4]):
            if taken[places].mean() < 0.5:
                taken[places] = True
                out[text][name] = max(-share, out[text].get(name, 0.0))
        return out


def find_licenses(text: Column, notices: dict[str, list[str]] | None = None) -> Column:
    """Licenses whose notice stands in each text: a map from name to the share of the notice's 5-word shingles found.

    Shares are at least 0.8. Letter case, punctuation and line breaks don't
    matter. Licenses named by an SPDX tag have a share of 1. Other texts that
    are null, empty or shorter than 5 words have none. ``notices`` are those
    of common licenses by default.
    """
    index = LicenseIndex(notices or license_notices())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Hashes()
        for batch in batches:
            if len(known) > CACHED_WORDS:
                known.clear()
            found = [x for low, high in pieces(batch) for x in index.scan(batch.iloc[low:high].tolist(), known)]
            yield pd.Series(found, dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "map<string,double>")(text)
