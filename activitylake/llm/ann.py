"""Nearest neighbours by cosine with a forest of hash prefixes.

A tree gives every vector a long string of bits, one for the side of each of
its random planes, and keeps the strings sorted. The vectors that share a
prefix with a query are then one slice of the array. A search descends in all
trees to the longest match and ascends a bit at a time, in all trees at once,
until the slices hold enough candidates; those are compared exactly.

The vectors are dealt to shards of bounded size, each with its own forest, so
that no task or group grows with the table, and a shard's best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits in a hash string.
BITS = 32
#: Vectors in a shard, and queries that are broadcast at a time.
SHARD, QUERIES = 8192, 16_384
#: More than single precision can be off by when it picks the vectors to score in double precision.
ROUGH = 1e-4


class PrefixForest:
    """Sorted hash strings of some vectors, an array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, vectors.shape[1], BITS))
        codes = [self._codes(vectors, p) for p in self.planes]
        self.orders = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.orders, strict=True)]

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the vectors in the slices of the longest prefix length at which they hold ``wanted`` entries a tree on average."""
        codes = [self._codes(queries, p) for p in self.planes]
        slices = np.zeros((2, len(self.planes), len(queries)), dtype=np.int64)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):
            for tree, (own, mine) in enumerate(zip(self.codes, codes, strict=True)):
                first = mine[open_] >> free << free
                slices[0, tree, open_] = np.searchsorted(own, first)
                slices[1, tree, open_] = np.searchsorted(own, first + (1 << free))
            sizes = (slices[1] - slices[0])[:, open_].sum(axis=0)
            open_ = open_[sizes < min(wanted, len(self.codes[0])) * len(self.planes)]
        for low, high in zip(slices[0].T, slices[1].T, strict=True):
            found = np.zeros(len(self.codes[0]), dtype=bool)
            for order, a, b in zip(self.orders, low, high, strict=True):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _unit(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _nearest(shard: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, wanted: int) -> pd.DataFrame:
    """The k nearest rows of the shard for each query, its own row left out."""
    out = []
    shard = shard.sort_values("id")
    for width, rows in shard.groupby(shard["vector"].map(len)):
        asked = queries[queries["vector"].map(len) == width]
        if asked.empty:
            continue
        ids = rows["id"].to_numpy()
        (vectors, lengths), (sought, sought_lengths) = _unit(rows["vector"]), _unit(asked["vector"])
        forest = PrefixForest(vectors / lengths[:, None], trees)
        rough = (vectors / lengths[:, None]).astype(np.float32)
        for number, found in enumerate(forest.candidates(sought / sought_lengths[:, None], wanted)):
            query = asked["id"].iat[number]
            found = found[ids[found] != query]
            if len(found) > k:
                near = rough[found] @ (sought[number] / sought_lengths[number]).astype(np.float32)
                found = found[near >= np.partition(near, -k)[-k] - ROUGH]
            scores = (vectors[found] * sought[number]).sum(axis=1) / (lengths[found] * sought_lengths[number])
            best = np.argsort(-scores, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[found[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, row_id: str = "vec_id", vector: str = "embedding", k: int = 5, trees: int = 16, wanted: int = 320
) -> DataFrame:
    """The k rows with the largest cosine to each query: query_id, rank, the row's id, score.

    ``queries`` has the columns of ``rows``. Equal scores are ranked by the
    smaller id, and a row with the query's own id isn't returned for it.
    Vectors that are null, zero, of another length than the query, or hold
    null or non-finite components take no part; neither do rows without id.
    Repeated rows count once. ``wanted`` is how many entries of a tree a
    search looks at in each shard on average: more find more of the nearest.
    """
    spark = rows.sparkSession
    value = F.col(vector).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)

    def proper(table: DataFrame) -> DataFrame:
        return table.select(F.col(row_id).cast("long").alias("id"), value.alias("vector")).where(usable & F.col("id").isNotNull())

    # A shard returns its k best rows, so repeated ones must be gone before.
    own, asked = proper(rows).distinct(), proper(queries).distinct()
    shards = max(1, -(-own.count() // SHARD))
    dealt = own.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)))
    blocks = max(1, -(-asked.count() // QUERIES))
    found = None
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast(some)
        part = dealt.groupBy("shard").applyInPandas(_searcher(sent, k, trees, wanted), "query_id long, id long, score double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(row_id), "score")


def _searcher(sent, k: int, trees: int, wanted: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        return _nearest(shard, sent.value, k, trees, wanted)

    return run
