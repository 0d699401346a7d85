"""All pairs of vectors within some distance, found exactly, and the groups they link.

Pivots cut the vectors into cells by the nearest pivot. On the unit sphere a
cosine is a distance, so the triangle inequality tells which other cells can
hold a partner of a vector: only those whose pivot isn't much further than its
own, nor further than the cell reaches. A vector visits those cells, and every
cell is then compared on its own. Of two cells only one is visited by the
other, so no pair is compared twice.

How many cells a vector visits depends on the data. Where vectors have groups
it is a few; where they lie alike in all directions it is nearly all, and the
work comes close to comparing everything with everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.llm.components import connected_components
from activitylake.llm.text import offsets
from activitylake.session import work_dir

#: Pivots at most; they are sent to every task.
MAX_PIVOTS = 4096
#: Visitors that are compared with a cell at a time.
TILE = 256
#: More than single precision can be off in a cosine; pairs closer to the limit are decided in double precision.
ROUGH = 1e-5
#: Allowance for rounding in distances to pivots.
SLACK = 1e-6


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Pivots:
    """Reference vectors for each vector length, numbered through."""

    def __init__(self, sample: pd.Series):
        lengths = sample.map(len)
        self.units = {width: unit_rows(sample[lengths == width]) for width in sorted(lengths.unique())}
        self.first = dict(zip(self.units, offsets([len(u) for u in self.units.values()]).tolist(), strict=False))

    def distances(self, vectors: pd.Series) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each vector length: rows, number of its first pivot, and distances from rows to pivots."""
        lengths = vectors.map(len).to_numpy()
        for width in np.unique(lengths):
            rows = np.flatnonzero(lengths == width)
            cosines = unit_rows(vectors.iloc[rows]) @ self.units[width].T
            yield rows, self.first[width], np.sqrt(np.maximum(0, 2 - 2 * cosines))


class Cells:
    """Sizes and reach of the cells, and how large ones are dealt out.

    A cell of more than ``most`` vectors is several parts. Parts are numbered
    through, and of two parts the one that lies less than half the way round
    after the other is visited, which spreads the visits evenly.
    """

    def __init__(self, sizes: dict[int, int], reach: dict[int, float], radius: float, most: int):
        self.numbers = np.array(sorted(sizes), dtype=np.int64)
        self.reach = np.array([reach[c] for c in self.numbers])
        self.parts = np.array([-(-sizes[c] // most) for c in self.numbers], dtype=np.int64)
        self.starts, self.radius = offsets(self.parts), radius

    def visits(self, own: int, home: int, distances: np.ndarray) -> np.ndarray:
        """The parts that a vector must visit, from its own cell and part and its distances to the pivots of ``numbers``."""
        near = (distances <= distances[own] + 2 * self.radius + SLACK) & (distances <= self.reach + self.radius + SLACK)
        near[own] = True
        places = np.flatnonzero(np.repeat(near, self.parts))
        n = self.starts[-1]
        ahead = (places - home) % n
        return places[(ahead > 0) & ((2 * ahead < n) | ((2 * ahead == n) & (home < places)))]


class Cell:
    """The vectors of one part, and what has been found out about them."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, cosine: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.copies, self.units = ids[order], copies[order], units[order]
        self.rough, self.cosine = self.units.astype(np.float32), cosine
        self.group, self.links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)

    def _near(self, units: np.ndarray) -> np.ndarray:
        cosines = units.astype(np.float32) @ self.rough.T
        near = cosines >= self.cosine - ROUGH
        if near.any():
            i, j = np.nonzero(near & (cosines < self.cosine + ROUGH))
            near[i, j] = (units[i] * self.units[j]).sum(axis=1) >= self.cosine
        return near

    def _join(self, near: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Merge the groups of the columns that a row has in common; returns the group of each row."""
        while True:
            mine = self.group[columns]
            rows = np.where(near, mine, len(self.ids)).min(axis=1)
            least = np.where(near, rows[:, None], len(self.ids)).min(axis=0)
            merged = np.arange(len(self.ids))
            np.minimum.at(merged, mine, least)
            if (merged[mine] == mine).all():
                return rows
            while (merged[merged] != merged).any():
                merged = merged[merged]
            self.group = merged[self.group]

    def compare_own(self) -> None:
        """Link the cell's vectors with each other."""
        for start in range(0, len(self.ids), TILE):
            near = self._near(self.units[start : start + TILE]) & (self.ids[start : start + TILE, None] != self.ids)
            rows = np.flatnonzero(near.any(axis=1))
            if len(rows):
                near = near[rows]
                self.links[start + rows] = near @ self.copies
                near[np.arange(len(rows)), start + rows] = True
                columns = np.flatnonzero(near.any(axis=0))
                self._join(near[:, columns], columns)

    def compare(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> Iterator[pd.DataFrame]:
        """Link visitors with the cell's vectors: id, root (one of those it is linked to), links."""
        for start in range(0, len(ids), TILE):
            some = slice(start, start + TILE)
            near = self._near(units[some]) & (ids[some, None] != self.ids)
            rows = np.flatnonzero(near.any(axis=1))
            if len(rows):
                near = near[rows]
                columns = np.flatnonzero(near.any(axis=0))
                self.links[columns] += copies[some][rows] @ near[:, columns]
                groups = self._join(near[:, columns], columns)
                yield pd.DataFrame({"id": ids[some][rows], "root": self.ids[groups], "links": near @ self.copies})

    def result(self) -> pd.DataFrame:
        found = self.links > 0
        return pd.DataFrame({"id": self.ids[found], "root": self.ids[self.group[found]], "links": self.links[found]})


def _compare(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Take each part's own vectors, which come first, and then its visitors as they arrive."""
    place, own, cell = None, [], None

    def closed() -> Iterator[pd.DataFrame]:
        nonlocal cell
        if own:
            rows = pd.concat(own)
            cell = Cell(rows["id"].to_numpy(), rows["copies"].to_numpy(), unit_rows(rows["vector"]), cosine)
            cell.compare_own()
            own.clear()

    for batch in batches:
        for (number, visits), rows in batch.groupby(["place", "visits"], sort=True):
            if number != place:
                closed()
                if cell:
                    yield cell.result()
                place, cell = number, None
            if not visits:
                own.append(rows)
                continue
            closed()
            if cell:
                yield from cell.compare(rows["id"].to_numpy(), rows["copies"].to_numpy(), unit_rows(rows["vector"]))
    closed()
    if cell:
        yield cell.result()


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_vectors(rows: DataFrame, cosine: float = 0.95, row_id: str = "vec_id", vector: str = "embedding", per_cell: int = 8192) -> DataFrame:
    """For each row: its id, ``n_links`` (other vectors at this cosine or above) and ``component_id`` (smallest id that links reach).

    Links are judged in double precision and only between vectors of equal
    length. A vector that is null, empty or zero, or that holds null or
    non-finite components, has none, and neither has a row without id. An id
    is one vector: repeated rows count once, and if an id comes with different
    vectors, their links are added up. Equal vectors are compared once, for all
    their ids. ``per_cell`` is how many vectors a task keeps in memory.
    """
    if not 0 < cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    spark, radius = rows.sparkSession, float(np.sqrt(2 - 2 * cosine))
    kind = "array<float>" if rows.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
    value = F.col(vector).cast(kind)
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    hashes = {f"hash{seed}": F.when(usable & F.col(row_id).isNotNull(), F.xxhash64(F.lit(seed), value)) for seed in (1, 2)}
    keyed = rows.select(F.col(row_id).alias("id"), value.alias("vector"), *[h.alias(name) for name, h in hashes.items()])
    given = keyed.where("hash1 is not null").groupBy("hash1", "hash2")
    given = _stored(given.agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.first("vector").alias("vector")), "vectors")

    n = given.count()
    sample = given.orderBy("hash1", "hash2").limit(min(MAX_PIVOTS, -(-n // per_cell))).select("vector")
    widths = given.groupBy(F.size("vector")).agg(F.first("vector").alias("vector")).select("vector")
    pivots = spark.sparkContext.broadcast(Pivots(sample.union(widths).toPandas()["vector"]))
    cells = _stored(given.select("id", "copies", "vector", _nearest(pivots)("vector").alias("cell")), "vector-cells")
    found = cells.groupBy("cell.cell").agg(F.count("*").alias("size"), F.max("cell.distance").alias("reach")).collect()
    layout = Cells({r["cell"]: r["size"] for r in found}, {r["cell"]: r["reach"] for r in found}, radius, per_cell)
    place = F.explode(_places(pivots, spark.sparkContext.broadcast(layout))("id", "vector", "cell.cell")).alias("at")
    sent = cells.select("id", "copies", "vector", place).select("id", "copies", "vector", F.abs("at").alias("place"), (F.col("at") < 0).alias("visits"))
    sent = sent.repartition(max(1, int(layout.starts[-1])), "place").sortWithinPartitions("place", "visits")
    links = _stored(sent.mapInPandas(lambda batches: _compare(batches, cosine), "id long, root long, links long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    named = given.select("hash1", "hash2", "id", "copies").join(counts, "id", "left").join(roots, "id", "left")
    n_links, root = F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.coalesce("root", "id")
    named = named.select("hash1", "hash2", n_links.alias("n_links"), root.alias("component_id"))
    out = keyed.select("id", "hash1", "hash2").join(named, ["hash1", "hash2"], "left")
    return out.select(F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _nearest(pivots):
    """The cell of each vector, by its nearest pivot, and the distance to that."""

    def run(vectors: pd.Series) -> pd.DataFrame:
        cell, distance = np.zeros(len(vectors), dtype=np.int32), np.zeros(len(vectors))
        for rows, first, distances in pivots.value.distances(vectors):
            cell[rows], distance[rows] = first + distances.argmin(axis=1), distances.min(axis=1)
        return pd.DataFrame({"cell": cell, "distance": distance})

    return F.pandas_udf(run, "cell int, distance double")


def _places(pivots, layout):
    """The part in which each vector lives, as a number from 1 on, and those it visits, as negative numbers."""

    def run(ids: pd.Series, vectors: pd.Series, cells: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(ids)
        own = layout.value
        for rows, first, distances in pivots.value.distances(vectors):
            held = np.flatnonzero((own.numbers >= first) & (own.numbers < first + distances.shape[1]))
            known = np.full((len(rows), len(own.numbers)), np.inf)
            known[:, held] = distances[:, own.numbers[held] - first]
            for row, mine in zip(rows.tolist(), known, strict=True):
                cell = np.searchsorted(own.numbers, cells.iat[row])
                part = int(ids.iat[row]) * 0x9E3779B97F4A7C15 % (1 << 64) >> 32
                home = own.starts[cell] + part % own.parts[cell]
                out[row] = np.concatenate([[home + 1], -1 - own.visits(cell, home, mine)])
        return pd.Series(out, dtype=object)

    run.__annotations__ = {"ids": pd.Series, "vectors": pd.Series, "cells": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "array<int>")
