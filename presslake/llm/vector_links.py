"""Near-duplicate vectors with an inverted multi-index.

Vectors are cut in halves with a codebook each; the pairs of centroids form a grid of cells, which grows with the table
so that a cell holds about as many vectors at any size. Every vector visits the cells whose summed distance of both
halves exceeds that of its own cell by no more than a margin, and is compared exactly with the vectors that live there.

The margin is the least that finds the wanted share of a vector's neighbours: of those that some vectors have in the
whole table, and of ones made up at the least cosine that counts, since a table may hold few links or mostly tight ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import stored
from presslake.operators.graph import connected_components
from presslake.sources.tables import read_table

COSINE, RECALL = 0.9, 0.995
#: Vectors that live in one cell, on average.
CELL_ROWS = 200
#: Vectors that the codebooks are fitted on: so many, and more if there are too few for each centroid.
SAMPLE, SAMPLE_PER_CENTROID = 8_000, 16
#: Vectors compared with the whole table to set the margin, and the steps in which it is measured.
QUERIES, STEP = 2_000, 0.01
#: Vectors compared with each other at once; a fuller cell is split.
BLOCK = 2_000

Halves = tuple[np.ndarray, np.ndarray]


def _unit(rows: list) -> np.ndarray:
    table = np.array([np.frombuffer(x, np.float64) for x in rows])
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (half**2).sum(1)[:, None] + (book**2).sum(1) - 2 * half @ book.T


def codebook(half: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of Lloyd's algorithm, started from random rows."""
    rng = np.random.default_rng(3)
    centres = half[rng.choice(len(half), min(size, len(half)), replace=False)]
    for _ in range(rounds):
        near = np.concatenate([np.argmin(_distances(half[k:k + 1000], centres), axis=1) for k in range(0, len(half), 1000)])
        sums, n = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, half)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def fit(sample: np.ndarray, size: int) -> Halves:
    """Codebooks of both halves, with ``size`` centroids each."""
    cut = sample.shape[1] // 2
    return codebook(sample[:, :cut], size), codebook(sample[:, cut:], size)


def half_distances(vectors: np.ndarray, books: Halves) -> Halves:
    """Squared distances of each vector's halves to the centroids of their codebooks."""
    cut = books[0].shape[1]
    return _distances(vectors[:, :cut], books[0]), _distances(vectors[:, cut:], books[1])


def visited_cells(halves: Halves, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """``(row, cell)`` of all visits: cells up to ``margin`` farther than the nearest, found by walking both sorted lists."""
    orders = [np.argsort(h, axis=1, kind="stable") for h in halves]
    first, second = (np.take_along_axis(h, o, axis=1) for h, o in zip(halves, orders))
    bound, rows, cells = first[:, 0] + second[:, 0] + margin, [], []
    for i in range(first.shape[1]):
        left = bound - first[:, i]
        going = np.flatnonzero(second[:, 0] <= left)
        if not len(going):
            break
        n = (second[going] <= left[going, None]).sum(axis=1)
        row = np.repeat(going, n)
        rows.append(row)
        cells.append(orders[0][row, i] * second.shape[1] + orders[1][row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)])
    row = np.concatenate(rows)
    by_row = np.argsort(row, kind="stable")
    return row[by_row], np.concatenate(cells)[by_row]


def steps_between(x: Halves, y: Halves, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The margin, in steps, at which ``x[a]`` visits the cell of ``y[b]`` or the other way round."""
    beyond = lambda p, q, i, j: sum(h[i, np.argmin(other, axis=1)[j]] - h.min(axis=1)[i] for h, other in zip(p, q))
    return np.ceil(np.minimum(beyond(x, y, a, b), beyond(y, x, b, a)) / STEP).astype(np.int32)


def loosest_neighbours(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector another one in a random direction, as far away as linked vectors can be."""
    aside = np.random.default_rng(5).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    return COSINE * vectors + (1 - COSINE**2) ** 0.5 * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)


def enough_steps(query: np.ndarray, step: np.ndarray, n: np.ndarray, recall: float = RECALL) -> int:
    """The margin that finds ``recall`` of a query's neighbours on average, ``n`` of which are found from ``step`` on."""
    if not len(query):
        return 1
    share = n / np.bincount(query, n)[query] / len(np.unique(query))
    found = np.cumsum(np.bincount(np.maximum(step, 1), share))
    return int(np.searchsorted(found, min(recall, found[-1])))


def _labels(a: np.ndarray, b: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row reaches over the links ``a[i]`` - ``b[i]`` of one block."""
    low_a, low_b = ids_a.copy(), ids_b.copy()
    while True:
        before = low_a.sum() + low_b.sum()
        np.minimum.at(low_b, b, low_a[a])
        np.minimum.at(low_a, a, low_b[b])
        if low_a.sum() + low_b.sum() == before:
            return low_a, low_b


def _met(nodes: DataFrame, count: int, kind: str) -> DataFrame:
    """Links between distinct vectors of one length, summed per vector and block: ``node, n, label``."""
    size = max(1, ceil((count / CELL_ROWS) ** 0.5))
    drawn = nodes.orderBy(F.xxhash64("v"), "node").limit(max(SAMPLE, SAMPLE_PER_CENTROID * size)).select("v", "node").collect()
    sample = _unit([bytes(x["v"]) for x in drawn])
    books, queries, names = fit(sample, size), sample[:QUERIES], np.array([x["node"] for x in drawn[:QUERIES]])
    places, every_query = half_distances(queries, books), np.arange(len(queries))

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many neighbours of each query are found from which margin on."""
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                unit = _unit(part["v"].tolist())
                a, b = np.nonzero(unit @ queries.T >= COSINE)
                other = part["node"].to_numpy()[a] != names[b]
                a, b = a[other], b[other]
                if len(a):
                    yield pd.DataFrame({"query": b, "step": steps_between(half_distances(unit, books), places, a, b)}).value_counts().reset_index(name="n")

    # At most one row per query and step, and squared distances of unit vectors are small numbers.
    met = nodes.select("v", "node").mapInPandas(neighbours, "query int, step int, n long").groupBy("query", "step").agg(F.sum("n").alias("n")).toPandas()
    loose = steps_between(half_distances(loosest_neighbours(queries), books), places, every_query, every_query)
    margin = STEP * max(enough_steps(*(met[c].to_numpy() for c in ("query", "step", "n"))), enough_steps(every_query, loose, np.ones(len(queries))))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                halves = half_distances(_unit(part["v"].tolist()), books)
                own = (np.argmin(halves[0], axis=1) * halves[1].shape[1] + np.argmin(halves[1], axis=1)).astype(np.int32)
                row, cell = visited_cells(halves, margin)
                seen = [x.tobytes() for x in np.split(cell.astype(np.int32), np.searchsorted(row, np.arange(1, len(part))))]
                out = part.assign(own=own, seen=seen).iloc[row].assign(cell=cell.astype(np.int32))
                home = out["cell"] == out["own"]
                yield out.assign(seen=out["seen"].where(home, None), home=home)

    visitors = nodes.mapInPandas(visit, f"v binary, node {kind}, copies long, own int, seen binary, cell int, home boolean")
    # How many blocks the residents and the visitors of a cell are cut into. Spark broadcasts this only if its stored size is small.
    cells = stored(visitors.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK).cast("int").alias("inner"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("outer")).filter("inner > 0"), "cells")
    placed = visitors.join(cells, "cell")
    pick = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    residents = placed.filter("home").withColumn("i", pick("inner")).withColumn("o", every("outer")).select("cell", "i", "o", "node", "copies", "v", "seen")
    guests = placed.withColumn("o", pick("outer")).withColumn("i", every("inner")).select("cell", "i", "o", "node", "copies", "v", "own").toDF("in_cell", "in_i", "in_o", "node", "copies", "v", "own")

    def compare(near: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if near.empty or there.empty:
            return pd.DataFrame({"node": [], "n": [], "label": []})
        a, b = np.nonzero(_unit(near["v"].tolist()) @ _unit(there["v"].tolist()).T >= COSINE)
        x, y = near["node"].to_numpy(), there["node"].to_numpy()
        a, b = a[x[a] != y[b]], b[x[a] != y[b]]
        n = np.bincount(a, there["copies"].to_numpy()[b], len(x)).astype(np.int64)
        # A resident that visits the guest's own cell counts the pair there, any other one here.
        seen = [np.frombuffer(s, np.int32).astype(np.int64) for s in there["seen"]]
        visits = np.concatenate(seen) * len(y) + np.repeat(np.arange(len(y)), [len(s) for s in seen])
        missed = ~np.isin(near["own"].to_numpy().astype(np.int64)[a] * len(y) + b, visits)
        back = np.bincount(b[missed], near["copies"].to_numpy()[a[missed]], len(y)).astype(np.int64)
        low_x, low_y = _labels(a, b, x, y)
        met = np.unique(b)
        return pd.DataFrame({"node": np.concatenate([x[n > 0], y[met]]), "n": np.concatenate([n[n > 0], back[met]]), "label": np.concatenate([low_x[n > 0], low_y[met]])})

    return stored(guests.groupBy("in_cell", "in_i", "in_o").cogroup(residents.groupBy("cell", "i", "o")).applyInPandas(compare, f"node {kind}, n long, label {kind}"), "vector-links")


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``vectors``: ``id, n_links`` (others with a cosine of at least 0.9) and ``component_id``.

    Vectors that are null, zero, or hold null or non-finite numbers link with nothing, nor do rows without id. Only
    vectors of equal length link; each length has an index of its own. Equal vectors are compared once and count with
    their number. Ids should be unique: different vectors under one id don't link with each other and get the links of
    all of them.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), values.alias("v"))
    good = F.col("id").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False)))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["v"] = [(np.asarray(v, np.float64) / np.max(np.abs(v)) + 0.0).tobytes() for v in frame["v"]]
            yield frame

    kind = rows.schema["id"].dataType.simpleString()
    known = stored(rows.filter("good").select("id", "v").mapInPandas(pack, f"id {kind}, v binary"), "vectors")
    alone = rows.filter("not good").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    nodes = stored(known.groupBy("v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = nodes.groupBy(F.octet_length("v").alias("length")).count().filter("count > 1").orderBy("length").collect()
    met = None
    for length, count in lengths:
        part = _met(nodes.filter(F.octet_length("v") == length), count, kind)
        met = part if met is None else met.unionByName(part)
    if met is None:
        met = vectors.sparkSession.createDataFrame([], f"node {kind}, n long, label {kind}")
    counts = met.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("label").alias("b")).distinct()).select(F.col("v").alias("node"), "component")
    by_node = nodes.join(counts, "node", "left").join(groups, "node", "left")
    found = known.join(by_node, "v").select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return found.unionByName(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates, its group, and whether it is the one to keep."""
    found = vector_links(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
