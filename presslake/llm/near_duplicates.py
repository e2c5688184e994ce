"""Near-duplicate texts by BagMinHash signatures of their multisets of five-word shingles.

Every shingle has Poisson processes over the discretised weights 0-1, 1-2, 2-4, 4-8, ...: points with a time, a
weight and a component of the signature, all drawn from the shingle's hash and so the same in every text. A text
sees the points below the weight that the shingle has in it, and each component keeps the earliest one. Two
signatures agree in a component with the probability of the texts' weighted Jaccard similarity.

Texts that agree in a band of components are compared exactly. First each bucket's texts are compared with one of
them, which settles groups of copies. Where texts of a bucket are still apart, all of them are compared in blocks of
bounded size; only links come out of a block, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import stored
from presslake.llm.texts import BLOCK_BYTES, WORD, blocks, id_and_text, id_type, mixed, shingle_hashes, span_hashes, text_bytes, word_spans
from presslake.operators.graph import connected_components
from presslake.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at the threshold shares a band with a probability of 1 - (1 - 0.8**6)**24, over 0.999.
BANDS, ROWS = 24, 6
#: Texts of a bucket that meet in one task at most, twice.
BLOCK = 400


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """BagMinHash signature (``size`` arrival times) of each multiset; ``first`` says where each begins."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    best = np.full((n, size), np.inf)
    total = np.bincount(row, weights, n)
    # Expected to fill all components; rows with a gap go on with a later limit.
    limit = size * (np.log(size) + 2.0) / np.maximum(total, 1e-300)
    levels = 1 + int(np.ceil(np.log2(max(weights.max(initial=1), 1))))
    processes = []
    for level in range(levels):
        low, width = (0.0, 1.0) if level == 0 else (2.0 ** (level - 1), 2.0 ** (level - 1))
        at = np.flatnonzero(weights > low)
        processes.append((mixed(shingles[at] + np.uint64(level * 0x51ED27)), row[at], (weights[at] - low) / width, np.full(len(at), width)))
    state, row_of, share, width = (np.concatenate(x) for x in zip(*processes))
    every = np.arange(len(state))

    def step(of: np.ndarray, state: np.ndarray, time: np.ndarray | float) -> tuple[np.ndarray, ...]:
        """The processes at their next point."""
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        return of, state, time - np.log(_uniform(state)) / width[of]

    live = step(every, state, 0.0)
    while len(live[0]):
        late = []  # processes whose next point is after the limit
        while len(live[0]):
            ready = live[2] <= limit[row_of[live[0]]]
            late.append([x[~ready] for x in live])
            of, state, time = (x[ready] for x in live)
            point = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            column = ((point >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            unseen = (point & np.uint64(0xFFFFFFFF)) / 2.0**32 >= share[of]  # above the shingle's weight
            np.minimum.at(best.reshape(-1), row_of[of] * size + column, np.where(unseen, np.inf, time))
            live = step(of, state, time)
        gap = np.isinf(best.max(axis=1))
        limit = limit * 1.5
        live = [np.concatenate(x) for x in zip(*late)]
        live = [x[gap[row_of[live[0]]]] for x in live]
    return best


def text_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: ``id, whole`` (hash of the text's shingles), ``bands``, ``grams``.

    ``grams`` holds the sorted 32-bit hashes of all shingles, repeats included. Texts without words have null there.
    """
    docs = id_and_text(docs, id_col, text_col)
    bands = pa.list_(pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 2 << 20):
            data, starts = text_bytes(batch.column("text"))
            begin, end, first = word_spans(data, starts, WORD)
            grams, at = shingle_hashes(span_hashes(data, begin, end), first, SHINGLE_WORDS)
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            order = np.lexsort([grams, row])
            grams = grams[order]
            new = np.ones(len(grams), bool)
            new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
            kept = np.flatnonzero(new)
            weights = np.diff(np.append(kept, len(grams))).astype(np.float64)
            full = np.flatnonzero(np.diff(at) > 0)
            signature = np.zeros((len(at) - 1, BANDS * ROWS))
            if len(full):
                signature[full] = signatures(grams[kept], weights, np.append(np.searchsorted(kept, at[full]), len(kept)), BANDS * ROWS)
            mix = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
            for k in range(ROWS):
                mix = mixed(mix * np.uint64(3) + signature[:, k::ROWS].copy().view(np.uint64))
            short = (grams >> np.uint64(32)).astype("<u4")  # still sorted
            pieces = [short[a:b].tobytes() if b > a else None for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64)),
                 pa.array([r if p else None for r, p in zip(mix.view(np.int64).tolist(), pieces)], bands), pa.array(pieces, pa.binary())],
                ["id", "whole", "bands", "grams"])

    return docs.mapInArrow(read, f"id {id_type(docs)}, whole long, bands array<long>, grams binary")


def multiset_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays with repeats."""
    values, n = np.unique(a, return_counts=True)
    low, high = np.searchsorted(b, values, "left"), np.searchsorted(b, values, "right")
    shared = np.minimum(n, high - low).sum()
    return shared / max(len(a) + len(b) - shared, 1)


def _verified(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """The pairs of texts ``a, b`` whose multisets are similar enough."""
    sides = pairs.join(features.select(F.col("node").alias("a"), F.col("grams").alias("ga")), "a").join(
        features.select(F.col("node").alias("b"), F.col("grams").alias("gb")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [multiset_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) >= SIMILARITY
                    for x, y in zip(batch.column("ga").to_pylist(), batch.column("gb").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sides.select("a", "b", "ga", "gb").mapInArrow(compare, "a long, b long")


def overlaps(texts: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sorted arrays share, repeats counted."""
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    grams = np.concatenate(texts).astype(np.uint64)
    first = np.flatnonzero((np.diff(grams, prepend=~grams[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
    again = np.arange(len(grams)) - np.repeat(first, np.diff(np.append(first, len(grams))))
    # A multiset is the set of its hashes numbered by occurrence.
    _, column, times = np.unique(grams << np.uint64(32) | again.astype(np.uint64), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times[column] > 1)
    _, column = np.unique(column[common], return_inverse=True)
    text, shared = text[common], np.zeros((len(texts), len(texts)), np.float32)
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        at = slice(*np.searchsorted(column, [low, low + 4096]))
        table = np.zeros((len(texts), 4096), np.float32)
        table[text[at], column[at] - low] = 1
        shared += table @ table.T
    return shared


def _compared(members: DataFrame, features: DataFrame) -> DataFrame:
    """Links between texts of different groups in buckets cut into ``blocks``: each block meets every other once."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = members.withColumn("own", own).withColumn("other", other).select("band", "node", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        node, group = table["node"].to_numpy(), table["group"].to_numpy()
        texts = [np.frombuffer(x, "<u4") for x in table["grams"].to_pylist()]
        size, shared = np.array([len(t) for t in texts]), overlaps(texts)
        a, b = np.nonzero(np.triu(shared >= SIMILARITY * (size[:, None] + size - shared), 1))
        a, b = a[group[a] != group[b]], b[group[a] != group[b]]
        low = node.copy()
        while len(a):  # of each group of links, those to its smallest text are enough
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
            if (low == before).all():
                break
        found = low != node
        return pa.table({"a": low[found], "b": node[found]})

    return met.join(features.select("node", "grams"), "node").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _groups(links: DataFrame) -> DataFrame:
    return stored(connected_components(links).select(F.col("v").alias("node"), F.col("component").alias("label")), "groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group of near-duplicate texts: ``id, group_id`` (smallest id of the group) and ``kept``.

    Groups are chains of links of at least 0.8 between multisets of five-word shingles (a shorter text is one
    shingle). Only words count, without case. Texts without words and rows without id stay alone and are kept.
    """
    features = stored(text_features(docs, id_col, text_col), "text-features", BLOCK_BYTES)
    usable = features.filter("id is not null and grams is not null")
    # Copies are one node, named by the hash of its shingles.
    nodes = stored(usable.groupBy(F.col("whole").alias("node")).agg(F.first("bands").alias("bands"), F.first("grams").alias("grams")), "texts")
    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).filter("lead != last").drop("last")
    members = stored(members.join(leaders, "band"), "shared-buckets")
    links = stored(_verified(members.filter("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), nodes), "links")
    labels = _groups(links)
    apart = members.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("group"))
    sizes = apart.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rest = _compared(apart.join(sizes.filter("low != high").select("band", "blocks"), "band"), nodes)
    labels = _groups(links.unionByName(stored(rest, "more-links")))
    grouped = usable.select("id", F.col("whole").alias("node"))
    grouped = grouped.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    # Stored, so that the join below can split a group that holds a large share of the texts.
    smallest = stored(grouped.groupBy("label").agg(F.min("id").alias("group_id")), "smallest-ids")
    alone = features.filter("id is null or grams is null").select("id", F.col("id").alias("group_id"))
    found = grouped.join(smallest, "label").select("id", "group_id").unionByName(alone)
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("group_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
