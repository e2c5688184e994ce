"""Deal rows over shards with a consistent-hash ring of bounded loads.

Every shard owns many arcs of the ring, one behind each of its virtual nodes. A row belongs to the arc that its
key's hash falls into. A shard takes rows up to its bound, and the rest continue clockwise to the next shard that
has room, so loads are even for certain and a change of the number of shards moves few rows.

The ring is cut into cells, several for each virtual node. Spark counts the rows of each cell, the walk around the ring
places these counts (not rows), and each row finds its shard by its rank in its cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from presslake.llm.texts import mixed
from presslake.sources.tables import read_table

#: The ring has at least 2 to this power cells. Their number depends on the shards only, so the driver gets a bounded number of counts.
CELL_BITS = 14
VIRTUAL_NODES = 64


def cell_bits(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> int:
    """The high bits of a hash that name its cell, so that there are at least four cells for each virtual node."""
    return max(CELL_BITS, (4 * shards * virtual_nodes - 1).bit_length())


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> np.ndarray:
    """The shard that owns each cell: that of the first virtual node at or after it, clockwise."""
    bits = cell_bits(shards, virtual_nodes)
    cells = 1 << bits
    shard = np.repeat(np.arange(shards), virtual_nodes)
    at = (mixed(np.arange(shards * virtual_nodes, dtype=np.uint64) + np.uint64(1)) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.lexsort([shard, at])
    at, shard = at[order], shard[order]
    return shard[np.searchsorted(at, np.arange(cells)) % len(at)]


def walk(counts: np.ndarray, owners: np.ndarray, shards: int, slack: float = 0.0) -> pd.DataFrame:
    """Where the rows of each cell go: ranks ``low`` up to ``high`` of ``cell`` fill ``shard`` from ``slot`` on.

    First each cell's rows go to its owner while that has room, in the order of the ring; then the rest of each
    cell continue clockwise, past full shards. A shard that owns no cell comes last on the ring. Bounds are the mean load
    times 1 + ``slack``; without slack, loads differ by one at most.
    """
    total = int(counts.sum())
    even = total // shards + (np.arange(shards) < total % shards)
    room = np.maximum(even, int(np.ceil(total / shards * (1 + slack))) if slack else 0).astype(np.int64)
    load, left, out = np.zeros(shards, np.int64), counts.astype(np.int64).copy(), []

    def put(cell: int, shard: int) -> None:
        n = min(int(left[cell]), int(room[shard] - load[shard]))
        if n > 0:
            low = int(counts[cell] - left[cell])
            out.append((cell, low, low + n, int(shard), int(load[shard])))
            load[shard] += n
            left[cell] -= n

    for cell in np.flatnonzero(counts):
        put(cell, owners[cell])
    new = np.flatnonzero(np.diff(owners, prepend=owners[-1] + 1))  # cells where another shard's arc begins
    arcs = np.concatenate([owners[new], np.setdiff1d(np.arange(shards), owners)])
    onward = (np.arange(len(arcs)) + 1) % len(arcs)  # from a full shard's arc to a later one that may have room

    def with_room(arc: int) -> int:
        passed = []
        while load[arcs[arc]] >= room[arcs[arc]]:
            passed.append(arc)
            arc = onward[arc]
        onward[passed] = arc
        return arc

    for cell in np.flatnonzero(left):
        arc = np.searchsorted(new, cell, "right") % len(arcs)
        while left[cell]:
            arc = with_room(arc)
            put(cell, arcs[arc])
    return pd.DataFrame(out, columns=["cell", "low", "high", "shard", "first_slot"]).astype({"shard": "int32"})


def assign_shards(df: DataFrame, key: list[str], shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` names the columns that place a row on the ring; list enough of them that no value holds a large share
    of all rows. Nulls are values like any other, and equal rows get places of their own. Existing columns of
    these two names are replaced. An empty table gives an empty table.
    """
    spark = df.sparkSession
    bits = cell_bits(shards, virtual_nodes)
    df = df.drop("shard", "slot").withColumn("__at", F.xxhash64(*key)).withColumn("__cell", F.shiftrightunsigned("__at", 64 - bits).cast("int"))
    counts = np.zeros(1 << bits, np.int64)
    for cell, n in df.groupBy("__cell").count().collect():
        counts[cell] = n
    moves = spark.createDataFrame(walk(counts, ring(shards, virtual_nodes), shards, slack), "__to int, low long, high long, shard int, first_slot long")
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy("__cell").orderBy("__at", *key)) - 1)
    found = (F.col("__cell") == F.col("__to")) & (F.col("__rank") >= F.col("low")) & (F.col("__rank") < F.col("high"))
    # At most one row per cell and shard boundary: broadcasting is safe at any number of rows.
    return ranked.join(F.broadcast(moves), found).withColumn("slot", F.col("first_slot") + F.col("__rank") - F.col("low")).drop("__at", "__cell", "__rank", "__to", "low", "high", "first_slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with their ``shard`` as one folder of Parquet files per shard, in the order of their slots."""
    df.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight shards whose row counts differ by one at most."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
