"""Pack token sequences into as few fixed-size training sequences as possible.

Texts become pieces of at most ``capacity`` tokens. Pieces are dealt over partitions, and each partition
is packed by best-fit decreasing. A lower bound from dual-feasible functions certifies a partition whose
number of sequences can't be beaten. Partitions with a gap hand in the pieces of their sequences with free
room, several partitions together, and best-fit decreasing runs again over them; the new packing counts
only where it needs fewer sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.encoding import ENCODE_BYTES, encode, vocabulary
from presslake.llm.files import stored
from presslake.llm.texts import blocks, id_and_text, id_type
from presslake.sources.tables import read_table

#: Pieces that a partition packs on average: its few unfilled sequences are then a small share of it.
PARTITION_PIECES = 8192
#: Partitions that exchange pieces with each other in a round of repacking.
EXCHANGE = 8


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each row's token ids: ``id, piece, start, length, ids_crc32``.

    Null and empty texts have the end id only. Repeated rows and null ids stay rows of their own.
    """
    docs = id_and_text(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, ENCODE_BYTES):
            ids, starts = encode(batch.column("text"), tokenizer, end_id)
            n = -(-np.diff(starts) // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begin = starts[row] + piece * capacity
            length = np.minimum(capacity, starts[row + 1] - begin)
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * b:4 * (b + k)]) for b, k in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, f"id {id_type(docs)}, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, longest first into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some bin has room for exactly r more
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        bins[at] = own
        if room > size:
            open_bins[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the bins needed.

    For each threshold t up to half the capacity a dual-feasible function counts a length over capacity - t as
    a whole bin, one under t as nothing and the others by their share of a bin; the largest sum is the bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    share = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    return int(np.max(number[-1] - number[capacity - t] - (-share // capacity)))


def _packed(rows: pd.DataFrame, bins: np.ndarray, capacity: int, base: int) -> pd.DataFrame:
    """The rows with their sequence, their offset there, and whether the sequence may be opened again."""
    order = np.argsort(bins, kind="stable")
    rows, bins = rows.iloc[order].reset_index(drop=True), bins[order]
    length = rows["length"].to_numpy()
    fill = np.bincount(bins, length).astype(np.int64)
    gap = len(fill) - fewest_bins(length, capacity)
    before = np.cumsum(length) - length
    new = np.diff(bins, prepend=-1) != 0
    return rows.assign(sequence_id=base + bins, offset=before - before[new][np.cumsum(new) - 1], open=(gap > 0) & (fill[bins] < capacity))


def pack(pieces: DataFrame, capacity: int = 2048, partitions: int | None = None, rounds: int = 2) -> DataFrame:
    """``pieces`` (``id, piece, length`` and more) with ``sequence_id`` and ``offset``.

    ``partitions`` follows from the number of pieces unless given, so that no task packs more on a larger table;
    ``pieces`` should be stored, as they are counted first. An empty table gives an empty table; ties are broken
    by id and piece.
    """
    n = partitions or max(1, -(-pieces.count() // PARTITION_PIECES))
    new = {"part": "int", "sequence_id": "long", "offset": "long", "open": "boolean"}
    schema = pieces.withColumns({name: F.lit(None).cast(kind) for name, kind in new.items()}).schema

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece"], ignore_index=True)
        return _packed(rows, best_fit_decreasing(rows["length"].to_numpy(), capacity), capacity, int(rows["part"].iloc[0]) << 32)

    packed = stored(pieces.withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(n)).cast("int")).groupBy("part").applyInPandas(first, schema), "packed")

    def repack(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def again(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["id", "piece"], ignore_index=True)
            bins = best_fit_decreasing(rows["length"].to_numpy(), capacity)
            if bins.max() + 1 >= rows["sequence_id"].nunique():
                return rows
            return _packed(rows, bins, capacity, (k << 56) + (int(rows["part"].iloc[0]) << 32))

        return again

    for k in range(1, rounds + 1):
        exchanged = packed.filter("open").withColumn("part", F.floor(F.col("part") / EXCHANGE).cast("int")).groupBy("part").applyInPandas(repack(k), schema)
        closed = packed.filter("not open").withColumn("part", F.floor(F.col("part") / EXCHANGE).cast("int"))
        packed = stored(closed.unionByName(exchanged), "repacked")
    return packed.drop("part", "open")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of 2,048 tokens from whole documents, as rows of pieces with their place."""
    pieces = stored(token_pieces(docs, tokenizer or vocabulary("word_bpe_49k.json")), "pieces", ENCODE_BYTES)
    return pack(pieces).withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with the training sequence that holds them and their offset in it."""
    return packed_documents(read_table(spark, data_dir, "documents"))
