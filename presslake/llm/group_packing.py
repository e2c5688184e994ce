"""Pack texts of all lengths into fixed-size training sequences without padding, in random groups of texts.

Texts are dealt at random over groups of a few thousand, and each group is packed by first-fit decreasing: longest
first, into the first sequence with room, which a tournament tree of the sequences' rooms finds in logarithmic time.
Then the emptiest sequences are taken apart, and their tokens fill the room left in the others. What remains of a group
becomes a few sequences whose lengths are powers of two, which need no padding either. Only texts from those emptiest
sequences are cut, apart from texts longer than a whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.encoding import ENCODE_BYTES, encode, vocabulary
from presslake.llm.files import stored
from presslake.llm.texts import blocks, id_and_text, id_type
from presslake.sources.tables import read_table

#: Texts packed together, about.
GROUP_TEXTS = 4096
#: Cut parts that are sent to all tasks, at most (some 100 bytes each); more are joined with the stored ids by a shuffle.
BROADCAST_PARTS = 200_000


def token_chunks(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of all texts in chunks of at most ``capacity``.

    Columns: ``doc`` (a number for each row of ``docs``), ``id``, ``chunk_start`` (the text's ids before the chunk),
    ``chunk_length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit) and their ``ids_crc32``. Null and empty
    texts have the end id only. Repeated rows and null ids stay rows of their own.
    """
    numbered = id_and_text(docs, id_col, text_col).withColumn("doc", F.monotonically_increasing_id())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, ENCODE_BYTES):
            ids, starts = encode(batch.column("text"), tokenizer, end_id)
            tokens = np.diff(starts)
            n = -(-tokens // capacity)
            row = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * capacity
            edges = np.append(starts[row] + start, len(ids))
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(4 * edges), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("doc", "id")), pa.array(start), pa.array(np.diff(edges)), pa.array(tokens[row]), raw.cast(pa.binary())],
                ["doc", "id", "chunk_start", "chunk_length", "doc_tokens", "ids"])

    chunks = numbered.mapInArrow(cut, f"doc long, id {id_type(numbered)}, chunk_start long, chunk_length long, doc_tokens long, ids binary")
    return stored(chunks.withColumn("ids_crc32", F.crc32("ids")), "token-chunks", compression="zstd")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, longest first into the first bin with room for it."""
    most = min(len(lengths), 2 * int(lengths.sum()) // capacity + 1)  # at most one bin stays half empty
    leaves = 1 << max(most - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # of a node: the most room in any bin below it; nodes 2k and 2k + 1 are below k
    bins = np.empty(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable").tolist():
        size, k = int(lengths[at]), 1
        while k < leaves:
            k *= 2
            if room[k] < size:
                k += 1
        bins[at] = k - leaves
        room[k] -= size
        while k > 1 and room[k // 2] != (most_below := max(room[k], room[k ^ 1])):
            k //= 2
            room[k] = most_below
    return bins


def fill_rooms(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Take the emptiest bins apart so that all others are full, and the rest lies in bins of powers of two.

    Returns parts of the items: item, the part's place in it, its length, its bin and its place there.
    """
    fill = np.bincount(bins, lengths).astype(np.int64)
    full, rest = divmod(int(lengths.sum()), capacity)
    rank = np.empty(len(fill), np.int64)
    rank[np.argsort(-fill, kind="stable")] = np.arange(len(fill))
    own = rank[bins]
    order = np.argsort(own, kind="stable")
    stay, go = order[own[order] < full], order[own[order] >= full]
    before = np.cumsum(lengths[stay]) - lengths[stay]
    taken = np.zeros(full, np.int64)
    taken[rank[rank < full]] = fill[rank < full]
    whole = (stay, np.zeros(len(stay), np.int64), lengths[stay], own[stay], before - (np.cumsum(taken) - taken)[own[stay]])

    # Both the tokens to move and the rooms for them are laid out in a row; a part ends where either ends.
    powers = np.array([1 << k for k in range(rest.bit_length()) if rest >> k & 1], np.int64)[::-1]
    rooms, offsets = np.concatenate([capacity - taken, powers]), np.concatenate([taken, np.zeros(len(powers), np.int64)])
    item_ends, room_ends = np.cumsum(lengths[go]), np.cumsum(rooms)
    ends = np.union1d(item_ends, room_ends[rooms > 0])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    item, room = np.searchsorted(item_ends, starts, "right"), np.searchsorted(room_ends, starts, "right")
    moved = (go[item], starts - (item_ends - lengths[go])[item], ends - starts, room, offsets[room] + starts - (room_ends - rooms)[room])
    return tuple(map(np.concatenate, zip(whole, moved)))


def pack_chunks(chunks: DataFrame, capacity: int = 2048, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Where each part of the chunks goes: ``doc, id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` counts the text's ids before the part. A chunk that stays in one piece is one part. An empty table gives
    an empty table.
    """
    groups = max(1, round(chunks.filter("chunk_start = 0").count() / group_texts))
    places = chunks.select(F.pmod(F.xxhash64("doc"), F.lit(groups)).alias("group"), "doc", "id", "chunk_start", "chunk_length", "doc_tokens", "ids_crc32")
    kind = id_type(chunks)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "chunk_start"], ignore_index=True)
        lengths = rows["chunk_length"].to_numpy()
        item, begin, length, sequence, offset = fill_rooms(lengths, first_fit_decreasing(lengths, capacity), capacity)
        return rows.drop(columns="group").iloc[item].assign(begin=begin, length=length, sequence_id=(int(rows["group"].iloc[0]) << 32) + sequence, offset=offset)

    schema = f"doc long, id {kind}, chunk_start long, chunk_length long, doc_tokens long, ids_crc32 long, begin long, length long, sequence_id long, offset long"
    parts = stored(places.groupBy("group").applyInPandas(pack, schema), "packed-parts")
    cut = F.col("length") < F.col("chunk_length")
    cuts = parts.filter(cut).drop("ids_crc32")
    if cuts.count() <= BROADCAST_PARTS:
        cuts = F.broadcast(cuts)
    again = chunks.select("doc", "chunk_start", "ids").join(cuts, ["doc", "chunk_start"])
    summed = again.withColumn("ids_crc32", F.crc32(_part_of("ids"))).select(*parts.columns)
    return parts.filter(~cut).unionByName(summed).select(
        "doc", "id", (F.col("chunk_start") + F.col("begin")).alias("start"), "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _part_of(ids: str) -> F.Column:
    return F.substring(F.col(ids), (4 * F.col("begin") + 1).cast("int"), (4 * F.col("length")).cast("int"))


def sequence_ids(chunks: DataFrame, packed: DataFrame, capacity: int = 2048) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids`` (little-endian unsigned 32-bit)."""
    start = F.floor(F.col("start") / capacity) * capacity
    parts = packed.select("doc", "sequence_id", "offset", "length", start.alias("chunk_start"), (F.col("start") - start).alias("begin"))
    found = parts.join(chunks.select("doc", "chunk_start", "ids"), ["doc", "chunk_start"]).select("sequence_id", F.struct("offset", _part_of("ids").alias("ids")).alias("part"))
    joined = F.aggregate(F.sort_array(F.collect_list("part")), F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return found.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_all_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's parts with the training sequence of at most 2,048 tokens that holds each, without padding."""
    chunks = token_chunks(read_table(spark, data_dir, "documents"), tokenizer or vocabulary("word_bpe_49k.json"))
    return pack_chunks(chunks).drop("doc").withColumnRenamed("id", "doc_id")
