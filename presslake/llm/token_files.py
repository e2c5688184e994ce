"""Token ids in compressed binary files, as transposed bit or byte planes.

A file holds the ids of a range of documents, in document order. Ids are cut into blocks of a fixed size; in
each block the bytes (or bits) of equal weight are stored together, because high bytes hardly vary, and every
plane is compressed by itself with zstandard. A directory at the end lists the blocks and the documents:

    block planes ... | directory (Arrow stream, zstandard) | length of the directory, 8 bytes | magic, 8 bytes
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from presslake.llm.encoding import ENCODE_BYTES, encode, vocabulary
from presslake.llm.files import create, filesystem, new_file, stored
from presslake.llm.texts import blocks, id_and_text, id_type
from presslake.plans.storage import run_dir
from presslake.sources.tables import read_table

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray, kind: str = "byte") -> list[bytes]:
    """Compressed planes of a block: 4 of bytes or 32 of bits, lowest weight first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    return [zstandard.compress(np.ascontiguousarray(p).tobytes(), 3) for p in planes.T]


def from_planes(planes: list[bytes], n: int, kind: str = "byte") -> np.ndarray:
    """The ``n`` ids of a block from its compressed planes."""
    table = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1)
    if kind == "bit":
        table = np.packbits(np.unpackbits(table, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(table).view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, planes: str = "byte", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, write them in ascending order of id, and return the list of files.

    Columns: ``part`` (order of the files), ``path``, ``documents`` and ``tokens``. Null ids come first; a null
    text is its end id alone; repeated rows are all kept; an empty table gives no file.
    """
    rows = id_and_text(docs, id_col, text_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = new_file(folder, ".ids"), None
        rest, index, known, total = np.empty(0, np.uint32), [], [], 0

        def put(ids: np.ndarray) -> None:
            parts = to_planes(ids, planes)
            index.append([out.tell(), len(ids), [len(p) for p in parts]])
            for p in parts:
                out.write(p)

        for batch in blocks(batches, ENCODE_BYTES):
            if out is None:
                out = create(path)
            ids, starts = encode(batch.column("text"), tokenizer, end_id)
            known.append(pa.table({"id": batch.column("id"), "tokens": np.diff(starts)}))
            total += len(ids)
            rest = np.concatenate([rest, ids])
            whole = len(rest) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                put(rest[at:at + BLOCK_IDS])
            rest = rest[whole:].copy()
        if out is None:
            return
        if len(rest):
            put(rest)
        table = pa.concat_tables(known).replace_schema_metadata({"blocks": json.dumps(index), "planes": planes})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        directory = zstandard.compress(sink.getvalue().to_pybytes())
        out.write(directory + len(directory).to_bytes(8, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path], "documents": [table.num_rows], "tokens": [total]})

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    return stored(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"), "token-files")


def read_token_file(path: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Documents of a file with their ids, in runs of whole documents of about a block."""
    store, name = filesystem(path)
    with store.open_input_file(name) as f:
        size = f.size()
        tail = f.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} isn't a token file")
        length = int.from_bytes(tail[:8], "little")
        table = pa.ipc.open_stream(zstandard.decompress(f.read_at(length, size - 16 - length))).read_all()
        kind = table.schema.metadata[b"planes"].decode()
        ends, done, held, first = np.cumsum(table["tokens"].to_numpy()), 0, [], 0
        have = 0
        for offset, n, sizes in json.loads(table.schema.metadata[b"blocks"]):
            raw, at = f.read_at(sum(sizes), offset), np.concatenate([[0], np.cumsum(sizes)])
            held.append(from_planes([raw[a:b] for a, b in zip(at[:-1], at[1:])], n, kind))
            have += n
            last = int(np.searchsorted(ends, have, "right"))
            if last > first:
                ids = np.concatenate(held)
                cut = int(ends[last - 1]) - done
                yield table.slice(first, last - first), ids[:cut]
                held, done, first = [ids[cut:]], int(ends[last - 1]), last


def read_token_files(files: DataFrame, kind: str) -> DataFrame:
    """Every document of the listed files: ``id, start, n_tokens, ids_crc32``; ``kind`` is the type of the ids.

    ``start`` counts the ids of all documents before it, in the files' order.
    """
    placed = files.withColumn("base", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).select("path", "base")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["base"]
                for docs, ids in read_token_file(row["path"]):
                    n = docs["tokens"].to_numpy()
                    at = np.concatenate([[0], np.cumsum(n)])
                    raw = memoryview(ids.tobytes())
                    crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    yield pa.RecordBatch.from_arrays([docs["id"].combine_chunks(), pa.array(start + at[:-1]), pa.array(n), pa.array(crc, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
                    start += int(at[-1])

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n).mapInArrow(read, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list each document's place, length and checksum as read back."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, run_dir(spark, "tokens"), vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")
