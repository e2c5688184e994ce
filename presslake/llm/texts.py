"""Vectorised access to the words of a text column, shared by the operators that work on Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Text handled at once in a task; a longer text is handled alone.
BLOCK_BYTES = 4 << 20
#: After a batch with more text, freed memory goes back to the system.
RELEASE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Letters, digits and everything outside ASCII belong to words.
WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but ASCII white space belongs to words.
VISIBLE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])

_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once: all that is needed for them but the sums stays small.
_PART = 1 << 16
_POWERS, _INVERSES = (np.cumprod(np.full(_PART, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under names of its own, so that other columns can't clash."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text starts (one more than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker lives on after its task, and allocators keep what they had at the peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None  # only in the GNU C library
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces with about ``size`` bytes in their ``text`` column, to bound memory."""
    for batch in batches:
        if batch.num_rows:
            _, starts = text_bytes(batch.column("text"))
            at = np.flatnonzero(np.diff(starts[:-1] // size, prepend=-1))
            for begin, end in zip(at, [*at[1:], batch.num_rows]):
                yield batch.slice(begin, end - begin)
            if starts[-1] > RELEASE_BYTES:
                release_memory()


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of ``inside`` bytes, and each text's first run (one more than texts)."""
    ok = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    begins = ok & (first[:-1] | ~np.concatenate([[False], ok[:-1]])[:len(ok)])
    ends = ok & (first[1:] | ~np.concatenate([ok[1:], [False]])[:len(ok)])
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, starts)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, blind to the case of A-Z and the same wherever the span lies."""
    if not len(begin):
        return np.empty(0, np.uint64)
    # The power of a place is that of its part times that within the part.
    before, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(data) // _PART, x[-1]))) for x in (_POWERS, _INVERSES))
    sums = np.zeros(len(data) + 1, np.uint64)
    for k, at in enumerate(range(0, len(data), _PART)):
        codes = _CODES[data[at:at + _PART]]
        codes *= _POWERS[:len(codes)]
        codes *= before[k]
        codes[:1] += sums[at]
        np.cumsum(codes, out=sums[at + 1:at + 1 + len(codes)])
    found = sums[end]
    found -= sums[begin]
    found *= _INVERSES[begin % _PART]
    found *= inverse[begin // _PART]
    return mixed(found)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` successive words of each text, and each text's first (one more than texts).

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = np.diff(first)
    full = np.zeros(len(words), np.uint64)
    for k in range(size):
        moved = np.zeros(len(words), np.uint64)
        moved[:len(words) - k] = words[k:]
        inner = np.arange(len(words)) + k < np.repeat(first[1:], n)
        full = np.where(inner, mixed(full * np.uint64(3) + moved), full)
    keep = np.maximum(n - size + 1, (n > 0).astype(n.dtype))
    at = np.concatenate([[0], np.cumsum(keep)])
    return full[np.repeat(first[:-1] - at[:-1], keep) + np.arange(at[-1])], at
