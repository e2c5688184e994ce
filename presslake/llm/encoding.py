"""Token ids of whole text columns, tokenising each distinct word of a batch only once.

The vocabularies used here split a text into words before they merge letters, so the ids
of a text are the ids of its words in a row. A batch is cut into words with one vectorised
scan of its UTF-8 bytes, the distinct words are looked up in a bounded per-process cache,
and only the unknown ones reach the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslake.llm.texts import text_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words remembered by one Python worker; the cache starts again when it is full.
CACHE_WORDS = 1_500_000
#: Remembered words compared at once: Arrow makes a hash table of them each time.
LOOKUP_WORDS = 1 << 18
#: Text encoded at once; larger blocks repeat fewer words but take more memory.
ENCODE_BYTES = 12 << 20

_CACHES: dict[tuple[str, bool], tuple] = {}
_EMPTY = {"words": pa.array([], pa.large_binary()), "ids": np.empty(0, np.uint32), "ends": np.zeros(1, np.int64)}

_BYTES = np.arange(256)
_ASCII_WORD = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_SPACE = np.isin(_BYTES, [32, 10])
# Bytes that can't begin white space. Cuts are optional, so lead bytes of Unicode spaces are left out.
_NO_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION = np.isin(_BYTES, list(b"!\"#$%&()*+,-./:;=?@[]^`{}~"))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_edges(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted places where a text or, for every supported vocabulary, a new word starts, and the end of the data.

    A word starts at the last white space in front of it, and between an ASCII letter and punctuation.
    """
    edge = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        here, after = data[:-1], data[1:]
        edge[:-2] = _SPACE[here] & _NO_SPACE[after]
        edge[starts[(starts > 0) & (starts < len(data))] - 1] = False  # what follows there belongs to the next text
        edge[1:-1] |= _ASCII_WORD[here] & _PUNCTUATION[after]
    edge[starts] = True
    return np.flatnonzero(edge)


def _tokenizer(path: str, ordinary: bool) -> tuple[Tokenizer, dict]:
    """The tokenizer of a file and its cache: known ``words``, and the ``ids`` of all of them, which ``ends`` divides."""
    if (path, ordinary) not in _CACHES:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = ordinary
        _CACHES[path, ordinary] = (tokenizer, dict(_EMPTY))
    return _CACHES[path, ordinary]


def _with_special(texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Which texts hold the string of a special token."""
    found = np.zeros(len(texts), bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        found |= pc.match_substring(texts, token.content).fill_null(False).to_numpy(zero_copy_only=False)
    return found


def encode(texts: pa.Array, path: str, end_id: int, ordinary: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, each text's followed by ``end_id``, and where each text starts.

    Null counts as empty: such a text is its end id alone. The string of a special token, such as an end mark, gets that
    token's id, as the tokenizer does by default; with ``ordinary`` it is text like any other.
    """
    tokenizer, cache = _tokenizer(path, ordinary)
    data, starts = text_bytes(texts)
    edges = word_edges(data, starts)
    if not ordinary and (special := _with_special(texts, tokenizer)).any():  # such a text is encoded in one piece
        text = np.searchsorted(starts, edges, "right") - 1
        edges = edges[(edges == starts[text]) | ~np.append(special, False)[text]]
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = pieces.dictionary_encode()
    distinct = words.dictionary
    if len(cache["words"]) + len(distinct) > CACHE_WORDS:
        cache.update(_EMPTY)
    word = np.full(len(distinct), -1)
    for k in range(0, len(cache["words"]), LOOKUP_WORDS):
        found = pc.index_in(distinct, cache["words"].slice(k, LOOKUP_WORDS)).fill_null(-1).to_numpy()
        word = np.where(found < 0, word, found + k)
    unknown = np.flatnonzero(word < 0)
    word[unknown] = len(cache["words"]) + np.arange(len(unknown))
    new = distinct.take(pa.array(unknown))
    ids, sizes = [cache["ids"]], []
    for at in range(0, len(new), 20_000):
        found = [x.ids for x in tokenizer.encode_batch_fast(new[at:at + 20_000].cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
        sizes += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
    if len(new):
        cache.update(words=pa.concat_arrays([cache["words"], new]), ids=np.concatenate(ids), ends=np.append(cache["ends"], cache["ends"][-1] + np.cumsum(sizes)))
    word = word.astype(np.int32)[words.indices.to_numpy()]
    del pieces, words, distinct, new, ids
    at = np.zeros(len(word) + 1, np.int64)
    np.cumsum(np.diff(cache["ends"])[word], out=at[1:])
    flat = np.empty(at[-1], np.uint32)
    for k in range(0, len(word), 1 << 16):  # in parts, as places take much more memory than ids
        part = at[k:k + (1 << 16) + 1]
        flat[part[0]:part[-1]] = cache["ids"][np.repeat(cache["ends"][word[k:k + (1 << 16)]] - part[:-1], np.diff(part)) + np.arange(part[0], part[-1])]
    ends = at[np.searchsorted(edges, starts)]
    return np.insert(flat, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))
