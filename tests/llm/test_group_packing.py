"""Packing in random groups against direct encoding; all texts are made up for these tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from presslake.llm import group_packing
from presslake.llm.encoding import vocabulary


def first_fit(lengths, capacity):
    """The same rule without a tree: look at every bin in turn."""
    room, bins = [], {}
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        k = next((k for k, r in enumerate(room) if r >= lengths[at]), len(room))
        room += [capacity] * (k == len(room))
        room[k] -= lengths[at]
        bins[at] = k
    return [bins[at] for at in range(len(lengths))]


def test_tournament_tree_finds_the_first_bin_with_room():
    random.seed(3)
    for _ in range(300):
        lengths = [random.randint(1, 32) for _ in range(random.randint(1, 70))]
        assert group_packing.first_fit_decreasing(np.array(lengths), 32).tolist() == first_fit(lengths, 32)


@pytest.mark.parametrize("capacity", [32, 24])
def test_rooms_are_filled_and_every_token_keeps_one_place(capacity):
    random.seed(5)
    for _ in range(300):
        lengths = np.array([random.randint(1, capacity) for _ in range(random.randint(1, 40))])
        parts = list(zip(*(x.tolist() for x in group_packing.fill_rooms(lengths, group_packing.first_fit_decreasing(lengths, capacity), capacity))))
        tokens = Counter((item, t) for item, begin, n, _, _ in parts for t in range(begin, begin + n))
        assert tokens == Counter((item, t) for item, n in enumerate(lengths) for t in range(n))
        places = defaultdict(list)
        for _, _, n, own, offset in parts:
            places[own] += range(offset, offset + n)
        for found in places.values():
            assert sorted(found) == list(range(len(found))) and (len(found) == capacity or len(found) & (len(found) - 1) == 0)


def test_packed_documents_equal_direct_encoding(spark):
    from tokenizers import Tokenizer

    random.seed(6)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(500)]
    texts = [(1, None), (2, ""), (None, "no id"), (3, "same row"), (3, "same row"), (4, " ".join(random.choices(words, k=4000))), (5, "x<|endoftext|>y")]
    texts += [(i, " ".join(random.choices(words, k=random.randint(1, 90)))) for i in range(10, 400)]
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in texts], "doc_id long, text string, id string, doc int")  # the last two clash with names used inside
    path = vocabulary("word_bpe_49k.json")
    chunks = group_packing.token_chunks(docs, path, 128)
    packed = group_packing.pack_chunks(chunks, 128, group_texts=100)
    rows = packed.collect()
    own = defaultdict(list)
    for r in rows:
        own[r.doc].append(r)
    tokenizer = Tokenizer.from_file(path)
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in texts)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in group_packing.sequence_ids(chunks, packed, 128).collect()}
    got = Counter()
    for parts in own.values():
        ids = []
        for r in sorted(parts, key=lambda r: r.start):
            part = sequences[r.sequence_id][r.offset:r.offset + r.length]
            assert r.start == len(ids) and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            ids += part
        assert {r.doc_tokens for r in parts} == {len(ids)}
        got[parts[0].id, tuple(ids)] += 1
    assert got == want
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert all(len(s) == 128 or len(s) & (len(s) - 1) == 0 for s in sequences.values())
    assert group_packing.pack_chunks(group_packing.token_chunks(docs.limit(0), path)).count() == 0
