"""Ranked search against scoring every text for every query; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from presslake.llm import lexical_search


def ranking(texts, items, k):
    """All (item, rank, id, score), found by scoring every text with plain integers."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(split(t))) for i, t in texts if split(t)]
    count, words, df = len(bags), sum(sum(b.values()) for _, b in bags), Counter(w for _, b in bags for w in b)
    out = set()
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * count // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in split(text))
            if score:
                scored.append((-score, i is None, i or 0, i))
        out |= {(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("setting", ["usual", "small"])
def test_search_equals_scoring_every_text(spark, monkeypatch, setting):
    if setting == "small":  # many batches of queries, and blocks of a few texts
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", 900)
        monkeypatch.setattr(lexical_search, "LOOKUP_TERMS", 20)
        monkeypatch.setattr(lexical_search, "BLOCK_BITS", 1 << 12)
    random.seed(9)
    words = ["".join(random.choices("abcdeé9", k=random.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(random.choices(words, range(len(words), 0, -1), k=n))
    passage = prose(30)
    texts = [(i, prose(random.choice([1, 5, 40, 90, 300]))) for i in range(500)] + [(600 + i, f"{prose(20)} {passage.upper()} {prose(20)}") for i in range(4)]
    texts += [(700, None), (701, ""), (702, "?!"), (None, passage), (703, (words[0] + " ") * 3000), *((800 + i, texts[7][1]) for i in range(15)), (800, texts[7][1]), (900, prose(20_000))]
    items = [(1, passage), (2, None), (3, "?"), (4, "no-such-word-xyzzy"), (5, words[0]), (6, texts[7][1]), (6, texts[7][1]), *((10 + i, prose(12)) for i in range(20))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, id string, terms int")  # the last two clash with names used inside
    index = lexical_search.build_index(docs.repartition(3))
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == ranking(texts, items, 10)
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(index, spark.createDataFrame([], "item_id long, text string")).count() == 0
