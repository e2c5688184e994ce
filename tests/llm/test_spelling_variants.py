"""Spelling variants against comparing all pairs of words; all words are made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from presslake.llm import spelling_variants as sv


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 5 * counts[a] else None
    rows = set()
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        rows.add((a, form[a], root, counts[a], len(near[a]), counts[form[a]] if form[a] else None))
    return rows


def test_scan_finds_all_pairs_of_sorted_lists():
    random.seed(1)
    for _ in range(200):
        lists = [sorted({"".join(random.choices("abc", k=random.randint(0, 4))) for _ in range(random.randint(1, 30))}) for _ in range(4)]
        words = [w for part in lists for w in part]
        letters = np.array(words, "<U4").view("<u4").reshape(-1, 4)
        first = np.array([i == 0 for part in lists for i in range(len(part))])
        group = np.cumsum(first)
        found = list(zip(*(x.tolist() for x in sv.scan(letters, first))))
        want = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if group[i] == group[j] and one_edit(words[i], words[j])}
        assert len(found) == len(set(found)) and set(found) == want


def test_variants_equal_all_pairs(spark):
    random.seed(2)
    words = {"".join(random.choices("abé", k=random.randint(1, 9))) for _ in range(700)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "ÿÿÿÿÿÿ", "x"}
    counts = {w: random.choice([5, 6, 30, 40, 200, 1100, 6000]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert Counter(map(tuple, sv.spelling_variants(df).collect())) == Counter(expected(counts))
    assert sv.spelling_variants(df.limit(0)).count() == 0


def test_document_variants_equal_a_plain_recount(spark, tmp_path):
    random.seed(3)
    stems = ["".join(random.choices("abcdeÉé", k=random.randint(5, 9))) for _ in range(40)]
    texts = [(i, " ".join(random.choice([str.upper, str])(random.choice(stems)) for _ in range(300)) + "—Über×mäßig1x") for i in range(60)]
    texts += [(60, None), (61, ""), (None, stems[0] + " " + stems[1]), (62, texts[3][1]), (62, texts[3][1]), (63, (stems[2] + " ") * 5000)]
    spark.createDataFrame([(i, t, "w", 3) for i, t in texts], "doc_id long, text string, word string, n int").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            counts[w if h % 199 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = sv.document_spelling_variants(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, rows)) == Counter(expected(counts)) and any(r.form for r in rows)
