"""Operators on texts against plain recounts over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from presslake.llm import decontamination, encoding, language_model, near_duplicates, packing, repeated_passages, sharding, token_files, toxicity
from presslake.plans.storage import run_dir

DOCS = "doc_id long, text string, id string, k int, words string"  # the last three clash with names used inside
random.seed(4)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], DOCS)


ODD = [(900, None), (901, ""), (902, " \n"), (903, "one"), (None, "no id"), (904, "É İ 　x\x00y <|endoftext|> ..'s"), (905, "same same " * 400), (905, "same same " * 400), (906, prose(9000))]


def test_sharding_is_even_gapless_and_moves_few_rows(spark):
    docs = table(spark, [*ODD, *((i, "t") for i in range(800))])
    found = {n: sharding.assign_shards(docs, ["doc_id", "text"], n).collect() for n in (4, 5)}
    for n, rows in found.items():
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(rows) == 809 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(n))
    before, after = ({r.doc_id: r.shard for r in rows} for rows in found.values())
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)  # 80 % of rows would move if dealt by remainder
    assert sharding.assign_shards(docs.limit(0), ["doc_id"], 4).count() == 0


@pytest.mark.parametrize("shards, virtual_nodes", [(1, 64), (1000, 64), (3000, 1)])
def test_any_number_of_shards_is_filled_evenly(shards, virtual_nodes):
    owners = sharding.ring(shards, virtual_nodes)
    counts = np.random.default_rng(4).poisson(0.5, len(owners))
    counts[7] = 9_000  # a hot cell
    moves = sharding.walk(counts, owners, shards)
    moves["n"] = moves["high"] - moves["low"]
    loads, cells = moves.groupby("shard")["n"].sum(), moves.groupby("cell")["n"].sum()
    assert len(loads) == shards and loads.max() - loads.min() <= 1
    assert (cells == counts[cells.index]).all() and cells.sum() == counts.sum()


@pytest.mark.parametrize("ordinary", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts_do(name, ordinary):
    from tokenizers import Tokenizer

    path = encoding.vocabulary(name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = ordinary
    parts = ["a", "B", " ", "  ", "\n", "\t", "é", "́", " ", "　", "'s", "...", "1", "<|endoftext|>", "\x00", "\x1c", "Σ", "…", "word", "</w>", "#"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(3000)] + [None]
    ids, starts = encoding.encode(pa.array(texts, pa.string()), path, 7, ordinary)
    for k, text in enumerate(texts):
        assert ids[starts[k]:starts[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [7], repr(text)


def test_packing_covers_every_token_once(spark):
    docs = table(spark, [*ODD, *((i, prose(random.randint(1, 300))) for i in range(300))])
    pieces = packing.token_pieces(docs, encoding.vocabulary("word_bpe_49k.json"), 256)
    rows = packing.pack(pieces, 256, partitions=4).collect()
    assert len(rows) == pieces.count()
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= 1.03 * packing.fewest_bins(np.array([r.length for r in rows]), 256)
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_bin_bound_holds_and_best_fit_is_valid():
    for _ in range(200):
        lengths = np.random.randint(1, 33, random.randint(1, 60))
        bins = packing.best_fit_decreasing(lengths, 32)
        assert np.bincount(bins, lengths).max() <= 32
        assert math.ceil(lengths.sum() / 32) <= packing.fewest_bins(lengths, 32) <= bins.max() + 1


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_return_what_was_written(spark, planes):
    docs = table(spark, [*ODD, *((i, prose(400)) for i in range(200))])
    path = encoding.vocabulary("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, run_dir(spark, "ids"), path, 2, planes)
    rows = sorted(token_files.read_token_files(files, "long").collect(), key=lambda r: r.start)
    texts = sorted(((i, t) for i, t in [(r.doc_id, r.text) for r in docs.collect()]), key=lambda x: (x[0] is not None, x[0] or 0))
    ids, starts = encoding.encode(pa.array([t for _, t in texts], pa.string()), path, 2)
    assert [r.id for r in rows] == [i for i, _ in texts]
    assert [(r.start, r.n_tokens) for r in rows] == [(a, b - a) for a, b in zip(starts[:-1], starts[1:])]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]


def test_contamination_matches_a_direct_search(spark):
    items = [(1, prose(40)), (2, prose(13)), (3, "Three short words"), (4, None), (5, "?!"), (None, prose(20)), (6, "same same " * 10), (7, prose(30))]
    items.append((8, items[0][1]))
    texts = [*ODD, (1, items[0][1].upper()), (2, prose(30) + " " + items[1][1] + "! " + prose(600)), (3, "see three, short WORDS here"), (4, " ".join(items[7][1].split()[3:18]))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t in texts:
        w, hit, names = split(t), set(), set()
        for name, item in items:
            q = split(item)
            for at in range(max(len(q) - 12, min(len(q), 1))):
                window = q[at:at + 13]
                for p in range(len(w) - len(window) + 1) if name is not None else ():
                    if w[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        names.add(str(name))
        want.append((i, len(w), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(w)))
    got = decontamination.contamination(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_proximity_search_allows_moved_words(spark):
    texts = decontamination._keyed(spark.createDataFrame([(1, "alpha beta gamma"), (2, "alpha so beta gamma"), (3, "gamma beta")], "id long, text string"))
    wanted = spark.createDataFrame([(1, ["alpha", "beta", "gamma"])], "phrase long, terms array<string>")
    find = lambda slop: {r.id for r in decontamination.occurrences(texts, wanted, slop).join(texts, ["k1", "k2"]).collect()}
    assert find(0) == {1} and find(1) == {1, 2}


def _shingles(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = [*ODD]
    for base in range(12):
        words = prose(200).split()
        for copy in range(8):
            changed = list(words)
            for at in random.sample(range(200), random.choice([0, 0, 1, 2, 3, 6])):
                changed[at] = "changed" + str(random.random())[2:]
            texts.append((base * 10 + copy, " ".join(changed)))
    known = [(i, _shingles(t)) for i, t in texts if i is not None]
    group = {i: i for i, _ in known}
    for a, x in known:
        for b, y in known:
            if a < b and x and y and sum((x & y).values()) >= 0.8 * sum((x | y).values()) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert len(rows) == len(texts) and {r.id: r.group_id for r in rows if r.id is not None} == group
    assert all(r.kept == (r.id == r.group_id) for r in rows)


def test_signatures_estimate_weighted_similarity():
    a = np.arange(1, 400, dtype=np.uint64) * np.uint64(7919)
    x, y = np.random.randint(1, 9, len(a)).astype(float), np.random.randint(1, 9, len(a)).astype(float)
    s = near_duplicates.signatures(np.concatenate([a, a]), np.concatenate([x, y]), np.array([0, len(a), 2 * len(a)]), 4096)
    assert abs((s[0] == s[1]).mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum()) < 0.04


def test_repeated_passages_are_found_and_left_once(spark):
    shared, short = prose(60), prose(40)
    texts = [*ODD, *((i, f"{prose(99)} before{i} {shared} after{i} {prose(80)}") for i in range(30)), *((50 + i, f"{prose(90)} {short} {prose(90)}") for i in range(5)), (80, prose(300))]
    rows = repeated_passages.repeated_passages(table(spark, texts)).collect()
    for i in range(30):
        own = [r for r in rows if r.id == i]
        assert [(r.start, r.end, r.first_id, r.first) for r in own] == [(100, 160, 0, i == 0)], own
    assert not any(50 <= r.id <= 80 for r in rows)
    cut = repeated_passages.without_repeats(table(spark, texts))
    left = cut.collect()
    assert cut.columns == ["doc_id", "text", "id", "k", "words"] and len(left) == len(texts)
    assert [r.doc_id for r in left if shared in (r.text or "")] == [0]
    assert {(r.doc_id, r.text) for r in left if (r.doc_id or 0) >= 50 and r.doc_id != 905} == {(i, t) for i, t in texts if (i or 0) >= 50 and i != 905}


def test_no_text_is_lost_around_a_passage_with_an_earlier_owner(spark):
    passage, left, right = prose(60), prose(45), prose(45)
    long = f"{left} {passage} {right}"
    texts = [(1, f"{prose(30)} {passage} {prose(30)}"), (2, f"{prose(70)} {long} {prose(20)}"), (3, f"{prose(20)} {long} {prose(70)}")]
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeats(table(spark, texts)).collect()}
    assert [i for i in kept if passage in kept[i]] == [1]
    assert [i for i in kept if left in kept[i]] == [i for i in kept if right in kept[i]] == [2]
    for r in repeated_passages.repeated_passages(table(spark, texts)).collect():
        assert " ".join(dict(texts)[r.id].split()[r.start:r.end]) in dict(texts)[r.first_id]


def test_repeated_passages_match_all_runs_of_50_words(spark):
    frequent, before = prose(30), prose(30)  # many texts share the first, few also the words before it
    texts = [(i, f"{prose(60)} {before if i % 20 == 7 else prose(30)} {frequent} {prose(60)}") for i in range(200)]
    texts += [(300, "same same " * 60), (301, f"{prose(9)} {' '.join([prose(7)] * 12)}"), (302, texts[5][1]), (303, texts[5][1])]
    places = defaultdict(list)
    for i, t in texts:
        w = t.split()
        for at in range(len(w) - 49):
            places[tuple(w[at:at + 50])].append((i, at))
    want = {(i, p) for found in places.values() if len(found) > 1 for i, at in found for p in range(at, at + 50)}
    for partitions in ("8", "150"):
        usual = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = repeated_passages.repeated_passages(table(spark, texts)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        assert {(r.id, p) for r in rows for p in range(r.start, r.end)} == want
        assert all(r.first_id == min(i for i, _ in places[tuple(dict(texts)[r.id].split()[r.start:r.start + 50])]) for r in rows if r.id < 300)


def test_toxicity_learns_and_generalises_to_misspellings(spark):
    random.seed(1)
    bad = ["blorgish", "snarfle", "grumbus"]  # made-up insults
    texts = [(i, prose(30) + (f" {random.choice(bad)} " if i % 3 == 0 else " ") + prose(10)) for i in range(1500)]
    model = toxicity.fit(table(spark, texts), spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int"))
    rows = toxicity.with_toxicity(table(spark, [*ODD, (-1, prose(20) + " blorgissh " + prose(10)), *((10_000 + i, prose(40)) for i in range(50))]), model).collect()
    assert len(rows) == len(ODD) + 51 and all(0 <= r.score <= 1 for r in rows)
    clean = sorted(r.score for r in rows if (r.doc_id or 0) >= 10_000)
    assert next(r.score for r in rows if r.doc_id == -1) > clean[45]


def test_language_model_counts_and_beats_single_words(spark):
    pairs = {w: random.choices(VOCABULARY, k=2) for w in VOCABULARY}  # text in which a word nearly fixes the next

    def chain(n):
        out = [random.choice(VOCABULARY)]
        while len(out) < n:
            out.append(random.choice(pairs[out[-1]]))
        return " ".join(out)

    texts = [*ODD[:6], *((i, chain(120)) for i in range(400))]
    docs = table(spark, texts).selectExpr("*", "coalesce(doc_id % 5 != 0, false) as train")
    rows = language_model.score_texts(docs).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in texts if i is not None and i % 5 for w in words(t))
    total = sum(counts.values())
    want = {i: (len(words(t)), sum(counts[w] > 0 for w in words(t)), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t))) for i, t in texts}
    assert len(rows) == len(texts) and {r.train_tokens for r in rows} == {total}
    for r in rows:
        assert (r.n_tokens, r.n_known) == want[r.id][:2] and math.isclose(r.base_score, want[r.id][2], rel_tol=1e-9)
    held_out = [r for r in rows if not r.train and (r.id or 0) < 900]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_language_model_is_the_same_however_rows_are_batched(spark):
    docs = table(spark, [*ODD[:6], *((i, prose(5 + i % 9)) for i in range(100))]).selectExpr("*", "coalesce(doc_id % 5 != 0, false) as train")
    found, size = [], "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    for n in ("10000", "7"):
        spark.conf.set(size, n)
        found.append(sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in language_model.score_texts(docs).collect()))
    spark.conf.set(size, before)
    assert found[0] == found[1]


def test_language_model_scores_match_a_plain_recount(spark, monkeypatch):
    texts = [*ODD, *ODD[:2], *((i, prose(60)) for i in range(150))]
    docs = table(spark, texts).selectExpr("*", "coalesce(doc_id % 5 != 0, false) as train")
    learned = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *x: learned.append(learn(*x)) or learned[-1])
    monkeypatch.setattr(language_model, "RUN_WORDS", 700)  # several runs in a task
    monkeypatch.setattr(language_model, "GROUP_BYTES", 9000)  # several groups of words
    rows = language_model.score_texts(docs).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    train = [words(t) for i, t in texts if i is not None and i % 5]
    single, before, pairs = (Counter(x) for x in ((w for t in train for w in t), (c for t in train for c in ["", *t[:-1]]), (x for t in train for x in zip(["", *t], t))))
    total = sum(single.values())

    def score(t):
        out = 0.0
        for c, w in zip(["", *words(t)], words(t)):
            after, overall, even = learned[0][before[c].bit_length()]
            out += math.log10(after * pairs[c, w] / max(before[c], 1) + overall * single[w] / total + even / (len(single) + 1))
        return out

    assert sorted(round(r.score, 5) for r in rows) == sorted(round(score(t), 5) for _, t in texts)


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, run_dir(spark, "ids"), encoding.vocabulary("byte_bpe_50k.json"), 2), "long").count() == 0
    assert decontamination.contamination(none, spark.createDataFrame([(1, "x y")], "item_id long, text string")).count() == 0
    assert language_model.score_texts(none.selectExpr("*", "true as train")).count() == 0
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(none, model).count() == 0
