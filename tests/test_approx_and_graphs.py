"""Near duplicates, story groups and PageRank against brute force; sketches and models within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from presslake.operators import graph as G
from presslake.operators import keywords as K
from presslake.operators import similarity as SIM
from presslake.plans import inputs as I
from presslake.plans import jobs, models, similarity


def _sets(spark, data_dir):
    rows = K.distinct_keyword_sets(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir)).collect()
    return {r["line_id"]: frozenset(r["words"]) for r in rows if r["words"] is not None and len(r["words"]) >= 3}


def _brute_pairs(sets, t=0.8):
    ids = sorted(sets)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= t:
                out[(a, b)] = j
    return out


def test_near_duplicate_pairs_equal_brute_force(spark, sf001):
    want = _brute_pairs(_sets(spark, sf001))
    got = {(r["line_id_a"], r["line_id_b"]): r["jaccard"] for r in similarity.minhash_near_duplicates(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_prefix_filter_finds_pairs_in_built_sets(spark):
    # Small invented keyword sets: near copies, an exact copy, and a chain linking two groups.
    rows = [
        (1, ["alpha", "beta", "gamma", "delta", "epsilon"]),
        (2, ["alpha", "beta", "gamma", "delta", "epsilon"]),
        (3, ["alpha", "beta", "gamma", "delta", "zeta"]),
        (4, ["alpha", "beta", "gamma", "delta", "zeta", "eta"]),
        (5, ["one", "two", "three"]),
        (6, ["one", "two"]),
        (7, ["x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8", "x9", "x10"]),
        (8, ["x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8", "y9", "y10"]),
    ]
    df = spark.createDataFrame([(i, sorted(w)) for i, w in rows], "line_id long, words array<string>")
    got = {(r["line_id_a"], r["line_id_b"]) for r in SIM.near_duplicate_pairs(df).collect()}
    want = set(_brute_pairs({i: frozenset(w) for i, w in rows if len(w) >= 3}))
    assert got == want


def test_short_and_long_sets_meet_all_their_near_copies(spark):
    # Invented keyword sets of 3 to 30 words, most of them changed copies of others.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        words = {f"w{v}" for v in rng.integers(0, 60, rng.choice([3, 5, 9, 12, 14, 16, 20, 30]))}
        if rows and rng.random() < 0.7:
            words = set(rows[rng.integers(len(rows))][1]) ^ {f"w{v}" for v in rng.integers(0, 60, rng.integers(0, 4))}
        rows.append((i, sorted(words)))
    df = spark.createDataFrame(rows, "line_id long, words array<string>")
    for threshold in (0.8, 0.5):
        want = _brute_pairs({i: frozenset(w) for i, w in rows if len(w) >= 3}, threshold)
        got = [tuple(r) for r in SIM.near_duplicate_pairs(df, threshold).collect()]
        assert len(got) == len(want) and {(a, b): j for a, b, j in got} == want


def test_a_story_of_many_versions_has_one_link_for_each(spark):
    # Any two of these invented headlines are similar, which makes 44,850 pairs.
    story = [f"s{i}" for i in range(8)]
    df = spark.createDataFrame([(i, sorted([*story, f"own{i}"])) for i in range(300)], "line_id long, words array<string>")
    edges, _ = SIM.set_graph(df)
    links = {(r["a"], r["b"]) for r in edges.collect()}
    assert links == {(0, i) for i in range(1, 300)}


def test_similar_sets_are_searched_once(spark):
    df = spark.createDataFrame([(1, ["a", "b", "c", "d"]), (2, ["a", "b", "c", "d", "e"])], "line_id long, words array<string>")
    edges, _ = SIM.set_graph(df)
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan
    assert [tuple(r) for r in edges.collect()] == [(1, 2)]


def test_copies_of_a_set_find_its_smallest_id_without_moving_words(spark):
    words = ["budget", "passes", "senate"]
    rows = [(3, words), (1, words), (1, words), (None, words), (5, ["budget", "senate", "vote"]), (None, ["a1", "b1", "c1"]), (6, ["budget", "senate"]), (7, None)]
    _, members = SIM.set_graph(spark.createDataFrame(rows, "line_id long, words array<string>"))
    assert "hashpartitioning(words" not in members._jdf.queryExecution().executedPlan().toString()
    assert Counter(tuple(r) for r in members.collect()) == Counter([(1, 3), (1, 1), (1, 1), (1, None), (5, 5), (None, None)])


def test_story_groups_are_connected_components(spark, sf001):
    sets = _sets(spark, sf001)
    parent = {v: v for v in sets}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in _brute_pairs(sets):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in sets:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for v in g}
    got = {r["line_id"]: (r["group_id"], r["size"]) for r in similarity.near_duplicate_headlines(spark, sf001).collect()}
    assert got == want


def test_components_of_long_chains_settle_in_few_rounds(spark):
    # A 300-vertex chain in id order, a 2000-vertex chain in shuffled id order,
    # a star, a lone edge and a self-loop; label propagation would need
    # hundreds of rounds.
    rng = np.random.default_rng(7)
    ordered = list(range(1, 301))
    shuffled = [int(v) for v in rng.permutation(np.arange(1000, 3000))]
    edges = [(a, b) for a, b in zip(ordered, ordered[1:])]
    edges += [(a, b) for a, b in zip(shuffled, shuffled[1:])]
    edges += [(5000, 5000 + k) for k in range(1, 40)] + [(9001, 9000), (9500, 9500), (1, 2)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r["v"]: r["component"] for r in G.connected_components(df, max_iterations=12).collect()}
    want = {v: 1 for v in ordered}
    want.update({v: 1000 for v in shuffled})
    want.update({5000 + k: 5000 for k in range(40)})
    want.update({9000: 9000, 9001: 9000, 9500: 9500})
    assert got == want


def test_keyword_centrality_equals_power_iteration(spark, sf001):
    pairs = jobs.keyword_cooccurrence(spark, sf001).collect()
    words = sorted({r["word_a"] for r in pairs} | {r["word_b"] for r in pairs})
    index = {w: i for i, w in enumerate(words)}
    n = len(words)
    w = np.zeros((n, n))
    for r in pairs:
        a, b = index[r["word_a"]], index[r["word_b"]]
        w[a, b] = w[b, a] = r["titles"]
    transition = w / w.sum(axis=1, keepdims=True)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - 0.85) / n + 0.85 * transition.T @ rank
        if np.abs(new - rank).sum() < 1e-13:
            rank = new
            break
        rank = new
    got = {r["word"]: r["score"] for r in similarity.keyword_centrality(spark, sf001).collect()}
    assert set(got) == set(words)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    assert max(abs(got[wd] - rank[index[wd]]) for wd in words) < 1e-8


def test_approx_distinct_urls_within_five_percent(spark, sf001):
    exact = {(r["source"], r["day"]): r["urls"] for r in jobs.publisher_volume_daily(spark, sf001).collect()}
    est = {(r["source"], r["day"]): r["urls_est"] for r in jobs.approx_distinct_urls(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_top_keywords_within_bounds(spark, sf001):
    totals = {r["word"]: r["total"] for r in jobs.keyword_pivot(spark, sf001).collect()}
    t20 = sorted(totals.values(), reverse=True)[19]
    got = jobs.approx_top_keywords(spark, sf001).collect()
    words = {r["word"] for r in got}
    assert len(got) <= 20
    assert all(abs(r["total_est"] - totals[r["word"]]) <= 0.01 * totals[r["word"]] for r in got)
    assert all(w in words for w, t in totals.items() if t > 1.02 * t20)
    assert not any(totals[w] < 0.98 * t20 for w in words)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_approx_quantiles_within_bounds(spark, sf001):
    silver = I.silver_rows(spark, sf001).where("title IS NOT NULL AND source IS NOT NULL")
    lengths = defaultdict(list)
    for r in silver.select("source", F.char_length("title").alias("n")).collect():
        lengths[r["source"]].append(r["n"])

    def exact(values, p):
        values = sorted(values)
        p = min(max(p, 0.0), 1.0)
        k = max(math.ceil(p * len(values)), 1)
        return values[k - 1]

    for r in jobs.approx_title_length_quantiles(spark, sf001).collect():
        v = lengths[r["source"]]
        assert exact(v, r["q"] - 0.01) <= r["value"] <= exact(v, r["q"] + 0.01)


def test_sample_is_within_its_bound(spark, sf001):
    population = Counter(r["source"] for r in jobs.article_dedup(spark, sf001).collect())
    sample = jobs.article_sample(spark, sf001).collect()
    got = Counter(r["source"] for r in sample)
    assert len({r["article_url"] for r in sample}) == len(sample)
    for source, n in population.items():
        f = 0.01
        assert abs(got[source] - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_classifier_beats_the_majority_bound(spark, sf001):
    scored = models.publisher_classifier(spark, sf001).collect()
    train = I.silver_rows(spark, sf001).where(
        "title IS NOT NULL AND source IN ('NPR', 'Reuters', 'The Washington Post') AND line_id % 5 != 0")
    majority = train.groupBy("source").count().orderBy(F.desc("count")).first()["source"]
    share = sum(r["label"] == majority for r in scored) / len(scored)
    accuracy = sum(r["label"] == r["predicted"] for r in scored) / len(scored)
    assert accuracy >= share - 0.02
    assert all(r["line_id"] % 5 == 0 for r in scored)


def test_classifier_learns_from_keywords_that_tell_publishers_apart(spark):
    words = [["game", "score"], ["vote", "senate"], ["stock", "market"]]
    rows = [(float(k % 3), [*words[k % 3][: 1 + k % 2], f"noise{k % 17}"]) for k in range(300)]
    hashed = models._hashed(spark.createDataFrame(rows, "label double, words array<string>"))
    found = models.fit_classifier(hashed).transform(hashed)
    assert found.where("prediction = label").count() > 290


def test_topics_and_vectors_have_their_shapes(spark, sf001):
    topics = models.headline_topics(spark, sf001, k=4, max_iter=5).collect()
    assert topics and all(len(r["topics"]) == 4 and abs(sum(r["topics"]) - 1) < 1e-6 for r in topics)
    vectors = models.keyword_embeddings(spark, sf001, size=8).collect()
    assert vectors and all(len(r["vector"]) == 8 for r in vectors)


def test_pagerank_equals_power_iteration(spark):
    # A small weighted graph with a hub, a chain and a separate pair.
    edges = [("hub", "a", 3.0), ("hub", "b", 1.0), ("hub", "c", 2.0), ("a", "b", 1.0),
             ("c", "d", 1.0), ("d", "e", 4.0), ("x", "y", 1.0)]
    got = {r["v"]: r["score"] for r in G.pagerank(spark.createDataFrame(edges, "a string, b string, w double")).collect()}
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = x
    transition = w / w.sum(axis=1, keepdims=True)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        rank = (1 - 0.85) / n + 0.85 * transition.T @ rank
    assert set(got) == set(names)
    assert max(abs(got[v] - rank[index[v]]) for v in names) < 1e-8
