"""Vector links against all pairs, and archives read back, over small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from presslake.llm import archives, vector_links
from presslake.plans.storage import run_dir


@pytest.mark.parametrize("cell_rows", [2, 200])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_links, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.15, base[:5].repeat(6, 0)]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0]), (None, [1.0] * 16)]
    found = {r.id: r for r in vector_links.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true, got = near.sum(1) - 1, np.array([found[i].n_links for i, _ in rows])
    assert len(found) == len(rows) + len(odd) and (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)
    if cell_rows == 200:  # a single cell, which misses nothing
        lowest = np.arange(len(rows))
        while (lowest != (lower := np.where(near, lowest, len(rows)).min(axis=1))).any():
            lowest = lower
        assert (got == true).all() and [found[i].component_id for i, _ in rows] == lowest.tolist()
    assert vector_links.vector_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_visits_are_the_nearest_cells():
    rng = np.random.default_rng(6)
    halves = rng.random((50, 9)), rng.random((50, 7))
    row, cell = vector_links.visited_cells(halves, 0.3)
    summed = (halves[0][:, :, None] + halves[1][:, None, :]).reshape(50, -1)
    wanted = np.nonzero(summed <= summed.min(axis=1, keepdims=True) + 0.3)
    assert sorted(zip(row, cell)) == sorted(zip(*wanted)) and (np.diff(row) >= 0).all()


def test_every_vector_length_has_links_and_a_repeated_id_keeps_its_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [1.0, 2.0]), (4, [1.0, 2.1]), (5, [1.0, 2.0, 3.0]), (6, [2.0]), (7, [4.0]), (7, None)]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 1, 3), (5, 2, 1), (6, 1, 6), (7, 0, 7), (7, 1, 6)]


def test_loose_pairs_are_found_beside_a_large_tight_group(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 5)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(600, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    tight = base[0] + rng.normal(size=(1200, 16)) * 0.001
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, vector_links.COSINE * base + 0.43 * _aside(base, rng), tight]))]
    found = {r.id: r.n_links for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(found[i] > 0 for i in range(1200)) >= 0.99 * 1200


def _aside(unit, rng):
    """Random unit vectors at right angles to the given ones."""
    out = rng.normal(size=unit.shape)
    out -= (out * unit).sum(axis=1, keepdims=True) * unit
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def test_a_found_link_counts_for_both_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 2)
    monkeypatch.setattr(vector_links, "enough_steps", lambda *_: 2)  # so few that many pairs meet in one direction only
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base + rng.normal(size=base.shape) * 0.3]))]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    size = Counter(r.component_id for r in found)
    assert any(n > 1 for n in size.values()) and all((r.n_links > 0) == (size[r.component_id] > 1) for r in found)


def test_archives_and_index_return_every_page(spark):
    pages = [(i, f"http://www.site{i % 7}.example.com/p/{i % 40}?q=ü", random.choice(["<p>same</p>", "", None, f"<p>{i} é</p>" * 50])) for i in range(300)]
    pages += [(300, None, "x"), (301, "http://[broken", "y"), (302, "a\r\nb: c", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "warc")
    index = archives.write_index(archives.write_archives(table, folder), folder)
    rows = {int(r.page_id): r for r in archives.read_captures(archives.find_captures(index, table.select("url"))).collect()}
    last = {h or "": i for i, _, h in pages}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        body = (html or "").encode()
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode() and rows[i].payload_bytes == len(body)
        first = last[html or ""] == i
        assert rows[i].record_type == ("response" if first else "revisit") and rows[i].refers_to == (None if first else str(last[html or ""]))
        assert bytes(rows[i].payload) == (body if first else b"")
    one = archives.find_captures(index, table.filter("page_id = 5").select("url")).collect()
    assert {int(r.page_id) for r in one} == {i for i, u, _ in pages if u == pages[5][1]}


def test_odd_pages_are_archived(spark, tmp_path):
    pages = [(None, "http://a.example/", "x"), (1, "http://a.example/", "x"), (2, None, None), (3, "http://b.example/", "long " * 400_000), (4, "http://b.example/", "x"), (4, "http://b.example/", "x")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, path string")
    table.write.parquet(f"{tmp_path}/full/pages.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    rows = archives.archive_pages(spark, f"{tmp_path}/full").select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, 1, "response", None), (1, 1, "revisit", 4), (2, 0, "response", None), (3, 2_000_000, "response", None), *[(4, 1, "response", None)] * 2], key=str)
    assert archives.archive_pages(spark, f"{tmp_path}/empty").count() == 0
