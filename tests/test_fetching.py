"""Fetching into Bronze with made-up pages: every request counts, and stopped runs go on where they were."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from presslake.plans import fetching, jobs
from presslake.plans import inputs as I
from presslake.plans import stages as ST
from presslake.plans import storage as S

NPR_PAGE = '<article class="item"><h2 class="title"><a href="https://npr.example.org/{0}">Title {0}</a></h2><p class="teaser">T</p></article>' * 2


def transport(calls: str):
    """A made-up web that notes each request in a file of ``calls``, as tasks run in other processes."""

    def open_session():
        def get(url):
            with open(f"{calls}/{os.getpid()}", "a") as f:
                f.write(url + "\n")
            if "down" in url:
                raise TimeoutError("no answer")
            return (503, "busy") if "busy" in url else (200, NPR_PAGE.replace("{0}", url[-1]))

        return get

    return open_session


def requests(calls) -> Counter:
    return Counter(line for p in calls.iterdir() for line in p.read_text().splitlines())


def targets(spark, names, first=1):
    at = lambda k: datetime.datetime(2026, 1, 1 + (k * 7) % 20, tzinfo=datetime.timezone.utc)
    rows = [(first + k, 1, source, f"https://home/{first + k}", f"https://list/{name}", at(first + k)) for k, (source, name) in enumerate(names)]
    return spark.createDataFrame(rows, "target_id long, run_id long, source string, base_url string, url string, scheduled_at timestamp")


def test_each_target_is_requested_once(spark, sf0001, tmp_path):
    calls, out = tmp_path / "calls", str(tmp_path / "layers")
    calls.mkdir()
    fetch = lambda t: fetching.fetch_pages(t, transport(str(calls)))
    rules = I.publisher_rules(spark, sf0001)
    first = targets(spark, [("NPR", "a"), ("NPR", "down"), ("NPR", "busy"), ("Harbor Ledger", "b"), ("NPR", "c")])
    cards = fetching.fetch_to_bronze(spark, first.unionByName(first.limit(2)), rules, out, "2026-04-01T00:00:00", fetch)
    assert Counter(r.target_id for r in cards.collect()) == {1: 2, 5: 2} and cards.count() == 4
    assert set(requests(calls).values()) == {1} and len(requests(calls)) == 10
    log = {r.target_id: r for r in fetching.read_log(spark, f"{out}/fetches").collect()}
    assert (log[2].status, log[2].error, log[3].status, log[3].html) == (None, "TimeoutError: no answer", 503, None) and log[1].html
    by_time = sorted(first.collect(), key=lambda t: (t.scheduled_at, t.target_id))
    assert [t.target_id for t in by_time] == sorted(log, key=lambda i: log[i].page_seq)

    # Another run fetches only what is new, and numbers its pages behind the others.
    more = fetching.fetch_to_bronze(spark, first.unionByName(targets(spark, [("NPR", "d")], 9)), rules, out, None, fetch).collect()
    assert {r.target_id for r in more} == {9} and min(r.page_seq for r in more) > max(r.page_seq for r in log.values())
    assert fetching.fetch_to_bronze(spark, first, rules, out, None, fetch).count() == 0
    assert set(requests(calls).values()) == {1} and ST.read_bronze_batches(spark, f"{out}/bronze").count() == 6


def test_a_stopped_run_goes_on_without_requests(spark, sf0001, tmp_path):
    calls, out = tmp_path / "calls", str(tmp_path / "layers")
    calls.mkdir()
    wanted = targets(spark, [("NPR", "a"), ("NPR", "c")])
    fetching.fetch_once(spark, wanted, f"{out}/fetches", lambda t: fetching.fetch_pages(t, transport(str(calls))))

    def never(_):
        raise AssertionError("all targets have an answer")

    cards = fetching.fetch_to_bronze(spark, wanted, I.publisher_rules(spark, sf0001), out, None, never)
    assert cards.count() == 4 and set(requests(calls).values()) == {1}


def test_a_run_without_cards_fails_and_keeps_its_report(spark, sf0001, tmp_path):
    calls, out = tmp_path / "calls", str(tmp_path / "layers")
    calls.mkdir()
    with pytest.raises(ST.StageFailed):
        fetching.fetch_to_bronze(spark, targets(spark, [("NPR", "down"), ("NPR", "busy")]), I.publisher_rules(spark, sf0001), out, None,
                                 lambda t: fetching.fetch_pages(t, transport(str(calls))))
    report = spark.read.json(ST.failures_dir(f"{out}/bronze")).collect()
    assert [r.reason for r in report] == ["fetch_failed"] * 2


def test_captured_pages_give_the_cards_of_their_targets(spark, sf001):
    got = jobs.fetch_to_bronze(spark, sf001).collect()
    pages = {}
    for p in sorted(I.listing_pages(spark, sf001).collect(), key=lambda p: p.page_seq):
        if p.target_id is not None:
            pages.setdefault(p.target_id, p)
    split = Counter((r.page_seq, r.card_pos, r.article_url, r.raw_html) for r in jobs.card_split(spark, sf001).collect())
    sources = {t.target_id: (t.source, t.scheduled_at) for t in spark.read.parquet(f"{sf001}/fetch_targets.parquet").collect()}
    good = {p.page_seq for t, p in pages.items() if t in sources and p.html is not None and (p.status or 0) < 400}
    want = Counter({k: n for k, n in split.items() if k[0] in good})
    assert Counter((pages[r.target_id].page_seq, r.card_pos, r.article_url, r.raw_html) for r in got) == want and want
    numbers = {r.target_id: r.page_seq for r in got}
    assert sorted(numbers, key=numbers.get) == sorted(numbers, key=lambda t: (sources[t][1], t))
    assert S.batches(spark, sf001) == []
