"""Story jobs over small made-up rows, and against plain recounts of the tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from presslake.operators import stories as S
from presslake.plans import inputs as I
from presslake.plans import jobs
from presslake.plans import stories


def test_front_page_changes_match_a_walk_through_the_captures(spark, sf0001):
    found = {tuple(r) for r in stories.front_page_changes(spark, sf0001).collect()}
    times = {r.page_seq: r.fetched_at for r in I.listing_pages(spark, sf0001, ["page_seq", "fetched_at"]).collect()}
    pages = defaultdict(lambda: defaultdict(dict))
    for r in jobs.card_split(spark, sf0001).collect():
        urls = pages[r.source][times[r.page_seq], r.page_seq]
        urls[r.article_url] = min(r.card_pos, urls.get(r.article_url, r.card_pos))
    want = set()
    for source, captures in pages.items():
        order = sorted(captures)
        for a, b in zip(order, order[1:]):
            was, now = captures[a], captures[b]
            want |= {(source, b[1], b[0], u, "entered", now[u]) for u in now.keys() - was.keys()}
            want |= {(source, b[1], b[0], u, "left", was[u]) for u in was.keys() - now.keys()}
    assert want and found == want


def test_story_leads_give_hours_behind_the_first(spark):
    silver = spark.createDataFrame([
        (1, "A", "2026-01-01T10:00:00"), (2, "B", "2026-01-01T11:30:00"), (3, "B", "2026-01-02T00:00:00"), (4, "C", "2026-01-01T09:00:00"),
        (5, "A", "soon"), (6, "A", "2026-01-01T10:00:00"), (7, "A", None), (8, "A", "2026-01-03T00:00:00"), (9, "B", "2026-01-03T00:00:00"),
    ], "line_id long, source string, ingestion_timestamp string")
    groups = spark.createDataFrame([(i, 1) for i in (1, 2, 3, 4, 5)] + [(6, 6), (7, 6), (8, 8), (9, 8)], "line_id long, group_id long")
    rows = {(r.group_id, r.source): (r.articles, r.hours_behind) for r in S.story_leads(groups, silver, ["A", "B"]).collect()}
    assert rows == {(1, "A"): (1, 0.0), (1, "B"): (2, 1.5), (8, "A"): (1, 0.0), (8, "B"): (1, 0.0)}


def test_a_briefing_tells_each_story_once(spark):
    day = lambda d, h: f"2026-01-{d:02d}T{h:02d}:00:00"
    rows = [
        ("u1", "Senate passes budget bill tonight", None, "NPR", day(1, 1)), ("u2", "Budget bill passes Senate tonight", "t", "Reuters", day(1, 5)),
        ("u3", "Senate passes budget bill tonight", "t", "Wire", day(1, 0)), ("u4", "Senate passes budget bill tonight", "t", "NPR", day(2, 1)),
        ("u5", "Storm", "t", "Daily", day(1, 2)), ("u6", "Storm", "t", "NPR", day(1, 2)), ("u7", "No time", "t", "NPR", None),
    ]
    articles = spark.createDataFrame(rows, "article_url string, title string, teaser string, source string, ingestion_timestamp string")
    found = {r.article_url: r for r in S.daily_briefing(articles, [], ["Reuters", "NPR"]).collect()}
    assert set(found) == {"u2", "u4", "u5", "u6"}
    assert (found["u2"].articles, found["u2"].sources, found["u2"].day) == (3, ["Reuters", "NPR", "Wire"], datetime(2026, 1, 1).date())
    other = S.daily_briefing(articles, [], ["Wire"]).collect()
    assert sorted(r.articles for r in other) == [1, 1, 1, 3] and "u3" in {r.article_url for r in other}


def test_briefings_keep_articles_without_url_or_title_apart(spark):
    same, at = "Senate passes budget bill tonight", "2026-01-01T05:00:00"
    rows = [("u1", same, "NPR", at), ("u2", same, "Reuters", at), (None, same, "Reuters", at), ("u3", None, "NPR", at), ("u4", "", "NPR", at), ("u5", same, "NPR", "soon")]
    articles = spark.createDataFrame(rows, "article_url string, title string, source string, ingestion_timestamp string").selectExpr("*", "'t' as teaser")
    found = S.daily_briefing(articles, [], ["Reuters", "NPR"])
    assert {r.article_url: (r.articles, r.sources) for r in found.collect()} == {
        "u2": (2, ["Reuters", "NPR"]), None: (1, ["Reuters"]), "u3": (1, ["NPR"]), "u4": (1, ["NPR"])}


def test_briefings_find_stories_without_moving_urls(spark):
    articles = spark.createDataFrame([("u1", "Storm", "t", "NPR", "2026-01-01T05:00:00")], "article_url string, title string, teaser string, source string, ingestion_timestamp string")
    plan = S.daily_briefing(articles, [], ["NPR"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(number" in plan and "hashpartitioning(article_url" not in plan


def test_all_run_over_the_tables(spark, sf0001):
    dated = jobs.article_dedup(spark, sf0001).where("try_cast(ingestion_timestamp as timestamp_ntz) is not null").count()
    assert sum(r.articles for r in stories.daily_briefing(spark, sf0001).collect()) == dated
    leads = defaultdict(list)
    for r in stories.story_leads(spark, sf0001).collect():
        leads[r.group_id].append(r.hours_behind)
    assert all(len(hours) > 1 and min(hours) == 0 for hours in leads.values())
