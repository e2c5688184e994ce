"""Headline versions and front pages over small made-up records."""

from __future__ import annotations

from datetime import datetime

from presslake import schemas
from presslake.operators import dedup as D
from presslake.operators import reports as R
from presslake.plans import jobs


def test_a_headline_that_comes_back_is_a_new_version(spark):
    at = lambda hour: f"2026-01-01T{hour:02d}:00:00"
    row = lambda url, time, title, page=1, pos=0, reason=None: (url, "NPR", time, page, pos, title, "t", reason)
    rows = [
        row("a", at(3), "One"), row("a", at(1), "One"), row("a", at(1), "One"), row("a", at(2), "one"),
        row("a", at(2), "Later card", pos=1), row("a", at(4), "Bad", reason="missing_teaser"), row("a", None, "No time"),
        row("a", "soon", "No time"), row("b", at(5), "Same"), row("b", at(6), "Same"),
    ]
    found = R.headline_history(spark.createDataFrame(rows, schemas.FIELDS), D.arrival_key())
    hour = lambda h: datetime(2026, 1, 1, h)
    assert sorted(tuple(r) for r in found.collect() if r.article_url == "a") == [
        ("a", 1, "One", hour(1), hour(2)), ("a", 2, "one", hour(2), hour(3)), ("a", 3, "One", hour(3), None)]
    assert [tuple(r) for r in found.where("article_url = 'b'").collect()] == [("b", 1, "Same", hour(5), None)]


def test_times_are_utc_in_any_session(spark):
    rows = [("a", "NPR", "2026-03-08T02:30:00.25", 1, 0, "One", "t", None)]  # an hour that clocks in New York skip
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    fields = spark.createDataFrame(rows, schemas.FIELDS)
    times = [R.headline_history(fields, D.arrival_key()).select("valid_from"), R.story_lifetime(fields).select("first_seen")]
    found = [df.selectExpr("unix_micros(*)").first()[0] for df in times]
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [1_772_937_000_250_000] * 2


def test_front_page_is_the_latest_page_with_a_valid_card(spark):
    day = lambda d: datetime(2026, 1, d)
    rows = [
        ("NPR", day(1), 1, 0, "old", "t", "s", None), ("NPR", day(2), 2, 3, "x", "again", "s", None), ("NPR", day(2), 2, 1, "x", "first", "", None),
        ("NPR", day(2), 2, 0, "bad", None, None, "missing_title"), ("NPR", day(2), 2, 2, "y", "", "s", None),
        ("NPR", day(3), 3, 0, "z", None, None, "missing_title"), ("Reuters", day(1), 4, 5, "x", "r", "s", None),
    ]
    fields = spark.createDataFrame(rows, "source string, fetched_at timestamp, page_seq long, card_pos int, article_url string, title string, teaser string, reject_reason string")
    assert sorted(tuple(r) for r in R.front_page_digest(fields).collect()) == [
        ("NPR", 1, "x", "first", "", day(2)), ("NPR", 2, "y", "", "s", day(2)), ("Reuters", 1, "x", "r", "s", day(1))]


def test_both_run_over_the_tables(spark, sf0001):
    pages = {(r.source, r.article_url) for r in jobs.card_split(spark, sf0001).collect()}
    shown = jobs.front_page_digest(spark, sf0001).collect()
    assert shown and {(r.source, r.article_url) for r in shown} <= pages
    urls = {r.article_url for r in jobs.article_dedup(spark, sf0001).collect()}
    assert {r.article_url for r in jobs.headline_history(spark, sf0001).collect()} <= urls
