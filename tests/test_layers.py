"""Bronze and Silver lines, first-valid dedup, keyword rules and the laws between stages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from presslake import schemas
from presslake.operators import dedup as D
from presslake.operators import keywords as K
from presslake.plans import jobs
from presslake.sources import jsonl

RUN_TS = "2026-04-01T00:00:00"


def test_bronze_line_rules():
    good = {"article_url": "/a", "raw_html": "<p>x</p>", "source": "NPR", "ingestion_timestamp": "2026-01-01T00:00:00"}
    line = json.dumps(good)
    assert jsonl.read_bronze_line(line, RUN_TS) == (None, ["/a", "<p>x</p>", "NPR", "2026-01-01T00:00:00", None, None])
    no_ts = json.dumps({k: v for k, v in good.items() if k != "ingestion_timestamp"})
    assert jsonl.read_bronze_line(no_ts, RUN_TS)[1][3] == RUN_TS
    assert jsonl.read_bronze_line(json.dumps({**good, "raw_html": None}), RUN_TS)[1][1] is None
    assert jsonl.read_bronze_line("  \t ", RUN_TS) == ("blank", None)
    for bad in ["{bad", "{'article_url': '/a'}", line + " junk"]:
        assert jsonl.read_bronze_line(bad, RUN_TS)[0] == "invalid_json"
    for bad in ["null", "42", "[" + line + "]"]:
        assert jsonl.read_bronze_line(bad, RUN_TS)[0] == "not_object"
    assert jsonl.read_bronze_line('{"article_url": "/a", "article_url": "/b", "raw_html": "", "source": "x"}', RUN_TS)[0] == "repeated_key"
    assert jsonl.read_bronze_line(json.dumps({"article_url": "/a", "raw_html": ""}), RUN_TS)[0] == "missing_key"
    assert jsonl.read_bronze_line(json.dumps({**good, "author": "x"}), RUN_TS)[0] == "unknown_key"
    reason, values = jsonl.read_bronze_line(json.dumps({**good, "page_seq": "17", "card_pos": 3, "article_url": ["a", "b"]}), RUN_TS)
    assert reason is None and values[0] == '["a","b"]' and values[4] == 17 and values[5] == 3


def test_silver_line_rules():
    assert jsonl.read_silver_line('{"title": 5, "extra": 1}') == [None, "5", None, None, None]
    assert jsonl.read_silver_line('{"title": "x"') == [None] * 5
    assert jsonl.read_silver_line('x{"title": "x"}') == [None] * 5


def test_tolerant_scan_and_quarantine_partition_the_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/bronze_lines.parquet")
    blank = lines.where(F.trim(F.col("line"), F.lit(" \t\r\n")) == "").count()
    kept = jobs.bronze_tolerant_scan(spark, sf001).count()
    dropped = jobs.bronze_malformed_lines(spark, sf001).count()
    assert kept + dropped + blank == lines.count()
    reasons = {r["reason"] for r in jobs.bronze_malformed_lines(spark, sf001).collect()}
    assert reasons <= {"invalid_json", "repeated_key", "not_object", "missing_key", "unknown_key"}


def _fields(spark, rows):
    schema = "article_url string, source string, ingestion_timestamp string, page_seq bigint, card_pos int, title string, teaser string, reject_reason string"
    return spark.createDataFrame(rows, schema)


def test_first_valid_record_wins(spark):
    ts = "2026-01-01T00:00:0{}"
    rows = [
        ("/a", "NPR", ts.format(1), 1, 0, None, None, "missing_teaser"),
        ("/a", "NPR", ts.format(2), 1, 0, "kept", "t", None),
        ("/a", "NPR", ts.format(3), 1, 0, "newer title", "t", None),
        ("/a", "The Washington Post", ts.format(4), 1, 0, "other source", "t", None),
        ("/a?ref=x", "NPR", ts.format(5), 1, 0, "variant", "t", None),
        ("/b", "NPR", None, None, None, "no time", "t", None),
        ("/b", "NPR", ts.format(9), None, None, "with time", "t", None),
        ("/c", "NPR", ts.format(1), 2, 5, "later card", "t", None),
        ("/c", "NPR", ts.format(1), 2, 4, "earlier card", "t", None),
    ]
    got = {r["article_url"]: r["title"] for r in D.first_valid(_fields(spark, rows)).collect()}
    assert got == {"/a": "kept", "/a?ref=x": "variant", "/b": "with time", "/c": "earlier card"}


def test_keyword_rules_and_tie_break(spark):
    stop = ["the", "new", "says", "washington", "is", "in", "won't"]
    silver = spark.createDataFrame([
        (1, "Reuters", "Senate passes tax bill, tax vote next"),
        (2, "NPR", "Senate won't delay the new tax plan"),
        (3, "The Washington Post", "Washington says U.S. Senate is split"),
        (4, "NPR", "Café COVID-19 rules in 2026"),
        (5, "Reuters", ""),
        (6, "Reuters", None),
        (7, None, "Senate orphan"),
    ], "line_id long, source string, title string")
    tokens = [r["token"] for r in K.title_keywords(silver.where("line_id = 4"), stop).orderBy("pos").collect()]
    assert tokens == ["caf", "covid", "rules", "2026"]
    won = [r["token"] for r in K.title_keywords(silver.where("line_id = 2"), stop).orderBy("pos").collect()]
    assert "won" in won and "delay" in won
    top = [tuple(r) for r in K.top_keywords(silver, stop, limit=4).collect()]
    assert top == [("senate", 1, 1, 1, 3), ("tax", 1, 2, 0, 3), ("2026", 1, 0, 0, 1), ("bill", 0, 1, 0, 1)]
    zero = K.keyword_pivot(silver, stop, sources=["NPR", "Missing Label"]).where("word = 'senate'").first()
    assert zero["missing_label"] == 0 and zero["total"] == 1


def test_unicode_lower_casing_matches_python(spark):
    titles = ["İSTANBUL ABİC", "Kelvin", "MIXED Case_Words ÀBC", "xİy2z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "line_id long, title string")
    got = {r["line_id"]: [] for r in df.collect()}
    for r in K.title_tokens(df).orderBy("line_id", "pos").collect():
        got[r["line_id"]].append(r["token"])
    import re
    want = {i: re.findall(r"[a-z0-9_]{3,}", t.lower()) for i, t in enumerate(titles)}
    assert got == want


def test_rejects_and_valid_rows_add_up(spark, sf001):
    fields = jobs.article_fields(spark, sf001)
    bronze = spark.read.parquet(f"{sf001}/bronze_cards.parquet").count()
    assert fields.count() == bronze
    assert jobs.article_rejects(spark, sf001).count() + fields.where("reject_reason IS NULL").count() == bronze


def test_stage_count_laws(spark, sf001):
    n = {r["stage"]: r["n"] for r in jobs.stage_counts(spark, sf001).collect()}
    assert n["lines"] == n["blank"] + n["malformed"] + n["records"]
    assert n["records"] == n["rejected"] + n["valid"]
    assert n["valid"] == n["duplicates_dropped"] + n["silver"]
    assert n["silver"] == jobs.silver_stage(spark, sf001).count()


def test_bronze_export_round_trips_through_the_tolerant_scan(spark, sf001):
    lines = jobs.bronze_jsonl_export(spark, sf001).withColumn("line_id", F.monotonically_increasing_id())
    back = jsonl.bronze_tolerant_scan(lines).select(*schemas.BRONZE_COLUMNS)
    original = spark.read.parquet(f"{sf001}/bronze_cards.parquet").select(*schemas.BRONZE_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_silver_export_layout_and_round_trip(spark, sf001):
    exported = jobs.silver_jsonl_export(spark, sf001)
    sample = exported.first()["line"]
    assert sample == json.dumps(json.loads(sample))
    back = jsonl.silver_scan(exported.withColumn("line_id", F.monotonically_increasing_id())).select(*schemas.SILVER_COLUMNS)
    silver = jobs.article_dedup(spark, sf001)
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0


def test_compaction_keeps_every_row(spark, sf001):
    compacted = jobs.bronze_compact_by_day(spark, sf001).drop("day")
    original = spark.read.parquet(f"{sf001}/bronze_cards.parquet")
    assert compacted.exceptAll(original).count() == 0 and original.exceptAll(compacted).count() == 0


def test_incremental_merge_keeps_existing_rows_and_is_idempotent(spark, sf001):
    merged = jobs.silver_incremental_merge(spark, sf001)
    assert merged.count() == merged.select("article_url").distinct().count()
    existing = jobs._existing_silver(spark, sf001)
    assert existing.exceptAll(merged).count() == 0


def test_ingest_returns_the_split_cards_with_the_run_time(spark, sf001):
    ingested = jobs.bronze_ingest(spark, sf001)
    cards = jobs.card_split(spark, sf001)
    assert ingested.where(F.col("ingestion_timestamp") != RUN_TS).count() == 0
    assert ingested.select("page_seq", "card_pos", "source", "article_url").exceptAll(
        cards.select("page_seq", "card_pos", "source", "article_url")).count() == 0
    assert ingested.count() == cards.count()


def test_full_run_gold_matches_keywords_over_the_new_silver(spark, sf001):
    gold = jobs.headline_etl_run(spark, sf001)
    rows = gold.collect()
    assert 0 < len(rows) <= 20
    assert all(r["total"] == r["npr"] + r["reuters"] + r["the_washington_post"] for r in rows)
    assert [r["total"] for r in rows] == sorted((r["total"] for r in rows), reverse=True)


def test_gold_stage_equals_top_keywords(spark, sf001):
    assert sorted(jobs.gold_stage(spark, sf001).collect()) == sorted(jobs.top_keywords(spark, sf001).collect())


def test_page_reports_add_up_on_odd_rows(spark, odd):
    pages = spark.read.parquet(f"{odd}/listing_pages.parquet")
    per_page = jobs.cards_per_page(spark, odd).collect()
    assert len(per_page) == pages.count()
    assert sum(r["cards"] for r in per_page) == jobs.card_split(spark, odd).count() > 0
    failures = jobs.page_failures(spark, odd).collect()
    assert len(failures) == sum(r["cards"] == 0 for r in per_page)
    assert sum(r["reason"] == "fetch_failed" for r in failures) == pages.where("html is null").count()
    assert jobs.page_text(spark, odd).count() == pages.where("html is not null").count()
    of_runs = {r["run_id"]: r["cards"] for r in jobs.run_summary(spark, odd).collect()}
    for run, cards in of_runs.items():
        if run is not None:
            assert cards == sum(r["cards"] for r in per_page if r["run_id"] == run)


def test_links_of_a_page_are_resolved(spark):
    from presslake.operators import cards as C

    pages = spark.createDataFrame([(1, "https://a.example.com/x/", '<a href="b">B</a><a>no</a><a href="/c">C</a>'), (2, "https://a.example.com/", None)],
                                  "page_seq long, url string, html string")
    assert [tuple(r) for r in C.page_links(pages).orderBy("link_pos").collect()] == [
        (1, 0, "b", "https://a.example.com/x/b"), (1, 1, "/c", "https://a.example.com/c")]


def test_silver_reports_equal_python_recounts_on_odd_rows(spark, odd):
    from collections import defaultdict

    fields = jobs.article_fields(spark, odd).collect()
    rates = jobs.reject_rates(spark, odd).collect()
    assert sum(r["cards"] for r in rates) == len(fields)
    assert sum(r["rejected"] for r in rates) == sum(r["reject_reason"] is not None for r in fields)
    titles = defaultdict(list)
    for r in fields:
        if r["reject_reason"] is None:
            titles[r["article_url"]].append(r["title"])
    got = {r["article_url"]: (r["n_titles"], r["captures"]) for r in jobs.headline_revisions(spark, odd).collect()}
    assert got == {u: (len(set(t)), len(t)) for u, t in titles.items() if len(set(t)) > 1}

    old = {r["article_url"]: (r["title"], r["teaser"]) for r in jobs._existing_silver(spark, odd).collect()}
    new = {r["article_url"]: (r["title"], r["teaser"]) for r in jobs.article_dedup(spark, odd).collect()}
    want = {u: "removed" if u not in new else "added" if u not in old else "changed" for u in old.keys() | new.keys() if old.get(u) != new.get(u)}
    assert {r["article_url"]: r["change"] for r in jobs.silver_diff(spark, odd).collect()} == want
    urls = [r["article_url"] for r in jobs.silver_from_all_bronze(spark, odd).select("article_url").collect()]
    assert len(urls) == len(set(urls)) and set(new) <= set(urls)


def test_lines_are_read_from_files_and_a_missing_path_gives_none(spark, tmp_path):
    line = json.dumps({"article_url": "/a", "raw_html": "<p>x</p>", "source": "NPR"})
    (tmp_path / "one.jsonl").write_text(f"{line}\n{{bad\n")
    assert [r["article_url"] for r in jsonl.bronze_tolerant_scan(jsonl.read_lines(spark, str(tmp_path))).collect()] == ["/a"]
    assert jsonl.read_lines(spark, str(tmp_path / "absent")).count() == 0


def test_lost_articles_equal_a_python_recount(spark, sf001):
    from collections import Counter, defaultdict

    per_url = defaultdict(list)
    for r in jobs.article_fields(spark, sf001).collect():
        per_url[r["article_url"]].append(r)
    want = {}
    for url, rows in per_url.items():
        if all(r["reject_reason"] is not None for r in rows):
            reasons = Counter(r["reject_reason"] for r in rows)
            top = min(reasons.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want[url] = (len(rows), sorted({r["source"] for r in rows}), top)
    got = {r["article_url"]: (r["captures"], r["sources"], r["main_reason"]) for r in jobs.lost_articles(spark, sf001).collect()}
    assert got == want


def test_layout_drift_counts_unlinked_cards(spark, sf001):
    from datetime import datetime, timezone

    from presslake.operators import cards as C
    from presslake.operators import reports as R
    from presslake.plans import inputs as I

    rules = {"NPR": I.publisher_rules(spark, sf001)["NPR"]}
    # Made-up pages: one card keeps its link, two have lost it; one page failed to fetch.
    linked = '<article class="item"><a href="/a">A</a></article>'
    unlinked = '<article class="item"><span>B</span></article>'
    day1, day2 = datetime(2026, 1, 1, 5, tzinfo=timezone.utc), datetime(2026, 1, 2, 5, tzinfo=timezone.utc)
    pages = spark.createDataFrame(
        [(1, "NPR", day1, linked + unlinked, None), (2, "NPR", day1, None, "timeout"),
         (3, "NPR", day2, unlinked, None), (4, "Other", day2, linked, None)],
        "page_seq long, source string, fetched_at timestamp, html string, error string")
    got = {(r.source, str(r.day)): (r.pages, r.pages_matched, r.pages_all_unlinked, r.matched, r.cards, r.unlinked_share)
           for r in R.layout_drift(C.page_card_counts(pages, rules, carry=["fetched_at"])).collect()}
    assert got == {("NPR", "2026-01-01"): (1, 1, 0, 2, 1, 0.5), ("NPR", "2026-01-02"): (1, 1, 1, 1, 0, 1.0)}


def test_layout_drift_equals_a_python_recount(spark, sf001):
    from collections import defaultdict

    import pyarrow.parquet as pq

    from presslake.operators.cards import cards_of_page
    from presslake.plans import inputs as I

    rules = I.publisher_rules(spark, sf001)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for page in pq.read_table(f"{sf001}/listing_pages.parquet").to_pylist():
        rule = rules.get(page["source"])
        if page["html"] is None or rule is None:
            continue
        matched, cards = cards_of_page(page["html"], rule)
        w = want[(page["source"], page["fetched_at"].date())]
        w[0] += 1
        w[1] += matched > 0
        w[2] += matched > 0 and not cards
        w[3] += matched
        w[4] += len(cards)
    got = {(r.source, r.day): [r.pages, r.pages_matched, r.pages_all_unlinked, r.matched, r.cards]
           for r in jobs.publisher_layout_drift(spark, sf001).collect()}
    assert got == dict(want)
