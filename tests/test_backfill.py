"""Series of scheduled runs, new publishers and imported files."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from presslake.plans import backfill, jobs, onboarding
from presslake.plans import inputs as I
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.operators import cards as C, dedup as D, fields as FL, keywords as K


def test_each_month_leaves_the_gold_of_all_cards_so_far(spark, sf001, tmp_path):
    rules, stop, pages = I.publisher_rules(spark, sf001), I.stop_words(spark, sf001), I.listing_pages(spark, sf001)
    pages = pages.unionByName(pages.limit(1).withColumns({"fetched_at": F.lit(datetime.datetime(2025, 11, 2, tzinfo=datetime.timezone.utc)), "html": F.lit("<p>none")}))
    run = lambda series: backfill.monthly_runs(spark, pages, rules, stop, str(tmp_path), series)
    got = sorted(map(tuple, run("first").collect()))
    want, cards = [], None
    for month, run_ts in ((1, "2026-02-01T00:00:00"), (2, "2026-03-01T00:00:00"), (3, "2026-04-01T00:00:00")):
        new = C.card_split(pages.where((F.year("fetched_at") == 2026) & (F.month("fetched_at") == month)), rules).withColumn("ingestion_timestamp", F.lit(run_ts))
        cards = new if cards is None else cards.unionByName(new)
        want += [(run_ts, *r) for r in K.top_keywords(D.first_valid(FL.article_fields(cards, rules)), stop).collect()]
    assert got == sorted(want)
    log = backfill.read_run_log(spark, str(tmp_path)).collect()
    assert [(r.run_ts, bool(r.error)) for r in log if r.layer == "failed"] == [("2025-12-01T00:00:00", True)]
    assert sum(r.rows for r in log if r.layer == "bronze") == cards.count() == ST.read_bronze_batches(spark, f"{tmp_path}/bronze").count()

    # The same series adds nothing; another one adds its cards to Bronze and ends with the same Silver.
    silver = lambda: sorted(map(str, ST.read_silver(spark, S.latest_version(spark, f"{tmp_path}/silver")).collect()))
    before = silver()
    assert sorted(map(tuple, run("first").collect())) == got and S.latest_version(spark, f"{tmp_path}/silver").endswith("3")
    last = [r[1:] for r in got if r[0] == "2026-04-01T00:00:00"]
    assert {tuple(r[1:]) for r in run("second").collect()} == set(last) and silver() == before
    assert ST.read_bronze_batches(spark, f"{tmp_path}/bronze").count() == 2 * cards.count()


def test_a_stopped_series_goes_on_with_the_step_it_lacks(spark, sf001, tmp_path, monkeypatch):
    rules, stop, pages = I.publisher_rules(spark, sf001), I.stop_words(spark, sf001), I.listing_pages(spark, sf001)
    usual = ST.silver_from_fields

    def stopped(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(ST, "silver_from_fields", stopped)
    with pytest.raises(KeyboardInterrupt):
        backfill.monthly_runs(spark, pages, rules, stop, str(tmp_path))
    monkeypatch.setattr(ST, "silver_from_fields", usual)
    got = backfill.monthly_runs(spark, pages, rules, stop, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, jobs.monthly_backfill(spark, sf001).collect()))
    assert ST.read_bronze_batches(spark, f"{tmp_path}/bronze").count() == C.card_split(pages, rules).count()


def test_onboarding_adds_the_history_of_one_label(spark, sf001, tmp_path):
    rule, publishers = jobs.HARBOR_LEDGER, spark.read.parquet(f"{sf001}/publishers.parquet")
    pages, bronze = I.listing_pages(spark, sf001), I.bronze_cards(spark, sf001)
    silver = jobs.article_dedup(spark, sf001)
    old = {r.article_url: tuple(r) for r in silver.collect()}
    got = onboarding.onboard_publisher(spark, rule, publishers, pages, bronze, silver, str(tmp_path), "2026-04-01T00:00:00").collect()
    rules = I.publisher_rules(spark, sf001) | onboarding.load_rules(onboarding.current_rules(spark, f"{tmp_path}/rules", publishers))
    own = lambda df: df.where(F.col("source") == "Harbor Ledger")
    cards = own(C.card_split(pages, rules)).withColumn("ingestion_timestamp", F.lit("2026-04-01T00:00:00"))
    every = D.first_valid(FL.article_fields(own(bronze).select(*cards.columns).unionByName(cards), rules)).collect()
    assert Counter(map(tuple, got)) == Counter(tuple(r) for r in every if r.article_url not in old) and got
    merged = {r.article_url: tuple(r) for r in ST.read_silver(spark, S.latest_version(spark, f"{tmp_path}/silver")).collect()}
    assert merged == old | {r.article_url: tuple(r) for r in got}
    assert len(onboarding.current_rules(spark, f"{tmp_path}/rules", publishers).collect()) == publishers.count() + 1
    nobody = onboarding.onboard_publisher(spark, rule | {"source": "Nobody"}, publishers, pages, bronze, silver, str(tmp_path), "2026-04-01T00:00:00")
    assert nobody.count() == 0 and len(onboarding.current_rules(spark, f"{tmp_path}/rules", publishers).collect()) == publishers.count() + 2
    with pytest.raises(ValueError):
        onboarding.add_rule(spark, f"{tmp_path}/rules", publishers, {"source": "X", "colour": "red"})


def test_files_are_read_each_on_its_own(spark, tmp_path, caplog):
    record = '{"article_url": "%s", "raw_html": "h", "source": "s", "page_seq": 7}'
    (tmp_path / "in" / "day 1+2").mkdir(parents=True)
    (tmp_path / "in" / "day 1+2" / "a.jsonl").write_bytes(f"{record % 'ä'}\r\n{{bad\r\r\n{record % 'b'}".encode())
    (tmp_path / "in" / "b.jsonl").write_text(record % "c" + "\n" + record % "c" + "\n")
    names = ["day 1+2/a.jsonl", "gone.jsonl", "b.jsonl", "gone too.jsonl"]
    got = ST.import_bronze_files(spark, str(tmp_path / "in"), names, str(tmp_path / "out"), "now").collect()
    assert Counter((r.file_name, r.article_url, r.ingestion_timestamp, r.page_seq) for r in got) == {
        ("day 1+2/a.jsonl", "ä", "now", 7): 1, ("day 1+2/a.jsonl", "b", "now", 7): 1, ("b.jsonl", "c", "now", 7): 2}
    assert sum("does not exist" in m for m in caplog.messages) == 2
    assert ST.read_bronze_batches(spark, str(tmp_path / "out" / "bronze")).count() == 4
    assert [(r.file_name, r.reason) for r in spark.read.json(str(tmp_path / "out" / "malformed")).collect()] == [("day 1+2/a.jsonl", "invalid_json")]
    assert ST.import_bronze_files(spark, str(tmp_path / "in"), ["gone.jsonl"], str(tmp_path / "out")).count() == 0
