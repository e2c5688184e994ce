"""Runs repeated in one folder, tables of several files, and single odd pages or lines (all made up for these tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presslake.functions.html import parse, text_of
from presslake.plans import inputs as I
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.plans import streams
from presslake.sources import jsonl


def _pipeline(spark, data, out, pages):
    return ST.run_pipeline(spark, pages, I.bronze_cards(spark, data), I.publisher_rules(spark, data), I.stop_words(spark, data), out, "2026-04-01T00:00:00", show=False)


def test_second_run_adds_bronze_and_keeps_silver_and_gold(spark, sf001, tmp_path):
    out, pages = str(tmp_path), I.listing_pages(spark, sf001)
    first = _pipeline(spark, sf001, out, pages)
    silver, gold = (sorted(map(str, x.collect())) for x in (ST.read_silver(spark, first["silver"]["silver_path"]), first["gold"]))
    again = _pipeline(spark, sf001, out, pages)
    assert ST.read_bronze_batches(spark, f"{out}/bronze").count() == 2 * first["bronze"]["rows"]
    assert sorted(map(str, ST.read_silver(spark, again["silver"]["silver_path"]).collect())) == silver
    assert sorted(map(str, again["gold"].collect())) == gold
    with pytest.raises(ST.StageFailed):
        ST.build_silver(spark, I.bronze_cards(spark, sf001).limit(0), I.publisher_rules(spark, sf001), out)
    assert S.latest_version(spark, f"{out}/silver") == again["silver"]["silver_path"]
    with pytest.raises(ST.StageFailed):
        _pipeline(spark, sf001, out, pages.limit(0))
    assert ST.build_gold(spark, ST.read_silver(spark, again["silver"]["silver_path"]).limit(0), set(), f"{out}/gold", show=False) is None


def test_stream_reads_tables_of_several_files(spark, sf001, tmp_path):
    for name in ("publishers", "stop_words", "bronze_cards"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = lambda folder: sorted(map(str, streams.silver_stream_restart(spark, folder).collect()))
    assert len(rows(str(tmp_path))) > 0 and rows(str(tmp_path)) == rows(sf001)


def test_odd_markup_and_numbers_stop_nothing(spark):
    assert text_of(parse("<p>a<![foo[bar]]>b</p>")) == "ab"
    record = '{"article_url": %s, "raw_html": "h", "source": "s", "page_seq": %s}'
    lines = [record % ('"a"', '"' + "9" * 5000 + '"'), record % ("1e400", "7"), record % ('[1.50, {"k": -0}]', '"0012"'), record % ('"b"', "1.0")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {r.line_id: (r.article_url, r.page_seq) for r in jsonl.bronze_tolerant_scan(df).collect()}
    assert found == {0: ("a", None), 1: ("1e400", 7), 2: ('[1.50,{"k":-0}]', 12), 3: ("b", None)}
    silver = spark.createDataFrame([(1, "  "), (2, ""), (3, None)], "line_id long, line string")
    assert [tuple(r) for r in jsonl.silver_scan(silver).collect()] == [(1, None, None, None, None, None)]
