"""Streaming Silver, keyword counts and Bronze ingest: restarts change nothing, results equal batch."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from pyspark.sql import functions as F

from presslake import schemas
from presslake.operators import keywords as K
from presslake.plans import inputs as I
from presslake.plans import jobs, streams
from presslake.streaming import incremental as INC


def _write_chunks(spark, rows_pdf, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows_pdf) + chunks - 1) // chunks
    paths = []
    for i in range(chunks):
        part = rows_pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        part.astype({"page_seq": "Int64", "card_pos": "Int32"}).to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.mark.parametrize("compact_every", [16, 2])
def test_streamed_silver_and_counts_equal_batch_with_late_rows(spark, sf001, compact_every):
    scratch = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    bronze = spark.read.parquet(f"{sf001}/bronze_cards.parquet").toPandas()
    # Newest captures first, so later micro-batches bring earlier records that must win.
    bronze = bronze.sort_values("ingestion_timestamp", ascending=False, na_position="first").reset_index(drop=True)
    paths = _write_chunks(spark, bronze, staged, 3)
    os.makedirs(incoming)
    rules = I.publisher_rules(spark, sf001)
    stop = I.stop_words(spark, sf001)
    state, counts, checkpoint = (os.path.join(scratch, n) for n in ("silver", "counts", "checkpoint"))

    def run():
        stream = spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", 1).parquet(incoming)
        q = INC.start_silver(spark, stream, rules, state, checkpoint, stop_words=stop, counts_table=counts,
                             compact_every=compact_every)
        q.trigger(availableNow=True).start().awaitTermination()

    for p in paths[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    run()
    os.rename(paths[2], os.path.join(incoming, os.path.basename(paths[2])))
    run()
    run()

    silver = INC.read_silver(spark, state).select(*schemas.SILVER_COLUMNS)
    batch = jobs.article_dedup(spark, sf001)
    assert silver.exceptAll(batch).count() == 0 and batch.exceptAll(silver).count() == 0

    streamed_counts = INC.read_counts(spark, counts)
    batch_counts = K.keyword_counts(batch, stop)
    assert streamed_counts.exceptAll(batch_counts).count() == 0
    assert batch_counts.exceptAll(streamed_counts).count() == 0
    if compact_every == 2:  # a base was written, of which a batch of one article reads one part
        log = INC._read_log(spark, state, 2)
        one = INC.log_of_batch(log, log.limit(1).select("article_url"))
        filters = re.findall(r"PartitionFilters: \[(.*?)\]", one._jdf.queryExecution().executedPlan().toString())
        assert len(re.findall(r"url_part#\d+ = \d+|url_part#\d+ IN \((\d+)\)", filters[0])) == 1, filters


def test_stream_jobs_over_the_tables(spark, sf001):
    ingested = streams.bronze_stream_ingest(spark, sf001)
    cards = jobs.card_split(spark, sf001)
    key = ["page_seq", "card_pos", "source", "article_url"]
    assert ingested.select(*key).exceptAll(cards.select(*key)).count() == 0
    assert cards.select(*key).exceptAll(ingested.select(*key)).count() == 0
    assert ingested.select("ingestion_timestamp").distinct().count() >= 1

    silver = streams.silver_stream_restart(spark, sf001)
    batch = jobs.article_dedup(spark, sf001)
    assert silver.exceptAll(batch).count() == 0 and batch.exceptAll(silver).count() == 0


def test_windowed_counts_sum_to_valid_keyword_occurrences(spark, sf001):
    hourly = streams.stream_windowed_keywords(spark, sf001).collect()
    valid = jobs.article_fields(spark, sf001).where("reject_reason is null and source is not null and try_cast(ingestion_timestamp as timestamp) is not null")
    expected = valid.select(F.explode(K.keyword_array(F.col("title"), I.stop_words(spark, sf001)))).count()
    assert sum(r.n for r in hourly) == expected > 0
    assert len({(r.window_start, r.source, r.word) for r in hourly}) == len(hourly)
