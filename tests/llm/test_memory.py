"""Memory that tasks take for texts stays near the size of what they handle at once; all texts are made up for these tests."""

from __future__ import annotations

import tracemalloc
import uuid

import numpy as np
import pyarrow as pa

from presslake.llm import language_model, repeated_passages, texts
from presslake.llm.files import BATCH_SETTING, stored


def test_word_hashes_take_little_memory_and_do_not_depend_on_the_place():
    data = np.frombuffer(b"Some words of a long text, " * 80_000, np.uint8)
    begin, end, _ = texts.word_spans(data, np.array([0, len(data)]), texts.VISIBLE)
    tracemalloc.start()
    found = texts.span_hashes(data, begin, end)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(data)
    assert (found.reshape(-1, 6) == found[:6]).all() and len(set(found[:6].tolist())) == 6


def test_stored_tables_reach_python_in_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    rows = spark.range(0, 3000, 1, 1).selectExpr("repeat('long text ', 300) as text").mapInArrow(sizes, "n long, size long")
    before = spark.conf.get(BATCH_SETTING, None)
    found = stored(rows, "sizes", 1 << 20).collect()
    assert sum(r.n for r in found) == 3000 and max(r.size for r in found) < 1.1 * (1 << 20)
    assert spark.conf.get(BATCH_SETTING, None) == before


def test_equal_rows_count_once_without_moving_all_texts(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "c"), (3, "c")]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(f"{tmp_path}/docs")
    docs = repeated_passages.keyed(spark.read.parquet(f"{tmp_path}/docs"), "doc_id", "text")
    assert sorted((r.id, r.text) for r in repeated_passages.distinct_texts(docs).collect()) == sorted(set(rows))
    unique = repeated_passages.distinct_texts(docs.filter("id = 2"))
    plan = unique._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "LeftAnti" in plan  # only rows that repeat are grouped


def test_language_model_gets_its_counts_in_batches_of_bounded_size(spark, tmp_path, monkeypatch):
    parts = language_model._parts

    def noted(batches):
        for batch in batches:
            (tmp_path / uuid.uuid4().hex).write_text(f"{batch.num_rows} {batch.nbytes}")
            yield from parts(iter([batch]))

    monkeypatch.setattr(language_model, "_parts", noted)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id % 50, ' '), 300) as text", "true as train")
    assert language_model.score_texts(docs).count() == 3000
    rows, sizes = zip(*(map(int, f.read_text().split()) for f in tmp_path.iterdir()))
    assert sum(rows) == 2 * 3000  # to learn the weights and to score
    assert max(sizes) < 1.1 * (4 << 20)
