"""The stages in a row keep clean documents and remove planted ones; all rows are made up for this test."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages(spark, tmp_path):
    random.seed(8)
    words = ["".join(random.choices("klmnopqr", k=5)) for _ in range(2000)]
    prose = lambda n: " ".join(random.choices(words, k=n))
    bench, copy = prose(40), prose(150)
    rows = [(i, prose(60) + (" snarfle" * 4 if i % 2 else "") + prose(5)) for i in range(600)]
    rows += [(1000, copy), (1001, copy), (1002, copy + " more"), (1003, prose(100) + " " + bench), (1004, None), (1005, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7.0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, toxicity double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes, name
    left = kept.collect()
    assert all(r.toxicity == 7.0 and r.n_chars == len(r.text or "") for r in left)
    ids = {r.doc_id for r in left}
    assert not ids & {1001, 1002, 1003} and {1000, 1004, 1005} <= ids
    assert len(ids & set(range(0, 600, 2))) > 285 and len(ids & set(range(1, 600, 2))) < 15
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == ids
