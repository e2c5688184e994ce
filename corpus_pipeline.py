"""Clean a document table and pack it into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage before it kept. All but the last
return the columns of ``documents``. Empty tables give empty tables, null texts are kept, and columns beyond those that a stage needs pass
through. Ids should be unique: rows that share one are rejected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.decontamination import contamination
from presslake.llm.files import stored
from presslake.llm.near_duplicates import near_duplicate_groups
from presslake.llm.packing import packed_documents
from presslake.llm.repeated_passages import without_repeats
from presslake.llm.toxicity import fit, with_toxicity
from presslake.sources.tables import read_table

#: Documents at or over this score go; it is higher than the reporting threshold so that clean ones stay.
REJECT_TOXIC = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows of these ids; Spark broadcasts the list only if its stored size is small."""
    return docs.join(stored(ids.select(F.col("id").alias("doc_id")).distinct(), "rejected-ids"), "doc_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    model = fit(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model, score_col="__toxicity").filter(F.col("__toxicity") < REJECT_TOXIC).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).filter("not kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each repeated passage of at least 50 words left in one of them only."""
    return without_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark passages."""
    return _without(docs, contamination(docs, read_table(spark, data_dir, "benchmark")).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining documents' tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stage's result stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
