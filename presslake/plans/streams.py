"""Streaming jobs over a data folder, each run, stopped and resumed once.

Every job starts its stream with ``trigger(availableNow=True)``, waits for
it, then starts it again from the same checkpoint, as a scheduled
incremental job would; the second start must find nothing left to do. The
result is read from what the stream stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake import schemas
from presslake.plans import inputs as I
from presslake.plans import storage as S
from presslake.sources.tables import stream_table, table_path
from presslake.streaming import incremental as INC


def _run_twice(make_writer) -> None:
    for _ in range(2):
        query = make_writer().trigger(availableNow=True).start()
        query.awaitTermination()


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured pages streamed into Bronze; every card appended exactly once."""
    out = S.run_dir(spark, "bronze-stream")
    schema = spark.read.parquet(table_path(data_dir, "listing_pages")).schema
    rules = I.publisher_rules(spark, data_dir)
    bronze_dir = S.join(out, "bronze")
    _run_twice(lambda: INC.start_bronze_ingest(
        spark, stream_table(spark, data_dir, "listing_pages", schema), rules, bronze_dir,
        S.join(out, "failures"), S.join(out, "checkpoint")))
    return spark.read.schema(schemas.BRONZE).json(bronze_dir).select(*schemas.BRONZE_COLUMNS)


def silver_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver maintained from streamed Bronze cards; equals a batch rebuild."""
    out = S.run_dir(spark, "silver-stream")
    rules = I.publisher_rules(spark, data_dir)
    state = S.join(out, "silver")
    _run_twice(lambda: INC.start_silver(
        spark, stream_table(spark, data_dir, "bronze_cards", schemas.BRONZE), rules, state, S.join(out, "checkpoint")))
    current = INC.read_silver(spark, state)
    if current is None:
        return spark.createDataFrame([], schemas.SILVER)
    return current.select(*schemas.SILVER_COLUMNS)


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts per publisher over the current Silver winners, kept up to date by a stream."""
    out = S.run_dir(spark, "keyword-stream")
    rules = I.publisher_rules(spark, data_dir)
    stop = I.stop_words(spark, data_dir)
    counts = S.join(out, "counts")
    _run_twice(lambda: INC.start_silver(
        spark, stream_table(spark, data_dir, "bronze_cards", schemas.BRONZE), rules, S.join(out, "silver"), S.join(out, "checkpoint"),
        stop_words=stop, counts_table=counts))
    current = INC.read_counts(spark, counts)
    if current is None:
        return spark.createDataFrame([], "word string, source string, n bigint")
    return current


def stream_windowed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly keyword counts per publisher over streamed Bronze, late captures dropped by a watermark."""
    out = S.run_dir(spark, "windowed-stream")
    rules = I.publisher_rules(spark, data_dir)
    stop = I.stop_words(spark, data_dir)
    sink = S.join(out, "hourly")
    stream = stream_table(spark, data_dir, "bronze_cards", schemas.BRONZE)
    counts = INC.windowed_keyword_counts(stream, rules, stop)
    _run_twice(lambda: INC.start_windowed_counts(counts, sink, S.join(out, "checkpoint")))
    return INC.read_windowed_counts(spark, sink, counts.schema)
