"""Readers for the captured tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select only the columns a job needs, so the scan's ReadSchema stays
narrow and filters written after them reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, **options) -> DataFrame:
    """A table read as a stream: all its files, be it one file or a folder that new ones are added to."""
    # In braces the path is a pattern, which Spark accepts for a single file too.
    return spark.readStream.schema(schema).options(**options).parquet(os.path.join(data_dir, f"{{{name}.parquet}}"))
