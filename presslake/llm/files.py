"""Binary files and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame

from presslake.plans.storage import run_dir

#: Spark's limit for the rows that it hands to Python at once, in bytes.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and its path there, from a URI as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def new_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses, so a lost or repeated task never harms a finished file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> NativeFile:
    """A new file for exactly the bytes written to it, its folder made where it is missing."""
    store, path = filesystem(uri)
    store.create_dir(path.rpartition("/")[0])
    return store.open_output_stream(path, compression=None)


def stored(df: DataFrame, name: str, batch_bytes: int | None = None, **options: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back: it survives lost executors,
    and Spark knows its size when it plans joins.

    With ``batch_bytes``, Python functions in ``df`` get their rows in batches of about that size, unless the session has
    a limit of its own. A batch of long texts lies in memory several times, in the executor and in its Python worker.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    limited = batch_bytes is not None and spark.conf.get(BATCH_SETTING, None) is None
    if limited:
        spark.conf.set(BATCH_SETTING, str(batch_bytes))
    try:
        df.write.options(**options).parquet(path)
    finally:
        if limited:
            spark.conf.unset(BATCH_SETTING)
    return spark.read.schema(df.schema).parquet(path)
