"""Where jobs keep their tables, and how they replace them safely.

A replaceable layer (Silver, Gold, rejects) is a folder of numbered versions,
``v=000001``, ``v=000002``, ... Each version is written completely by Spark
(which marks it with ``_SUCCESS`` when its commit finishes) before readers
see it, so a failed or half-written run never replaces good data and
readers always find a complete table. Old versions are kept; pruning them
is left to the storage's retention policy.

Bronze is append-only: every ingestion adds one ``batch=...`` sub-folder.

Folders are resolved with the Hadoop FileSystem API of the session, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def work_dir(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``.

    When no folder is configured and Spark runs in local mode, a fresh
    temporary folder is set; on a cluster a missing setting is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="presslake-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if status.isDirectory() and m:
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), join(table, name), done))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version, or None."""
    done = [path for _, path, ok in _versions(spark, table) if ok]
    return done[-1] if done else None


def write_version(spark: SparkSession, df: DataFrame, table: str, fmt: str,
                  partition_by=None, **options) -> str:
    """Write ``df`` as the next version of ``table``; it becomes current once complete."""
    versions = _versions(spark, table)
    n = versions[-1][0] + 1 if versions else 1
    target = join(table, f"v={n:06d}")
    writer = df.write.format(fmt).mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def batches(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete batches of an append-only table."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    found = [status.getPath() for status in fs.listStatus(p) if status.getPath().getName().startswith("batch=")]
    return sorted(path.getName()[len("batch="):] for path in found if fs.exists(path.suffix("/_SUCCESS")))


def batch_path(table: str, name: str) -> str:
    return join(table, f"batch={name}")


def append_batch(df: DataFrame, table: str, fmt: str, name: str | None = None, **options) -> str:
    """Append ``df`` as a new batch folder of an append-only table; a ``name`` must be new there."""
    target = batch_path(table, name or uuid.uuid4().hex)
    writer = df.write.format(fmt).mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(target)
    return target

