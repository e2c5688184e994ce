"""Shared inputs of the jobs, read from a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake import rules as R
from presslake.sources import jsonl
from presslake.sources.tables import read_table, table_path

_CONFIG_CACHE: dict = {}

#: Session setting: the number of tasks that parse HTML and JSON. Unset, each input split is parsed by one task, which is
#: right for tables of many files; a table in one large row group needs it to use more than one core.
PARSING_TASKS = "spark.presslake.parsingTasks"


def _dealt(rows: DataFrame) -> DataFrame:
    tasks = rows.sparkSession.conf.get(PARSING_TASKS, None)
    return rows.repartition(int(tasks)) if tasks else rows


def _fingerprint(spark: SparkSession, path: str):
    """Identity of a stored table: path, size, file count and newest modification time."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    newest = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return (str(fs.makeQualified(p)), summary.getLength(), summary.getFileCount(), newest)


def _config(spark: SparkSession, data_dir: str, name: str, load):
    """Read a small configuration table once per stored version of it."""
    key = (name, _fingerprint(spark, table_path(data_dir, name)))
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = load(read_table(spark, data_dir, name))
    return _CONFIG_CACHE[key]


def publisher_rules(spark: SparkSession, data_dir: str) -> dict[str, R.PublisherRule]:
    return _config(spark, data_dir, "publishers", R.load_rules)


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return _config(spark, data_dir, "stop_words", R.load_stop_words)


def listing_pages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return _dealt(read_table(spark, data_dir, "listing_pages", columns))


def bronze_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dealt(read_table(spark, data_dir, "bronze_cards"))


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dealt(read_table(spark, data_dir, "bronze_lines"))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as stored: the tolerant scan of the Silver JSON Lines table."""
    return jsonl.silver_scan(_dealt(read_table(spark, data_dir, "article_lines", ["line_id", "line"])))
