"""The three stage runners and the other jobs that store tables.

* Bronze: split captured pages into cards and append them, one batch folder
  per run, as JSON Lines with explicit nulls.
* Silver: read Bronze tolerantly, extract fields, keep the first valid record
  per URL, and store Silver, rejects and quarantined lines as new versions.
* Gold: count headline keywords and store the top-k table as Parquet.

Each Python pass over HTML or JSON text runs once per stage: its narrow
result is written to the run's folder and every output of the stage
is derived from that written table. Row counts come from the same writes
(``Observation``), not from extra jobs over the inputs.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake import schemas
from presslake.operators import cards as C
from presslake.operators import dedup as D
from presslake.operators import fields as FL
from presslake.operators import keywords as K
from presslake.plans import storage as S
from presslake.rules import PublisherRule
from presslake.sources import jsonl

log = logging.getLogger(__name__)


def _run_time(given: str | None) -> str:
    """The run's ingestion time as stored: the given one, or the current time (UTC, ISO 8601 without zone)."""
    return given or datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


class StageFailed(RuntimeError):
    """A stage found nothing to write; later stages must not run."""


def _count_rows(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def read_bronze_batches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All rows appended by :func:`ingest_bronze` (every batch folder)."""
    if not S.exists(spark, bronze_dir):
        return spark.createDataFrame([], schemas.BRONZE)
    return spark.read.schema(schemas.BRONZE).json(bronze_dir).select(*schemas.BRONZE_COLUMNS)


def ingest_bronze(spark: SparkSession, pages: DataFrame, rules: dict[str, PublisherRule],
                  bronze_dir: str, run_ts: str | None = None, batch_name: str | None = None) -> dict:
    """Bronze stage: append this run's cards; report failed pages as rows.

    Returns ``{"rows": n, "batch": folder, "failures": DataFrame}``. The report is
    stored beside Bronze (:func:`failures_dir`) before anything else can fail. Raises
    :class:`StageFailed` when no page gave a card; the empty batch then adds
    no rows to Bronze.
    """
    cards = C.card_split(pages, rules).select(
        "article_url", "raw_html", "source", F.lit(_run_time(run_ts)).alias("ingestion_timestamp"), "page_seq", "card_pos"
    )
    counted, obs = _count_rows(cards, "bronze_rows")
    batch = S.append_batch(counted, bronze_dir, "json", batch_name, ignoreNullFields="false")
    written = obs.get["rows"]
    log.info("bronze: %d cards appended to %s", written, batch)
    found = spark.read.schema(schemas.BRONZE).json(batch).select("page_seq").distinct()
    failures = (
        pages.select("page_seq", "source", F.col("html").isNull().alias("no_html"), "error")
        .join(found, "page_seq", "left_anti")
        .select(
            "page_seq", "source",
            F.when(F.col("no_html"), F.lit("fetch_failed"))
            .when(~F.col("source").isin(list(rules)), F.lit("unsupported_source"))
            .otherwise(F.lit("no_cards")).alias("reason"),
            "error",
        )
    )
    report = S.append_batch(failures, failures_dir(bronze_dir), "json", ignoreNullFields="false")
    if written == 0:
        raise StageFailed("bronze: no card was found on any page")
    return {"rows": written, "batch": batch, "failures": spark.read.schema(failures.schema).json(report)}


def failures_dir(bronze_dir: str) -> str:
    """Where the reports of pages without cards are kept."""
    return f"{bronze_dir.rstrip('/')}-failures"


def build_silver(spark: SparkSession, bronze: DataFrame, rules: dict[str, PublisherRule], out_dir: str,
                 tie_break=(), keep=()) -> dict:
    """Silver stage over structured Bronze rows.

    Extracts fields once into a new folder of ``out_dir/fields``, then stores rejects and
    Silver as new versions of ``out_dir/rejects`` and ``out_dir/silver``.
    Raises :class:`StageFailed`, leaving the old Silver current, when no
    record is valid.
    """
    fields_path, counts = _store_fields(FL.article_fields(bronze, rules, keep=keep), out_dir)
    return silver_from_fields(spark, spark.read.parquet(fields_path), counts, out_dir, tie_break) | {"fields_path": fields_path}


def _store_fields(fields: DataFrame, out_dir: str) -> tuple[str, dict]:
    """Write extracted fields to a new folder; record and reject counts are metrics of that write, not another pass."""
    path = S.join(out_dir, "fields", f"run={uuid.uuid4().hex}")
    obs = Observation("fields_rows")
    record = F.col("reason").isNull() if "reason" in fields.columns else F.lit(True)
    fields.observe(
        obs,
        F.count_if(record).alias("records"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    ).write.mode("errorifexists").parquet(path)
    return path, obs.get


def silver_from_fields(spark: SparkSession, fields: DataFrame, counts: dict, out_dir: str, tie_break=()) -> dict:
    """Store rejects and Silver from extracted fields; ``counts`` has their ``records`` and ``rejected``."""
    rejects = fields.where(F.col("reject_reason").isNotNull()).select(
        "article_url", "source", "ingestion_timestamp", "page_seq", "card_pos", "reject_reason"
    )
    S.write_version(spark, rejects, S.join(out_dir, "rejects"), "json", ignoreNullFields="false")
    valid = counts["records"] - counts["rejected"]
    if valid == 0:
        raise StageFailed("silver: no Bronze record is valid; the old Silver stays")
    silver = D.first_valid(fields, tie_break=[F.col(c) for c in tie_break])
    counted, obs = _count_rows(silver, "silver_rows")
    silver_path = S.write_version(spark, counted, S.join(out_dir, "silver"), "json", ignoreNullFields="false")
    written = obs.get["rows"]
    log.info("silver: %d records, %d rejected, %d written", counts["records"], counts["rejected"], written)
    return {"records": counts["records"], "rejected": counts["rejected"], "valid": valid,
            "silver": written, "silver_path": silver_path}


def silver_from_lines(spark: SparkSession, lines: DataFrame, rules: dict[str, PublisherRule], out_dir: str,
                      run_ts: str | None = None) -> dict:
    """Silver stage over Bronze JSON Lines: quarantine malformed lines, and build Silver from the records.

    One pass reads the lines and extracts their fields, so the cards' HTML is never stored again.
    """
    keep = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    fields_path, counts = _store_fields(FL.line_fields(lines, rules, _run_time(run_ts), keep), out_dir)
    read = spark.read.parquet(fields_path)
    malformed = read.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(*keep, "reason")
    S.write_version(spark, malformed, S.join(out_dir, "malformed"), "json", ignoreNullFields="false")
    return silver_from_fields(spark, read.where(F.col("reason").isNull()), counts, out_dir, ["line_id"]) | {"fields_path": fields_path}


def import_bronze_files(spark: SparkSession, root: str, names: list[str], out_dir: str, run_ts: str | None = None) -> DataFrame:
    """Append the records of Bronze JSON Lines files to ``out_dir/bronze``; returns them with their ``file_name``.

    Files are named relative to ``root``. Missing files are warned about and skipped; dropped lines, but for blank ones,
    are kept in ``out_dir/malformed`` with file and reason.
    """
    staged = S.join(out_dir, "lines", f"run={uuid.uuid4().hex}")
    jsonl.classify_bronze_lines(jsonl.read_files(spark, root, names), _run_time(run_ts), keep=["file_name", "line_id"]).write.parquet(staged)
    lines = spark.read.parquet(staged)
    S.append_batch(lines.where(F.col("reason") != "blank").select("file_name", "line_id", "reason"), S.join(out_dir, "malformed"), "json")
    records = lines.where(F.col("reason").isNull()).select("file_name", *schemas.BRONZE_COLUMNS)
    S.append_batch(records.drop("file_name"), S.join(out_dir, "bronze"), "json", ignoreNullFields="false")
    return records


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER).json(path)


def build_gold(spark: SparkSession, silver: DataFrame, stop_words, gold_dir: str,
               limit: int = K.DEFAULT_LIMIT, sources=K.DEFAULT_SOURCES, show: bool = True,
               silver_rows: int | None = None) -> DataFrame | None:
    """Gold stage: store the top keywords as a new Parquet version and print it.

    With no Silver rows, Gold is skipped and the current version stays.
    ``silver_rows``, when the caller already knows it, saves a scan of Silver.
    """
    if (silver.isEmpty() if silver_rows is None else silver_rows == 0):
        log.warning("gold: Silver is empty; keeping the current Gold table")
        return None
    top = K.top_keywords(silver, stop_words, limit, sources)
    path = S.write_version(spark, top, gold_dir, "parquet")
    stored = spark.read.parquet(path).orderBy(F.desc("total"), F.asc("word"))
    if show:
        stored.show(limit, truncate=False)
    return stored


def run_pipeline(spark: SparkSession, pages: DataFrame, history: DataFrame, rules: dict[str, PublisherRule],
                 stop_words, out_dir: str, run_ts: str | None = None, limit: int = K.DEFAULT_LIMIT,
                 show: bool = True) -> dict:
    """One full run: Bronze, then Silver from all Bronze, then Gold.

    ``history`` is the Bronze stored before this run. A failing stage raises
    and the later stages do not run.
    """
    bronze_dir = S.join(out_dir, "bronze")
    bronze = ingest_bronze(spark, pages, rules, bronze_dir, run_ts)
    all_bronze = history.select(*schemas.BRONZE_COLUMNS).unionByName(read_bronze_batches(spark, bronze_dir))
    silver = build_silver(spark, all_bronze, rules, out_dir)
    gold = build_gold(spark, read_silver(spark, silver["silver_path"]), stop_words,
                      S.join(out_dir, "gold"), limit, show=show, silver_rows=silver["silver"])
    return {"bronze": bronze, "silver": silver, "gold": gold}


def merge_silver(spark: SparkSession, existing: DataFrame, candidates: DataFrame, silver_dir: str) -> DataFrame:
    """Add to Silver only URLs it lacks; existing articles are never replaced.

    Writes the merged table as a new version, or nothing when no URL is new.
    """
    new = candidates.join(existing.select("article_url"), "article_url", "left_anti")
    staged = S.run_dir(spark, "silver-merge")
    new.select(*schemas.SILVER_COLUMNS).write.parquet(staged)
    added = spark.read.parquet(staged)
    if added.isEmpty():
        return existing.select(*schemas.SILVER_COLUMNS)
    merged = existing.select(*schemas.SILVER_COLUMNS).unionByName(added)
    path = S.write_version(spark, merged, silver_dir, "json", ignoreNullFields="false")
    return read_silver(spark, path)


def compact_bronze_by_day(spark: SparkSession, bronze: DataFrame, table: str, files_per_day: int = 8) -> DataFrame:
    """Rewrite Bronze partitioned by capture day as a new version; returns the new layout.

    A day's rows are dealt over at most ``files_per_day`` files, written side by side.
    """
    day = F.to_date(F.col("ingestion_timestamp").try_cast("timestamp_ntz"))
    share = F.pmod(F.xxhash64("article_url", "ingestion_timestamp", "page_seq", "card_pos"), F.lit(files_per_day))
    dealt = bronze.withColumn("day", day).repartition(F.col("day"), share)
    path = S.write_version(spark, dealt, table, "parquet", partition_by=["day"])
    schema = T.StructType(schemas.BRONZE.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def export_silver_lines(spark: SparkSession, silver: DataFrame, silver_dir: str) -> DataFrame:
    """Store Silver as JSON Lines in the layer's record layout; returns ``(article_url, line)``."""
    lines = silver.select(jsonl.silver_json_line().alias("value"))
    path = S.write_version(spark, lines, silver_dir, "text")
    stored = spark.read.text(path)
    return stored.select(F.get_json_object("value", "$.article_url").alias("article_url"), F.col("value").alias("line"))


def export_bronze_lines(spark: SparkSession, bronze: DataFrame, bronze_dir: str) -> DataFrame:
    """Append Bronze rows as JSON Lines in the layer's record layout; returns the lines."""
    lines = bronze.select(jsonl.bronze_json_line().alias("value"))
    path = S.append_batch(lines, bronze_dir, "text")
    return spark.read.text(path).select(F.col("value").alias("line"))
