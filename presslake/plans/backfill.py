"""Loading captured history run by run, as the schedule would have done, with a stored record of every run.

All runs share one place: Bronze grows by each run's cards, Silver and Gold get a new version. Cards are parsed once,
in the run that brings them: their fields are appended to a log, and Silver is the first valid record per URL over that
log, so a long series doesn't read old HTML again.

The run log has a row for each finished step. A series that was stopped continues with the first step it lacks, and
never appends a run's cards twice.
"""

from __future__ import annotations

import datetime
import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake import schemas
from presslake.operators import fields as FL
from presslake.operators import keywords as K
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.rules import PublisherRule

log = logging.getLogger(__name__)

RUN_LOG = "series string, run_ts string, layer string, rows long, path string, error string"


def read_run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished steps: rows written and where, or the error that ended the run."""
    path = S.join(out_dir, "runs")
    return spark.read.schema(RUN_LOG).json(path) if S.exists(spark, path) else spark.createDataFrame([], RUN_LOG)


class _Run:
    """One scheduled run of a series, which skips the steps that the run log has."""

    def __init__(self, spark: SparkSession, out_dir: str, series: str, run_ts: str):
        self.spark, self.out_dir, self.series, self.run_ts = spark, out_dir, series, run_ts
        own = read_run_log(spark, out_dir).where((F.col("series") == series) & (F.col("run_ts") == run_ts))
        self.done = {r["layer"]: r for r in own.collect()}  # at most one row for each layer

    def record(self, layer: str, rows: int = 0, path: str | None = None, error: str | None = None):
        row = self.spark.createDataFrame([(self.series, self.run_ts, layer, rows, path, error)], RUN_LOG)
        S.append_batch(row.coalesce(1), S.join(self.out_dir, "runs"), "json")
        self.done[layer] = row.first()

    def step(self, layer: str, work: Callable[[], tuple[int, str]]) -> str:
        """The path that ``work`` wrote for this layer, now or before the series was stopped."""
        if layer not in self.done:
            self.record(layer, *work())
        return self.done[layer]["path"]


def scheduled_run(spark: SparkSession, pages: DataFrame, rules: dict[str, PublisherRule], stop_words, out_dir: str,
                  run_ts: str, series: str = "schedule", limit: int = K.DEFAULT_LIMIT) -> str | None:
    """One run over ``pages`` through Bronze, Silver and Gold; returns the folder of its Gold, or None if it failed.

    A run fails when no page has a card, or when Bronze then holds no valid record. The older Silver and Gold stay, and
    the run log keeps the error.
    """
    run, fields_dir = _Run(spark, out_dir, series, run_ts), S.join(out_dir, "fields")
    if "failed" in run.done:
        return None
    name = f"{series}-{run_ts}".replace(":", "")

    def bronze():
        if name in S.batches(spark, S.join(out_dir, "bronze")):  # stopped between the batch and its record
            batch = S.batch_path(S.join(out_dir, "bronze"), name)
            rows = spark.read.schema(schemas.BRONZE).json(batch).count()
            if not rows:
                raise ST.StageFailed("bronze: no card was found on any page")
            return rows, batch
        result = ST.ingest_bronze(spark, pages, rules, S.join(out_dir, "bronze"), run_ts, name)
        return result["rows"], result["batch"]

    def fields(batch):
        if name not in S.batches(spark, fields_dir):
            S.append_batch(FL.article_fields(spark.read.schema(schemas.BRONZE).json(batch), rules), fields_dir, "parquet", name)
        path = S.batch_path(fields_dir, name)
        return spark.read.parquet(path).count(), path

    def silver():
        every = spark.read.schema(schemas.FIELDS).parquet(*[S.batch_path(fields_dir, b) for b in S.batches(spark, fields_dir)])
        counts = every.agg(F.count(F.lit(1)).alias("records"), F.count("reject_reason").alias("rejected")).first().asDict()
        result = ST.silver_from_fields(spark, every, counts, out_dir)
        return result["silver"], result["silver_path"]

    def gold(silver_path):
        top = K.top_keywords(ST.read_silver(spark, silver_path), stop_words, limit)
        path = S.write_version(spark, top, S.join(out_dir, "gold"), "parquet")
        return spark.read.parquet(path).count(), path

    try:
        batch = run.step("bronze", bronze)
        run.step("fields", lambda: fields(batch))
        silver_path = run.step("silver", silver)
        return run.step("gold", lambda: gold(silver_path))
    except ST.StageFailed as failure:
        log.warning("run %s failed: %s", run_ts, failure)
        run.record("failed", error=str(failure))
        return None


def monthly_runs(spark: SparkSession, pages: DataFrame, rules: dict[str, PublisherRule], stop_words, out_dir: str,
                 series: str = "monthly", limit: int = K.DEFAULT_LIMIT) -> DataFrame:
    """One run for each calendar month (UTC) of ``fetched_at``, in order; returns the Gold table that each run left.

    ``run_ts`` is the start of the next month. Months whose run fails have no rows, and later months still run. The same
    ``series`` continues where it was stopped; another one loads the pages again.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    month = F.trunc(day, "month")
    months = sorted(r[0] for r in pages.where(F.col("fetched_at").isNotNull()).select(month).distinct().collect())
    left = []
    for start in months:
        end = (start.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
        instant = [F.lit(datetime.datetime(d.year, d.month, 1, tzinfo=datetime.timezone.utc)) for d in (start, end)]
        of_month = pages.where((F.col("fetched_at") >= instant[0]) & (F.col("fetched_at") < instant[1]))
        run_ts = f"{end.isoformat()}T00:00:00"
        gold = scheduled_run(spark, of_month, rules, stop_words, out_dir, run_ts, series, limit)
        if gold:
            left.append(spark.read.parquet(gold).select(F.lit(run_ts).alias("run_ts"), "*"))
    if not left:
        return K.top_keywords(spark.createDataFrame([], schemas.SILVER), stop_words, limit).select(F.lit("").alias("run_ts"), "*")
    return functools.reduce(DataFrame.unionByName, left)
