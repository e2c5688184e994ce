"""Fetching listing pages into Bronze, each scheduled target once.

Answers are kept in an append-only fetch log, one batch per run, with every
target's page, status and error. A run first drops the targets that the log
has, so a repeated or resumed run requests only what is missing; later steps
read the log and never the network. The Bronze batch made from a batch of the
log has its name, which shows a resumed run which answers still have to be
split into cards.

Only a task that is lost before its answers are stored makes its requests again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake import schemas
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.rules import PublisherRule
from presslake.sources.fetch import FETCHED, fetch_pages


def read_log(spark: SparkSession, fetch_log: str) -> DataFrame:
    """Every answered target: number of its page, times, status, HTML and error."""
    done = [S.batch_path(fetch_log, name) for name in S.batches(spark, fetch_log)]
    return spark.read.schema(FETCHED).parquet(*done) if done else spark.createDataFrame([], FETCHED)


def fetch_once(spark: SparkSession, targets: DataFrame, fetch_log: str, fetch=fetch_pages) -> str | None:
    """Fetch the targets that ``fetch_log`` has no answer for; returns the name of the new batch, if any.

    Pages are numbered in the order of ``scheduled_at`` and ``target_id``, behind those already in the log. Of rows
    with one ``target_id`` the first counts; rows without one are left out.
    """
    known = read_log(spark, fetch_log)
    row = F.struct("scheduled_at", "run_id", "source", "base_url", "url")
    wanted = targets.where(F.col("target_id").isNotNull()).groupBy("target_id").agg(F.min(row).alias("t")).select("target_id", "t.*")
    new = wanted.join(known.select("target_id"), "target_id", "left_anti")
    last = known.agg(F.max("page_seq")).first()[0]
    # Ids of a sorted table grow along its order, so no task has to see all targets. They are stored before any request.
    numbered = new.orderBy("scheduled_at", "target_id").withColumn("page_seq", F.monotonically_increasing_id() + (0 if last is None else last + 1))
    schedule = S.run_dir(spark, "fetch-schedule")
    numbered.write.parquet(schedule)
    numbered = spark.read.schema(numbered.schema).parquet(schedule)
    if numbered.isEmpty():
        return None
    name = uuid.uuid4().hex
    S.append_batch(fetch(numbered).select(*FETCHED.fieldNames()), fetch_log, "parquet", name)
    return name


def fetch_to_bronze(spark: SparkSession, targets: DataFrame, rules: dict[str, PublisherRule], out_dir: str,
                    run_ts: str | None = None, fetch=fetch_pages) -> DataFrame:
    """Fetch all new targets and append their article cards to ``out_dir/bronze``; returns the appended cards.

    Each card also has the ``target_id`` whose page it was on. Failed targets add no rows and are reported with those
    pages that have no cards. Raises :class:`presslake.plans.stages.StageFailed` when pages were read and none had a card.
    """
    fetch_log, bronze_dir = S.join(out_dir, "fetches"), S.join(out_dir, "bronze")
    fetch_once(spark, targets, fetch_log, fetch)
    split = set(S.batches(spark, bronze_dir))
    todo = [name for name in S.batches(spark, fetch_log) if name not in split]
    if not todo:
        return spark.createDataFrame([], schemas.BRONZE).withColumn("target_id", F.lit(None).cast("bigint"))
    pages = spark.read.schema(FETCHED).parquet(*[S.batch_path(fetch_log, name) for name in todo])
    cards, empty = [], None
    for name in todo:
        batch = spark.read.schema(FETCHED).parquet(S.batch_path(fetch_log, name))
        try:
            cards.append(ST.ingest_bronze(spark, batch, rules, bronze_dir, run_ts, name)["batch"])
        except ST.StageFailed as failure:
            empty = failure
    if not cards:
        raise empty
    return spark.read.schema(schemas.BRONZE).json(cards).join(pages.select("page_seq", "target_id"), "page_seq")
