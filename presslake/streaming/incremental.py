"""Incremental Bronze, Silver and keyword counts with Structured Streaming.

Every job here reads its input with ``readStream`` and writes through
``foreachBatch``. Each micro-batch writes its results as a folder or table
version named after the batch id, and skips the batch when that folder is
already complete; together with the stream checkpoint this makes every
batch take effect exactly once across stops, restarts and retried tasks.

Silver keeps the first valid record per URL in arrival order even when a
better-ordered record arrives in a later batch: the stored Silver state keeps
each winner's arrival key, and a batch records only the winners it changes.
"""

from __future__ import annotations

import functools
import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake import schemas
from presslake.operators import cards as C
from presslake.operators import dedup as D
from presslake.operators import fields as FL
from presslake.operators import keywords as K
from presslake.plans import storage as S
from presslake.rules import PublisherRule


def _batch_done(spark: SparkSession, folder: str) -> bool:
    return S.exists(spark, S.join(folder, "_SUCCESS"))


# ---- Bronze ---------------------------------------------------------------------

def start_bronze_ingest(spark: SparkSession, pages: DataFrame, rules: dict[str, PublisherRule],
                        bronze_dir: str, failures_dir: str, checkpoint: str, clock=None):
    """Stream listing pages into Bronze, appending each page's cards once.

    Each micro-batch gets one ingestion time (ISO text, no zone) shared by
    all its pages. Pages that give no card are written to ``failures_dir``
    with the reason; they never stop the stream.
    """
    now = clock or (lambda: datetime.now(timezone.utc).replace(tzinfo=None).isoformat())

    def ingest(batch: DataFrame, batch_id: int):
        target = S.join(bronze_dir, f"batch={batch_id:012d}")
        report = S.join(failures_dir, f"batch={batch_id:012d}")
        if _batch_done(spark, target) and _batch_done(spark, report):
            return
        pages = batch.select("page_seq", "source", "html", "error")
        cards = C.card_split(pages, rules).select(
            "article_url", "raw_html", "source", F.lit(now()).alias("ingestion_timestamp"), "page_seq", "card_pos"
        )
        if not _batch_done(spark, target):  # a half-written batch is replaced
            cards.write.mode("overwrite").option("ignoreNullFields", "false").json(target)
        found = spark.read.schema(schemas.BRONZE).json(target).select("page_seq").distinct()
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
        failures.write.mode("overwrite").option("ignoreNullFields", "false").json(report)

    return pages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)


# ---- Silver and keyword counts -------------------------------------------------------
#
# A URL's winner can only be replaced by a record with a smaller arrival key,
# so the current Silver is the per-URL minimum over every winner change ever
# recorded. The state is therefore a log: batch ``n`` writes ``delta=n`` with
# only the URLs whose winner it changed, and every ``compact_every`` batches a
# ``base=n`` folder holds the whole state as of batch ``n``, split by a hash of
# the URL. A batch reads only the parts of the base that its URLs fall into, and
# aggregates only the rows of these URLs (a semi-join below the aggregation), so
# its cost follows the batch and not the size of Silver. Keyword counts are
# kept the same way, as signed per-batch changes summed on read.

DEFAULT_COMPACT_EVERY = 16

#: Parts of a base of the winner log; a batch of fewer URLs leaves most of them unread.
URL_PARTS = 256

_PART = re.compile(r"^(base|delta)=(\d+)$")
_WINNER = ("arrival", "title", "teaser", "source", "ingestion_timestamp")


def _log_parts(spark: SparkSession, table: str, upto: int) -> list[str]:
    """Complete folders that make up ``table`` as of batch ``upto``: newest base, then later deltas."""
    fs, root = S._fs(spark, table)
    if not fs.exists(root):
        return []
    parts = []
    for status in fs.listStatus(root):
        m = _PART.match(status.getPath().getName())
        if status.isDirectory() and m and int(m.group(2)) <= upto:
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                parts.append((int(m.group(2)), m.group(1), S.join(table, status.getPath().getName())))
    bases = [n for n, kind, _ in parts if kind == "base"]
    since = max(bases) if bases else 0
    return [path for n, kind, path in sorted(parts)
            if (kind == "base" and n == since) or (kind == "delta" and n > since)]


def _read_log(spark: SparkSession, table: str, upto: int) -> DataFrame | None:
    parts = [spark.read.parquet(path) for path in _log_parts(spark, table, upto)]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def _url_part() -> Column:
    return F.pmod(F.xxhash64("article_url"), F.lit(URL_PARTS)).cast("int")


def log_of_batch(log: DataFrame | None, candidates: DataFrame) -> DataFrame | None:
    """The winner log without the parts of its base in which no candidate's URL can be."""
    if log is None or "url_part" not in log.columns:
        return log
    touched = [r[0] for r in candidates.select(_url_part()).distinct().collect()]  # at most URL_PARTS numbers
    return log.where(F.col("url_part").isNull() | F.col("url_part").isin(touched))


def _winners(log: DataFrame) -> DataFrame:
    """Per URL, the record with the smallest arrival key in ``log``."""
    best = log.groupBy("article_url").agg(F.min(F.struct(*_WINNER)).alias("w"))
    return best.select("article_url", *[F.col(f"w.{c}").alias(c) for c in _WINNER[1:]], F.col("w.arrival").alias("arrival"))


def _summed_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("word", "source").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") != 0)


def winner_changes(log: DataFrame | None, candidates: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(changes, replaced)`` for one batch's per-URL candidates against the stored log.

    ``changes`` are the candidates that beat the stored winner of their URL
    (or whose URL is new); ``replaced`` are the stored winners they displace.
    Only log rows of the batch's URLs are aggregated.
    """
    if log is None:
        return candidates, None
    touched = log.join(candidates.select("article_url"), "article_url", "left_semi")
    old = _winners(touched).select("article_url", F.struct(*_WINNER).alias("old"))
    new = candidates.select("article_url", F.struct(*_WINNER).alias("new"))
    paired = new.join(old, "article_url", "left").where(F.col("old").isNull() | (F.col("new") < F.col("old")))
    changes = paired.select("article_url", *[F.col(f"new.{c}").alias(c) for c in _WINNER])
    replaced = paired.where(F.col("old").isNotNull()).select(
        "article_url", *[F.col(f"old.{c}").alias(c) for c in _WINNER])
    return changes.select("article_url", *_WINNER[1:], "arrival"), replaced.select("article_url", *_WINNER[1:], "arrival")


def start_silver(spark: SparkSession, bronze: DataFrame, rules: dict[str, PublisherRule], state_table: str,
                 checkpoint: str, stop_words=None, counts_table: str | None = None,
                 compact_every: int = DEFAULT_COMPACT_EVERY):
    """Stream Bronze cards into Silver (and, with ``counts_table``, keyword counts).

    ``state_table`` is the winner log described above; :func:`read_silver`
    gives the current Silver at any time. With ``counts_table`` every batch
    also records the keyword count changes of the titles that enter and leave
    Silver; :func:`read_counts` sums them.
    """

    def done(path):
        return path is None or _batch_done(spark, path)

    def process(batch: DataFrame, batch_id: int):
        n = batch_id + 1
        delta_path = S.join(state_table, f"delta={n:06d}")
        counts_path = S.join(counts_table, f"delta={n:06d}") if counts_table else None
        compact = n % compact_every == 0
        base_path = S.join(state_table, f"base={n:06d}") if compact else None
        counts_base = S.join(counts_table, f"base={n:06d}") if compact and counts_table else None
        if all(done(p) for p in (delta_path, counts_path, base_path, counts_base)):
            return
        log = _read_log(spark, state_table, n - 1)
        if not done(delta_path) or not done(counts_path):
            fields = FL.article_fields(batch.select(*schemas.BRONZE_COLUMNS), rules)
            # Kept for the batch: the candidates feed both sides of the comparison.
            candidates = D.first_valid(fields, order_col=True).persist()
            log = log_of_batch(log, candidates)
            changes, _ = winner_changes(log, candidates)
            if not done(delta_path):
                changes.write.mode("overwrite").parquet(delta_path)
            candidates.unpersist()
            if not done(counts_path):
                # The stored changes, not a recomputation, decide what enters and leaves.
                stored = spark.read.parquet(delta_path)
                entered, left = winner_changes(log, stored)
                delta = K.keyword_counts(entered, stop_words)
                if left is not None:
                    delta = delta.unionByName(K.keyword_counts(left, stop_words).withColumn("n", -F.col("n")))
                delta.groupBy("word", "source").agg(F.sum("n").cast("bigint").alias("n")).where(
                    F.col("n") != 0).write.mode("overwrite").parquet(counts_path)
        if not done(base_path):
            base = _winners(_read_log(spark, state_table, n)).withColumn("url_part", _url_part())
            base.repartition("url_part").write.mode("overwrite").partitionBy("url_part").parquet(base_path)
        if not done(counts_base):
            _summed_counts(_read_log(spark, counts_table, n)).write.mode("overwrite").parquet(counts_base)

    stream = bronze.select(*schemas.BRONZE_COLUMNS)
    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)


def read_silver(spark: SparkSession, table: str) -> DataFrame | None:
    """Current Silver of a winner log (with each winner's ``arrival`` key), or None when empty."""
    log = _read_log(spark, table, 2**62)
    return None if log is None else _winners(log)


def read_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """Current keyword counts of a count log, or None when empty."""
    log = _read_log(spark, table, 2**62)
    return None if log is None else _summed_counts(log)


# ---- windowed counts ------------------------------------------------------------------

def windowed_keyword_counts(bronze_stream: DataFrame, rules: dict[str, PublisherRule], stop_words,
                            window: str = "1 hour", lateness: str = "6 hours") -> DataFrame:
    """Keyword counts per publisher and hourly capture window over a Bronze stream.

    Cards whose capture time is older than the watermark (the latest capture
    seen minus ``lateness``) are dropped.
    """
    fields = FL.article_fields(bronze_stream.select(*schemas.BRONZE_COLUMNS), rules)
    valid = fields.where(F.col("reject_reason").isNull()).withColumn(
        "ts", F.col("ingestion_timestamp").try_cast("timestamp")
    ).where(F.col("ts").isNotNull() & F.col("source").isNotNull())
    words = valid.select("ts", "source", F.explode(K.keyword_array(F.col("title"), stop_words)).alias("word"))
    return (
        words.withWatermark("ts", lateness)
        .groupBy(F.window("ts", window).alias("w"), "source", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source", "word", "n")
    )


def start_windowed_counts(counts: DataFrame, table: str, checkpoint: str):
    """Writer that stores, per micro-batch, the new count of every window it changed, open windows included."""

    def process(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(S.join(table, f"batch={batch_id:06d}"))

    return counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)


def read_windowed_counts(spark: SparkSession, table: str, schema) -> DataFrame:
    """Current count of each window, publisher and word: the largest stored one, as counts only grow."""
    if not S.exists(spark, table):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(table)
    return log.groupBy("window_start", "window_end", "source", "word").agg(F.max("n").alias("n"))
