"""Data-quality and monitoring reports over the captured tables.

Each report is a plain aggregation. Distinct counts are planned by Spark as
a two-step aggregate (group by key and value, then by key), both with
map-side partial aggregation, so the live-updates URL that holds a large
share of Bronze rows is pre-aggregated inside every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake import schemas
from presslake.functions.timefmt import capture_day, read_timestamp, utc_instant
from presslake.functions.urls import host_of, normalized_url
from presslake.operators.ordered import max_before
from presslake.rules import PublisherRule


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _rows():
    return F.count(F.lit(1))


def article_hosts(bronze: DataFrame) -> DataFrame:
    """Cards and distinct URLs per source label and link host (null for relative links)."""
    return (
        bronze.select("source", "article_url", host_of(F.col("article_url")).alias("host"))
        .groupBy("source", "host")
        .agg(_rows().alias("cards"), F.count_distinct("article_url").alias("urls"))
    )


def capture_repeats(bronze: DataFrame) -> DataFrame:
    """Bronze rows stored more than once, with the number of copies (nulls equal nulls).

    Hashes that occur once are ruled out first, so whole HTML is compared only for rows that may have a copy.
    """
    hashed = bronze.select(*schemas.BRONZE_COLUMNS, F.xxhash64(*schemas.BRONZE_COLUMNS).alias("hash"))
    repeated = hashed.groupBy("hash").agg(_rows().alias("rows")).where(F.col("rows") >= 2)
    return (
        hashed.join(repeated, "hash", "left_semi")
        .groupBy(*schemas.BRONZE_COLUMNS)
        .agg(_rows().alias("copies"))
        .where(F.col("copies") >= 2)
    )


def card_prominence(bronze: DataFrame) -> DataFrame:
    """Best and average position of each article on the listing pages."""
    return (
        bronze.where(F.col("card_pos").isNotNull())
        .groupBy("article_url")
        .agg(
            _rows().alias("placements"),
            F.min("card_pos").alias("best_pos"),
            F.avg("card_pos").cast("double").alias("avg_pos"),
            F.count_if(F.col("card_pos") < 3).alias("top3"),
        )
    )


def cross_publisher_urls(bronze: DataFrame) -> DataFrame:
    """URLs stored under two or more source labels.

    The label set per URL is bounded by the number of labels, not by the
    number of captures, and is built with partial aggregation.
    """
    return (
        bronze.groupBy("article_url")
        .agg(F.sort_array(F.collect_set("source")).alias("sources"), _rows().alias("rows"))
        .where(F.size("sources") >= 2)
    )


def duplicate_page_captures(pages: DataFrame) -> DataFrame:
    """Pages captured more than once with identical HTML.

    Pages are grouped on a SHA-256 digest of the HTML (with its length), so
    the shuffle carries 40 bytes per page instead of the page itself.
    """
    digest = F.sha2(F.col("html"), 256)
    return (
        pages.where(F.col("html").isNotNull())
        .groupBy("url", digest.alias("digest"), F.length("html").alias("len"))
        .agg(
            F.min("page_seq").alias("kept_page"),
            _rows().alias("copies"),
            F.sort_array(F.collect_list("page_seq")).alias("all_pages"),
        )
        .where(F.col("copies") >= 2)
        .select("url", "kept_page", "copies", F.slice("all_pages", 2, F.col("copies") - 1).alias("dropped"))
    )


def fetch_outcomes(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Per scheduled fetch: pages captured for it, outcome and the latest page's status."""
    per_target = (
        pages.where(F.col("target_id").isNotNull())
        .groupBy("target_id")
        .agg(
            _rows().alias("pages"),
            F.count_if(F.col("html").isNotNull()).alias("with_html"),
            F.max_by("status", "page_seq").alias("last_status"),
        )
    )
    pages_n = F.coalesce(F.col("pages"), F.lit(0))
    outcome = (
        F.when(pages_n == 0, F.lit("not_attempted"))
        .when(F.col("with_html") == 0, F.lit("failed"))
        .otherwise(F.lit("captured"))
    )
    return targets.select("target_id", "run_id", "source").join(per_target, "target_id", "left").select(
        "target_id", "run_id", "source", pages_n.alias("pages"), outcome.alias("outcome"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def headline_revisions(fields: DataFrame, arrival) -> DataFrame:
    """URLs with two or more distinct valid titles, with the first and last title in arrival order."""
    valid = fields.where(F.col("reject_reason").isNull())
    keyed = F.struct(arrival.alias("k"), F.col("title").alias("title"))
    return (
        valid.groupBy("article_url")
        .agg(
            F.count_distinct("title").alias("n_titles"),
            _rows().alias("captures"),
            F.min(keyed).alias("first"),
            F.max(keyed).alias("last"),
        )
        .where(F.col("n_titles") >= 2)
        .select("article_url", "n_titles", "captures",
                F.col("first.title").alias("first_title"), F.col("last.title").alias("last_title"))
    )


def late_batches(bronze: DataFrame) -> DataFrame:
    """Ingestion batches whose time is older than that of a batch stored before them.

    Bronze rows are first reduced to one row per batch (ingestion run), so
    the ordered scan for the running maximum sees one row per run, not per card,
    and that scan is split into page ranges rather than run in one task.
    """
    batches = (
        bronze.where(F.col("page_seq").isNotNull() & F.col("ingestion_timestamp").isNotNull())
        .groupBy("ingestion_timestamp")
        .agg(F.min("page_seq").alias("first_page"), _rows().alias("rows"))
        .withColumn("ts", read_timestamp(F.col("ingestion_timestamp")))
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ahead"))
    return (
        max_before(batches, "first_page", "ts", "ahead")
        .where(F.col("ahead") > F.col("ts"))
        .select("ingestion_timestamp", "first_page", "rows", (seconds / 1e6).cast("double").alias("behind_by"))
    )


def most_captured_urls(bronze: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` URLs by captures, with their share of all Bronze rows."""
    total = bronze.select(_rows()).scalar()
    ranked = bronze.groupBy("article_url").agg(_rows().alias("captures")).orderBy(
        F.desc("captures"), F.asc("article_url")
    ).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("captures"), F.asc("article_url")))
    return ranked.select(
        rank.cast("int").alias("rank"), "article_url", "captures",
        (F.col("captures") / total).cast("double").alias("share"),
    )


def publisher_volume_daily(bronze: DataFrame) -> DataFrame:
    """Cards, distinct URLs and distinct pages per source label and capture day."""
    return (
        bronze.withColumn("day", capture_day(F.col("ingestion_timestamp")))
        .groupBy("source", "day")
        .agg(_rows().alias("cards"), F.count_distinct("article_url").alias("urls"),
             F.count_distinct("page_seq").alias("pages"))
    )


def reject_rates(fields: DataFrame) -> DataFrame:
    """Cards, rejects and each reject reason per source label and capture day."""
    per_reason = [F.count_if(F.col("reject_reason") == F.lit(r)).alias(r) for r in schemas.REJECT_REASONS]
    return (
        fields.withColumn("day", F.to_date(read_timestamp(F.col("ingestion_timestamp"))))
        .groupBy("source", "day")
        .agg(_rows().alias("cards"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"), *per_reason)
        .withColumn("rate", (F.col("rejected") / F.col("cards")).cast("double"))
    )


def story_lifetime(bronze: DataFrame) -> DataFrame:
    """First and last capture, captures and distinct runs per URL."""
    ts = read_timestamp(F.col("ingestion_timestamp"))
    hours = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("last_seen")) / 3.6e9
    return (
        bronze.groupBy("article_url")
        .agg(_rows().alias("captures"), F.count_distinct("ingestion_timestamp").alias("runs"),
             utc_instant(F.min(ts)).alias("first_seen"), utc_instant(F.max(ts)).alias("last_seen"))
        .withColumn("hours", hours.cast("double"))
    )


def title_length_stats(silver: DataFrame) -> DataFrame:
    """Headline length (code points) per source label: count, min, max, mean and median."""
    return (
        silver.where(F.col("title").isNotNull() & F.col("source").isNotNull())
        .withColumn("len", F.char_length("title"))
        .groupBy("source")
        .agg(
            _rows().alias("n"), F.min("len").alias("min_len"), F.max("len").alias("max_len"),
            F.avg("len").cast("double").alias("avg_len"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY len)").cast("int").alias("median_len"),
        )
    )


def unknown_source_labels(bronze: DataFrame, rules: dict[str, PublisherRule]) -> DataFrame:
    """Source labels with no rule, the cards they lose and the rule they probably meant."""
    close = None
    for label in sorted(rules):
        test = F.translate(F.regexp_replace("source", r"(?U)^\s+|\s+$", ""), _UPPER, _LOWER) == F.lit(label.strip().lower())
        close = F.when(test, F.lit(label)) if close is None else close.when(test, F.lit(label))
    close_match = close.otherwise(F.lit(None).cast("string")) if close is not None else F.lit(None).cast("string")
    return (
        bronze.where(~F.col("source").isin(list(rules)) if rules else F.lit(True))
        .groupBy("source")
        .agg(_rows().alias("cards"), F.count_distinct("article_url").alias("urls"))
        .select("source", "cards", "urls", close_match.alias("close_match"))
    )


def url_variants(bronze: DataFrame) -> DataFrame:
    """Distinct stored URLs that agree once query, fragment, case of scheme and host and a trailing '/' are removed."""
    return (
        bronze.where(F.col("article_url") != "")
        .select("article_url").distinct()
        .groupBy(normalized_url(F.col("article_url")).alias("norm"))
        .agg(F.sort_array(F.collect_list("article_url")).alias("variants"), _rows().alias("n"))
        .where(F.col("n") >= 2)
    )


def layout_drift(page_counts: DataFrame) -> DataFrame:
    """Per publisher and capture day: how many card-selector matches lost their link.

    ``page_counts`` is :func:`presslake.operators.cards.page_card_counts` with
    ``fetched_at`` carried. A site redesign typically keeps the card element
    but moves or renames the link, so cards are still matched while few or
    none survive; this shows it on the first day rather than as a quiet
    drop in Bronze volume. Only pages a rule could read are counted.
    """
    read = page_counts.where(F.col("readable"))
    matched = F.sum("matched").cast("bigint")
    kept = F.sum("cards").cast("bigint")
    return (
        read.groupBy("source", F.to_date("fetched_at").alias("day"))
        .agg(
            _rows().alias("pages"),
            F.count_if(F.col("matched") > 0).alias("pages_matched"),
            F.count_if((F.col("matched") > 0) & (F.col("cards") == 0)).alias("pages_all_unlinked"),
            matched.alias("matched"),
            kept.alias("cards"),
        )
        .withColumn("unlinked_share", F.when(F.col("matched") > 0,
                                             ((F.col("matched") - F.col("cards")) / F.col("matched")).cast("double")))
    )


def run_summary(targets: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Per crawl run: targets, pages captured and failed, cards found.

    ``page_counts`` is :func:`presslake.operators.cards.page_card_counts`.
    """
    per_run_targets = targets.groupBy("run_id").agg(
        F.min("scheduled_at").alias("first_scheduled"), _rows().alias("targets")
    )
    per_run_pages = (
        page_counts.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(_rows().alias("pages"), F.count_if(F.col("html_missing")).alias("failed"), F.sum("cards").alias("cards"))
    )
    return per_run_targets.join(per_run_pages, "run_id", "left").select(
        "run_id", "first_scheduled", "targets",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
    )


def approx_distinct_urls(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per source label and capture day."""
    return (
        bronze.withColumn("day", capture_day(F.col("ingestion_timestamp")))
        .groupBy("source", "day")
        .agg(F.approx_count_distinct("article_url", rsd).alias("urls_est"))
    )


def approx_title_length_quantiles(silver: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles per source label from a mergeable quantile summary."""
    est = F.percentile_approx(F.char_length("title"), list(qs), accuracy)
    return (
        silver.where(F.col("title").isNotNull() & F.col("source").isNotNull())
        .groupBy("source")
        .agg(est.alias("v"))
        .select("source", F.posexplode("v").alias("i", "value"))
        .select("source", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                F.col("value").cast("int").alias("value"))
    )


def lost_articles(fields: DataFrame) -> DataFrame:
    """URLs whose every Bronze record failed extraction, so they never reach Silver.

    One row per such URL: captures, the source labels seen, and the most
    frequent reject reason (ties by reason name).
    """
    per_reason = fields.where(F.col("article_url").isNotNull()).groupBy("article_url", "reject_reason").agg(
        _rows().alias("n"), F.collect_set("source").alias("labels"))
    summary = per_reason.groupBy("article_url").agg(
        F.sum("n").alias("captures"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_groups"),
        F.min(F.when(F.col("reject_reason").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("reject_reason")))).alias("top"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("sources"),
    )
    return (
        summary.where(F.col("valid_groups") == 0)
        .select("article_url", F.col("captures").cast("bigint").alias("captures"), "sources",
                F.col("top.reject_reason").alias("main_reason"))
    )


def headline_history(fields: DataFrame, arrival: Column) -> DataFrame:
    """Every headline an article has had, one row per version, with the time it was valid.

    ``fields`` are extracted records and ``arrival`` their arrival order: of
    several records of one time the first gives the headline. Copies collapse
    before the window, which sees one row per article and time.
    """
    seen = fields.where(F.col("reject_reason").isNull()).withColumn("at", utc_instant(read_timestamp(F.col("ingestion_timestamp"))))
    each = seen.where(F.col("at").isNotNull()).groupBy("article_url", "at").agg(
        F.min(F.struct(arrival.alias("arrival"), "title")).alias("first")
    ).select("article_url", "at", "first.title")
    by_time = Window.partitionBy("article_url").orderBy("at")
    changes = each.withColumn("before", F.lag("title").over(by_time)).where(~F.col("title").eqNullSafe(F.col("before")))
    return changes.select(
        "article_url", F.row_number().over(by_time).cast("bigint").alias("version"), "title",
        F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"))


def front_page_digest(fields: DataFrame) -> DataFrame:
    """The valid articles of each publisher's latest page that has any, in page order.

    ``fields`` are the extracted cards of pages with their ``fetched_at``. Only
    one page's cards are ever gathered in a row.
    """
    card = F.struct("card_pos", "article_url", "title", "teaser")
    pages = fields.where(F.col("reject_reason").isNull()).groupBy("source", "fetched_at", "page_seq").agg(F.collect_list(card).alias("cards"))
    latest = pages.groupBy("source").agg(F.max_by(F.struct("fetched_at", "cards"), F.struct("fetched_at", "page_seq")).alias("page"))
    shown = latest.select("source", "page.fetched_at", F.inline("page.cards"))
    once = shown.groupBy("source", "fetched_at", "article_url").agg(F.min(F.struct("card_pos", "title", "teaser")).alias("c"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy("c.card_pos", "article_url")).cast("bigint")
    return once.select("source", rank.alias("rank"), "article_url", "c.title", "c.teaser", "fetched_at")
