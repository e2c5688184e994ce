"""Ready-to-run jobs over a data folder of captured tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing is collected.
Jobs that also store results (the stage runners) live in
:mod:`presslake.plans.stages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators import cards as C
from presslake.operators import dedup as D
from presslake.operators import fields as FL
from presslake import schemas
from presslake.operators import keywords as K
from presslake.operators import reports as R
from presslake.plans import backfill, fetching, onboarding
from presslake.plans import inputs as I
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.sources import fetch, jsonl
from presslake.sources.tables import read_table

# Publisher labels of the three built-in rules.
REUTERS = "Reuters"
NPR = "NPR"
WAPO = "The Washington Post"

#: Rule of a publisher whose pages are captured but not read yet.
HARBOR_LEDGER = {
    "source": "Harbor Ledger",
    "card": {"tag": "div", "attr": "class", "value": "ledger-card"}, "card_html": "outer",
    "link": {"tag": "a", "attr": "class", "value": "hl"}, "link_pick": "first", "keep_empty_href": False, "resolve_links": False,
    "title_path": [{"tag": "a", "attr": "class", "value": "hl"}], "teaser_path": [{"tag": "p", "attr": None, "value": None}],
}


# ---- listing pages -------------------------------------------------------

def card_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured page split into article cards by its publisher's rule."""
    rules = I.publisher_rules(spark, data_dir)
    return C.card_split(I.listing_pages(spark, data_dir), rules)


def _cards_of(spark, data_dir, source):
    rules = I.publisher_rules(spark, data_dir)
    only = {source: rules[source]} if source in rules else {}
    return C.card_split(I.listing_pages(spark, data_dir), only)


def cards_reuters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of Reuters pages: any element with data-testid=FeedListItem, links made absolute."""
    return _cards_of(spark, data_dir, REUTERS)


def cards_npr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of NPR pages: article elements of class item, first link kept as written."""
    return _cards_of(spark, data_dir, NPR)


def cards_wapo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of Washington Post pages: story divs stored as inner HTML, last link."""
    return _cards_of(spark, data_dir, WAPO)


def cards_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and card-selector matches per page, to spot layout changes."""
    return C.cards_per_page(I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir))


def page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that yield no card, with the reason."""
    return C.page_failures(I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every page, resolved against the page URL."""
    return C.page_links(I.listing_pages(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return C.page_text(I.listing_pages(spark, data_dir))


# ---- Bronze to Silver ------------------------------------------------------

def article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and teaser of every Bronze card, or the first failed check."""
    return FL.article_fields(I.bronze_cards(spark, data_dir), I.publisher_rules(spark, data_dir))


def _fields_of(spark, data_dir, source):
    bronze = FL.restrict_to(I.bronze_cards(spark, data_dir), source)
    return FL.article_fields(bronze, I.publisher_rules(spark, data_dir))


def fields_reuters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields_of(spark, data_dir, REUTERS)


def fields_npr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields_of(spark, data_dir, NPR)


def fields_wapo(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields_of(spark, data_dir, WAPO)


def article_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records that fail extraction, with the reason."""
    return article_fields(spark, data_dir).where(F.col("reject_reason").isNotNull()).select(
        "article_url", "source", "ingestion_timestamp", "page_seq", "card_pos", "reject_reason"
    )


def article_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from Bronze: the first valid record per exact URL."""
    return D.first_valid(article_fields(spark, data_dir))


def bronze_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed Bronze records of the Bronze JSON Lines table."""
    return jsonl.bronze_tolerant_scan(I.bronze_lines(spark, data_dir))


def bronze_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines the tolerant scan drops, with the reason, stored for review."""
    dropped = jsonl.bronze_malformed_lines(I.bronze_lines(spark, data_dir))
    path = S.append_batch(dropped, S.run_dir(spark, "malformed"), "parquet")
    return spark.read.schema(dropped.schema).parquet(path)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver JSON Lines read with the five-column text schema."""
    return I.silver_rows(spark, data_dir)


# ---- keywords ------------------------------------------------------------------

def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.title_tokens(I.silver_rows(spark, data_dir))


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.title_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_counts(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_pivot(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_pivot_discovered(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_share(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def teaser_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.teaser_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_daily_trend(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rising_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_bigrams(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_cooccurrence(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.distinctive_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_first_seen(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def keyword_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_spikes(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


# ---- reports over Bronze and the crawl -------------------------------------

def article_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.article_hosts(I.bronze_cards(spark, data_dir))


def capture_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.capture_repeats(I.bronze_cards(spark, data_dir))


def card_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.card_prominence(I.bronze_cards(spark, data_dir))


def cross_publisher_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cross_publisher_urls(I.bronze_cards(spark, data_dir))


def duplicate_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_page_captures(I.listing_pages(spark, data_dir, ["page_seq", "url", "html"]))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = read_table(spark, data_dir, "fetch_targets")
    pages = I.listing_pages(spark, data_dir, ["page_seq", "target_id", "status", "html"])
    return R.fetch_outcomes(targets, pages)


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.headline_revisions(article_fields(spark, data_dir), D.arrival_key())


def headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline each article has had, as versions with the time each was valid."""
    return R.headline_history(article_fields(spark, data_dir), D.arrival_key())


def front_page_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each publisher's front page showed last: the valid articles of its latest readable page."""
    rules = I.publisher_rules(spark, data_dir)
    cards = C.card_split(I.listing_pages(spark, data_dir), rules, carry=["fetched_at"])
    return R.front_page_digest(FL.article_fields(cards.withColumn("ingestion_timestamp", F.lit(None).cast("string")), rules, keep=["fetched_at"]))


def lost_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs with Bronze records but no valid one: articles lost to extraction."""
    return R.lost_articles(article_fields(spark, data_dir))


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_batches(I.bronze_cards(spark, data_dir))


def most_captured_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_captured_urls(I.bronze_cards(spark, data_dir))


def publisher_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publisher_volume_daily(I.bronze_cards(spark, data_dir))


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reject_rates(article_fields(spark, data_dir))


def story_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.story_lifetime(I.bronze_cards(spark, data_dir))


def title_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.title_length_stats(I.silver_rows(spark, data_dir))


def unknown_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_source_labels(I.bronze_cards(spark, data_dir), I.publisher_rules(spark, data_dir))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.url_variants(I.bronze_cards(spark, data_dir))


def publisher_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and capture day, the share of card-selector matches without a usable link.

    A rising share means a publisher changed its page layout and the card
    rule needs an update; pages and cards are counted in the same pass that
    splits cards.
    """
    counts = C.page_card_counts(I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir), carry=["fetched_at"])
    return R.layout_drift(counts)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = read_table(spark, data_dir, "fetch_targets")
    counts = C.page_card_counts(I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir))
    return R.run_summary(targets, counts)


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_urls(I.bronze_cards(spark, data_dir))


def approx_title_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_title_length_quantiles(I.silver_rows(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_top_keywords(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


# ---- Silver builds, samples and comparisons ----------------------------------

def _existing_silver(spark, data_dir):
    """Stored Silver rows with a URL; where a URL repeats, the first line stands."""
    rows = I.silver_rows(spark, data_dir).where(F.col("article_url").isNotNull())
    first = rows.groupBy("article_url").agg(
        F.min(F.struct("line_id", "title", "teaser", "source", "ingestion_timestamp")).alias("r")
    )
    return first.select("article_url", "r.title", "r.teaser", "r.source", "r.ingestion_timestamp")


def article_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each Silver article independently with probability ``fraction``.

    A hash of its URL decides, so the cards of all other articles are dropped before any HTML is read.
    """
    chosen = F.pmod(F.xxhash64("article_url", F.lit(seed)), F.lit(1_000_000)) < round(fraction * 1_000_000)
    return D.first_valid(FL.article_fields(I.bronze_cards(spark, data_dir).where(chosen), I.publisher_rules(spark, data_dir)))


def silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs added, removed or changed between the stored Silver and a rebuild from Bronze."""
    old = _existing_silver(spark, data_dir).select(
        "article_url", F.col("title").alias("old_title"), F.col("teaser").alias("old_teaser"), F.lit(True).alias("in_old"))
    new = article_dedup(spark, data_dir).select(
        "article_url", F.col("title").alias("new_title"), F.col("teaser").alias("new_teaser"), F.lit(True).alias("in_new"))
    both = old.join(new, "article_url", "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_title").eqNullSafe(F.col("new_title")) | ~F.col("old_teaser").eqNullSafe(F.col("new_teaser")),
              F.lit("changed"))
    )
    return both.select("article_url", change.alias("change"), "old_title", "new_title").where(F.col("change").isNotNull())


def silver_from_all_bronze(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Silver from the card table and the Bronze JSON Lines together; card rows win exact ties."""
    cards = I.bronze_cards(spark, data_dir).select(
        *schemas.BRONZE_COLUMNS, F.lit(0).alias("origin"), F.lit(None).cast("bigint").alias("line_id"))
    lines = jsonl.bronze_tolerant_scan(I.bronze_lines(spark, data_dir), run_ts).select(
        *schemas.BRONZE_COLUMNS, F.lit(1).alias("origin"), "line_id")
    fields = FL.article_fields(cards.unionByName(lines), I.publisher_rules(spark, data_dir), keep=["origin", "line_id"])
    return D.first_valid(fields, tie_break=[F.col("origin"), F.col("line_id")])


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing Silver plus the first valid Bronze record of each URL it lacks, stored as a new version."""
    silver_dir = S.join(S.run_dir(spark, "silver-merge"), "silver")
    return ST.merge_silver(spark, _existing_silver(spark, data_dir), article_dedup(spark, data_dir), silver_dir)


# ---- stage runners ---------------------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Bronze stage over all captured pages; returns the rows this run appended."""
    out = S.run_dir(spark, "bronze-ingest")
    result = ST.ingest_bronze(spark, I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir),
                              S.join(out, "bronze"), run_ts)
    return spark.read.schema(schemas.BRONZE).json(result["batch"])


def silver_stage(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Silver stage over the Bronze JSON Lines; returns the stored Silver."""
    out = S.run_dir(spark, "silver-stage")
    result = ST.silver_from_lines(spark, I.bronze_lines(spark, data_dir), I.publisher_rules(spark, data_dir), out, run_ts)
    return ST.read_silver(spark, result["silver_path"])


def gold_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold stage over the stored Silver; returns the stored keyword table."""
    out = S.run_dir(spark, "gold-stage")
    stored = ST.build_gold(spark, I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir),
                           S.join(out, "gold"))
    if stored is None:
        return spark.createDataFrame([], "word string, npr bigint, reuters bigint, the_washington_post bigint, total bigint")
    return stored


def headline_etl_run(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS,
                     limit: int = K.DEFAULT_LIMIT) -> DataFrame:
    """A full run over the captured pages and the stored Bronze; returns the Gold table."""
    out = S.run_dir(spark, "etl-run")
    result = ST.run_pipeline(spark, I.listing_pages(spark, data_dir), I.bronze_cards(spark, data_dir),
                             I.publisher_rules(spark, data_dir), I.stop_words(spark, data_dir), out,
                             run_ts, limit, show=False)
    return result["gold"]


def stage_counts(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Rows at each step of the Silver build over the Bronze JSON Lines."""
    rules = I.publisher_rules(spark, data_dir)
    fields = FL.line_fields(I.bronze_lines(spark, data_dir), rules, run_ts)
    kept = F.col("reason").isNull()
    valid = kept & F.col("reject_reason").isNull()
    agg = fields.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "blank").alias("blank"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("malformed"),
        F.count_if(kept).alias("records"),
        F.count_if(kept & F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.struct("article_url"))).alias("silver"),
    ).withColumn("duplicates_dropped", F.col("valid") - F.col("silver"))
    order = ["lines", "blank", "malformed", "records", "rejected", "valid", "duplicates_dropped", "silver"]
    stack = "stack(%d, %s) as (stage, n)" % (len(order), ", ".join(f"'{s}', {s}" for s in order))
    return agg.selectExpr(stack)


def bronze_compact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rewritten as a day-partitioned table (a new version); returns the new layout."""
    table = S.join(S.run_dir(spark, "bronze-by-day"), "bronze")
    return ST.compact_bronze_by_day(spark, I.bronze_cards(spark, data_dir), table)


def silver_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from Bronze, stored as JSON Lines in the layer's record layout."""
    silver_dir = S.join(S.run_dir(spark, "silver-export"), "silver")
    return ST.export_silver_lines(spark, article_dedup(spark, data_dir), silver_dir)


def bronze_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze cards appended as JSON Lines in the layer's record layout."""
    bronze_dir = S.join(S.run_dir(spark, "bronze-export"), "bronze")
    return ST.export_bronze_lines(spark, I.bronze_cards(spark, data_dir), bronze_dir)


# ---- fetching, backfills and new publishers ------------------------------------------

def page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every scheduled target over HTTP once; returns the stored pages, statuses and errors."""
    fetch_log = S.join(S.run_dir(spark, "page-fetch"), "fetches")
    fetching.fetch_once(spark, read_table(spark, data_dir, "fetch_targets"), fetch_log)
    return fetching.read_log(spark, fetch_log)


def fetch_to_bronze(spark: SparkSession, data_dir: str, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Ingest every scheduled target from the pages captured for it; returns the cards appended to Bronze."""
    cards = fetching.fetch_to_bronze(
        spark, read_table(spark, data_dir, "fetch_targets"), I.publisher_rules(spark, data_dir), S.run_dir(spark, "fetch-to-bronze"),
        run_ts, fetch.replay(I.listing_pages(spark, data_dir)))
    return cards.select("target_id", "page_seq", "card_pos", "source", "article_url", "raw_html", "ingestion_timestamp")


def monthly_backfill(spark: SparkSession, data_dir: str, limit: int = K.DEFAULT_LIMIT) -> DataFrame:
    """Load the captured pages month by month, each as a scheduled run; returns the Gold table that each run left."""
    return backfill.monthly_runs(spark, I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir),
                                 I.stop_words(spark, data_dir), S.run_dir(spark, "monthly"), limit=limit)


def publisher_onboarding(spark: SparkSession, data_dir: str, rule: dict = HARBOR_LEDGER, run_ts: str = jsonl.DEFAULT_RUN_TS) -> DataFrame:
    """Add a publisher by its rule to the Silver built so far; returns the articles this adds from earlier captures."""
    out, bronze = S.run_dir(spark, "onboarding"), I.bronze_cards(spark, data_dir)
    silver = ST.build_silver(spark, bronze, I.publisher_rules(spark, data_dir), out)["silver_path"]
    return onboarding.onboard_publisher(spark, rule, read_table(spark, data_dir, "publishers"), I.listing_pages(spark, data_dir),
                                        bronze, ST.read_silver(spark, silver), out, run_ts)
