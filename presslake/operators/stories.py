"""Stories across articles, publishers and front pages, for editors and for planning captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.timefmt import read_timestamp, utc_instant
from presslake.operators.graph import connected_components
from presslake.operators.keywords import keyword_array
from presslake.operators.similarity import DEFAULT_THRESHOLD, set_graph


def front_page_changes(cards: DataFrame) -> DataFrame:
    """Articles that came to or left a publisher's page since the capture before.

    ``cards`` are those of all pages with their ``fetched_at``; pages without
    cards aren't captures. The capture before is looked up within a day, and
    for a day's first capture among the last ones of earlier days, so no task
    orders all captures of a publisher.
    """
    page = F.struct("fetched_at", "page_seq")
    shown = cards.groupBy("source", page.alias("page"), "article_url").agg(F.min("card_pos").alias("card_pos"))
    captures = cards.select("source", page.alias("page")).distinct().withColumn("day", F.to_date("page.fetched_at"))
    days = captures.groupBy("source", "day").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    by_day = Window.partitionBy("source").orderBy("day")
    around = days.select("source", "day", F.lag("last").over(by_day).alias("day_before"), F.lead("first").over(by_day).alias("day_after"))
    within = Window.partitionBy("source", "day").orderBy("page")
    linked = captures.withColumns({"before": F.lag("page").over(within), "after": F.lead("page").over(within)}).join(
        around.withColumnRenamed("day", "d").withColumnRenamed("source", "s"), (F.col("source") == F.col("s")) & F.col("day").eqNullSafe(F.col("d"))
    ).select("source", "page", F.coalesce("before", "day_before").alias("before"), F.coalesce("after", "day_after").alias("after"))
    placed = shown.join(linked, ["source", "page"])
    # Each article counts for its own page and, as one that was there before, for the next.
    now = placed.where(F.col("before").isNotNull()).select("source", "page", "article_url", "card_pos", F.lit("entered").alias("change"))
    then = placed.where(F.col("after").isNotNull()).select("source", F.col("after").alias("page"), "article_url", "card_pos", F.lit("left").alias("change"))
    only = now.unionByName(then).groupBy("source", "page", "article_url").agg(
        F.count(F.lit(1)).alias("n"), F.min("change").alias("change"), F.min("card_pos").alias("card_pos")).where(F.col("n") == 1)
    return only.select("source", "page.page_seq", "page.fetched_at", "article_url", "change", "card_pos")


def story_leads(groups: DataFrame, silver: DataFrame, sources: list[str]) -> DataFrame:
    """Who had each story first, and how many hours the other publishers were behind.

    ``groups`` gives the story (``group_id``) of headlines by ``line_id``.
    Articles of other labels or without a readable time don't count, and
    stories of one publisher are left out.
    """
    at = utc_instant(read_timestamp(F.col("ingestion_timestamp")))
    counting = silver.where(F.col("source").isin(sources)).select("line_id", "source", at.alias("at")).where(F.col("at").isNotNull())
    each = counting.join(groups.select("line_id", "group_id").distinct(), "line_id").groupBy("group_id", "source").agg(
        F.count(F.lit(1)).alias("articles"), F.min("at").alias("first_at"))
    story = Window.partitionBy("group_id")  # one row per publisher
    behind = F.timestamp_diff("MICROSECOND", F.min("first_at").over(story), F.col("first_at")) / 3.6e9
    return each.withColumns({"publishers": F.count(F.lit(1)).over(story), "hours_behind": behind}).where(
        F.col("publishers") >= 2).select("group_id", "source", "articles", "first_at", "hours_behind")


def daily_briefing(articles: DataFrame, stop_words, priority: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each day's articles with every story told once, by the source that comes first in ``priority``.

    Articles of one day belong to one story if a chain of near-identical
    headlines links them. Sources that ``priority`` leaves out follow in
    binary order. ``articles`` has one row per ``article_url``.
    """
    at = read_timestamp(F.col("ingestion_timestamp"))
    # The checkpoint fixes the numbers, which stand for the much longer URLs while stories are found.
    number = F.when(F.col("article_url").isNotNull(), F.monotonically_increasing_id())
    dated = articles.withColumns({"at": at, "day": F.to_date(at)}).where(F.col("day").isNotNull()).withColumn("number", number).checkpoint()
    # Keywords carry their day, so headlines of different days share none and are never compared.
    words = F.transform(F.array_distinct(keyword_array(F.col("title"), stop_words)), lambda w: F.concat_ws(" ", "day", w))
    edges, members = set_graph(dated.select(F.col("number").alias("line_id"), F.sort_array(words).alias("words")), threshold)
    stories = members.join(connected_components(edges), F.col("set_id") == F.col("v"), "left").select(
        F.col("line_id").alias("number"), F.coalesce("component", "set_id").alias("story"))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in priority]).cast("array<string>"), F.col("source")), F.lit(0))
    preferred = F.struct(F.when(rank == 0, len(priority) + 1).otherwise(rank).alias("rank"), "source")
    told = dated.join(stories, "number", "left").groupBy("day", F.coalesce("story", "number").alias("story")).agg(
        F.min(F.struct(preferred.alias("by"), "at", "article_url", "title", "teaser")).alias("first"),
        F.count(F.lit(1)).alias("articles"), F.sort_array(F.collect_set(preferred)).alias("sources"))
    return told.select("day", "first.article_url", "first.title", "first.teaser", "first.by.source", "articles", F.col("sources.source").alias("sources"))
