"""Jobs that follow stories across publishers and front pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.operators import cards as C
from presslake.operators import stories as S
from presslake.plans import inputs as I
from presslake.plans import jobs
from presslake.plans.similarity import near_duplicate_headlines

#: Whose article tells a story that several publishers carried, most preferred first.
PRIORITY = ["Reuters", "NPR", "The Washington Post"]


def front_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which articles came and went on each listing page between captures: shows the news cycle and how often to fetch."""
    return S.front_page_changes(C.card_split(I.listing_pages(spark, data_dir), I.publisher_rules(spark, data_dir), carry=["fetched_at"]))


def story_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each story that several publishers carried, who had it first and how far the others were behind."""
    return S.story_leads(near_duplicate_headlines(spark, data_dir), I.silver_rows(spark, data_dir), sorted(I.publisher_rules(spark, data_dir)))


def daily_briefing(spark: SparkSession, data_dir: str, priority: list[str] = PRIORITY) -> DataFrame:
    """Each day's new articles as one reading list, every story told once by the preferred source."""
    return S.daily_briefing(jobs.article_dedup(spark, data_dir), I.stop_words(spark, data_dir), priority)
