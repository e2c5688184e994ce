"""Adding a publisher: store its rule, and bring in what was already captured under its label.

Rules are kept as versions of one table. A new rule makes a new version, which later runs read; older versions stay, so
it can be told by which rules a past run read its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake import schemas
from presslake.operators import cards as C
from presslake.operators import dedup as D
from presslake.operators import fields as FL
from presslake.plans import stages as ST
from presslake.plans import storage as S
from presslake.rules import load_rules


def current_rules(spark: SparkSession, table: str, publishers: DataFrame) -> DataFrame:
    """The newest version of the rule table, or ``publishers`` as long as no rule was added."""
    newest = S.latest_version(spark, table)
    return spark.read.schema(publishers.schema).parquet(newest) if newest else publishers


def add_rule(spark: SparkSession, table: str, publishers: DataFrame, rule: dict) -> DataFrame:
    """Store a new version of the rule table with ``rule``, which replaces an older one of its ``source``.

    Fields that the rule doesn't name are null. Unknown fields and a missing source are errors.
    """
    unknown = set(rule) - set(publishers.columns)
    if unknown or not rule.get("source"):
        raise ValueError(f"a rule needs a source and only the columns of the publishers table, not {sorted(unknown)}")
    new = spark.createDataFrame([tuple(rule.get(c) for c in publishers.columns)], publishers.schema)
    rules = current_rules(spark, table, publishers).where(F.col("source") != rule["source"]).unionByName(new)
    load_rules(rules)  # an unreadable rule must not become current
    return spark.read.schema(publishers.schema).parquet(S.write_version(spark, rules, table, "parquet"))


def onboard_publisher(spark: SparkSession, rule: dict, publishers: DataFrame, pages: DataFrame, bronze: DataFrame,
                      silver: DataFrame, out_dir: str, run_ts: str) -> DataFrame:
    """Add a publisher's rule and its captured history; returns the articles that are new in Silver.

    Its records are the cards that the rule finds on ``pages`` of exactly its label, which are appended to
    ``out_dir/bronze``, and the rows of ``bronze`` with that label. ``silver`` plus the new articles becomes a new version of
    ``out_dir/silver``; existing articles never change. Rejected records are kept with their reason in ``out_dir/rejects``. A
    label without captures adds nothing.
    """
    source = rule.get("source")
    rules = load_rules(add_rule(spark, S.join(out_dir, "rules"), publishers, rule).where(F.col("source") == source))
    cards = C.card_split(pages.where(F.col("source") == source), rules).withColumn("ingestion_timestamp", F.lit(run_ts))
    batch = S.append_batch(cards.select(*schemas.BRONZE_COLUMNS), S.join(out_dir, "bronze"), "json", ignoreNullFields="false")
    history = bronze.where(F.col("source") == source).select(*schemas.BRONZE_COLUMNS)
    records = history.unionByName(spark.read.schema(schemas.BRONZE).json(batch))
    fields = S.append_batch(FL.article_fields(records, rules), S.join(out_dir, "fields"), "parquet")
    fields = spark.read.schema(schemas.FIELDS).parquet(fields)
    rejects = fields.where(F.col("reject_reason").isNotNull()).drop("title", "teaser")
    S.append_batch(rejects, S.join(out_dir, "rejects"), "json", ignoreNullFields="false")
    new = D.first_valid(fields).join(silver.select("article_url"), "article_url", "left_anti")
    new = spark.read.schema(schemas.SILVER).parquet(S.append_batch(new.select(*schemas.SILVER_COLUMNS), S.join(out_dir, "added"), "parquet"))
    ST.merge_silver(spark, silver, new, S.join(out_dir, "silver"))
    return new
