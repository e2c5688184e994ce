"""Schemas of the layers and of the captured inputs."""

from pyspark.sql import types as T

BRONZE_COLUMNS = ["article_url", "raw_html", "source", "ingestion_timestamp", "page_seq", "card_pos"]

BRONZE = T.StructType([
    T.StructField("article_url", T.StringType()),
    T.StructField("raw_html", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("page_seq", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
])

SILVER_COLUMNS = ["article_url", "title", "teaser", "source", "ingestion_timestamp"]

SILVER = T.StructType([T.StructField(c, T.StringType()) for c in SILVER_COLUMNS])

CARDS = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("raw_html", T.StringType()),
])

FIELDS = T.StructType([
    T.StructField("article_url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("page_seq", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("teaser", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

REJECT_REASONS = ["unsupported_source", "parse_error", "missing_title", "missing_title_link", "missing_teaser"]
