"""Story-level jobs over headline keyword sets: near duplicates, story groups, hub keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators import graph as G
from presslake.operators import keywords as K
from presslake.operators import similarity as SIM
from presslake.plans import inputs as I


def _keyword_sets(spark, data_dir):
    return K.distinct_keyword_sets(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of Silver headlines whose keyword sets have Jaccard similarity of at least 0.8.

    Headlines meet only if they share nearly all their keywords (long ones:
    two rare keywords), and unlike a MinHash sketch no qualifying pair is missed.
    """
    return SIM.near_duplicate_pairs(_keyword_sets(spark, data_dir))


def near_duplicate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story groups: connected components of headlines linked by near-identical keyword sets."""
    edges, members = SIM.set_graph(_keyword_sets(spark, data_dir))
    components = G.connected_components(edges)
    grouped = members.join(components, members["set_id"] == components["v"], "left").select(
        "line_id", F.coalesce("component", "set_id").alias("group_id")).checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return grouped.join(sizes, "group_id").where(F.col("size") >= 2).select("line_id", "group_id", "size")


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of keywords in the headline co-occurrence graph (edge weight = shared titles)."""
    pairs = K.keyword_cooccurrence(I.silver_rows(spark, data_dir), I.stop_words(spark, data_dir))
    edges = pairs.select(F.col("word_a").alias("a"), F.col("word_b").alias("b"), F.col("titles").cast("double").alias("w"))
    return G.pagerank(edges).select(F.col("v").alias("word"), "score")
