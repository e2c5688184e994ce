"""Iterative graph jobs as DataFrame loops: connected components and PageRank.

Each iteration is a few joins and aggregations. Lineage is cut every few
iterations with ``checkpoint()`` into the session's checkpoint folder, so
long loops neither grow their plans without bound nor recompute from the
start after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.plans.storage import work_dir

CHECKPOINT_EVERY = 10


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest vertex around ``u`` (itself included)."""
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    return edges.join(smallest, edges["lo"] == smallest["u"], "left").select(
        "hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and each of its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    return edges.join(smallest, "hi").select(
        F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
        F.col("m").alias("lo"),
    ).distinct()


def connected_components(edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """``(v, component)``: the smallest vertex id reachable from ``v``.

    ``edges`` has columns ``a`` and ``b`` (undirected). Alternating large-star
    and small-star steps (Kiveris et al., SoCC 2014) rewire the graph, without
    changing its components, until every component is a star around its
    smallest vertex. A round is a few joins and aggregations over the edges,
    and the number of rounds grows with the logarithm of the component size,
    not with its diameter: a chain of 100,000 headlines in random id order
    settles in about 15 rounds, where label propagation needs tens of
    thousands. The loop ends when a round leaves the edge set unchanged.
    """
    work_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    current = pairs.where(F.col("hi") != F.col("lo")).distinct().checkpoint()
    size = current.count()
    for i in range(max_iterations):
        rewired = _small_star(_large_star(current)).checkpoint()
        new_size = rewired.count()
        same = new_size == size and rewired.join(current, ["hi", "lo"], "left_anti").limit(1).count() == 0
        current, size = rewired, new_size
        if same:
            # Each leaf now has one edge, to its component's smallest vertex;
            # vertices seen only in self-loops are components of their own.
            loops = pairs.where(F.col("hi") == F.col("lo")).select(F.col("hi").alias("v"), F.col("lo").alias("component"))
            return (
                current.select(F.col("hi").alias("v"), F.col("lo").alias("component"))
                .unionByName(current.select(F.col("lo").alias("v"), F.col("lo").alias("component")))
                .unionByName(loops)
                .groupBy("v").agg(F.min("component").alias("component"))
            )
    raise RuntimeError("connected components did not converge")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iterations: int = 10_000) -> DataFrame:
    """Weighted PageRank over an undirected graph; ``(v, score)`` with scores summing to 1.

    ``edges`` has ``a``, ``b`` and ``w``, one row per unordered pair. Each
    vertex spreads its score over its neighbours in proportion to edge weight;
    the teleport share is uniform. Stops when the L1 change of an iteration
    falls below ``tol``.
    """
    work_dir(edges.sparkSession)
    spark = edges.sparkSession
    both = edges.select("a", "b", "w").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    out_weight = both.groupBy("a").agg(F.sum("w").alias("wsum"))
    # Links are the large side of every iteration: partition them by source
    # vertex once, so that each iteration moves only the rank table.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (both.join(out_weight, "a").select("a", "b", (F.col("w") / F.col("wsum")).alias("p"))
             .repartition(parts, "a").checkpoint())
    vertices = links.select(F.col("a").alias("v")).distinct().checkpoint()
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "v string, score double")
    ranks = vertices.select("v", F.lit(1.0 / n).alias("score"))
    teleport = (1.0 - damping) / n
    for i in range(1, max_iterations + 1):
        sent = ranks.withColumnRenamed("v", "a")
        spread = links.join(sent, "a").groupBy(F.col("b").alias("v")).agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow"))
        # Every vertex has a neighbour (edges are undirected), so every vertex receives inflow.
        updated = spread.select("v", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("score"))
        if i % CHECKPOINT_EVERY:
            ranks = updated
            continue
        # Every few iterations: cut the lineage and test convergence on the last step.
        paired = updated.join(ranks.withColumnRenamed("score", "old"), "v").checkpoint()
        delta = paired.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        ranks = paired.select("v", "score")
        if delta < tol:
            return ranks
    raise RuntimeError("PageRank did not converge")
