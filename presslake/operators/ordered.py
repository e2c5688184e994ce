"""Running aggregates along a global order without moving all rows to one task.

A window with an ORDER BY but no PARTITION BY sorts every row in a single
task. Here rows are first reduced to one row per distinct order key (a hash
aggregate with map-side partial maxima, so a key held by many rows costs one
row per task), and the distinct keys are cut into buckets at approximate
quantiles, so each bucket holds about the same number of keys whatever their
spread. Each bucket's maximum is computed in parallel, the bucket maxima (one
row per bucket, a bounded table) are scanned in order, and the window then
runs within each bucket only. The result is the same as the global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``out_col`` = max of ``value_col`` over rows whose ``order_col`` is strictly smaller.

    Rows with a null ``order_col`` get null.
    """
    keys = df.where(F.col(order_col).isNotNull()).groupBy(order_col).agg(F.max(value_col).alias("_vmax"))
    # At most ``buckets - 1`` cut points; they only need to be in order, not exact quantiles.
    shares = [i / buckets for i in range(1, max(buckets, 2))]
    cuts = keys.select(F.percentile_approx(order_col, shares, 10000).alias("c")).first()["c"]
    if cuts is None:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value_col].dataType))
    if buckets <= 1:
        bucket = F.lit(0)
    else:
        cut_values = F.array(*[F.lit(c) for c in sorted(set(cuts))])
        bucket = F.size(F.filter(cut_values, lambda c: c < F.col(order_col)))
    keyed = keys.withColumn("_bucket", bucket)
    per_bucket = keyed.groupBy("_bucket").agg(F.max("_vmax").alias("_bmax"))
    # At most ``buckets`` rows: the ordered scan over them is small by construction.
    carried = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ahead = keyed.join(F.broadcast(carried), "_bucket", "left").select(
        order_col, F.greatest(F.col("_carried"), F.max("_vmax").over(within)).alias(out_col)
    )
    return df.join(ahead, order_col, "left").select(*df.columns, out_col)
