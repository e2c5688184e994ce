"""First valid record per URL, in arrival order.

Arrival order is the ingestion time read as a timestamp, then the page number,
then the card position, each ascending with nulls last, then source, title
and teaser. Callers may append further tie-breaks (such as a line id).

The winner is taken with one ``min`` over an ordering struct grouped by URL.
That is an aggregate with a map-side partial step, so a URL that holds a
large share of all rows (a live-updates page) collapses to one partial row
per task before the shuffle instead of sorting all its copies in one task,
as a window over the URL would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake import schemas
from presslake.functions.timefmt import read_timestamp


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def arrival_key(extra: list[Column] | tuple = ()) -> Column:
    """Struct whose ascending order is arrival order (struct order is field by field)."""
    ts = read_timestamp(F.col("ingestion_timestamp"))
    parts = [
        *_nulls_last(ts),
        *_nulls_last(F.col("page_seq")),
        *_nulls_last(F.col("card_pos")),
        F.col("source"), F.col("title"), F.col("teaser"),
        *extra,
    ]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def first_valid(fields: DataFrame, tie_break: list[Column] | tuple = (), order_col: bool = False) -> DataFrame:
    """Silver rows: one per ``article_url``, the first valid record winning.

    ``fields`` is the output of :func:`presslake.operators.fields.article_fields`.
    With ``order_col`` the winner's arrival key is kept as ``arrival`` so that
    incremental jobs can merge later batches.
    """
    valid = fields.where(F.col("reject_reason").isNull())
    record = F.struct(
        arrival_key(tie_break).alias("arrival"),
        *[F.col(c) for c in schemas.SILVER_COLUMNS if c != "article_url"],
    )
    best = valid.groupBy("article_url").agg(F.min(record).alias("w"))
    cols = [F.col("article_url")] + [F.col(f"w.{c}").alias(c) for c in schemas.SILVER_COLUMNS if c != "article_url"]
    if order_col:
        cols.append(F.col("w.arrival").alias("arrival"))
    return best.select(*cols)
