"""Comparing result rows from Spark and DuckDB as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str, tables):
    import os

    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


TABLES = ["publishers", "stop_words", "fetch_targets", "listing_pages", "bronze_cards", "bronze_lines", "article_lines"]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"only in Spark ({sum((a - b).values())}): {only_spark}\nonly in DuckDB ({sum((b - a).values())}): {only_duck}"
