"""Headline keywords: tokens, counts per publisher, the wide table and trends.

All of it is built-in Spark expressions over Silver rows (``line_id``,
``title``, ``source`` and, for trends, ``ingestion_timestamp``). Stop words are
a small configuration list (see :mod:`presslake.rules`) applied as an
in-set filter, which stays inside whole-stage code generation. Counting uses
hash aggregation with map-side partial counts, so frequent words never pile
up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.text import DEFAULT_MIN_LENGTH, label_column_name, tokens
from presslake.functions.timefmt import capture_day, read_timestamp, utc_instant

DEFAULT_SOURCES = ("NPR", "Reuters", "The Washington Post")
DEFAULT_LIMIT = 20


def keyword_array(text: Column, stop_words, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Tokens of ``text`` without stop words, in order, repeats kept."""
    stop = list(stop_words)
    return F.filter(tokens(text, min_length), lambda t: ~t.isin(stop))


def title_tokens(silver: DataFrame, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """One row per token occurrence: ``line_id``, ``pos`` (0-based among kept tokens), ``token``."""
    return silver.select("line_id", F.posexplode(tokens(F.col("title"), min_length)).alias("pos", "token"))


def title_keywords(silver: DataFrame, stop_words, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Title tokens that are not stop words; ``pos`` is the token's position before removal."""
    stop = list(stop_words)
    return title_tokens(silver, min_length).where(~F.col("token").isin(stop))


def _word_rows(silver: DataFrame, stop_words, column: str = "title") -> DataFrame:
    return silver.where(F.col("source").isNotNull()).select(
        "source", F.explode(keyword_array(F.col(column), stop_words)).alias("word")
    )


def keyword_counts(silver: DataFrame, stop_words, column: str = "title") -> DataFrame:
    """Occurrences of each keyword per source label as stored."""
    return _word_rows(silver, stop_words, column).groupBy("word", "source").agg(F.count(F.lit(1)).alias("n"))


def source_columns(sources) -> list[tuple[str, str]]:
    """``(label, column name)`` pairs; fails on names that collide."""
    pairs = [(s, label_column_name(s)) for s in sources]
    names = [n for _, n in pairs]
    if len(set(names)) != len(names) or {"word", "total"} & set(names):
        raise ValueError(f"publisher labels {list(sources)} do not give distinct column names")
    return pairs


def keyword_pivot(silver: DataFrame, stop_words, sources=DEFAULT_SOURCES) -> DataFrame:
    """One row per keyword with a zero-filled count column per requested source and their total.

    The requested labels are known up front, so the pivot is one aggregate of
    ``count_if`` columns: one shuffle and no extra job to discover values.
    """
    pairs = source_columns(sources)
    words = _word_rows(silver.where(F.col("source").isin([s for s, _ in pairs])), stop_words)
    counts = [F.count_if(F.col("source") == F.lit(s)).alias(n) for s, n in pairs]
    total = F.count(F.lit(1)).alias("total")
    return words.groupBy("word").agg(*counts, total).select("word", *[n for _, n in pairs], "total")


def top_keywords(silver: DataFrame, stop_words, limit: int = DEFAULT_LIMIT, sources=DEFAULT_SOURCES) -> DataFrame:
    """The ``limit`` most frequent keywords, by total descending then word (a top-k, not a full sort)."""
    return keyword_pivot(silver, stop_words, sources).orderBy(F.desc("total"), F.asc("word")).limit(limit)


def discovered_sources(silver: DataFrame) -> list[str]:
    """Distinct non-null source labels: each becomes a column of the wide table."""
    rows = silver.where(F.col("source").isNotNull()).select("source").distinct().collect()
    return sorted(r["source"] for r in rows)


def keyword_pivot_discovered(silver: DataFrame, stop_words) -> DataFrame:
    """Wide keyword table with one column per source label found in the data.

    Labels that give the same column name (``NPR`` and ``npr``) get numbered
    suffixes in label order, so every label keeps its own column.
    """
    labels = discovered_sources(silver)
    names, seen = [], {}
    for label in labels:
        base = label_column_name(label) or "source"
        if base in ("word", "total"):
            base = f"{base}_source"
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    words = _word_rows(silver.where(F.col("source").isin(labels)), stop_words)
    counts = [F.count_if(F.col("source") == F.lit(s)).alias(n) for s, n in zip(labels, names)]
    return words.groupBy("word").agg(*counts, F.count(F.lit(1)).alias("total"))


def keyword_share(silver: DataFrame, stop_words) -> DataFrame:
    """Each keyword's share of its source's keyword occurrences.

    Source totals are a tiny aggregate joined back; adaptive execution sees its
    measured size and broadcasts it, so no task holds a whole source.
    """
    counts = keyword_counts(silver, stop_words)
    totals = counts.groupBy("source").agg(F.sum("n").alias("source_n"))
    return counts.join(totals, "source").select(
        "word", "source", "n", (F.col("n") / F.col("source_n")).cast("double").alias("share")
    )


def teaser_keywords(silver: DataFrame, stop_words) -> DataFrame:
    """Keyword counts per source over teasers instead of titles."""
    return keyword_counts(silver, stop_words, column="teaser")


def keyword_daily_trend(silver: DataFrame, stop_words) -> DataFrame:
    """Keyword occurrences per word, capture day and source label."""
    day = capture_day(F.col("ingestion_timestamp"))
    return (
        silver.where(F.col("source").isNotNull() & day.isNotNull())
        .select("source", day.alias("day"), F.explode(keyword_array(F.col("title"), stop_words)).alias("word"))
        .groupBy("word", "day", "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rising_keywords(silver: DataFrame, stop_words, top: int = 10) -> DataFrame:
    """Per week (Monday start) the ``top`` keywords whose count grew most over the week before."""
    weekly = (
        keyword_daily_trend(silver, stop_words)
        .groupBy(F.date_trunc("week", F.col("day")).cast("date").alias("week"), "word")
        .agg(F.sum("n").alias("n"))
    )
    before = weekly.select(
        F.date_add(F.col("week"), 7).alias("week"), "word", F.col("n").alias("prev_n")
    )
    grown = (
        weekly.join(before, ["week", "word"], "left")
        .select("week", "word", "n", F.coalesce("prev_n", F.lit(0)).cast("bigint").alias("prev_n"))
        .withColumn("growth", F.col("n") - F.col("prev_n"))
        .where(F.col("growth") > 0)
    )
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("growth"), F.asc("word")))
    return grown.withColumn("r", rank).where(F.col("r") <= top).drop("r")


def keyword_bigrams(silver: DataFrame, stop_words) -> DataFrame:
    """Occurrences of adjacent keyword pairs (after stop-word removal) per source label."""
    words = keyword_array(F.col("title"), stop_words)
    pairs = F.transform(
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda second, i: F.struct(F.get(words, i).alias("first"), second.alias("second")),
    )
    return (
        silver.where(F.col("source").isNotNull())
        .select("source", F.explode(pairs).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"), "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_keyword_sets(silver: DataFrame, stop_words) -> DataFrame:
    """``line_id`` and the sorted distinct keywords of its title."""
    return silver.select("line_id", F.sort_array(F.array_distinct(keyword_array(F.col("title"), stop_words))).alias("words"))


def keyword_cooccurrence(silver: DataFrame, stop_words) -> DataFrame:
    """Titles containing each unordered pair of distinct keywords.

    Pairs are formed inside one title's keyword set, so the work per row is
    bounded by that title's length; no rows are paired across titles.
    """
    sets = distinct_keyword_sets(silver, stop_words)
    pairs = F.flatten(F.transform(
        F.col("words"),
        lambda a, i: F.transform(
            F.slice(F.col("words"), i + 2, F.greatest(F.size("words") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("word_a"), b.alias("word_b")),
        ),
    ))
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def distinctive_keywords(silver: DataFrame, stop_words, top: int = 10, sources=DEFAULT_SOURCES) -> DataFrame:
    """Per source, the ``top`` keywords by tf * ln(n_sources / df)."""
    pairs = source_columns(sources)
    wide = keyword_pivot(silver, stop_words, sources)
    n_sources = len(pairs)
    df_expr = sum((F.when(F.col(n) > 0, 1).otherwise(0) for _, n in pairs), F.lit(0))
    long = wide.select(
        "word",
        df_expr.alias("df"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(n).alias("tf")) for s, n in pairs])).alias("e"),
    ).select("word", "df", "e.source", "e.tf").where(F.col("tf") > 0)
    scored = long.withColumn("score", F.col("tf") * F.log(F.lit(float(n_sources)) / F.col("df")))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("score"), F.asc("word")))
    return (
        scored.withColumn("rank", rank).where(F.col("rank") <= top)
        .select("source", F.col("rank").cast("int"), "word", F.col("tf").cast("bigint"), F.col("score").cast("double"))
    )


def keyword_first_seen(silver: DataFrame, stop_words) -> DataFrame:
    """Per keyword: earliest capture time, the source then (smallest label on ties), and articles using it."""
    ts = read_timestamp(F.col("ingestion_timestamp"))
    rows = (
        silver.where(F.col("source").isNotNull() & ts.isNotNull())
        .select("line_id", "source", ts.alias("ts"), F.explode(keyword_array(F.col("title"), stop_words)).alias("word"))
    )
    per_article = rows.groupBy("word", "line_id").agg(F.min(F.struct("ts", "source")).alias("f"))
    return per_article.groupBy("word").agg(
        F.min("f").alias("f"), F.count(F.lit(1)).alias("articles")
    ).select("word", utc_instant(F.col("f.ts")).alias("first_seen"), F.col("f.source").alias("first_source"), "articles")


def approx_top_keywords(silver: DataFrame, stop_words, limit: int = DEFAULT_LIMIT,
                        sources=DEFAULT_SOURCES, max_items_tracked: int = 100_000) -> DataFrame:
    """Approximate top keywords with estimated totals from a frequent-items sketch.

    Each task folds its keywords into a fixed-size sketch and only sketches
    are merged, so memory stays bounded however large the vocabulary grows.
    """
    words = _word_rows(silver.where(F.col("source").isin(list(sources))), stop_words)
    top = words.agg(F.expr(f"approx_top_k(word, {int(max_items_tracked)}, {int(max_items_tracked)})").alias("top"))
    # The sketch leaves ties in its own order, so all its items are ranked: by estimate, then word.
    best = F.slice(F.array_sort(F.transform("top", lambda e: F.struct((-e["count"]).alias("n"), e["item"].alias("word")))), 1, limit)
    return top.select(F.posexplode(best).alias("i", "e")).select(
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("e.word").alias("word"),
        (-F.col("e.n")).cast("bigint").alias("total_est"),
    )


def keyword_spikes(silver: DataFrame, stop_words, factor: float = 3.0, min_count: int = 3,
                   trailing_hours: int = 24) -> DataFrame:
    """Hours in which a keyword bursts: at least ``min_count`` uses and more than
    ``factor`` times its mean hourly count over the ``trailing_hours`` before.

    Hours without the keyword count as zero in the mean, so a word that was
    silent for the whole trailing day spikes as soon as it reaches
    ``min_count``. Hours that start less than ``trailing_hours`` after the
    first capture hour are left out: their trailing window is not covered by
    data. Counts are pre-aggregated per word and hour before the window, so a
    frequent word brings one row per hour to its window partition, not one
    row per use.
    """
    ts = read_timestamp(F.col("ingestion_timestamp"))
    # Whole hours since 1970-01-01 of the zone-free capture time, and the
    # hour's start; both are computed without a session time zone.
    hour_index = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = (
        silver.where(ts.isNotNull())
        .select(hour_index.alias("h"), hour_start.alias("hour"),
                F.explode(keyword_array(F.col("title"), stop_words)).alias("word"))
        .groupBy("word", "h", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    first_hour = hourly.agg(F.min("h")).first()[0]
    if first_hour is None:
        return silver.sparkSession.createDataFrame(
            [], "word string, hour timestamp_ntz, n bigint, trailing_mean double")
    trailing = Window.partitionBy("word").orderBy("h").rangeBetween(-int(trailing_hours), -1)
    mean = F.coalesce(F.sum("n").over(trailing), F.lit(0)) / F.lit(float(trailing_hours))
    return (
        hourly.withColumn("trailing_mean", mean)
        .where((F.col("h") >= F.lit(first_hour + int(trailing_hours)))
               & (F.col("n") >= int(min_count))
               & (F.col("n") > F.lit(float(factor)) * F.col("trailing_mean")))
        .select("word", "hour", "n", "trailing_mean")
    )
