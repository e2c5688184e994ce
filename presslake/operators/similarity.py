"""Near-duplicate headlines by keyword-set Jaccard similarity, without all pairs.

Sets that nearly coincide differ in few keywords: with a Jaccard similarity
of at least ``t``, a set of ``k`` lacks at most ``(1 - t) * k`` of its
keywords in the other. So each set is filed under every part of it that
lacks no more than that. Two sets filed under the same part share all of it,
and the numbers of keywords they have besides tell whether they are similar.
No set is compared with one that merely shares common keywords, so the work
follows the number of headlines and of similar pairs.

Long sets have too many such parts. They are filed under pairs of their
rarest keywords instead (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE
2006; Wang, Li and Feng, SIGMOD 2012) and compared exactly. Both ways find
every qualifying pair, unlike a random LSH sketch.

Identical keyword sets are collapsed first, so a headline repeated many
times is compared once; its copies are expanded again only in the output.

The keyword sets feed several branches that shuffle on different keys. They
are checkpointed once into the session's checkpoint folder so the upstream
scan and tokenisation run a single time, and a lost executor recomputes from
the checkpoint rather than from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.plans.storage import work_dir

DEFAULT_THRESHOLD = 0.8
MIN_KEYWORDS = 3
#: Sets that may lack more keywords than this in a similar one are long: their parts are too many to list.
MOST_LACKING = 2


def keyword_sets(sets: DataFrame, min_size: int = MIN_KEYWORDS) -> DataFrame:
    """``(line_id, words)`` rows with at least ``min_size`` distinct keywords; words sorted."""
    return sets.where(F.size("words") >= min_size)


def _materialised_sets(sets: DataFrame) -> DataFrame:
    """The qualifying sets, written once to the checkpoint folder."""
    work_dir(sets.sparkSession)
    return keyword_sets(sets).select("line_id", "words").checkpoint()


def _fingerprint(words: Column) -> Column:
    """96 bits of two unrelated hashes, by which equal lists of keywords meet without moving the keywords.

    Among 100 billion different lists, the chance that any two have the same fingerprint is below one in ten million.
    """
    return F.struct(F.xxhash64(words).alias("x"), F.hash(words).alias("y"))


def _distinct_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical sets: ``(set_id, words, k)`` and members ``(set_id, line_id)``.

    A set's id is its smallest line id, found by a partially aggregated
    ``min``; members are matched back with a join that streams the copies.
    """
    distinct = sets.groupBy("words").agg(F.min("line_id").alias("set_id")).withColumn("k", F.size("words"))
    copies = sets.select(_fingerprint(F.col("words")).alias("same"), "line_id")
    members = copies.join(copies.groupBy("same").agg(F.min("line_id").alias("set_id")), "same").select("set_id", "line_id")
    return distinct, members


def _shared_at_least(k: Column, threshold: float) -> Column:
    """How many keywords a set of ``k`` has in common with any similar one; the slack absorbs floating-point error."""
    return F.ceil(k * F.lit(threshold) - F.lit(1e-9)).cast("int")


def _similar(jaccard: Column, threshold: float) -> Column:
    return jaccard >= F.lit(threshold) - F.lit(1e-12)


def _parts(distinct: DataFrame, threshold: float) -> DataFrame:
    """Short sets under each part that a similar set may share: ``(part, n, lacking, set_id)``.

    ``part`` is the fingerprint of the part's ``n`` keywords; ``lacking`` counts the set's other keywords.
    """
    most = F.col("k") - _shared_at_least(F.col("k"), threshold)
    at = F.sequence(F.lit(0), F.col("k") - 1)
    left_out = F.concat(
        F.array(F.array().cast("array<int>")),
        F.when(most >= 1, F.transform(at, lambda i: F.array(i))).otherwise(F.array()),
        F.when(most >= 2, F.flatten(F.transform(at, lambda i: F.transform(F.filter(at, lambda j: j > i), lambda j: F.array(i, j))))).otherwise(F.array()),
    )
    each = distinct.where(most <= MOST_LACKING).select("set_id", "k", "words", F.explode(left_out).alias("out"))
    kept = F.filter("words", lambda w, i: ~F.array_contains("out", i))
    return each.select(_fingerprint(kept).alias("part"), (F.col("k") - F.size("out")).alias("n"), F.size("out").alias("lacking"), "set_id")


def _long_pairs(distinct: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs ``(a, b, jaccard)`` of which at least one set is long.

    With keywords in one order for all sets, the first two that similar sets
    share are among the first ``k - shared + 2`` of each. The rarest come
    first, so few sets have such a pair in common.
    """
    lacking = lambda k: k - _shared_at_least(k, threshold)
    largest = F.floor(F.col("k") / F.lit(threshold) + F.lit(1e-9)).cast("int")  # of the sets similar to one of ``k``
    sets = distinct.where(lacking(largest) > MOST_LACKING).withColumn("long", lacking(F.col("k")) > MOST_LACKING)
    words = sets.select("set_id", "k", "long", F.explode("words").alias("word"))
    freq = words.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    shared = _shared_at_least(F.col("k"), threshold)
    ordered = words.join(freq, "word").groupBy("set_id", "k", "long").agg(F.sort_array(F.collect_list(F.struct("f", "word"))).alias("o")).select(
        "set_id", "k", "long", F.slice("o.word", 1, F.col("k") - shared + 2).alias("first"))
    # Sets that may share a single keyword are filed under single ones too.
    step = F.when(shared >= 2, 2).otherwise(1)
    keys = F.flatten(F.transform("first", lambda v, i: F.transform(
        F.slice("first", i + step, F.size("first")), lambda w: F.xxhash64(v, w))))
    filed = ordered.select("set_id", "k", "long", F.explode(keys).alias("key"))
    a = filed.select(F.col("set_id").alias("a"), F.col("k").alias("ka"), F.col("long").alias("la"), "key")
    b = filed.select(F.col("set_id").alias("b"), F.col("k").alias("kb"), F.col("long").alias("lb"), "key")
    size_ok = F.least("ka", "kb") >= _shared_at_least(F.greatest("ka", "kb"), threshold)
    met = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("la") | F.col("lb")) & size_ok).select("a", "b").distinct()
    both = met.join(sets.select(F.col("set_id").alias("a"), F.col("words").alias("wa")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("words").alias("wb")), "b")
    shared_words = F.size(F.array_intersect("wa", "wb"))
    jaccard = (shared_words / (F.size("wa") + F.size("wb") - shared_words)).cast("double")
    return both.select("a", "b", jaccard.alias("jaccard")).where(_similar(F.col("jaccard"), threshold))


def similar_set_pairs(distinct: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs ``(a, b)`` of distinct set ids with Jaccard >= threshold, and the exact value.

    Similar short sets meet under all they share, where the value is exact,
    and may meet under smaller parts, where it is lower.
    """
    parts = _parts(distinct, threshold)
    a = parts.select(F.col("set_id").alias("a"), F.col("lacking").alias("la"), "part", "n")
    b = parts.select(F.col("set_id").alias("b"), F.col("lacking").alias("lb"), "part")
    jaccard = (F.col("n") / (F.col("n") + F.col("la") + F.col("lb"))).cast("double")
    short = a.join(b, "part").where((F.col("a") < F.col("b")) & _similar(jaccard, threshold)).groupBy("a", "b").agg(F.max(jaccard).alias("jaccard"))
    return short.unionByName(_long_pairs(distinct, threshold))


def similar_set_links(distinct: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Links ``(a, b)`` between similar sets that connect all sets which the pairs connect.

    Of the sets under one part, that with the fewest other keywords is similar
    to every set that is similar to any of them there, so one link per set will do.
    """
    under = Window.partitionBy("part").orderBy("lacking", "set_id")
    met = _parts(distinct, threshold).withColumn("first", F.first(F.struct("set_id", "lacking")).over(under))
    jaccard = F.col("n") / (F.col("n") + F.col("lacking") + F.col("first.lacking"))
    short = met.where((F.col("set_id") != F.col("first.set_id")) & _similar(jaccard, threshold)).select(
        F.col("first.set_id").alias("a"), F.col("set_id").alias("b"))
    return short.unionByName(_long_pairs(distinct, threshold).select("a", "b"))


def near_duplicate_pairs(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All row pairs ``line_id_a < line_id_b`` whose keyword sets have Jaccard >= threshold."""
    distinct, members = _distinct_sets(_materialised_sets(sets))
    between = similar_set_pairs(distinct, threshold)
    ma = members.select(F.col("set_id").alias("a"), F.col("line_id").alias("x"))
    mb = members.select(F.col("set_id").alias("b"), F.col("line_id").alias("y"))
    across = between.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("line_id_a"), F.greatest("x", "y").alias("line_id_b"), "jaccard")
    within = ma.join(mb, F.col("a") == F.col("b")).where(F.col("x") < F.col("y")).select(
        F.col("x").alias("line_id_a"), F.col("y").alias("line_id_b"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(within)


def set_graph(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Vertices are distinct sets; returns ``(edges (a, b), members (set_id, line_id))``.

    Copies of one set are linked through their set id, never pairwise. The
    edges are few and read several times by graph jobs, so they are
    checkpointed and the search for similar sets runs once.
    """
    distinct, members = _distinct_sets(_materialised_sets(sets))
    return similar_set_links(distinct, threshold).checkpoint(), members

