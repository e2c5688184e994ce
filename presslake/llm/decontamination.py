"""Find benchmark passages in training texts with a positional inverted index.

The index has one row for each text and term, with all places of the term there. It holds the two rarest terms of each
phrase: the rarest says where the phrase would have to start, and the second, shifted by its offset in the phrase, rules
out most of these places. Only around those left are the other words looked at, in the texts that have them.
Everything runs on DataFrame functions. Joins with benchmark-sized tables are left to Spark, which broadcasts
them only if their stored size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from presslake.llm.files import stored
from presslake.llm.texts import id_and_text
from presslake.sources.tables import read_table

WINDOW_WORDS = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """Runs of lower-case letters, digits and characters outside ASCII, after lower-casing A-Z; null gives none."""
    low = F.translate(text, _UPPER, _LOWER)
    return F.coalesce(F.regexp_extract_all(low, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1)), F.array().cast("array<string>"))


def _keyed(texts: DataFrame) -> DataFrame:
    """Two hashes that tell apart rows of different id or text, whatever the type of the id, nulls included."""
    return texts.withColumns({"k1": F.xxhash64("id", F.lit("|"), "text"), "k2": F.xxhash64("text", F.lit("|"), "id")})


def phrases(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of ``size`` words of all items: ``item, phrase, terms``.

    An item of fewer words, but not none, is one window. Equal windows share their ``phrase`` id.
    """
    split = items.select(F.col("id").alias("item"), words("text").alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    each = split.select("item", F.explode(F.transform(starts, lambda at: F.slice("w", at, size))).alias("terms"))
    return each.withColumn("phrase", F.xxhash64("terms")).distinct()


def postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of keyed texts for the given ``term`` rows: ``term, k1, k2`` and ``places``, an array."""
    each = texts.select("k1", "k2", F.posexplode(words("text")).alias("at", "term")).join(terms, "term")
    return each.groupBy("k1", "k2", "term").agg(F.collect_set("at").alias("places"))


def occurrences(texts: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where phrases (``phrase, terms``) occur in keyed texts: ``k1, k2, phrase, start, words``.

    With ``slop`` 0 the words must follow each other exactly. Otherwise each word may lie up to ``slop`` places
    from where it would stand in the exact phrase, as seen from the phrase's rarest word.
    """
    wanted = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    counts = texts.select(F.explode(words("text")).alias("term")).join(stored(wanted.select("term").distinct(), "terms"), "term").groupBy("term").count()
    ranked = wanted.join(stored(counts, "term-counts"), "term", "left").groupBy("phrase").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))), 1, 2).alias("rare"), F.count(F.lit(1)).alias("words"), F.count("count").alias("known"))
    rare = stored(ranked.filter("words = known").select("phrase", "words", F.col("rare")[0].alias("first"), F.element_at("rare", -1).alias("second")), "rare-terms")
    anchors = rare.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct()
    index = stored(postings(texts, stored(anchors, "anchors")), "postings")

    from_first = F.transform("places", lambda at: at - F.col("first.offset"))
    begun = index.join(rare.withColumn("term", F.col("first.term")), "term").select("k1", "k2", "phrase", "words", "second", from_first.alias("starts"), F.col("second.term").alias("term"))
    from_second = F.transform("places", lambda at: at - F.col("second.offset"))
    if slop:
        near = F.array_distinct(F.flatten(F.transform(from_second, lambda at: F.sequence(at - slop, at + slop))))
    else:
        near = from_second
    met = begun.join(index, ["k1", "k2", "term"]).select("k1", "k2", "phrase", "words", F.array_intersect("starts", near).alias("starts")).filter(F.size("starts") > 0)
    candidates = stored(met, "candidates").join(phrases.select("phrase", "terms"), "phrase")
    by_text = stored(candidates.groupBy("k1", "k2").agg(F.collect_list(F.struct("phrase", "words", "starts", "terms")).alias("found")), "candidate-texts")

    split = texts.join(by_text, ["k1", "k2"]).select("k1", "k2", words("text").alias("text_words"), "found")
    places = split.select("k1", "k2", "text_words", F.explode("found").alias("f")).select("k1", "k2", "text_words", "f.*").withColumn("start", F.explode("starts"))

    def stands(term, offset):
        due = F.col("start") + offset
        low = F.greatest(due - slop, F.lit(0))
        return F.array_contains(F.slice("text_words", low + 1, F.greatest(due + slop - low + 1, F.lit(0))), term)

    there = F.forall(F.transform("terms", lambda term, offset: stands(term, offset)), lambda ok: ok)
    return places.filter(there).select("k1", "k2", "phrase", "start", "words").distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each text lies in benchmark passages.

    One row per row of ``docs``: ``id, n_words, n_hit, items`` (sorted ids, as strings, of the items with a window in
    the text) and ``contaminated``: at least a twentieth of the words is hit. Null and empty texts have no words;
    repeated rows get equal results; items without words or id match nothing.
    """
    texts = _keyed(id_and_text(docs, id_col, text_col))
    found = stored(phrases(id_and_text(items, item_col, item_text_col).filter("id is not null"), size), "phrases")
    hits = stored(occurrences(texts, stored(found.select("phrase", "terms").dropDuplicates(["phrase"]), "distinct-phrases")), "occurrences")

    before = Window.partitionBy("k1", "k2").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("k1", "k2", "start").agg(F.max(F.col("start") + F.col("words")).alias("end"))
    covered = spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    n_hit = covered.groupBy("k1", "k2").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    by_item = hits.select("k1", "k2", "phrase").distinct().join(found.select("phrase", F.col("item").cast("string")), "phrase")
    names = by_item.groupBy("k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("items"))
    counted = texts.select("id", "k1", "k2", F.size(words("text")).cast("long").alias("n_words"))
    return counted.join(stored(n_hit.join(names, ["k1", "k2"]), "hit-texts"), ["k1", "k2"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
