"""Rank texts for word queries with bit-sliced Bloom signatures, exactly.

The index holds texts in blocks of about equal size. A block has a Bloom signature of each text's terms, stored by bit
position: slice s has one bit for each text, so one term is looked up for a whole block by intersecting three slices. The
found bitmaps overestimate which texts hold a term, and their sum, weighted by how much the term can add to a score at most,
is an upper bound of every text's score. Texts whose bound is below the scores found so far are excluded; all others are
scored exactly from the terms that the index keeps beside the slices.

Terms are signed for at least 1, 2 and 4 occurrences, so that the bound is close for texts that hold a term once.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from presslake.llm.files import stored
from presslake.llm.texts import WORD, blocks, id_and_text, mixed, span_hashes, text_bytes, word_spans
from presslake.sources.tables import read_table

BLOCK_TEXTS = 512
#: Texts times slices of a block, about: very long texts get blocks of fewer texts.
BLOCK_BITS = 1 << 23
HASHES, BITS_PER_TERM = 3, 8
LEVELS = (1, 2, 4)
#: Queries searched for at once: bytes of text, which bounds what is sent to every task.
QUERY_BYTES = 4 << 20
#: Query terms looked up in a block at once.
LOOKUP_TERMS = 1 << 13
#: Stands for a null id, which comes last among equal scores.
LAST_ID = int(np.iinfo(np.int64).max)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Each text's distinct terms in order: text, term (hash), occurrences; and the number of words of each text.

    Terms are runs of ASCII letters, ASCII digits and characters outside ASCII, A-Z in lower case.
    """
    data, starts = text_bytes(texts)
    begin, end, first = word_spans(data, starts, WORD)
    words, text = span_hashes(data, begin, end).view(np.int64), np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort([words, text])
    words, text = words[order], text[order]
    new = np.flatnonzero((np.diff(words, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    return text[new], words[new], np.diff(np.append(new, len(words))), np.diff(first)


def _slices(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices (one column for each hash) that sign a term with at least ``level`` occurrences."""
    salt = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
    return (mixed(terms.view(np.uint64)[:, None] + salt) % np.uint64(width)).astype(np.int64)


INDEX = "ids array<long>, words array<int>, starts array<int>, terms array<long>, times array<int>, slices array<binary>, n_texts long, n_words long"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all texts with at least one term, a row for each block.

    ``ids``, ``words`` (number of words) and ``starts`` are by text; ``terms`` and ``times`` from a text's start on are its
    terms and how often each occurs; ``slices`` are the signatures. Ids are integers or null; repeated rows stay.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, terms, times, words = term_counts(batch.column("text"))
            signed = np.bincount(text, sum(times >= level for level in LEVELS), len(words)).astype(np.int64)
            order = np.argsort(-signed, kind="stable")[:np.count_nonzero(signed)]
            first = np.searchsorted(text, np.arange(len(words) + 1))
            while len(order):
                width = 1 << int(BITS_PER_TERM * signed[order[0]]).bit_length()
                own, order = np.split(order, [min(BLOCK_TEXTS, max(8, BLOCK_BITS // width))])
                n = (first[own + 1] - first[own])
                starts = np.concatenate([[0], np.cumsum(n)])
                at = np.repeat(first[own] - starts[:-1], n) + np.arange(starts[-1])
                bits, column = np.zeros((width, len(own)), bool), np.repeat(np.arange(len(own)), n)
                for level in LEVELS:
                    often = times[at] >= level
                    bits[_slices(terms[at][often], level, width), column[often][:, None]] = True
                row = {"ids": batch.column("id").take(pa.array(own)), "words": words[own], "starts": starts, "terms": terms[at], "times": times[at],
                       "slices": [x.tobytes() for x in np.packbits(bits, axis=1)], "n_texts": len(own), "n_words": int(words[own].sum())}
                yield pa.RecordBatch.from_arrays([_cell(x, kind) for x, kind in zip(row.values(), ARROW)], list(row))

    texts = id_and_text(docs, id_col, text_col).withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(LAST_ID)))
    return stored(texts.mapInArrow(build, INDEX), "lexical-index")


ARROW = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), None, None]


def _cell(value: object, kind: pa.DataType | None) -> pa.Array:
    """A column of one row: a list of ``kind``, or a number."""
    if kind is None:
        return pa.array([value], pa.int64())
    items = value if isinstance(value, pa.Array) else pa.array(value, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, the smaller id first among equals, ordered by query."""
    order = np.lexsort([ids, -score, query])
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class Queries:
    """Words of a bounded number of queries, with the weight that each word has in the corpus."""

    def __init__(self, texts: pa.Array) -> None:
        self.query, self.term, self.times, _ = term_counts(texts)
        self.count = len(texts)
        self.terms, self.place = np.unique(self.term, return_inverse=True)

    def weigh(self, frequency: dict[int, int], texts: int, words: int) -> None:
        weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * frequency.get(t, 0) + 1))) for t in self.terms.tolist()]
        self.weight, self.texts, self.words = np.array(weights, np.int64)[self.place] * self.times, texts, words

    def parts(self) -> Iterator[slice]:
        """Runs of whole queries with about ``LOOKUP_TERMS`` terms each."""
        at = 0
        while at < len(self.query):
            end = int(np.searchsorted(self.query, self.query[min(at + LOOKUP_TERMS, len(self.query)) - 1], "right"))
            yield slice(at, end)
            at = end


def saturation(times: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with: it grows with its occurrences ever more slowly, to 1,000,000 at most."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def search_block(block: dict, queries: Queries, part: slice, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query, text (its place in the block) and exact score of all texts that may be among the best ``k`` of a query.

    ``least`` has the score that each query's texts must reach.
    """
    length = 25 + 75 * block["words"].astype(np.int64) * queries.texts // queries.words
    n, query, term, weight = len(length), queries.query[part], queries.term[part], queries.weight[part]
    most = np.zeros((len(term), n))
    known = np.zeros(n)
    for level, times in zip(LEVELS, [*(x - 1 for x in LEVELS[1:]), None]):
        there = np.bitwise_and.reduce(block["slices"][_slices(term, level, len(block["slices"]))], axis=1)
        reached = saturation(times, length) if times else np.full(n, 1_000_000)
        most += np.unpackbits(there, axis=1, count=n) * (reached - known)
        known = reached
    most *= weight[:, None]
    begin = np.flatnonzero(np.diff(query, prepend=-1))
    bound, asked = np.add.reduceat(most, begin) * (1 + 1e-9), query[begin]

    # Occurrences of the query terms, findable by text and term.
    at = np.searchsorted(queries.terms, block["terms"])
    held = np.flatnonzero(queries.terms[np.minimum(at, len(queries.terms) - 1)] == block["terms"])
    text = np.repeat(np.arange(n), np.diff(block["starts"]))[held]
    key, times = np.append(text * len(queries.terms) + at[held], LAST_ID), np.append(block["times"][held], 0).astype(np.int64)

    def exact(row: np.ndarray, text: np.ndarray) -> np.ndarray:
        size = np.diff(np.append(begin, len(term)))[row]
        each, pair = np.repeat(begin[row] - np.cumsum(size) + size, size) + np.arange(size.sum()), np.repeat(np.arange(len(row)), size)
        wanted = text[pair] * len(queries.terms) + queries.place[part][each]
        found = np.searchsorted(key, wanted)
        tf = np.where(key[found] == wanted, times[found], 0)
        total = np.concatenate([[0], np.cumsum(weight[each] * saturation(tf, length[text[pair]]))])
        ends = np.cumsum(size)
        return total[ends] - total[ends - size]

    # The texts with the highest bounds come first, as their scores exclude most others.
    top = np.zeros(bound.shape, bool)
    np.put_along_axis(top, np.argpartition(-bound, min(k, n) - 1, axis=1)[:, :k], True, axis=1)
    least = np.maximum(least[asked], 1)
    out = []
    for chosen in (top, ~top):
        row, text = np.nonzero(chosen & (bound >= least[:, None]))
        for some in np.array_split(np.arange(len(row)), len(row) // 50_000 + 1):
            out.append((row[some], text[some], exact(row[some], text[some])))
        if chosen is top:
            row, score = out[0][0], out[0][2]
            order = np.lexsort([-score, row])
            kth = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) == k - 1]
            least[row[kth]] = np.maximum(least[row[kth]], score[kth])
    row, text, score = map(np.concatenate, zip(*out))
    good = score > 0
    return asked[row[good]], text[good], score[good]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            block = {c: batch.column(c)[k].values for c in batch.schema.names}
            slices = block.pop("slices", None)
            yield {c: x.to_numpy() for c, x in block.items()} | ({} if slices is None else {"slices": np.frombuffer(b"".join(slices.to_pylist()), np.uint8).reshape(len(slices), -1)})


def _search(index: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best texts of some queries, few enough for every task to hold them all."""
    spark, queries = index.sparkSession, Queries(items["text"].combine_chunks())
    terms = spark.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms.value) + 1, np.int64)
        for block in _blocks(batches):
            at = np.searchsorted(terms.value, block["terms"])
            at[np.append(terms.value, 0)[at] != block["terms"]] = len(terms.value)
            found += np.bincount(at, minlength=len(found))
        some = np.flatnonzero(found[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(terms.value[some]), pa.array(found[some])], ["term", "n"])

    frequency = {r.term: r.n for r in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    whole = index.agg(F.coalesce(F.sum("n_texts"), F.lit(0)).alias("texts"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()
    queries.weigh(frequency, whole.texts, whole.words)
    shared, names = spark.sparkContext.broadcast(queries), items["id"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        query, ids, score, least = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(queries.count, np.int64)
        for block in _blocks(batches):
            found = [search_block(block, queries, part, k, least) for part in queries.parts()]
            if found:
                new, text, own = map(np.concatenate, zip(*found))
                query, ids, score = np.concatenate([query, new]), np.concatenate([ids, block["ids"][text]]), np.concatenate([score, own])
                kept = best(query, ids, score, k)
                query, ids, score = query[kept], ids[kept], score[kept]
                kth = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
                least[query[kth]] = score[kth]
        yield pa.RecordBatch.from_arrays([pa.array(query), names.take(pa.array(query)), pa.array(ids, mask=ids == LAST_ID), pa.array(score)], ["query", "item", "id", "score"])

    columns = index.select("ids", "words", "starts", "terms", "times", "slices")
    kind = "long" if pa.types.is_integer(names.type) else "string"
    found = columns.mapInArrow(search, f"query long, item {kind}, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item", "rank", "id", "score")


def search(index: DataFrame, items: DataFrame, k: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best texts of the index for each row of ``items``: ``item, rank`` (from 1), ``id, score``.

    A text's score sums, over the words of the query, repeats included, the word's weight (higher for words in fewer texts)
    times a share that grows with its occurrences and falls with the text's length. Equal scores rank by id, null last. Texts
    that share no word with a query aren't ranked, so a query without words has no rows; repeated rows of ``items`` count
    once. Queries are searched for in batches of bounded size.
    """
    kind = "long" if items.schema[item_col].dataType.typeName() in ("byte", "short", "integer", "long") else "string"
    items = id_and_text(items, item_col, text_col).select(F.col("id").cast(kind).alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // QUERY_BYTES + 1
    batch = F.pmod(F.xxhash64("id", "text"), F.lit(batches))
    return functools.reduce(DataFrame.unionAll, (_search(index, items.filter(batch == b).toArrow(), k) for b in range(batches)))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
