"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams and of itself, a text's the mean of its
words' vectors. Embeddings and classifier are trained together, so a misspelling that no labelled text has still
gets most of its vector from n-grams it shares with known words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.texts import WORD, blocks, span_hashes, text_bytes, word_spans
from presslake.sources.tables import read_table

BUCKETS, DIMENSIONS = 1 << 17, 8
GRAMS = (3, 4)
#: Labelled texts that the model is fitted on, at most; chosen by a hash of their id.
TRAINING_TEXTS = 12_000
#: Longer texts are scored but not learned from, so that the training texts fit into the driver's memory.
TRAINING_TEXT_BYTES = 1 << 15
THRESHOLD = 0.3


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word of all texts as (index into distinct words), with each text's first word, and the bags of
    the distinct words: subword buckets and where each word's begin."""
    data, starts = text_bytes(texts)
    begin, end, first = word_spans(data, starts, WORD)
    _, one, index = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
    return index, first, (data, begin[one], end[one])


def subwords(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams, with marks for its borders, and of the word itself; and the word of each."""
    size = end - begin + 2
    at = np.cumsum(size) - size
    marked = np.full(int(size.sum()), 1, np.uint8)
    inner = np.repeat(at + 1, size - 2) + np.arange(int((size - 2).sum())) - np.repeat(np.cumsum(size - 2) - (size - 2), size - 2)
    marked[inner] = data[inner - np.repeat(at + 1 - begin, size - 2)]
    low, high, word = [at], [at + size], [np.arange(len(size))]
    for n in GRAMS:
        m = np.maximum(size - n + 1, 0) * (size != n)  # a gram of the whole word is there already
        w = np.repeat(np.arange(len(size)), m)
        s = at[w] + np.arange(len(w)) - np.repeat(np.cumsum(m) - m, m)
        low.append(s), high.append(s + n), word.append(w)
    low, high, word = map(np.concatenate, (low, high, word))
    return (span_hashes(marked, low, high) % np.uint64(BUCKETS)).astype(np.int64), word


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, rate: float = 0.2, batch: int = 64) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together with Adagrad; returns each bucket's share of the log odds, and the bias."""
    rng = np.random.default_rng(5)
    rows, buckets, weights = [], [], []
    done = 0
    for part in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], 1 << 19):  # small, as the driver trains
        index, first, words = _distinct_words(part.column("text"))
        bag, word = subwords(*words)
        share = 1.0 / np.bincount(word, minlength=len(words[1]))
        order = np.argsort(word, kind="stable")
        bag, n = bag[order], np.bincount(word, minlength=len(words[1]))
        starts = np.cumsum(n) - n
        for k in range(part.num_rows):
            own, times = np.unique(index[first[k]:first[k + 1]], return_counts=True)
            each = np.repeat(starts[own] - (np.cumsum(n[own]) - n[own]), n[own]) + np.arange(n[own].sum())
            b = np.bincount(np.searchsorted(u := np.unique(bag[each]), bag[each]), np.repeat(times * share[own], n[own])) if len(own) else np.empty(0)
            rows.append(done + k), buckets.append(u.astype(np.int32) if len(own) else np.empty(0, np.int32)), weights.append((b / max(times.sum(), 1)).astype(np.float32))
        done += part.num_rows
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    out = rng.normal(0, 1.0, DIMENSIONS)
    seen, out_seen = np.full(BUCKETS, 1e-8), 1e-8
    base = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    bias = float(np.log(base / (1 - base)))
    scale = 30.0  # texts are means of many words: without it one word's gradient is tiny
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            if not len(part):
                continue
            b = np.concatenate([buckets[i] for i in part])
            w = np.concatenate([weights[i] for i in part]) * scale
            r = np.repeat(np.arange(len(part)), [len(buckets[i]) for i in part])
            near = table[b]
            mean = np.stack([np.bincount(r, w * near[:, d], len(part)) for d in range(DIMENSIONS)], axis=1)
            miss = 1 / (1 + np.exp(-np.clip(mean @ out + bias, -30, 30))) - toxic[part]
            push = np.bincount(b, w * miss[r], BUCKETS)
            seen += push**2
            step = rate * push / np.sqrt(seen)
            grad = mean.T @ miss
            out_seen += float(grad @ grad)
            table -= step[:, None] * out
            out -= 0.1 * rate * grad / np.sqrt(out_seen)
            bias -= 0.01 * float(miss.sum()) / np.sqrt(len(part))
    return (table @ out * scale).astype(np.float32), float(bias)


def scores(texts: pa.Array, odds: np.ndarray, bias: float) -> np.ndarray:
    """Probability of each text to be toxic; one without words gets what the bias says."""
    index, first, words = _distinct_words(texts)
    bag, word = subwords(*words)
    each = np.bincount(word, odds[bag], len(words[1])) / np.maximum(np.bincount(word, minlength=len(words[1])), 1)
    total = np.concatenate([[0.0], np.cumsum(each[index])])
    mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(mean + bias, -30, 30)))


def held_out(id_col: str) -> F.Column:
    """The quarter of rows that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Train on labelled rows that aren't held out, at most ``TRAINING_TEXTS`` of them, each of at most ``TRAINING_TEXT_BYTES``."""
    known = labels.filter("toxic is not null").select(F.col(id_col).alias("__id"), F.col("toxic").cast("double").alias("__toxic")).filter(~held_out("__id"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_TEXTS)
    short = docs.filter(F.coalesce(F.octet_length(text_col), F.lit(0)) <= TRAINING_TEXT_BYTES)
    rows = short.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(chosen), "__id").toArrow().sort_by("__id")
    return train(rows["__text"].combine_chunks(), rows["__toxic"].to_numpy())


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for each whole text; null texts count as empty.

    A column of the score's name is replaced. Repeated rows each have a score, and an empty table gives none.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays([batch.column(text_col)], ["text"])
            found = [scores(part.column("text"), *shared.value) for part in blocks([named])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else np.empty(0))], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, docs.withColumn(score_col, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = with_toxicity(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
