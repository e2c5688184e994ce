"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after its context and overall with an even one.
The weights depend on how frequent the context is, and are learned by expectation-maximisation on held-out counts:
each training word is predicted from the counts without its own occurrence.

Each task counts the words and word pairs of its texts first, so that neither is shuffled more than once per task, however
frequent it is. The totals return to the texts. A text with the counts of its words and pairs then has all that the
model needs, so weights and scores are computed without another shuffle of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import create, filesystem, new_file, stored
from presslake.llm.texts import VISIBLE, blocks, id_type, mixed, span_hashes, text_bytes, word_spans
from presslake.plans.storage import run_dir
from presslake.sources.tables import read_table

#: Words that a task counts together before it hands on their numbers.
RUN_WORDS = 1_000_000
#: Bytes of text whose words and pairs are summed up in one group.
GROUP_BYTES = 8 << 20
#: Words that are scored at once.
PIECE_WORDS = 1 << 17
#: Text whose words a task finds at once.
READ_BYTES = 1 << 20
#: Counts, or text, that an executor hands to Python at once.
BATCH_BYTES = 4 << 20
#: Low bytes of a hash that tell words and pairs of one group apart; its high bits choose the group.
KEY_BYTES = 7
START, END = np.uint64(0x57A2757A2757A275), np.uint64(0x0E4D0E4D0E4D0E4D)
#: Steps to which the logarithms of held-out estimates are rounded for learning the weights, and their range.
STEPS, RANGE = 2, 128


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value comes first, in this order, and the number that it gives each value."""
    _, first, at = np.unique(values, return_index=True, return_inverse=True)
    order = np.argsort(first)
    number = np.empty(len(first), np.int64)
    number[order] = np.arange(len(first))
    return first[order], number[at]


def _packed(numbers: np.ndarray, first: np.ndarray) -> bytes:
    """Numbers in the order of their first places; these are left out, as they only count up."""
    again = numbers.astype(np.int32) + 1
    again[first] = 0
    return zstandard.compress(np.ascontiguousarray(again.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    again = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]
    return np.where(again == 0, np.cumsum(again == 0), again) - 1


def _short(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))



def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text's followed by an end token, and where each text starts."""
    data, starts = text_bytes(texts)
    begin, end, first = word_spans(data, starts, VISIBLE)
    return np.insert(span_hashes(data, begin, end), first[1:], END), first + np.arange(len(first))


def with_counts(rows: DataFrame) -> DataFrame:
    """``id, train, pairs, words``: for each token of each text (``id, text, train``), how often the pair of the token
    before and it, and the token itself, occur in all training texts."""
    kind = id_type(rows)
    groups = (rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // GROUP_BYTES + 1
    folder = run_dir(rows.sparkSession, "word-places")
    # A run has one row per group with its distinct words and pairs there, and one with the file that says where they stand.
    names, schema = ["group", "run", "keys", "n", "file"], "group long, run long, keys binary, n binary, file string"

    def split(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = TaskContext.get().partitionId() << 32, []

        def out() -> pa.RecordBatch:
            texts = pa.Table.from_batches([x for x, _, _ in held]).combine_chunks()
            sizes = np.concatenate([np.diff(starts) for _, _, starts in held])
            starts = np.cumsum(sizes) - sizes
            word = np.concatenate([x for _, x, _ in held])
            before = np.concatenate([word[:1], word[:-1]])
            before[starts] = START
            counted = np.repeat(texts["train"].to_numpy(), sizes)
            first_word, at = _numbered(word)
            pairs = mixed(before * np.uint64(3) + word) & ~np.uint64(1)  # the hashes of words are odd
            first_pair, pair = _numbered(pairs)
            keys = np.concatenate([mixed(word[first_word]) | np.uint64(1), pairs[first_pair]])
            n = np.concatenate([np.bincount(at, counted, len(first_word)), np.bincount(pair, counted, len(first_pair))]).astype(np.int32)
            group = split(keys)
            order = np.argsort(group, kind="stable")
            begin = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(keys))
            keys, n = _short(keys[order]), n[order]
            whole = np.array([0, texts.num_rows])
            own = [pa.ListArray.from_arrays(pa.array(whole, pa.int32()), texts[c].combine_chunks()) for c in ("id", "train")]
            places = [pa.array([x]) for x in (_packed(at, first_word), _packed(pair, first_pair), zstandard.compress(group.tobytes(), 1))]
            table = pa.table([*own, _lists(sizes.astype(np.int32), whole), *places], ["ids", "train", "sizes", "word", "pair", "groups"])
            file = new_file(folder, ".arrow")
            with create(file) as sink, pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            parts = [(int(group[order[i]]), run, keys[i:j].tobytes(), zstandard.compress(n[i:j].tobytes(), 1), None) for i, j in zip(begin[:-1], begin[1:])]
            columns = zip(*parts, (-1 - run, run, None, None, file))
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.string()))], names)

        for batch in blocks(batches, READ_BYTES):
            held.append((batch.select(["id", "train"]), *tokens(batch.column("text"))))
            if sum(len(x) for _, x, _ in held) >= RUN_WORDS:
                yield out()
                run, held = run + 1, []
        if held:
            yield out()

    def total(key: tuple, table: pa.Table) -> pa.Table:
        """The numbers of each run's keys in all runs; the row with a run's file passes."""
        if key[0].as_py() < 0:
            return table.drop_columns(["keys"])
        keys = [np.frombuffer(x, np.uint8).reshape(-1, KEY_BYTES) for x in table["keys"].to_pylist()]
        long = np.zeros((sum(map(len, keys)), 8), np.uint8)
        long[:, :KEY_BYTES] = np.concatenate(keys)
        _, at = np.unique(long.view(np.uint64)[:, 0], return_inverse=True)
        n = np.concatenate([np.frombuffer(zstandard.decompress(x), np.int32) for x in table["n"].to_pylist()])
        n = np.split(np.bincount(at, n).astype(np.int64)[at], np.cumsum([len(x) for x in keys])[:-1])
        return pa.table([table["group"], table["run"], pa.array([zstandard.compress(x.tobytes(), 1) for x in n], pa.binary()), table["file"]], ["group", "run", "n", "file"])

    def back(table: pa.Table) -> pa.Table:
        """The texts of a run with the totals of their words and pairs."""
        table = table.sort_by("group")
        store, path = filesystem(table["file"][0].as_py())
        with store.open_input_stream(path) as source:
            own = pa.ipc.open_stream(source).read_all()
        found = np.concatenate([np.frombuffer(zstandard.decompress(x), np.int64) for x in table["n"].to_pylist()[1:]])
        n = np.empty(len(found), np.int64)
        n[np.argsort(np.frombuffer(zstandard.decompress(own["groups"][0].as_py()), np.int32), kind="stable")] = found
        word, pair = (_unpacked(own[c][0].as_py()) for c in ("word", "pair"))
        ids, train, sizes = (own[c].combine_chunks().flatten() for c in ("ids", "train", "sizes"))
        starts = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
        return pa.table([ids, train, _lists(n[pair + word.max() + 1], starts), _lists(n[word], starts)], ["id", "train", "pairs", "words"])

    counted = rows.select("id", "text", "train").mapInArrow(count, schema).groupBy("group").applyInArrow(total, "group long, run long, n binary, file string")
    return counted.groupBy("run").applyInArrow(back, f"id {kind}, train boolean, pairs array<long>, words array<long>")


def _level(size: np.ndarray) -> np.ndarray:
    """Bucket of a context by its frequency: its number of binary digits."""
    return np.ceil(np.log2(size + 1)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same texts in pieces of about ``PIECE_WORDS`` words, to bound memory."""
    for batch in batches:
        # A worker that earlier stages used still holds what they freed; executors count that as memory in use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        if batch.num_rows:
            n = batch.column("words").value_lengths().to_numpy()
            at = np.flatnonzero(np.diff((np.cumsum(n) - n) // PIECE_WORDS, prepend=-1))
            for begin, end in zip(at, [*at[1:], batch.num_rows]):
                yield batch.slice(begin, end - begin)


def _counts(batch: pa.RecordBatch, train_texts: int) -> tuple[np.ndarray, ...]:
    """Of each token its pair's, its context's and its own count, and where each text starts."""
    pair, word = (batch.column(c).flatten().to_numpy() for c in ("pairs", "words"))
    starts = np.concatenate([[0], np.cumsum(batch.column("words").value_lengths().to_numpy())])
    context = np.concatenate([[0], word[:-1]])[:len(word)]
    context[starts[:-1]] = train_texts
    return pair, context, word, starts


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: int, distinct: int, held: int = 0) -> np.ndarray:
    """The three estimates of each token, from counts without ``held`` of its occurrences."""
    after = np.where(context > held, (pair - held) / np.maximum(context - held, 1), 0.0)
    return np.stack([after, (word - held) / max(total - held, 1), np.full(len(pair), 1 / (distinct + 1))], axis=1)


def learn_weights(level: np.ndarray, p: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates for each frequency bucket, by expectation-maximisation over ``n`` words each."""
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[level] * p
        share *= (n / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        got = np.stack([np.bincount(level, share[:, k], 64) for k in range(3)], axis=1) + 1e-3
        weights = got / got.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "train") -> DataFrame:
    """Each text's log10 probability: ``id, train, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows whose ``train_col`` is true. Words are separated by white space, without the case
    of A-Z; every text has an end token. ``base_score`` uses single words with one added to each count. Null texts
    count as empty, repeated rows each have a row, and an empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(train_col, F.lit(False)).alias("train"))
    kind = id_type(rows)
    counted = stored(with_counts(rows), "word-counts", BATCH_BYTES, compression="zstd")
    trained = counted.filter("train")
    # A word seen n times has n tokens, so the tokens of all words seen n times are n times as many as these words.
    total, distinct = trained.select(F.explode("words").alias("n")).groupBy("n").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum(F.expr("count div n")), F.lit(0))).head()
    train_texts = trained.count()

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each bucket and rounded pair of estimates occurs."""
        for batch in _parts(batches):
            pair, context, word, _ = _counts(batch, train_texts)
            p = _estimates(pair, context, word, total, distinct, held=1)[:, :2]
            steps = np.where(p > 0, np.minimum(np.round(-np.log2(np.maximum(p, 1e-300)) * STEPS), RANGE - 1), RANGE).astype(np.int64)
            cells, n = np.unique(_level(context) << 16 | steps[:, 0] << 8 | steps[:, 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    cells = trained.select("pairs", "words").mapInArrow(held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = stored(cells, "estimates", BATCH_BYTES).toArrow()  # bounded by the steps
    cell = found["cell"].to_numpy()
    steps = np.stack([cell >> 8 & 255, cell & 255], axis=1)
    p = np.column_stack([np.where(steps >= RANGE, 0.0, 2.0 ** (-steps / STEPS)), np.full(len(cell), 1 / (distinct + 1))])
    weights = learn_weights(cell >> 16, p, found["n"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pair, context, word, starts = _counts(batch, train_texts)
            mix = (_estimates(pair, context, word, total, distinct) * weights[_level(context)]).sum(axis=1)
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            known, base, own = (np.bincount(text, x, batch.num_rows) for x in (word > 0, np.log10((word + 1) / (total + distinct + 1)), np.log10(mix)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("train"), pa.array(np.diff(starts)), pa.array(known.astype(np.int64)), pa.array(np.full(batch.num_rows, total)), pa.array(base), pa.array(own)],
                                             ["id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scores = counted.mapInArrow(score, f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return stored(scores, "scores", BATCH_BYTES)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("train", ~held_out)
    return score_texts(docs).select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
