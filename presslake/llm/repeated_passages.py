"""Find and remove long passages that repeat across texts, exactly, with a sparse suffix array.

A passage of at least 50 words repeats where each of its runs of 50 words does. Equal runs have the same smallest hash of
ten successive words (their minimiser), so only the suffixes at minimisers are kept, one for all runs around it. Those whose
minimiser occurs more than once are sorted over the cluster by the words that their runs cover and compared with their
neighbours: equal ones repeat as a whole, and the first text with them owns them. Only where suffixes with one minimiser
differ further left or right, one of each kind is looked at run by run. Matches are then joined to passages as long as
they go on to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import stored
from presslake.llm.texts import BLOCK_BYTES, VISIBLE, blocks, id_and_text, id_type, mixed, span_hashes, shingle_hashes, text_bytes, word_spans
from presslake.sources.tables import read_table

MIN_WORDS = 50
#: Words hashed together to find a run's minimiser.
SEED_WORDS = 10
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """``of`` over each run of ``width`` values; the result is shorter by ``width`` - 1."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of successive windows of 50 words with the same minimiser.

    Returns each stretch's text, the place of its first window there, its number of windows, the minimiser, and how
    often that occurs in the stretch (1, or 2 for more).
    """
    width = MIN_WORDS - SEED_WORDS + 1
    if len(words) < MIN_WORDS:
        return (*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64), np.empty(0, np.int64))
    seeds, at = shingle_hashes(words, first, SEED_WORDS)
    seeds = seeds | np.uint64(1)
    smallest = _extreme(seeds, width, np.minimum)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = text[:len(smallest)] == text[width - 1:]
    smallest[~whole] = 0  # windows over two texts have none
    begin = np.flatnonzero((np.diff(smallest, prepend=~smallest[:1]) != 0) | (np.diff(text[:len(smallest)], prepend=-1) != 0))
    n = np.diff(np.append(begin, len(smallest)))
    begin, n = begin[whole[begin]], n[whole[begin]]
    pad = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_extreme(np.concatenate([pad, smallest, pad]), width, np.maximum) == seeds)
    # Equal minimisers at most one window apart belong to one stretch; both are in the order of the text.
    new = (np.diff(seeds[chosen], prepend=0) != 0) | (np.diff(chosen, prepend=-width - 1) > width) | (np.diff(text[chosen], prepend=-1) != 0)
    times = np.diff(np.append(np.flatnonzero(new), len(chosen)))
    return text[begin], begin - at[text[begin]], n, smallest[begin], np.minimum(times, 2)


def run_hashes(words: np.ndarray, at: np.ndarray, size: np.ndarray | int = MIN_WORDS) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), _BASE)))])
    return mixed((sums[at + size] - sums[at]) * np.cumprod(np.full(len(words), _BASE_INVERSE))[at])


def _ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All numbers ``begin``, ``begin`` + 1, ... of each of the ranges of ``n`` numbers."""
    return np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, starts = text_bytes(batch.column("text"))
    begin, end, first = word_spans(data, starts, VISIBLE)
    return span_hashes(data, begin, end), first


def suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes whose minimiser occurs more than once.

    ``id, k, at, n``: the text, and its ``n`` runs from word ``at`` on that have the minimiser; ``key``: a hash of all words
    of these runs; ``mixed``: whether other suffixes with the minimiser have other words, or it repeats within them.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, first = _words(batch)
            text, at, n, seeds, times = minimisers(words, first)
            key = run_hashes(words, at + first[text], n + MIN_WORDS - 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(text)) for c in ("id", "k")), *(pa.array(x.astype(np.int32)) for x in (at, n)), pa.array(seeds.view(np.int64)), pa.array(times > 1), pa.array(key.view(np.int64))],
                                             ["id", "k", "at", "n", "seed", "again", "key"])

    found = stored(docs.mapInArrow(chosen, f"id {id_type(docs)}, k long, at int, n int, seed long, again boolean, key long"), "suffixes", BLOCK_BYTES)
    seeds = found.groupBy("seed").agg(F.count(F.lit(1)).alias("times"), F.max("again").alias("within"), F.min("key").alias("low"), F.max("key").alias("high"))
    repeated = seeds.filter("times > 1 or within").select("seed", F.expr("within or low != high").alias("mixed"))
    return found.join(repeated, "seed").select("key", "id", "k", "at", "n", "mixed")


def single_runs(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Each run of 50 words of the suffixes at ``places``, as a suffix of its own: ``key, id, k, at`` and ``of``, the suffix."""
    lists = stored(places.groupBy("id", "k").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")), "mixed-suffixes")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1 << 20):
            words, first = _words(batch)
            begin, n = (batch.column(c).flatten().to_numpy() for c in ("at", "n"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("at").offsets.to_numpy()))
            at, text = _ranges(begin.astype(np.int64), n.astype(np.int64)), np.repeat(text, n)
            found = run_hashes(words, at + first[text])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(batch.column(c).take(pa.array(text)) for c in ("id", "k")), pa.array(at.astype(np.int32)), pa.array(np.repeat(begin, n))], ["key", "id", "k", "at", "of"])

    return docs.join(lists, ["id", "k"]).select("id", "k", "text", "at", "n").mapInArrow(runs, f"key long, id {id_type(docs)}, k long, at int, of int")


def with_owners(rows: DataFrame, name: str, alone: str = "false") -> DataFrame:
    """``rows`` (``key, id, k, at`` and others) whose key repeats, or for which ``alone`` holds, with ``owner``, the first
    place of the key, and ``copied``: whether it repeats."""
    order, extra = ["key", "id", "k", "at"], [c for c in rows.columns if c not in ("key", "id", "k", "at")]
    # Sorted by content and then by text: a passage that very many texts share spreads over several tasks.
    ordered = rows.withColumn("alone", F.expr(alone)).repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    kept = ["id", "k", "at", *extra, "alone"]
    names = [*kept, "owner_id", "owner_k", "owner_at", "copied", "edge", "told"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours with equal keys. Rows whose key the partition before or after may also have carry it in ``edge``."""
        last, told, start = None, True, None  # the last key's owner, and whether it has a row already

        def out(of: pa.RecordBatch, owners: pa.RecordBatch, copied: np.ndarray, edge: np.ndarray, told: bool = False) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(of.column(c) for c in kept), *(owners.column(c) for c in ("id", "k", "at")), pa.array(copied), pa.array(of.column("key").to_numpy(), mask=~edge), pa.array(np.full(len(edge), told))], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            key = batch.column("key").to_numpy()
            start = key[0] if start is None else start
            new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            n = np.diff(np.append(new, len(key)))
            copied = np.repeat(n > 1, n)
            keep = copied | batch.column("alone").to_numpy(zero_copy_only=False)
            if last is not None and told:
                keep[0] = False
            elif key[0] == start and n[0] == 1 and len(n) > 1:
                keep[0] = True  # alone here, but the partition before may end with it
            if n[-1] == 1:
                keep[-1] = False  # the next batch or the end tells it
            at = np.flatnonzero(keep)
            yield out(batch.take(pa.array(at)), batch.take(pa.array(np.repeat(new, n)[at])), copied[at], key[at] == start)
            told = bool(n[-1] > 1)
            last = batch.slice(int(new[-1]), 1)
        if last is not None:
            yield out(last, last, np.array([told]), np.array([True]), told)

    kinds = dict(rows.dtypes) | {"alone": "boolean"}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in kept), f"owner_id {kinds['id']}, owner_k long, owner_at int, copied boolean, edge long, told boolean"])
    found = stored(ordered.mapInArrow(compare, schema), name, BLOCK_BYTES)
    # At most two keys per partition.
    edges = found.filter("edge is not null").groupBy("edge").agg(F.min(F.struct("owner_id", "owner_k", "owner_at")).alias("whole"), F.count_if(~F.col("told")).alias("rows"), F.max("copied").alias("any"))
    owner = F.coalesce("whole", F.struct("owner_id", "owner_k", "owner_at"))
    copied = F.when(F.col("edge").isNull(), F.col("copied")).otherwise(F.col("any") | (F.col("rows") > 1))
    joined = found.filter("not told").join(F.broadcast(edges), "edge", "left").withColumn("copied", copied)
    return joined.filter("copied or alone").select("id", "k", "at", *extra, owner.alias("owner"), "copied")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``id, k, at, n``: ``n`` successive runs of 50 words that occur more than once, and ``owner``, the first place with them."""
    whole = stored(with_owners(suffixes(docs), "suffix-owners", "mixed"), "repeated-suffixes")
    own = (F.col("id") == F.col("owner.owner_id")) & (F.col("k") == F.col("owner.owner_k")) & (F.col("at") == F.col("owner.owner_at"))
    single = with_owners(single_runs(docs, whole.filter("mixed").filter(own)), "run-owners")
    lists = single.groupBy("id", "k", "of").agg(F.collect_list(F.struct((F.col("at") - F.col("of")).alias("by"), "owner")).alias("runs")).toDF("o_id", "o_k", "o_at", "runs")
    found = whole.filter("mixed").join(stored(lists, "runs-of-suffixes"), (F.col("owner.owner_id") == F.col("o_id")) & (F.col("owner.owner_k") == F.col("o_k")) & (F.col("owner.owner_at") == F.col("o_at")), "left")
    elsewhere = found.filter("runs is not null").select("id", "k", "at", F.explode("runs").alias("r")).select("id", "k", (F.col("at") + F.col("r.by")).alias("at"), F.lit(1).alias("n"), "r.owner")
    # What no other kind of suffix has repeats only if this kind does.
    left = F.array_except(F.sequence(F.lit(0), F.col("n") - 1), F.col("runs.by"))
    rest = found.filter("copied and runs is not null").select("id", "k", "at", "owner", F.explode(left).alias("by")).select(
        "id", "k", (F.col("at") + F.col("by")).alias("at"), F.lit(1).alias("n"), F.struct("owner.owner_id", "owner.owner_k", (F.col("owner.owner_at") + F.col("by")).alias("owner_at")).alias("owner"))
    plain = found.filter("copied and runs is null").select("id", "k", "at", "n", "owner")
    return whole.filter("not mixed").select("id", "k", "at", "n", "owner").unionByName(plain).unionByName(elsewhere).unionByName(rest)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text and a hash of the text, so that rows with equal ids stay apart."""
    return id_and_text(docs, id_col, text_col).withColumn("k", F.xxhash64("text"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``id, text, k``) with equal rows once. Only texts whose id and hash repeat are moved for it."""
    again = stored(docs.groupBy("id", "k").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("id", "k"), "repeated-ids")
    return docs.join(again, ["id", "k"], "left_anti").unionByName(docs.join(again, ["id", "k"], "left_semi").distinct())


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a passage of at least 50 words that occurs more than once.

    Columns: ``id, k`` (hash of the text), ``start`` and ``end`` (word positions), ``first_id`` (smallest id with the
    passage) and ``first``: whether this is the occurrence to keep. Words are separated by white space and compared
    without case. Each row is a passage that ``first_id`` has in one piece; where a part of a longer passage also occurs
    in an earlier text, that part has a row of its own, and goes from the longer passage's first text too. Of a passage
    that repeats within itself, the first 50 words stay. Rows without id or text take no part; rows with equal id and
    text count once.
    """
    runs = repeated_runs(distinct_texts(keyed(docs, id_col, text_col).filter("id is not null and text is not null")))
    kind = id_type(runs)
    same_text = (F.col("id") == F.col("owner.owner_id")) & (F.col("k") == F.col("owner.owner_k"))
    first = same_text & (F.col("at") == F.col("owner.owner_at"))
    # Runs that lie equally far from their owner's join to one passage; those repeated within a text just join.
    known = runs.select("id", "k", "at", "n", F.col("owner.owner_id").alias("first_id"), F.col("owner.owner_k").alias("first_k"), first.alias("first"),
                           F.when(~same_text, F.col("at") - F.col("owner.owner_at")).alias("shift"), F.when(same_text & ~first, F.col("owner.owner_at") + MIN_WORDS).otherwise(0).alias("free"))
    lists = known.groupBy("id", "k", "first_id", "first_k", "first", "shift").agg(F.sort_array(F.collect_list(F.struct("at", "n", "free"))).alias("all"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("at").offsets.to_numpy()))
            at, n, free = (batch.column(c).flatten().to_numpy() for c in ("at", "n", "free"))
            last = at + n - 1
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (at - np.append(0, last[:-1])[:len(at)] > MIN_WORDS))
            end = last[np.append(new[1:], len(at)) - 1] + MIN_WORDS if len(at) else at
            of = pa.array(row[new])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(of) for c in ("id", "k")), pa.array(np.maximum(at[new], free[new])), pa.array(end.astype(np.int32)), *(batch.column(c).take(of) for c in ("first_id", "first"))],
                                             ["id", "k", "start", "end", "first_id", "first"])

    return lists.select("id", "k", "first_id", "first", F.col("all.at").alias("at"), F.col("all.n").alias("n"), F.col("all.free").alias("free")).mapInArrow(join, f"id {kind}, k long, start int, end int, first_id {kind}, first boolean")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs``, their text without passages that an earlier text keeps; other columns are unchanged."""
    cut = repeated_passages(docs, id_col, text_col).filter("not first").groupBy(F.col("id").alias("__id"), F.col("k").alias("__k")).agg(F.collect_list(F.struct("start", "end")).alias("__cut"))
    rows = docs.withColumn("__hash", F.xxhash64(text_col)).join(stored(cut, "repeats"), (F.col(id_col) == F.col("__id")) & (F.col("__hash") == F.col("__k")), "left")

    @F.pandas_udf("string")
    def shorter(text, spans):
        out = []
        for t, cuts in zip(text, spans):
            if t is not None and cuts is not None:
                begin, end, _ = word_spans(data := np.frombuffer(t.encode(), np.uint8), np.array([0, len(data)]), VISIBLE)
                keep = np.ones(len(data), bool)
                for c in cuts:
                    keep[begin[c["start"]]:end[c["end"] - 1]] = False
                t = data[keep].tobytes().decode()
            out.append(t)
        return type(text)(out, dtype=object)

    # Only texts with something to cut go to Python.
    changed = F.when(F.col("__cut").isNotNull(), shorter(F.when(F.col("__cut").isNotNull(), F.col(text_col)), F.col("__cut"))).otherwise(F.col(text_col))
    return rows.withColumn(text_col, changed).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share, with the document that keeps each."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "end", (F.col("end") - F.col("start")).alias("n_words"), F.col("first_id").alias("first_doc_id"), F.col("first").alias("kept"))
