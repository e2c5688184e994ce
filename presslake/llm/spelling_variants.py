"""Group spelling variants: words that differ from a much more frequent word by one letter.

Words one edit apart agree outside a window of three letters. So the vocabulary is dealt into lists of words that agree
outside such a window, and each list is sorted. A list is scanned with an edit matrix between one word and the next ones,
of which only the band around the diagonal is kept: a row stays valid for all words that share its prefix, and once every
value of a row is over one edit, the whole range of words with that prefix is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from presslake.llm.files import stored
from presslake.sources.tables import read_table

#: Letters in which the words of a list may differ; one more in its longer words.
WINDOW = 3
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent a word must be to be the form of its variants.
RATIO = 5


def _lists(words: DataFrame) -> DataFrame:
    """Each word with every list it is in: words of ``size`` letters, and of one more, that agree outside a window."""

    def windows(longer: int) -> F.Column:
        size = F.char_length("word") - longer
        places = F.transform(F.sequence(F.lit(0), size - 1, F.lit(WINDOW)), lambda at: F.struct(size.alias("size"), at.alias("at"), F.lit(WINDOW + longer).alias("width")))
        return F.when(size > 0, places).otherwise(F.array().cast("array<struct<size:int,at:int,width:int>>"))

    each = words.select("word", "n", F.explode(F.concat(windows(0), windows(1))).alias("w")).select("word", "n", "w.*")
    rest = F.concat(F.substring("word", F.lit(1), F.col("at")), F.substring("word", F.col("at") + F.col("width") + 1, F.char_length("word")))
    return each.select("size", "at", rest.alias("rest"), F.substring("word", F.col("at") + 1, F.col("width")).alias("middle"), "word", "n")


def scan(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words exactly one edit apart within sorted lists.

    ``letters`` has a row of code points for each word, filled up with 0; ``first`` marks where a list begins. All
    words scan the words after them at the same time, one row of their edit matrices in each step.
    """
    count, width = letters.shape
    length = (letters > 0).sum(axis=1)
    differs = np.ones((count, width + 1), bool)  # at d: the first d letters aren't those of the word before
    differs[:, 0] = first
    differs[1:, 1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1) | first[1:, None]
    shared = np.argmax(np.column_stack([differs, np.ones(count, bool)]), axis=1) - 1  # letters shared with the word before
    after = np.empty((count, width + 1), np.int64)  # at d: the first later word with other first d letters
    for d in range(width + 1):
        new = np.append(np.flatnonzero(differs[:, d]), count)
        after[:, d] = new[np.searchsorted(new, np.arange(count), "right")]

    own = np.arange(count)
    own = own[own + 1 < after[:, 0]]
    at, depth = own + 1, np.zeros(len(own), np.int64)
    rows = np.full((len(own), width + 1, 3), 2, np.int8)  # distances of up to 1 to the own prefix one shorter, equal and one longer
    rows[:, 0] = [2, 0, 1]
    padded = np.pad(letters, ((0, 0), (2, 2)))
    left, right = [], []
    while len(own):
        here, each = rows[np.arange(len(own)), depth], np.arange(len(own))
        ended = depth == length[at]
        row = np.full((len(own), 3), 2, np.int8)
        letter = letters[at, np.minimum(depth, width - 1)]
        for k in range(3):
            mine = padded[own, depth + k + 1]  # the own letter that ends the prefix of this column
            value = here[:, k] + ((letter != mine) | (mine == 0))
            if k < 2:
                value = np.minimum(value, here[:, k + 1] + 1)
            if k:
                value = np.minimum(value, row[:, k - 1] + 1)
            column = depth + k
            row[:, k] = np.where((column >= 0) & (column <= length[own]), np.minimum(value, 2), 2)
        row[ended] = here[ended]
        depth = np.where(ended, depth, depth + 1)
        rows[each, depth] = row
        whole = depth == length[at]
        off = length[own] - length[at] + 1
        near = whole & (off >= 0) & (off <= 2) & (row[each, np.clip(off, 0, 2)] == 1)
        left.append(own[near]), right.append(at[near])
        over = row.min(axis=1) > 1
        going = ~over & ~whole
        at = np.where(going, at, np.where(over, after[at, depth], at + 1))
        inside = at < after[own, 0]
        depth = np.where(going, depth, shared[np.minimum(at, count - 1)])
        own, at, depth, rows = own[inside], at[inside], depth[inside], rows[inside]
    return np.concatenate([np.empty(0, np.int64), *left]), np.concatenate([np.empty(0, np.int64), *right])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word, n``, distinct) exactly one edit apart, in both directions: ``word, near, near_n``."""
    keys = ["size", "at", "rest"]
    lists = _lists(words).repartition(*keys).sortWithinPartitions(*keys, "middle")

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        first = _begins(rows)
        alone = first & np.append(first[1:], True)
        rows, first = rows.filter(pa.array(~alone)), first[~alone]
        letters = np.array(rows["middle"].to_pylist(), f"<U{WINDOW + 1}").view("<u4").reshape(-1, WINDOW + 1)
        a, b = scan(letters, first)
        size, place, n = (np.asarray(x) for x in (rows["size"], rows["at"], pc.utf8_length(rows["word"])))
        # Two of the longer words meet in a list of their own size. A letter added right behind the window belongs to the
        # next window, where there is one.
        again = (n[a] > size[a]) & (n[b] > size[b]) | (letters[a, :WINDOW] == letters[b, :WINDOW]).all(axis=1) & (place + WINDOW < size)[a]
        a, b = (pa.array(x) for x in (np.concatenate([a[~again], b[~again]]), np.concatenate([b[~again], a[~again]])))
        return pa.table([rows["word"].take(a), rows["word"].take(b), rows["n"].take(b)], ["word", "near", "near_n"]).combine_chunks()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last list so far, which the next batch may continue
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            last = int(np.flatnonzero(_begins(rows))[-1]) if rows.num_rows else 0
            yield from pairs(rows.slice(0, last)).to_batches()
            rest = rows.slice(last)
        if rest is not None:
            yield from pairs(rest).to_batches()

    return lists.mapInArrow(find, "word string, near string, near_n long")


def _begins(rows: pa.Table) -> np.ndarray:
    """Where a row belongs to another list than the one before."""
    begins = np.ones(rows.num_rows, bool)
    for c in ("size", "at", "rest"):
        column = rows[c].combine_chunks()
        changed = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        begins[1:] = changed if c == "size" else begins[1:] | changed
    return begins


def roots(links: DataFrame) -> DataFrame:
    """For ``links`` (``word, form``) without cycles, the end of each word's chain of forms: ``word, root``."""
    found = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:  # each round doubles the steps taken
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if found.filter("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each of ``words`` (``word, n``, distinct and not empty) with the more frequent word that it is a variant of.

    Columns: ``word``; ``form``: of the words one inserted, deleted or replaced letter away, the most frequent (of
    equals, the first in code-point order) if it is at least ``ratio`` times as frequent, else null; ``root``: where the
    chain of forms ends, which is the word itself if it has none; ``n``; ``n_near``: number of words one letter away;
    ``form_n``. An empty table gives an empty table.
    """
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    known = stored(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("f")).select("word", "n", "n_near", "f.*"), "spelling-forms")
    return known.join(roots(known.filter("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame, damage: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least six Latin letters, A-Z in lower case, that occur at least five times: ``word, n``.

    With ``damage``, one in so many words of a text, chosen by a hash of id and word, loses a letter first: misspellings
    made on purpose, so that the grouping can be judged. Null and empty texts have no words; repeated rows count each.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{MIN_LENGTH},}})"), F.lit(1))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    each = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run")).select("id", lower.alias("word"))
    if damage:
        each = each.withColumn("hash", F.crc32(F.concat("id", F.lit(":"), "word").cast("binary")))
        place = (F.col("hash") % F.char_length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.char_length("word")))
        each = each.select(F.when(F.col("hash") % damage == 0, shorter).otherwise(F.col("word")).alias("word")).filter(F.char_length("word") >= MIN_LENGTH)
    return each.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_COUNT)


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of all documents, some words misspelt on purpose, with the form that each variant stands for."""
    words = word_counts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), damage=199)
    return spelling_variants(stored(words, "vocabulary"))
