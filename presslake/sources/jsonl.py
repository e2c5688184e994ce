"""JSON Lines layers: tolerant reading and exact writing.

Bronze and Silver are stored as JSON Lines. Spark's JSON reader is too lenient
for the Bronze contract (it accepts single quotes, trailing text, extra keys
and expands arrays into rows) and ``try_parse_json`` accepts trailing text,
so each line is checked by Python's strict ``json`` module in an
Arrow-batched pass. Only that check runs in Python; filtering, routing of
malformed lines and everything downstream stay in Spark.

Inputs are DataFrames of lines with ``line_id`` (plus anything else to keep),
so the same code reads raw ``.jsonl`` files (see :func:`read_lines`) or a
table of lines.
"""

from __future__ import annotations

import json
import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake import schemas
from presslake.plans import storage

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = "2026-04-01T00:00:00"

BRONZE_REQUIRED = ("article_url", "raw_html", "source")
BRONZE_ALLOWED = frozenset(BRONZE_REQUIRED + ("ingestion_timestamp", "page_seq", "card_pos"))

_INT64 = (-(1 << 63), (1 << 63) - 1)
_INT32 = (-(1 << 31), (1 << 31) - 1)


class _Strict:
    """Parse state: strict JSON, remembering whether any object repeats a key."""

    def __init__(self):
        self.repeated = False

    def pairs(self, pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            self.repeated = True
        return dict(pairs)


class _Number(str):
    """A JSON number by its own text, which a float would change (``1.50``, ``1e400``)."""


def _no_constants(name):
    raise ValueError(f"{name} is not JSON")


def _loads(text: str):
    """``(value, repeated_key)``; raises ValueError on anything but one strict JSON value."""
    state = _Strict()
    value = json.loads(text, object_pairs_hook=state.pairs, parse_constant=_no_constants,
                       parse_int=_Number, parse_float=_Number)
    return value, state.repeated


def _utf8_safe(s):
    """Replace lone surrogates (from ``\\ud800`` escapes) so the text is valid UTF-8."""
    if s is None:
        return None
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _compact(v) -> str:
    """``v`` as JSON text without spaces, numbers as they were written."""
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_compact, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return _utf8_safe(v)
    return _utf8_safe(_compact(v))


def _as_int(v, bounds):
    """The integer that a JSON integer or a string of digits stands for, if it lies within the bounds."""
    if not isinstance(v, str) or not v.isascii():
        return None
    digits = v[1:] if isinstance(v, _Number) and v.startswith("-") else v
    if not digits.isdigit() or len(digits.lstrip("0")) > 19:  # longer ones are no 64-bit numbers
        return None
    value = int(digits.lstrip("0") or "0") * (-1 if digits != v else 1)
    return value if bounds[0] <= value <= bounds[1] else None


def read_bronze_line(line, run_ts: str):
    """Classify one Bronze line and read its fields.

    Returns ``(reason, values)``: reason is ``'blank'``, one of the malformed
    reasons, or None for a kept record whose six values follow.
    """
    text = line.strip() if line is not None else ""
    if not text:
        return "blank", None
    try:
        obj, repeated = _loads(text)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if repeated:
        return "repeated_key", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in BRONZE_REQUIRED):
        return "missing_key", None
    if any(k not in BRONZE_ALLOWED for k in obj):
        return "unknown_key", None
    values = [_as_text(obj[k]) for k in BRONZE_REQUIRED]
    values.append(_as_text(obj["ingestion_timestamp"]) if "ingestion_timestamp" in obj else run_ts)
    values.append(_as_int(obj.get("page_seq"), _INT64))
    values.append(_as_int(obj.get("card_pos"), _INT32))
    return None, values


def classify_bronze_lines(lines: DataFrame, run_ts: str = DEFAULT_RUN_TS, keep=("line_id",)) -> DataFrame:
    """Every line with ``reason`` (null when kept) and the Bronze fields of kept lines."""
    keep = list(keep)
    schema = T.StructType(
        [lines.schema[c] for c in keep]
        + [T.StructField("reason", T.StringType())]
        + list(schemas.BRONZE.fields)
    )
    names = [f.name for f in schema.fields]

    def classify(batches):
        import pandas as pd

        for pdf in batches:
            cols = {n: [] for n in ["reason", *schemas.BRONZE_COLUMNS]}
            for line in pdf["line"]:
                reason, values = read_bronze_line(line, run_ts)
                cols["reason"].append(reason)
                values = values or [None] * 6
                for name, v in zip(schemas.BRONZE_COLUMNS, values):
                    cols[name].append(v)
            out = pdf[keep].copy()
            for name, values in cols.items():
                if name in ("page_seq", "card_pos"):
                    out[name] = pd.array(values, dtype="Int64")
                else:
                    out[name] = values
            yield out[names]

    return lines.select(*keep, "line").mapInPandas(classify, schema)


def bronze_tolerant_scan(lines: DataFrame, run_ts: str = DEFAULT_RUN_TS, keep=("line_id",)) -> DataFrame:
    """Kept Bronze records, one per well-formed line, repeats included."""
    return (
        classify_bronze_lines(lines, run_ts, keep)
        .where(F.col("reason").isNull())
        .select(*keep, *schemas.BRONZE_COLUMNS)
    )


def bronze_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines the tolerant scan drops (blank ones aside), with the reason."""
    keep = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    return (
        classify_bronze_lines(lines, keep=keep)
        .where(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
        .select(*keep, "reason")
    )


def read_silver_line(line):
    """The five Silver fields of one line; all None unless it is one JSON object."""
    try:
        obj, _ = _loads(line)
    except (ValueError, RecursionError):
        return [None] * 5
    if not isinstance(obj, dict):
        return [None] * 5
    return [_as_text(obj.get(k)) for k in schemas.SILVER_COLUMNS]


def silver_scan(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per Silver line that is not empty; corrupt lines give all-null fields."""
    keep = list(keep)
    schema = T.StructType([lines.schema[c] for c in keep] + list(schemas.SILVER.fields))
    names = [f.name for f in schema.fields]

    def scan(batches):
        for pdf in batches:
            rows = [read_silver_line(line) for line in pdf["line"]]
            out = pdf[keep].copy()
            for i, name in enumerate(schemas.SILVER_COLUMNS):
                out[name] = [r[i] for r in rows]
            yield out[names]

    return lines.where(F.col("line") != "").select(*keep, "line").mapInPandas(scan, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON Lines files as ``(line_id, file_name, line)``.

    ``line_id`` is unique but only ordered within a file split. A missing path gives a warning and no rows.
    """
    try:
        lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("%s does not exist; nothing is read from it", path)
        lines = spark.createDataFrame([], "line string, file_name string")
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def read_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Lines of the files ``names`` under the folder ``root``: ``file_name`` (as given), ``line_id, line``.

    A line ends at a line feed, a carriage return or both. Each missing file gives a warning of its own and no rows.
    """
    there = []
    for name in names:
        path = storage.join(root, name)
        if storage.exists(spark, path):
            there.append(path)
        else:
            log.warning("%s does not exist; nothing is read from it", path)
    if not there:
        return spark.createDataFrame([], "file_name string, line_id long, line string")
    lines = spark.read.text(there).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("at"))
    # Spark gives the path as a URL, in which '+' stands for itself.
    path = F.url_decode(F.replace("at", F.lit("+"), F.lit("%2B")))
    folder = re.sub("^[a-z]+:/*", "/", root.rstrip("/")) + "/"
    return lines.select(F.substring_index(path, folder, -1).alias("file_name"), F.monotonically_increasing_id().alias("line_id"), "line")


def _json_line(values: dict) -> str:
    return json.dumps(values)


def silver_json_line(cols: list[str] = schemas.SILVER_COLUMNS) -> Column:
    """The layer's record text for the given string columns (``json.dumps`` layout)."""
    @F.pandas_udf(T.StringType())
    def encode(pdf):
        import pandas as pd

        records = pdf.to_dict("records")
        return pd.Series([_json_line({c: (None if r[c] is None else r[c]) for c in cols}) for r in records])

    return encode(F.struct(*cols))


def bronze_json_line() -> Column:
    """Bronze record text with ``page_seq`` and ``card_pos`` as JSON integers."""
    cols = schemas.BRONZE_COLUMNS

    @F.pandas_udf(T.StringType())
    def encode(pdf):
        import pandas as pd

        out = []
        for r in pdf.itertuples(index=False):
            rec = {}
            for name, v in zip(cols, r):
                if name in ("page_seq", "card_pos"):
                    rec[name] = None if pd.isna(v) else int(v)
                else:
                    rec[name] = v
            out.append(_json_line(rec))
        return pd.Series(out)

    return encode(F.struct(*cols))
