"""Bronze cards to article fields: title, teaser, or the reason they are missing.

Each card is read with its publisher's rule in one Arrow-batched Python pass.
The result keeps every input row, so it feeds both Silver (rows without a
reason) and the rejects side table (rows with one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake import schemas
from presslake.functions import html as H
from presslake.rules import PublisherRule
from presslake.sources import jsonl


def extract_fields(raw_html, rule: PublisherRule | None):
    """``(title, teaser, reject_reason)`` for one card; the first failing check wins."""
    if rule is None:
        return None, None, "unsupported_source"
    if raw_html is None:
        return None, None, "parse_error"
    try:
        root = H.parse(raw_html)
    except Exception:
        return None, None, "parse_error"
    title_el, failed = H.follow_path(root, rule.title_path)
    if title_el is None:
        return None, None, "missing_title" if failed == 0 else "missing_title_link"
    teaser_el, failed = H.follow_path(root, rule.teaser_path)
    if teaser_el is None and failed > 0 and rule.teaser_fallback is not None:
        teaser_el, _ = H.follow_path(root, rule.teaser_fallback)
    if teaser_el is None:
        return None, None, "missing_teaser"
    return H.text_of(title_el), H.text_of(teaser_el), None


def article_fields(bronze: DataFrame, rules: dict[str, PublisherRule], keep=()) -> DataFrame:
    """One row per Bronze row with ``title``, ``teaser`` and ``reject_reason``.

    ``keep`` names extra input columns (such as ``line_id``) to carry along.
    """
    carried = ["article_url", "source", "ingestion_timestamp", "page_seq", "card_pos", *keep]
    schema = T.StructType(
        [f for f in schemas.FIELDS.fields]
        + [bronze.schema[c] for c in keep]
    )
    names = [f.name for f in schema.fields]

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            # One card's markup at a time becomes a Python string, and the other columns pass through as they are.
            read = [extract_fields(raw.as_py(), rules.get(source))
                    for source, raw in zip(batch.column("source").to_pylist(), batch.column("raw_html"))]
            new = {name: pa.array([r[i] for r in read], pa.string()) for i, name in enumerate(("title", "teaser", "reject_reason"))}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)

    typed = [F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in carried]
    return bronze.select(*typed, "raw_html").mapInArrow(extract, schema)


def line_fields(lines: DataFrame, rules: dict[str, PublisherRule], run_ts: str, keep=("line_id",)) -> DataFrame:
    """Bronze JSON Lines to article fields in one pass: each line is checked, read and extracted, its HTML never stored.

    ``reason`` says why a line holds no record (``blank`` or malformed) and is null for records, whose other columns are
    those of :func:`article_fields`.
    """
    keep = list(keep)
    schema = T.StructType([lines.schema[c] for c in keep] + [T.StructField("reason", T.StringType())] + schemas.FIELDS.fields)
    names = [f.name for f in schema.fields]

    def read(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for line in pdf["line"]:
                reason, record = jsonl.read_bronze_line(line, run_ts)
                if reason is not None:
                    rows.append((reason, *[None] * 8))
                    continue
                url, raw_html, source, stamp, page_seq, card_pos = record
                rows.append((None, url, source, stamp, page_seq, card_pos, *extract_fields(raw_html, rules.get(source))))
            found = pd.DataFrame(rows, columns=names[len(keep):], dtype=object)
            found = found.astype({"page_seq": "Int64", "card_pos": "Int64"})
            for c in keep:
                found[c] = pdf[c].array
            yield found[names]

    return lines.select(*keep, "line").mapInPandas(read, schema)


def restrict_to(bronze: DataFrame, source: str) -> DataFrame:
    return bronze.where(F.col("source") == F.lit(source))
