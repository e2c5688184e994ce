"""Headline tokenisation as Spark expressions.

A title is lower-cased with default Unicode rules and its tokens are the
maximal runs of ``[a-z0-9_]`` of at least three characters. Every other
character, non-ASCII letters, apostrophes and hyphens included, separates
tokens, so ``Café COVID-19`` gives ``caf`` and ``covid``. A single
``regexp_extract_all`` does the punctuation removal, the split and the
length filter at once, inside whole-stage code generation.

Only two non-ASCII characters have a lower-case form containing ASCII word
characters: U+0130 (capital I with dot above, which lower-cases to ``i``
plus a combining dot) and U+212A (Kelvin sign, which lower-cases to ``k``).
Mapping those two and then lower-casing ASCII letters with ``translate``
gives the same tokens as full Unicode lower-casing, without Spark's ICU
case tables (whose first use costs tens of seconds per executor).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIN_LENGTH = 3


def token_pattern(min_length: int = DEFAULT_MIN_LENGTH) -> str:
    return f"[a-z0-9_]{{{min_length},}}"


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u212a"
_LOWER = "abcdefghijklmnopqrstuvwxyzk"


def ascii_lower(text: Column) -> Column:
    """Lower-case exactly as far as the characters ``[a-z0-9_]`` are concerned."""
    return F.translate(F.regexp_replace(text, "\u0130", "i\u0307"), _UPPER, _LOWER)


def tokens(text: Column, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Array of tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(token_pattern(min_length)), 0)


def label_column_name(label: str) -> str:
    """Column name for a publisher label: lower case, non-alphanumeric runs to '_'."""
    import re

    return re.sub(r"[^a-z0-9]+", "_", label.lower())
