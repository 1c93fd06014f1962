"""Text column expressions: tokenising, list parsing and pattern extraction."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters and digits.
WORD_RUN = r"[\p{L}\p{N}]+"
# The same, also allowing apostrophes inside a word.
WORD_RUN_APOSTROPHE = r"[\p{L}\p{N}']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(c, pattern: str = WORD_RUN) -> Column:
    """Lower-case the text and return every match of ``pattern`` as an array.

    A NULL text gives an empty array.
    """
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0), F.array().cast("array<string>"))


def stripped_words(c) -> Column:
    """Lower-case, delete characters other than letters, digits and white
    space, then split on white space. NULL gives an empty array."""
    cleaned = F.trim(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}\s]", ""))
    parts = F.split(cleaned, r"\s+")
    return F.coalesce(F.filter(parts, lambda w: w != ""), F.array().cast("array<string>"))


def split_trimmed(c, sep: str = ",", lower: bool = False) -> Column:
    """Split a delimited field, trim each piece and drop empty pieces."""
    col = F.lower(_col(c)) if lower else _col(c)
    pieces = F.transform(F.split(col, F.lit(sep)), lambda p: F.trim(p))
    return F.coalesce(F.filter(pieces, lambda p: p != ""), F.array().cast("array<string>"))


def text_list(c) -> Column:
    """Parse a list written as text, such as ``['A', "B's"]``, into an array.

    Items may be single- or double-quoted; ``[]`` gives an empty array and an
    unparseable value gives NULL.
    """
    return F.from_json(_col(c), "array<string>", {"allowSingleQuotes": "true"})


def extract_or_null(c, pattern: str, group: int = 1) -> Column:
    """First match of a capture group, NULL when the pattern does not match."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def first_number(c) -> Column:
    """First number in a label: ``'650000+'`` gives 650000.0, none gives NULL."""
    raw = F.regexp_extract(_col(c), r"-?[0-9][0-9,]*(\.[0-9]+)?", 0)
    return F.regexp_replace(raw, ",", "").try_cast("double")


@F.pandas_udf(StringType())
def spelling_key(names: pd.Series) -> pd.Series:
    """What names share that differ only in case, accents or the length of white space.

    Runs in Python, as Spark has no function for Unicode decomposition; apply it
    to distinct names.
    """
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if unicodedata.category(c)[0] != "M")
    return names.map(lambda s: " ".join(bare(s).split()), na_action="ignore")
