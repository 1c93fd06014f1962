"""Projection, filtering, casting, de-duplication and sampling."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_matching(df: DataFrame, prefix: str | None = None, suffix: str | None = None,
                     contains: str | None = None) -> list[str]:
    """Column names by prefix, suffix or substring, in table order."""
    out = []
    for name in df.columns:
        if prefix is not None and not name.startswith(prefix):
            continue
        if suffix is not None and not name.endswith(suffix):
            continue
        if contains is not None and contains not in name:
            continue
        out.append(name)
    return out


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Columns from ``first`` to ``last`` inclusive, by position."""
    i, j = df.columns.index(first), df.columns.index(last)
    return df.columns[i:j + 1]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def clean_names(df: DataFrame) -> DataFrame:
    """Unique snake-case column names: ``year(date added)`` -> ``year_date_added``."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
        s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower() or "x"
        if s[0].isdigit():
            s = "x" + s
        if s in seen:
            seen[s] += 1
            s = f"{s}_{seen[s]}"
        else:
            seen[s] = 1
        names.append(s)
    return df.toDF(*names)


def map_columns(df: DataFrame, cols: list[str], fn) -> DataFrame:
    """Apply a ``Column -> Column`` function to a set of columns in one projection."""
    chosen = set(cols)
    return df.select(*[fn(F.col(c)).alias(c) if c in chosen else F.col(c) for c in df.columns])


def isin_or_false(c, values: list) -> Column:
    """Membership that is false, never NULL, for a missing value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(values), F.lit(False))


def cast_lenient(c, to: str) -> Column:
    """Cast where unparseable text becomes NULL; text to integer goes through double."""
    col = F.col(c) if isinstance(c, str) else c
    if to in ("int", "bigint", "long", "integer"):
        number = col.try_cast("double")
        return F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).try_cast(to)
    if to == "boolean":
        low = F.lower(F.trim(col.cast("string")))
        return F.when(low.isin("true", "t"), F.lit(True)).when(low.isin("false", "f"), F.lit(False))
    return col.try_cast(to)


def infer_text_types(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text columns with exactly three distinct values become boolean; of the
    rest, those whose longest value has four characters become integer.

    One aggregate pass measures every column, then one projection casts.
    """
    stats = df.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(cols)],
                   *[F.max(F.length(c)).alias(f"l_{i}") for i, c in enumerate(cols)]).first()
    exprs = []
    for name in df.columns:
        if name in cols:
            i = cols.index(name)
            if stats[f"d_{i}"] == 3:
                exprs.append(cast_lenient(name, "boolean").alias(name))
                continue
            if stats[f"l_{i}"] == 4:
                exprs.append(cast_lenient(name, "int").alias(name))
                continue
        exprs.append(F.col(name))
    return df.select(*exprs)


def repeated_rows(df: DataFrame) -> DataFrame:
    """The extra copies of rows that occur more than once."""
    return df.exceptAll(df.distinct())


def seeded_uniform(seed: int, *keys) -> Column:
    """A uniform number in [0, 1) from an md5 of the seed and the row key.

    It depends only on the seed and the key, never on partitioning or row
    order, so splits and samples are reproducible anywhere.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(float(1 << 52))


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded
    hash of ``key`` (ties broken by the key).

    Counts per range of the hash tell how far the sample can reach, so only
    rows up to there are sorted, however large the table is."""
    hashed, part = df.withColumn("_u", seeded_uniform(seed, key)), F.floor(F.col("_u") * 4096)
    counts = sorted(hashed.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())
    reached = accumulate(rows for _, rows in counts)
    last = next((p for (p, _), seen in zip(counts, reached) if seen >= n), 4096)
    return hashed.filter(part <= last).orderBy("_u", key).limit(n).drop("_u")


WHOLE = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^(-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf(inity)?)$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def text_feed_types(df: DataFrame, null_text: str = "NULL") -> dict[str, tuple[str, int]]:
    """Type and number of missing values of every column of a table that holds text only.

    The type is the first that fits all values: boolean (TRUE or FALSE), bigint,
    double, date (yyyy-MM-dd), else string; so is a column without values.
    A padded number (leading zeros, plus sign, white space) is text. NULL and
    ``null_text`` are missing. One aggregate settles all columns.
    """
    fits = {
        "boolean": lambda v: v.isin("TRUE", "FALSE"),
        "bigint": lambda v: v.rlike(WHOLE) & v.try_cast("bigint").isNotNull(),
        "double": lambda v: v.rlike(NUMBER),
        "date": lambda v: v.rlike(DAY) & v.try_cast("date").isNotNull(),
    }
    measures = []
    for i, name in enumerate(df.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(null_text))
        measures.append(F.count_if(value.isNull()).alias(f"missing_{i}"))
        measures += [F.bool_and(F.when(value.isNotNull(), fit(value))).alias(f"{kind}_{i}") for kind, fit in fits.items()]
    row = df.agg(*measures).first()
    return {name: (next((kind for kind in fits if row[f"{kind}_{i}"]), "string"), row[f"missing_{i}"])
            for i, name in enumerate(df.columns)}


def with_types(df: DataFrame, types: dict[str, str], null_text: str = "NULL") -> DataFrame:
    """Cast text columns to the types found; ``null_text`` becomes NULL."""
    value = lambda name: F.nullif(F.col(f"`{name}`"), F.lit(null_text))
    number = lambda name: F.regexp_replace(value(name), "Inf$", "Infinity")
    return df.select(*[(number(n) if t == "double" else value(n)).cast(t).alias(n) for n, t in types.items()])
