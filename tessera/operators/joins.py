"""Joins: suffixed joins, list-of-keys enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import spelling_key, text_list


def left_join_suffix(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on differently named keys; clashing columns get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - ({left_key} if left_key == right_key else set())
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    lk = left_key + suffixes[0] if left_key in clash else left_key
    rk = right_key + suffixes[1] if right_key in clash else right_key
    l2, r2 = left.select(*lsel), right.select(*rsel)
    return l2.join(r2, l2[lk] == r2[rk], "left")


def scalar_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row table of whole-table statistics to every row."""
    return df.crossJoin(F.broadcast(stats.limit(1)))


def explode_text_list(df: DataFrame, parent_key: str, list_col: str, out: str = "item",
                      with_position: bool = False) -> DataFrame:
    """One row per item of a list written as text, keeping the parent key."""
    arr = text_list(list_col)
    if with_position:
        return df.select(parent_key, F.posexplode(arr).alias("pos", out))
    return df.select(parent_key, F.explode(arr).alias(out))


def lookup_enrich(df: DataFrame, name: str, table: DataFrame, table_name: str, value: str) -> DataFrame:
    """Look names up in a table under ``spelling_key``; adds ``name_key``, ``matched`` and ``value``.

    Rows of ``table`` with one key give the first non-NULL ``value``. Names are
    normalised once per distinct spelling; a NULL name matches nothing.
    """
    keyed = lambda names: names.filter(F.col("_name").isNotNull()).distinct().withColumn("name_key", spelling_key("_name"))
    own = keyed(df.select(F.col(name).alias("_name")))
    per_name = table.groupBy(F.col(table_name).alias("_name")).agg(F.min(value).alias(value))
    known = per_name.join(keyed(table.select(F.col(table_name).alias("_name"))), "_name").groupBy("name_key").agg(F.min(value).alias(value), F.lit(True).alias("matched"))
    found = own.join(known, "name_key", "left")
    return (df.withColumn("_name", F.col(name)).join(found, "_name", "left").drop("_name")
            .withColumn("matched", F.coalesce("matched", F.lit(False))))


def except_keys(df: DataFrame, key: str, lists: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Leave out the rows whose key stands on any list; also return ``key, reasons`` of those left out.

    All lists are merged and applied in one join. Keys that ``df`` lacks are
    ignored, and so are NULL keys: a row without a key stays.
    """
    merged = None
    for reason, keys in lists.items():
        own = keys.select(F.col(key).alias(key), F.lit(reason).alias("reason"))
        merged = own if merged is None else merged.unionByName(own)
    excluded = merged.join(df.select(key).distinct(), key, "left_semi").groupBy(key).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    return df.join(merged.select(key).distinct(), key, "left_anti"), excluded
