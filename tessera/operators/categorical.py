"""Categorical columns: lumping rare levels, ordering and encoding levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from tessera.operators.ordered import prefix_counts


def level_counts(df: DataFrame, col: str, weight: str | None = None, out: str = "n") -> DataFrame:
    agg = F.sum(weight).alias(out) if weight else F.count(F.lit(1)).alias(out)
    return df.groupBy(col).agg(agg)


def top_levels_with_ties(counts: DataFrame, col: str, n_col: str, k: int) -> DataFrame:
    """Levels whose count is at least the k-th largest count (ties kept).

    Runs on the aggregated level table, which is bounded by the number of
    distinct levels."""
    w = W.orderBy(F.col(n_col).desc())
    return counts.withColumn("_r", F.rank().over(w)).filter(F.col("_r") <= k).drop("_r")


def lump_map(df: DataFrame, col: str, k: int, weight: str | None = None, other: str = "Other",
             out: str = "lumped") -> DataFrame:
    """Level table: each level, its count (or weight) and its lumped name."""
    counts = level_counts(df, col, weight, "n")
    keep = top_levels_with_ties(counts, col, "n", k).select(col, F.lit(True).alias("_keep"))
    return (counts.join(keep, col, "left")
            .withColumn(out, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other))).drop("_keep"))


def apply_lump(df: DataFrame, col: str, levels: DataFrame, out: str, other: str = "Other") -> DataFrame:
    """Replace ``col`` by its lumped level; unseen levels become ``other``.

    ``levels`` holds at most the kept levels, so it is broadcast."""
    kept = levels.select(F.col(col).alias("_lvl"), F.lit(True).alias("_keep"))
    return (df.join(F.broadcast(kept), df[col].eqNullSafe(kept["_lvl"]), "left")
            .withColumn(out, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other)))
            .drop("_lvl", "_keep"))


def order_by_median(df: DataFrame, level: str, value: str) -> DataFrame:
    """Level order by the median of ``value``, ties by level name."""
    med = df.groupBy(level).agg(F.count(value).alias("n"), F.median(value).alias("median_value"))
    w = W.orderBy(F.col("median_value").asc(), F.col(level).asc())
    return med.withColumn("position", F.row_number().over(w))


def dummies(col: str, levels: list[str]) -> list[Column]:
    """0/1 columns ``<col>_<level>``; levels left out are the baseline, all zeros."""
    return [F.col(col).eqNullSafe(F.lit(level)).cast("int").alias(f"{col}_{level}") for level in levels]


def level_codes(df: DataFrame, orders: dict[str, str]) -> DataFrame:
    """Code book ``column, level, code``: each column's non-NULL levels numbered from 1.

    ``orders`` names, per column, the integer column whose smallest value in a
    level places it: the column itself for sorted codes, the row's key for
    order of first appearance. Levels are counted before they are numbered, and
    numbered through ``prefix_counts``, so no task orders all rows.
    """
    levels = None
    for column, order in orders.items():
        own = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("level"))
               .agg(F.min(order).alias("_first")).select(F.lit(column).alias("column"), "level", "_first"))
        levels = own if levels is None else levels.unionByName(own)
    numbered = prefix_counts(levels.withColumn("_one", F.lit(1)), ["column"], "_first", "_one", out="_before")
    return numbered.select("column", "level", (F.col("_before") + 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, book: DataFrame, columns: list[str], suffix: str = "_code") -> DataFrame:
    """Add each column's code; NULL for NULL or a level that the book lacks."""
    for column in columns:
        own = book.filter(F.col("column") == column).select(F.col("level").alias("_level"), F.col("code").alias(column + suffix))
        df = df.join(own, F.col(column).cast("string") == F.col("_level"), "left").drop("_level")
    return df
