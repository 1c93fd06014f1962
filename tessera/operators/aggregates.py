"""Grouped summaries: rates, modes, conflicts, cross tables and quantiles.

All of them are hash aggregates, so Spark combines partial results on the
map side before the shuffle on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_div


def rate_summary(df: DataFrame, by: list[str], flag: str, n: str = "n", events: str = "events",
                 rate: str = "rate") -> DataFrame:
    """Per group: rows, events (sum of a 0/1 flag) and the event rate."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(n), F.sum(F.col(flag).cast("long")).alias(events))
            .withColumn(rate, safe_div(events, n)))


def rate_by_feature(df: DataFrame, features: list[str], flag: str) -> DataFrame:
    """Event rate for each level of many columns at once: unpivot to
    ``(feature, level)`` then one grouped aggregate."""
    long = df.select(flag, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in features
    ])).alias("kv")).select("kv.feature", "kv.level", flag)
    return (long.groupBy("feature", "level")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(flag).cast("long")).alias("events"))
            .withColumn("rate", safe_div("events", "n")))


def group_mode(df: DataFrame, by: list[str], value: str, first_seen: Column | str,
               total: str | None = None) -> DataFrame:
    """Most frequent value per group. Ties go to the value seen first (the
    smallest ``first_seen``), then to the smallest value.

    Counts per (group, value) are one aggregate; the winner per group is a
    second aggregate with ``min_by`` over a struct, so no group is ever
    gathered into one list.
    """
    order = F.col(first_seen) if isinstance(first_seen, str) else first_seen
    counts = (df.groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")))
    key = F.struct((-F.col("_n")).alias("a"), F.col("_first").alias("b"), F.col(value).alias("c"))
    aggs = [F.min_by(F.col(value), key).alias(value), F.max("_n").alias("n")]
    if total:
        aggs.append(F.sum("_n").alias(total))
    return counts.groupBy(*by).agg(*aggs)


def count_of_counts(df: DataFrame, key: str, out_count: str = "n", out_freq: str = "n_keys") -> DataFrame:
    """How many keys occur once, twice and so on."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out_count)).groupBy(out_count).agg(
        F.count(F.lit(1)).alias(out_freq))


def key_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that do not determine a single value: the distinct values, sorted."""
    return (df.groupBy(key)
            .agg(F.count_distinct(value).alias("n_values"), F.array_sort(F.collect_set(value)).alias("values"))
            .filter(F.col("n_values") > 1))


def crosstab_counts(df: DataFrame, row: str, col: str, levels: list[str], other: str = "other") -> DataFrame:
    """Two-way count table over a known level list; values outside it (NULL
    included) count in ``other``; empty cells are 0. Conditional sums keep it
    one aggregate, with no pivot pass to discover levels."""
    aggs = [F.count_if(F.col(col) == F.lit(lv)).alias(lv) for lv in levels]
    aggs.append(F.count_if(~F.coalesce(F.col(col).isin(levels), F.lit(False))).alias(other))
    return df.groupBy(row).agg(*aggs)


def grand_total(df: DataFrame, by: str, aggs: list[Column], label: str = "All") -> DataFrame:
    """Per-group results plus one total row over the same rows."""
    groups = df.groupBy(by).agg(*aggs)
    total = df.agg(*aggs).select(F.lit(label).alias(by), "*")
    return groups.unionByName(total)


def quantile_summary(df: DataFrame, by: list[str], value: str, probs: tuple[float, ...] = (0.025, 0.975),
                     names: tuple[str, ...] = ("q025", "q975")) -> DataFrame:
    """Per group: n, mean, sample sd and exact linear-interpolated quantiles."""
    aggs = [F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")]
    aggs += [F.percentile(F.col(value), F.lit(p)).alias(nm) for p, nm in zip(probs, names)]
    return df.groupBy(*by).agg(*aggs)


def value_counts(df: DataFrame, cols: list[str], dropna: bool = False) -> DataFrame:
    src = df.dropna(subset=cols) if dropna else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def missing_patterns(df: DataFrame, cols: list[str], suffix: str = "_missing") -> DataFrame:
    """Each observed combination of missing flags with its row count and share."""
    flags = [F.col(c).isNull().alias(c + suffix) for c in cols]
    counted = df.select(*flags).groupBy(*[c + suffix for c in cols]).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window as W
    return counted.withColumn("share", F.col("n") / F.sum("n").over(W.partitionBy()))
