"""Ordered operators: shares, running totals, fills, moving means, ranks and top-k.

Windows are always partitioned by a grouping key. Where an order spans the
whole table (ranks and running sums over all rows), ``prefix_counts``
buckets the order key by approximate quantiles, runs the window within each
bucket and adds the bucket's offset, so no single task sorts every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_div


def share_of_group(df: DataFrame, value: str, by: list[str], out: str = "share") -> DataFrame:
    return df.withColumn(out, safe_div(F.col(value), F.sum(value).over(W.partitionBy(*by))))


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add per-group columns; rows whose key is NULL form a group too."""
    renamed = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys))
    return df.join(renamed, same, "left").drop(*(f"_group_{k}" for k in keys))


def prefix_counts(df: DataFrame, keys: list[str], order: str, weight: str, out: str = "before",
                  buckets: int = 64) -> DataFrame:
    """For each row, the sum of ``weight`` over rows of the same ``keys`` with a
    strictly smaller ``order`` value (rows of one order value must be
    pre-aggregated to one row).

    Scales past one task: bucket boundaries per key come from
    ``percentile_approx``; the running sum runs within ``(keys, bucket)`` and
    the exclusive running total of earlier buckets is joined back.
    """
    if not keys:
        keyed = df.withColumn("_all", F.lit(0))
        return prefix_counts(keyed, ["_all"], order, weight, out, buckets).drop("_all")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order, probs, 10000).alias("_bounds"))
    tagged = (join_groups(df, bounds, keys)
              .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order))))
              .drop("_bounds"))
    bucket_tot = tagged.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_btot"))
    wb = W.partitionBy(*keys).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = bucket_tot.withColumn("_offset", F.coalesce(F.sum("_btot").over(wb), F.lit(0))).drop("_btot")
    wr = W.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(wr), F.lit(0)))
    return (join_groups(local, offsets, keys + ["_bucket"])
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_bucket", "_local", "_offset"))


def average_rank(df: DataFrame, keys: list[str], value: str, out: str = "rank",
                 descending: bool = False) -> DataFrame:
    """Rank of ``value`` within ``keys``, ties sharing the mean of their
    positions (1-based). Scales through ``prefix_counts`` on distinct values."""
    v = F.col(value)
    okey = (-v) if descending else v
    distinct = (df.groupBy(*keys, okey.alias("_o")).agg(F.count(F.lit(1)).alias("_c")))
    ranked = prefix_counts(distinct, keys, "_o", "_c", out="_before")
    ranked = ranked.withColumn(out, F.col("_before") + (F.col("_c") + 1) / 2.0).drop("_before", "_c")
    return df.withColumn("_o", okey).join(ranked, keys + ["_o"], "left").drop("_o")


def running_total(df: DataFrame, by: list[str], order: str, value: str, out: str) -> DataFrame:
    w = W.partitionBy(*by).orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def pareto_cut(counts: DataFrame, level: str, n: str, limit: float) -> DataFrame:
    """Most frequent levels while the cumulative share stays strictly below
    ``limit``. Runs on an already aggregated level table."""
    w = W.orderBy(F.col(n).desc(), F.col(level).asc()).rowsBetween(W.unboundedPreceding, W.currentRow)
    total = F.sum(n).over(W.partitionBy())
    return (counts.withColumn("cum_share", F.sum(n).over(w) / total)
            .filter(F.col("cum_share") < F.lit(limit)))


def active_count(starts_stops: DataFrame, start: str, stop: str, day: str = "day") -> DataFrame:
    """Entities open over time: +1 at each start, -1 at each stop, summed
    per day and accumulated. Returns one row per day that is a start or stop;
    an entity no longer counts on its stop day."""
    events = starts_stops.select(F.explode(F.array(
        F.struct(F.col(start).alias(day), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col(stop).alias(day), F.lit(0).alias("s"), F.lit(1).alias("e")))).alias("ev")).select("ev.*")
    per_day = events.groupBy(day).agg(F.sum("s").alias("starts"), F.sum("e").alias("stops"))
    w = W.orderBy(day).rowsBetween(W.unboundedPreceding, W.currentRow)
    return per_day.select(day, (F.sum("starts").over(w) - F.sum("stops").over(w)).cast("long").alias("active"))


def fill_forward(df: DataFrame, by: list[str], order: str, cols: list[str]) -> DataFrame:
    """Carry the last non-missing value down within each group."""
    w = W.partitionBy(*by).orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def fill_both_ways(df: DataFrame, by: list[str], order: str, col: str, out: str) -> DataFrame:
    """Forward fill, then backward fill, within a group."""
    fwd = W.partitionBy(*by).orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    bwd = W.partitionBy(*by).orderBy(order).rowsBetween(W.currentRow, W.unboundedFollowing)
    return df.withColumn(out, F.coalesce(F.col(col), F.last(col, ignorenulls=True).over(fwd),
                                         F.first(col, ignorenulls=True).over(bwd)))


def trailing_mean_complete(df: DataFrame, by: list[str], order: str, col: str, size: int, out: str) -> DataFrame:
    """Mean of the row and the ``size - 1`` rows before it; NULL unless all
    ``size`` values exist and are non-null."""
    w = W.partitionBy(*by).orderBy(order).rowsBetween(-(size - 1), W.currentRow)
    return df.withColumn(out, F.when(F.count(col).over(w) == size, F.avg(col).over(w)))


def index_to_base(df: DataFrame, by: list[str], period: str, value: str, base, out: str = "index") -> DataFrame:
    """Divide each value by its group's value in the base period; groups with
    no usable base value (missing or zero) are dropped."""
    base_v = F.max(F.when(F.col(period) == F.lit(base), F.col(value))).over(W.partitionBy(*by))
    return (df.withColumn("_base", base_v)
            .filter(F.col("_base").isNotNull() & (F.col("_base") != 0))
            .withColumn(out, F.col(value) / F.col("_base")).drop("_base"))


def period_change(df: DataFrame, by: list[str], period: str, value: str, start, end,
                  names: tuple[str, str] = ("start_value", "end_value")) -> DataFrame:
    """Relative change between two periods for groups present in both."""
    out = df.groupBy(*by).agg(
        F.max(F.when(F.col(period) == F.lit(start), F.col(value))).alias(names[0]),
        F.max(F.when(F.col(period) == F.lit(end), F.col(value))).alias(names[1]))
    return (out.filter(F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull() & (F.col(names[0]) != 0))
            .withColumn("change", (F.col(names[1]) - F.col(names[0])) / F.col(names[0])))


def top_with_ties(df: DataFrame, by: list[str], value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose value is at least the k-th largest of their group, counted
    with repeats. ``rank`` is 1 + the number of strictly larger values.
    Spark plans this as a group-limited window, so only the top rows of each
    group are sorted and kept."""
    w = W.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w)).filter(F.col(out) <= k)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def both_extremes(df: DataFrame, value: str, tie: str, k: int) -> DataFrame:
    """The k highest and k lowest rows, each once."""
    hi = df.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(k)
    lo = df.orderBy(F.col(value).asc(), F.col(tie).asc()).limit(k)
    return hi.unionByName(lo).dropDuplicates([tie])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order
    statistics at position ``(n - 1) q``.

    Values are first counted per distinct value, then ``prefix_counts`` gives
    each distinct value its position range; the two order statistics around
    each position are picked with conditional aggregates. Nothing holds a
    whole group in memory, unlike a sort of all values in one task.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    pos = prefix_counts(counts, keys, "_v", "_c", out="_before")
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    pos = join_groups(pos, totals, keys) if keys else pos.crossJoin(totals)
    aggs = [F.first("_n").alias("_n")]
    for i, q in enumerate(probs):
        p = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(p), F.ceil(p)
        inside = lambda k: (F.col("_before") <= k) & (k < F.col("_before") + F.col("_c"))
        aggs.append(F.max(F.when(inside(lo), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(inside(hi), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(p - lo).alias(f"_f{i}"))
    g = pos.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
                             for i, nm in enumerate(names)])


def row_positions(df: DataFrame, keys: list[str], order: str, tie: str, out: str = "pos") -> DataFrame:
    """0-based position of each row within ``keys`` by ``order`` then ``tie``,
    without sorting a whole group in one task: rows before a value come from
    ``prefix_counts``; rows sharing a value are numbered among themselves."""
    counts = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_c"))
    before = prefix_counts(counts, keys, order, "_c", out="_before").drop("_c")
    within = F.row_number().over(W.partitionBy(*keys, order).orderBy(tie)) - 1
    numbered = df.withColumn("_within", within)
    return (join_groups(numbered, before, keys + [order])
            .withColumn(out, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1. Spark cuts groups
    to ``k`` rows before the shuffle as well, so a large group stays cheap."""
    return df.withColumn(out, F.row_number().over(W.partitionBy(*keys).orderBy(*order))).filter(F.col(out) <= k)


def slice_rows(df: DataFrame, order: str, tie: str, first: int = 0, last: int | None = None) -> DataFrame:
    """Rows at positions ``first`` up to, not including, ``last`` by ``order`` and then ``tie``.

    Positions count from 0; negative ones count from the end, so ``last=-k``
    gives all rows but the last k. ``tie`` tells rows of equal ``order`` apart.
    """
    placed = row_positions(df, [], order, tie, out="_slice")
    total = df.count() if first < 0 or (last or 0) < 0 else 0
    begin = first + total if first < 0 else first
    kept = placed.where(F.col("_slice") >= begin)
    if last is not None:
        kept = kept.where(F.col("_slice") < (last + total if last < 0 else last))
    return kept.drop("_slice")
