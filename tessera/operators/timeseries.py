"""Regular hourly series: completing gaps, classical decomposition and
seasonal offsets. Every window is partitioned by series and nothing is joined,
so rows dealt by series once move no more, and the work spreads across series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tessera.operators.ordered import fill_forward


def complete_hours(df: DataFrame, series: list[str], ts: str, flag: str = "is_gap") -> DataFrame:
    """Insert every absent hour between each series' first and last time,
    flagged with ``flag``. Hours count from the first time; rows between them
    are left out. Each row brings the absent hours that follow it, so no
    single array holds a whole long series."""
    within_hour = lambda c: F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)
    of_series = W.partitionBy(*series)
    on_hour = df.filter(F.col(ts).isNotNull()).withColumn("_t0", F.min(ts).over(of_series)).filter(
        within_hour(F.col(ts)) == within_hour(F.col("_t0"))).withColumn("_next", F.lead(ts).over(of_series.orderBy(ts)))
    hour = F.expr("INTERVAL 1 HOUR")
    absent = F.when(F.col("_next") > F.col(ts) + hour, F.sequence(F.col(ts) + hour, F.col("_next") - hour, hour))
    hours = on_hour.select("*", F.posexplode(F.concat(F.array(ts), F.coalesce(absent, F.array().cast(
        f"array<{df.schema[ts].dataType.simpleString()}>")))).alias("_at", "_hour"))
    own = F.col("_at") == 0
    return hours.select(*series, F.col("_hour").alias(ts), *[F.when(own, F.col(c)).alias(c) for c in df.columns
                                                             if c not in (*series, ts)], (~own).alias(flag))


def fill_gaps(df: DataFrame, series: list[str], ts: str, measures: list[str], flag: str = "is_gap") -> DataFrame:
    """Complete each series' hours and carry the last non-missing value of
    each measure forward within the series; leading NULLs stay NULL."""
    full = complete_hours(df, series, ts, flag)
    return fill_forward(full, series, ts, measures)


def _with_trends(df: DataFrame, series: list[str], ts: str, values: list[str], period: int) -> DataFrame:
    """Add ``c_trend`` for each column: the mean of two windows one row apart,
    the second being the next row's first. Running counts tell whether both are
    full, so the windows, which go over ``period`` rows for each row, only add up."""
    half = period // 2
    order = W.partitionBy(*series).orderBy(ts)
    known = lambda v, end: F.count(v).over(order.rowsBetween(W.unboundedPreceding, end))
    means = df.select("*", *[(F.sum(v).over(order.rowsBetween(-half, half - 1)) / period).alias(f"_{v}_window") for v in values],
                      *[(known(v, half) - known(v, -half - 1) == period + 1).alias(f"_{v}_full") for v in values])
    both = lambda v: (F.col(f"_{v}_window") + F.lead(f"_{v}_window").over(order)) / 2.0
    return means.select(*df.columns, *[F.when(F.col(f"_{v}_full"), both(v)).alias(f"{v}_trend") for v in values])


def decompose_each(df: DataFrame, series: list[str], ts: str, values: list[str], period: int = 24) -> DataFrame:
    """Classical additive decomposition of several columns of hourly rows
    (consecutive hours) with an even ``period``; column ``c`` gains
    ``c_trend`` and ``c_seasonal``.

    trend: mean of the two ``period``-row means over t-p/2..t+p/2-1 and
    t-p/2+1..t+p/2, NULL where a window leaves the series or holds a NULL;
    seasonal: the mean detrended value of the hour of day, centred on zero
    over the hours of day that have one."""
    of_hour, of_series = W.partitionBy(*series, "_hour"), W.partitionBy(*series)
    t = _with_trends(df, series, ts, values, period).withColumn("_hour", F.hour(ts))
    t = t.select("*", F.count(F.lit(1)).over(of_hour).alias("_rows"),
                 *[F.avg(F.col(v) - F.col(f"{v}_trend")).over(of_hour).alias(f"_{v}_mean") for v in values])
    # Every row of an hour of day counts as its share of that hour, so each hour weighs the same.
    shared = lambda c: F.sum(c / F.col("_rows")).over(of_series)
    centre = lambda m: shared(F.col(m)) / F.round(shared(F.when(F.col(m).isNotNull(), 1.0)))
    return t.select(*df.columns, *[f"{v}_trend" for v in values],
                    *[(F.col(f"_{v}_mean") - centre(f"_{v}_mean")).alias(f"{v}_seasonal") for v in values])


def decompose(df: DataFrame, series: list[str], ts: str, value: str, period: int = 24) -> DataFrame:
    """Trend, seasonal, remainder and seasonally adjusted value of one column, as ``decompose_each`` finds them."""
    v = F.col(value)
    return (decompose_each(df, series, ts, [value], period)
            .withColumnsRenamed({f"{value}_trend": "trend", f"{value}_seasonal": "seasonal"})
            .withColumn("remainder", v - F.col("trend") - F.col("seasonal"))
            .withColumn("season_adjust", v - F.col("seasonal")))


def seasonal_offsets(df: DataFrame, series: list[str], ts: str, value: str, period: int = 24) -> DataFrame:
    """Fitted state: the seasonal component of each series per hour of day."""
    t = _with_trends(df, series, ts, [value], period)
    hourly = t.groupBy(*series, F.hour(ts).alias("hour")).agg(F.avg(F.col(value) - F.col(f"{value}_trend")).alias("_mean"))
    return hourly.select(*series, "hour", (F.col("_mean") - F.avg("_mean").over(W.partitionBy(*series))).alias("offset"))
