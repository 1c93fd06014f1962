"""Column profiles: types, missing values, cardinality and numeric summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.frames import NUMERIC_TYPES
from tessera.operators.ordered import exact_quantiles
from tessera.operators.reshape import unpivot


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL count and share per column, in one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("n_missing"),
                        (F.col(f"`{c}`") / F.col("_rows")).alias("share_missing")) for c in df.columns]
    return row.select(F.inline(F.array(*structs)))


def exact_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-null count and NULL count of every column."""
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}"), F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("n_distinct"), F.col(f"m{i}").alias("n_missing"))
               for i, c in enumerate(df.columns)]
    return row.select(F.inline(F.array(*structs)))


def approx_cardinality(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct non-null count per column (HyperLogLog++ with
    relative standard deviation ``rsd``). Columns estimated under
    ``exact_below`` values are recounted exactly, which is cheap for them."""
    # Long form keeps one sketch per column as a grouped aggregate, which is
    # far cheaper than one very wide row of sketches. The text form of a
    # value is distinct exactly when the stored value is.
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("v")) for c in df.columns
    ])).alias("kv")).select("kv.*")
    rows = long.groupBy("column").agg(F.approx_count_distinct("v", rsd).alias("a")).collect()
    estimates = {c: 0 for c in df.columns}
    estimates.update({r["column"]: r["a"] for r in rows})
    small = [c for c, v in estimates.items() if v < exact_below]
    if small:
        # The sets are bounded by ``exact_below`` values each, so collecting
        # them is cheap and avoids expanding rows once per distinct aggregate.
        exact = df.agg(*[F.size(F.collect_set(F.col(f"`{c}`"))).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            estimates[c] = exact[f"e{i}"]
    spark = df.sparkSession
    return spark.createDataFrame([(c, int(v)) for c, v in estimates.items()], "column string, approx_distinct bigint")


def value_range(df: DataFrame, cols: list[str]) -> DataFrame:
    """Minimum and maximum per column, as a table."""
    row = df.agg(*[F.min(c).cast("double").alias(f"mn{i}") for i, c in enumerate(cols)],
                 *[F.max(c).cast("double").alias(f"mx{i}") for i, c in enumerate(cols)])
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("term"), F.col(f"mn{i}").alias("min"),
                                                  F.col(f"mx{i}").alias("max")) for i, c in enumerate(cols)])))


PROFILE_SCHEMA = ("column string, type string, n_missing bigint, complete_rate double, n_unique bigint, "
                  "mean double, sd double, p0 double, p25 double, p50 double, p75 double, p100 double, "
                  "min_length int, max_length int")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark type, missing count, completeness, distinct
    count; mean, sample sd and quartiles for numbers; text lengths for
    strings; the date range (days since 1970-01-01) for dates.

    Counts and moments come from one wide aggregate; the quartiles of all
    numeric columns from one long-format exact-quantile pass.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    dates = [f.name for f in fields if isinstance(f.dataType, T.DateType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"m{i}"), F.count_distinct(c).alias(f"u{i}")]
        if f.name in numeric:
            aggs += [F.avg(c.cast("double")).alias(f"mean{i}"), F.stddev_samp(c.cast("double")).alias(f"sd{i}")]
        if f.name in strings:
            aggs += [F.min(F.length(c)).alias(f"minl{i}"), F.max(F.length(c)).alias(f"maxl{i}")]
        if f.name in dates:
            aggs += [F.min(F.unix_date(c)).cast("double").alias(f"d0{i}"),
                     F.max(F.unix_date(c)).cast("double").alias(f"d1{i}")]
    wide = df.agg(*aggs)
    quart = None
    if numeric:
        long = unpivot(df, [], numeric, "column", "value")
        quart = exact_quantiles(long, ["column"], "value", [0.0, 0.25, 0.5, 0.75, 1.0],
                                ["p0", "p25", "p50", "p75", "p100"])
    nul = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        is_num, is_str, is_date = f.name in numeric, f.name in strings, f.name in dates
        structs.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"m{i}").alias("n_missing"), (1 - F.col(f"m{i}") / F.col("_rows")).alias("complete_rate"),
            F.col(f"u{i}").alias("n_unique"),
            (F.col(f"mean{i}") if is_num else nul).alias("mean"), (F.col(f"sd{i}") if is_num else nul).alias("sd"),
            (F.col(f"d0{i}") if is_date else nul).alias("d0"), (F.col(f"d1{i}") if is_date else nul).alias("d1"),
            (F.col(f"minl{i}") if is_str else F.lit(None).cast("int")).alias("min_length"),
            (F.col(f"maxl{i}") if is_str else F.lit(None).cast("int")).alias("max_length")))
    rows = wide.select(F.inline(F.array(*structs)))
    if quart is not None:
        rows = rows.join(F.broadcast(quart), "column", "left")
    else:
        for q in ("p0", "p25", "p50", "p75", "p100"):
            rows = rows.withColumn(q, nul)
    return rows.select("column", "type", "n_missing", "complete_rate", "n_unique", "mean", "sd",
                       F.coalesce("p0", "d0").alias("p0"), "p25", "p50", "p75",
                       F.coalesce("p100", "d1").alias("p100"), "min_length", "max_length")
