"""Distribution tables: histograms, densities, box-plot numbers and smooth
trend lines. Each returns the numbers a chart would draw, as a DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tessera.operators.ordered import exact_quantiles


def _grid(spark, points: int) -> DataFrame:
    return spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))


def smooth_linear(df: DataFrame, x: str, y: str, points: int = 80) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` and the standard error of the
    fitted mean, on ``points`` evenly spaced values from min to max of x."""
    d = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    s = d.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
              F.regr_count("y", "x").alias("n"), F.avg("x").alias("mx"), F.regr_sxx("y", "x").alias("sxx"),
              F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
              F.min("x").alias("lo"), F.max("x").alias("hi"))
    g = _grid(df.sparkSession, points).crossJoin(F.broadcast(s))
    gx = F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("point") - 1) / float(points - 1)
    sse = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    se = F.sqrt(F.try_divide(sse, F.col("n") - 2)) * F.sqrt(1.0 / F.col("n") + F.try_divide(F.pow(gx - F.col("mx"), 2), F.col("sxx")))
    return g.select("point", gx.alias("x"), (F.col("a") + F.col("b") * gx).alias("fit"), se.alias("se"))


def smooth_loess(df: DataFrame, x: str, y: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic regression (tricube weights over the nearest ``span``
    share of rows) evaluated on an even grid.

    Rows are first reduced to one row per distinct x (count and sum of y),
    because the weights depend on x alone; the grid is then crossed with
    those distinct values, which is bounded by grid size times distinct x.
    Each point solves its 3 by 3 weighted normal equations in closed form;
    a singular design gives NULL.
    """
    d = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    per_x = d.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    s = per_x.agg(F.sum("c").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    grid = _grid(df.sparkSession, points).crossJoin(F.broadcast(s)).select(
        "point", "n", (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("point") - 1) / float(points - 1)).alias("g"))
    j = grid.crossJoin(per_x).withColumn("dist", F.abs(F.col("x") - F.col("g")))
    w_order = W.partitionBy("point").orderBy("dist").rowsBetween(W.unboundedPreceding, W.currentRow)
    j = j.withColumn("cum", F.sum("c").over(w_order))
    m = F.ceil(F.lit(span) * F.col("n"))
    j = j.withColumn("d", F.min(F.when(F.col("cum") >= m, F.col("dist"))).over(W.partitionBy("point")))
    w = F.when(F.col("d") == 0, F.when(F.col("dist") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.when(F.col("dist") < F.col("d"), F.pow(1 - F.pow(F.col("dist") / F.col("d"), 3), 3)).otherwise(F.lit(0.0)))
    t = F.col("x") - F.col("g")
    j = j.withColumn("w", w)
    sums = j.groupBy("point", "g").agg(
        *[F.sum(F.col("w") * F.col("c") * F.pow(t, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.col("sy") * F.pow(t, k)).alias(f"t{k}") for k in range(3)])
    s0, s1, s2, s3, s4 = [F.col(f"s{k}") for k in range(5)]
    t0, t1, t2 = [F.col(f"t{k}") for k in range(3)]

    def det3(a, b, c, d_, e, f, g_, h, i):
        return a * (e * i - f * h) - b * (d_ * i - f * g_) + c * (d_ * h - e * g_)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    det0 = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    scale = F.abs(s0 * s2 * s4) + F.abs(s1 * s1 * s4) + F.abs(s2 * s2 * s2)
    fit = F.when(F.abs(det) > F.lit(1e-10) * scale, det0 / det)
    return sums.select("point", F.col("g").alias("x"), fit.alias("fit"))


def histogram_shared_edges(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over the global range, counted per group. Bin k covers
    [lower, upper); the maximum falls in the last bin. When all values are
    equal there is one bin with lower = upper."""
    d = df.filter(F.col(value).isNotNull())
    r = d.agg(F.min(value).cast("double").alias("mn"), F.max(value).cast("double").alias("mx"))
    w = (F.col("mx") - F.col("mn")) / bins
    j = d.crossJoin(F.broadcast(r))
    b = F.when(F.col("mx") == F.col("mn"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("mn")) / w) + 1, F.lit(bins))).cast("int")
    counted = j.withColumn("bin", b).groupBy(by, "bin", "mn", "mx").agg(F.count(F.lit(1)).alias("n"))
    lower = F.when(F.col("mx") == F.col("mn"), F.col("mn")).otherwise(F.col("mn") + (F.col("bin") - 1) * w)
    upper = F.when(F.col("mx") == F.col("mn"), F.col("mx")).otherwise(F.col("mn") + F.col("bin") * w)
    return counted.select(by, "bin", lower.alias("lower"), upper.alias("upper"), "n")


def frequency_polygon(df: DataFrame, group: str, binned: str) -> DataFrame:
    """Share of each group's rows per unit bin, every bin from 0 to the
    largest bin included (empty bins count 0)."""
    counts = df.groupBy(group, binned).agg(F.count(F.lit(1)).alias("n"))
    top = df.agg(F.max(binned).alias("_mx"))
    bins = top.select(F.explode(F.sequence(F.lit(0), F.col("_mx").cast("int"))).alias(binned))
    groups = df.select(group).distinct()
    frame = groups.crossJoin(F.broadcast(bins))
    full = frame.join(counts, [group, binned], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return full.withColumn("density", F.col("n") / F.sum("n").over(W.partitionBy(group)))


def boxplot_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group."""
    d = df.filter(F.col(value).isNotNull())
    q = exact_quantiles(d, [by], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = d.join(q, by)
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    g = j.groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(v >= lo_f, v)).cast("double").alias("whisker_low"),
        F.max(F.when(v <= hi_f, v)).cast("double").alias("whisker_high"),
        F.count_if((v < lo_f) | (v > hi_f)).alias("n_outliers"))
    return g.select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def kernel_density(df: DataFrame, by: str, value: str, points: int = 512, cut: float = 3.0,
                   reach: float = 8.0) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced values
    from min - cut h to max + cut h, with Silverman's bandwidth
    h = 0.9 min(sd, IQR / 1.34) n^(-1/5) (sd when the IQR is 0).

    Values are counted per distinct value, and each distinct value adds its
    kernel only to grid points within ``reach`` bandwidths (the rest is below
    1e-13 of the peak), so the work is distinct values times nearby points.
    Groups with fewer than 2 rows or no spread are left out.
    """
    d = df.filter(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("v"))
    mom = d.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                            F.min("v").alias("mn"), F.max("v").alias("mx"))
    q = exact_quantiles(d, [by], "v", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    par = (mom.join(q, by).filter((F.col("n") >= 2) & (F.col("sd") > 0))
           .withColumn("h", 0.9 * spread * F.pow(F.col("n"), -0.2))
           .withColumn("start", F.col("mn") - cut * F.col("h"))
           .withColumn("step", (F.col("mx") - F.col("mn") + 2 * cut * F.col("h")) / (points - 1))
           .select(by, "n", "h", "start", "step"))
    counts = d.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c")).join(par, by)
    j_lo = F.greatest(F.ceil((F.col("v") - reach * F.col("h") - F.col("start")) / F.col("step")), F.lit(0))
    j_hi = F.least(F.floor((F.col("v") + reach * F.col("h") - F.col("start")) / F.col("step")), F.lit(points - 1))
    near = counts.select(by, "v", "c", "n", "h", "start", "step",
                         F.explode(F.sequence(j_lo.cast("int"), j_hi.cast("int"))).alias("j"))
    gx = F.col("start") + F.col("j") * F.col("step")
    z = (gx - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = near.groupBy(by, "j").agg((F.sum(kern) / F.first(F.col("n") * F.col("h"))).alias("density"))
    frame = par.select(by, "start", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    return frame.join(dens, [by, "j"], "left").select(
        by, (F.col("j") + 1).cast("int").alias("point"), (F.col("start") + F.col("j") * F.col("step")).alias("x"),
        F.coalesce("density", F.lit(0.0)).alias("density"))
