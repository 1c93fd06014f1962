"""Statistical tests and regressions reduced to sufficient statistics.

Spark reduces rows to sums, counts and moments in one aggregate; the tests
are then column arithmetic on the (small) result, with p-values from the
JVM's special functions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import distributions as D
from tessera.functions.numeric import safe_div
from tessera.operators.ordered import average_rank, prefix_counts
from tessera.operators.reshape import unpivot


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def welch_t(df: DataFrame, value: str, group: Column) -> DataFrame:
    """Two-sample t test with unequal variances. ``group`` is a boolean
    column: true is sample 1, false sample 2."""
    g = _c(group)
    v = F.col(value)
    s = df.agg(
        F.count(F.when(g, v)).alias("n1"), F.avg(F.when(g, v)).alias("mean_1"),
        F.var_samp(F.when(g, v)).alias("v1"),
        F.count(F.when(~g, v)).alias("n2"), F.avg(F.when(~g, v)).alias("mean_2"),
        F.var_samp(F.when(~g, v)).alias("v2"))
    se2 = F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2")
    t = F.try_divide(F.col("mean_1") - F.col("mean_2"), F.sqrt(se2))
    dof = F.try_divide(se2 * se2, F.pow(F.col("v1") / F.col("n1"), 2) / (F.col("n1") - 1)
                       + F.pow(F.col("v2") / F.col("n2"), 2) / (F.col("n2") - 1))
    out = s.select("mean_1", "mean_2", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", D.t_two_sided_p(F.col("t"), F.col("df")))


def anova_one_way(df: DataFrame, value: str, group: str, term: str | None = None) -> DataFrame:
    """One-way ANOVA table: the factor row and the Residuals row.

    Group moments come from one grouped aggregate; the sums of squares from
    a second, tiny aggregate over the groups.
    """
    term = term or group
    g = df.groupBy(group).agg(F.count(value).alias("n"), F.sum(value).alias("s"),
                              F.sum(F.col(value) * F.col(value)).alias("ss")).filter(F.col("n") > 0)
    tot = g.agg(F.sum("n").alias("N"), F.sum("s").alias("S"), F.count(F.lit(1)).alias("k"),
                F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between_raw"), F.sum("ss").alias("SS"))
    between = F.col("between_raw") - F.col("S") * F.col("S") / F.col("N")
    within = F.col("SS") - F.col("between_raw")
    base = tot.select((F.col("k") - 1).cast("long").alias("df_b"), between.alias("ss_b"),
                      (F.col("N") - F.col("k")).cast("long").alias("df_w"), within.alias("ss_w"))
    base = base.withColumn("ms_b", F.try_divide("ss_b", "df_b")).withColumn("ms_w", F.try_divide("ss_w", "df_w"))
    base = base.withColumn("f", F.try_divide("ms_b", "ms_w"))
    base = base.withColumn("p", D.f_upper_p(F.col("f"), F.col("df_b").cast("double"), F.col("df_w").cast("double")))
    rows = F.array(
        F.struct(F.lit(term).alias("term"), F.col("df_b").alias("df"), F.col("ss_b").alias("sum_sq"),
                 F.col("ms_b").alias("mean_sq"), F.col("f").alias("f_value"), F.col("p").alias("p_value")),
        F.struct(F.lit("Residuals").alias("term"), F.col("df_w").alias("df"), F.col("ss_w").alias("sum_sq"),
                 F.col("ms_w").alias("mean_sq"), F.lit(None).cast("double").alias("f_value"),
                 F.lit(None).cast("double").alias("p_value")))
    return base.select(F.inline(rows))


def chi_square_2x2(df: DataFrame, a: Column, b: Column, yates: bool = True) -> DataFrame:
    """Pearson chi-square test of independence of two boolean columns, with
    Yates' continuity correction. NULL statistic when a margin is zero."""
    A, B = _c(a), _c(b)
    cells = df.agg(*[F.count_if((A == F.lit(i)) & (B == F.lit(j))).alias(f"o{int(i)}{int(j)}")
                     for i in (False, True) for j in (False, True)])
    n = F.col("o00") + F.col("o01") + F.col("o10") + F.col("o11")
    r = {0: F.col("o00") + F.col("o01"), 1: F.col("o10") + F.col("o11")}
    c = {0: F.col("o00") + F.col("o10"), 1: F.col("o01") + F.col("o11")}
    stat = F.lit(0.0)
    for i in (0, 1):
        for j in (0, 1):
            e = r[i] * c[j] / n
            d = F.abs(F.col(f"o{i}{j}") - e)
            corr = F.least(F.lit(0.5), d) if yates else F.lit(0.0)
            stat = stat + F.pow(d - corr, 2) / e
    zero = (r[0] == 0) | (r[1] == 0) | (c[0] == 0) | (c[1] == 0)
    out = cells.select(F.when(~zero, stat).alias("statistic"), F.lit(1).alias("df"))
    return out.withColumn("p_value", D.chi_square_upper_p(F.col("statistic"), F.col("df").cast("double")))


def simple_ols_by_group(df: DataFrame, by: list[str], y: str, x: str, min_n: int = 3) -> DataFrame:
    """Per group: slope of ``y`` on ``x`` with intercept, its standard error,
    two-sided p-value (n - 2 df) and a 95% normal band; groups with fewer than
    ``min_n`` rows or constant ``x`` are dropped."""
    g = df.groupBy(*by).agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("estimate"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    g = g.filter((F.col("n") >= min_n) & (F.col("sxx") > 0))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.sqrt(sse / (F.col("n") - 2) / F.col("sxx"))
    g = g.withColumn("std_error", se)
    g = g.withColumn("p_value", D.t_two_sided_p(F.try_divide(F.col("estimate"), F.col("std_error")),
                                                (F.col("n") - 2).cast("double")))
    g = g.withColumn("p_value", F.when(F.col("std_error") == 0, F.lit(0.0)).otherwise(F.col("p_value")))
    return (g.withColumn("conf_low", F.col("estimate") - 1.96 * F.col("std_error"))
            .withColumn("conf_high", F.col("estimate") + 1.96 * F.col("std_error"))
            .drop("sxx", "syy", "sxy"))


def slope_when(y: str, x: str, cond: Column) -> list[Column]:
    """Aggregates giving the OLS slope of y on x over rows meeting ``cond``."""
    yy = F.when(cond, F.col(y))
    xx = F.when(cond, F.col(x))
    return [F.regr_slope(yy, xx), F.regr_count(yy, xx), F.regr_sxx(yy, xx)]


def summed_arrays(parts: DataFrame, col: str, size: int) -> np.ndarray:
    """Sum of equally long arrays, added up by position in Spark."""
    sums = parts.select(F.posexplode(col).alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(size)
    for row in sums:
        total[row["at"]] = row["v"]
    return total


def pairwise_moments(df: DataFrame, cols: list[str], centred: bool = False):
    """Pairwise-complete moments of every column pair in one pass.

    Each partition reduces its rows with NumPy to k-by-k matrices (counts of
    rows where both are non-null, sums of x over those rows, sums of x^2 and
    of x*y), after shifting each column by a rough centre from a first cheap
    aggregate for numerical stability, unless they are ``centred``; Spark sums
    the partitions' matrices, so one small set reaches the driver.
    """
    import pandas as pd
    k = len(cols)
    centre = np.zeros(k)
    if not centred:
        centre_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)]).first()
        centre = np.array([centre_row[f"c{i}"] if centre_row[f"c{i}"] is not None else 0.0 for i in range(k)])
    names = [f"c{i}" for i in range(k)]
    src = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def part(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k)); sxy = np.zeros((k, k))
        for b in batches:
            if len(b) == 0:
                continue
            X = b[names].to_numpy(dtype=float, na_value=np.nan) - centre
            M = ~np.isnan(X)
            X0 = np.where(M, X, 0.0)
            Mf = M.astype(float)
            n += Mf.T @ Mf
            sx += X0.T @ Mf
            sxx += (X0 * X0).T @ Mf
            sxy += X0.T @ X0
        yield pd.DataFrame({"m": [np.concatenate([n.ravel(), sx.ravel(), sxx.ravel(), sxy.ravel()]).tolist()]})

    tot = summed_arrays(src.mapInPandas(part, "m array<double>"), "m", 4 * k * k)
    n, sx, sxx, sxy = [tot[i * k * k:(i + 1) * k * k].reshape(k, k) for i in range(4)]
    return n, sx, sxx, sxy


def pearson_pairs(df: DataFrame, pairs: list[tuple[str, str]], centred: bool = False) -> DataFrame:
    """Pearson r and n of each pair over its pairwise-complete rows. r is
    NULL when n < 2 or a side is constant over those rows."""
    cols = sorted({c for p in pairs for c in p})
    idx = {c: i for i, c in enumerate(cols)}
    n, sx, sxx, sxy = pairwise_moments(df, cols, centred)
    out = []
    for x, y in pairs:
        i, j = idx[x], idx[y]
        m = n[i, j]
        r = None
        if m >= 2:
            vx = sxx[i, j] - sx[i, j] ** 2 / m
            vy = sxx[j, i] - sx[j, i] ** 2 / m
            cxy = sxy[i, j] - sx[i, j] * sx[j, i] / m
            scale_x = sxx[i, j] if sxx[i, j] > 0 else 1.0
            scale_y = sxx[j, i] if sxx[j, i] > 0 else 1.0
            if vx > 1e-12 * scale_x and vy > 1e-12 * scale_y:
                r = float(np.clip(cxy / np.sqrt(vx * vy), -1.0, 1.0))
        out.append((x, y, int(m), r))
    return df.sparkSession.createDataFrame(out, "x string, y string, n bigint, r double")


def rankings(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], tuple[str, str, int]]:
    """For both sides of every pair: the column to rank, the one whose missing
    rows to leave out, and the number of rows ranked. Pairs that are complete
    in the same rows share their rankings, so a column without gaps is ranked
    once for all others without."""
    cols = sorted({c for p in pairs for c in p})
    present = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in cols]))
    held = df.groupBy(present.alias("cols")).count().collect()
    first: dict[tuple, tuple[str, str, int]] = {}
    chosen = {}
    for x, y in pairs:
        rows = tuple(i for i, r in enumerate(held) if x in r["cols"] and y in r["cols"])
        for a, b in ((x, y), (y, x)):
            chosen[a, b] = first.setdefault((a, rows), (a, b, sum(held[i]["count"] for i in rows)))
    return chosen


def spearman_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rank correlation r and n of each pair over its pairwise-complete rows,
    ties sharing their mean rank. r is NULL when n < 2 or a side is constant."""
    chosen = rankings(df, pairs)
    number = {ranking: i for i, ranking in enumerate(dict.fromkeys(chosen.values()))}
    values = [F.struct(F.lit(i).alias("ranking"), F.when(F.col(b).isNotNull(), F.col(a).cast("double")).alias("value"))
              for (a, b, _), i in number.items()]
    long = df.withColumn("_row", F.monotonically_increasing_id()).select("_row", F.explode(F.array(*values)).alias("v"))
    ranked = average_rank(long.select("_row", "v.*").filter(F.col("value").isNotNull()), ["ranking"], "value")
    wide = ranked.groupBy("_row").agg(*[
        F.max(F.when(F.col("ranking") == i, F.col("rank") - (m + 1) / 2)).alias(str(i)) for (_, _, m), i in number.items()])
    ranks = [(str(number[chosen[x, y]]), str(number[chosen[y, x]])) for x, y in pairs]
    found = pearson_pairs(wide, ranks, centred=True).toDF("rx", "ry", "n", "r")
    names = df.sparkSession.createDataFrame([(*p, *r) for p, r in zip(pairs, ranks)], "x string, y string, rx string, ry string")
    return names.join(found, ["rx", "ry"]).select("x", "y", "n", "r")


def corr_with_target(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Each feature's Pearson correlation with one target column."""
    return pearson_pairs(df, [(f, target) for f in features]).select(
        F.col("x").alias("feature"), "n", F.col("r").alias("corr"))


def entropy_of_counts(counts: Column, total: Column) -> Column:
    p = counts / total
    return -p * F.log(p)


def theil_u(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Uncertainty coefficient (H(y) - H(y | x)) / H(y) per feature, NULL
    levels counting as their own level. One unpivot and two aggregates."""
    long = df.select(F.col(target).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"),
                 F.col(c).isNull().alias("is_null")) for c in features])).alias("kv")).select(
        "_y", "kv.*")
    joint = long.groupBy("feature", "level", "is_null", "_y").agg(F.count(F.lit(1)).alias("nxy"))
    from pyspark.sql import Window as W
    wx = W.partitionBy("feature", "level", "is_null")
    wf = W.partitionBy("feature")
    joint = joint.withColumn("nx", F.sum("nxy").over(wx)).withColumn("N", F.sum("nxy").over(wf))
    # H(y | x) = -sum p(x, y) ln(p(x, y) / p(x))
    cond = joint.groupBy("feature").agg(
        F.sum(-(F.col("nxy") / F.col("N")) * F.log(F.col("nxy") / F.col("nx"))).alias("h_cond"))
    hy_tab = df.groupBy(target).agg(F.count(F.lit(1)).alias("ny"))
    hy = hy_tab.agg(F.sum(F.col("ny") * F.log("ny")).alias("a"), F.sum("ny").alias("N")).select(
        (F.log("N") - F.col("a") / F.col("N")).alias("h_y"))
    return cond.crossJoin(hy).select(
        "feature", F.when(F.col("h_y") > 1e-15, (F.col("h_y") - F.col("h_cond")) / F.col("h_y")).alias("theil_u"))


def auc_by_feature(df: DataFrame, features: list[str], label: str, positive=1) -> DataFrame:
    """ROC AUC of each numeric feature alone: the probability that a random
    positive row's value exceeds a random negative row's, ties counting one
    half. Uses class counts per distinct value and a scalable running count
    of negatives below each value (``prefix_counts``)."""
    from tessera.operators.ordered import average_rank, prefix_counts
    long = df.select(F.col(label), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])).alias("kv")
    ).select("kv.feature", "kv.v", label).filter(F.col("v").isNotNull())
    per_value = long.groupBy("feature", "v").agg(
        F.count_if(F.col(label) == F.lit(positive)).alias("pos"),
        F.count_if(F.col(label) != F.lit(positive)).alias("neg"))
    with_below = prefix_counts(per_value, ["feature"], "v", "neg", out="neg_below")
    return with_below.groupBy("feature").agg(
        (F.sum("pos") + F.sum("neg")).alias("n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u")).withColumn(
        "auc", F.try_divide(F.col("_u"), (F.col("n_pos") * F.col("n_neg")).cast("double"))).drop("_u")


def normal_p(z: Column) -> Column:
    return D.normal_two_sided_p(z)


SQRT2 = math.sqrt(2.0)


def anova_two_way(df: DataFrame, value: str, a: str, b: str) -> DataFrame:
    """Sequential (type I) ANOVA of ``value`` on factors a, b and their
    interaction, in that order.

    Rows reduce to per-cell counts, sums and sums of squares in one grouped
    aggregate; the cell table (levels of a times levels of b) is small, and
    the nested weighted fits on cell means give each term's sum of squares.
    """
    cells = (df.filter(F.col(value).isNotNull()).groupBy(a, b)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"), F.sum(F.col(value) ** 2).alias("ss"))
             .collect())
    n = np.array([c["n"] for c in cells], float)
    mean = np.array([c["s"] for c in cells]) / n
    la = sorted({c[a] for c in cells}, key=str)
    lb = sorted({c[b] for c in cells}, key=str)
    A = np.array([[float(c[a] == lv) for lv in la[1:]] for c in cells]).reshape(len(cells), -1)
    B = np.array([[float(c[b] == lv) for lv in lb[1:]] for c in cells]).reshape(len(cells), -1)
    one = np.ones((len(cells), 1))
    total_n = n.sum()
    grand = (n * mean).sum() / total_n

    def fitted_ss(X):
        w = np.sqrt(n)
        beta, *_ = np.linalg.lstsq(X * w[:, None], mean * w, rcond=None)
        fit = X @ beta
        rank = np.linalg.matrix_rank(X * w[:, None])
        return float((n * (fit - grand) ** 2).sum()), int(rank)

    ss_a, r_a = fitted_ss(np.hstack([one, A]))
    ss_ab, r_ab = fitted_ss(np.hstack([one, A, B]))
    ss_cells, r_cells = float((n * (mean - grand) ** 2).sum()), len(cells)
    within = float(sum(c["ss"] for c in cells) - (n * mean ** 2).sum())
    rows = [(a, r_a - 1, ss_a), (b, r_ab - r_a, ss_ab - ss_a), (f"{a}:{b}", r_cells - r_ab, ss_cells - ss_ab),
            ("Residuals", int(total_n) - r_cells, within)]
    spark = df.sparkSession
    t = spark.createDataFrame([(nm, int(d), float(s)) for nm, d, s in rows], "term string, df bigint, sum_sq double")
    t = t.withColumn("mean_sq", F.try_divide(F.col("sum_sq"), F.col("df").cast("double")))
    res_ms = within / (int(total_n) - r_cells) if int(total_n) > r_cells else None
    f = F.when(F.col("term") != "Residuals", F.try_divide(F.col("mean_sq"), F.lit(res_ms)))
    t = t.withColumn("f_value", f)
    return t.withColumn("p_value", F.when(F.col("term") != "Residuals", D.f_upper_p(
        F.col("f_value"), F.col("df").cast("double"), F.lit(float(int(total_n) - r_cells)))))


def distribution_shift(df: DataFrame, columns: list[str], side: str, a: str, b: str) -> DataFrame:
    """Compare the values of each column between the rows of side ``a`` and side ``b``.

    Returns one row per column: the share of NULLs and the mean on both sides
    (``missing_a``, ``mean_a`` and so on, with the names of the sides) and
    ``distance``, the two-sample Kolmogorov-Smirnov statistic. Numbers that a
    side has no rows or values for are NULL.

    Rows are counted per distinct value first. The gap between the two
    distribution functions is then a running sum of whole numbers, so it is
    exact however the values are split among tasks.
    """
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    counts = unpivot(df.select(side, *columns), [side], columns, "column", "value").groupBy("column", "value").agg(
        *[F.count_if(F.col(side) == s).alias(f"n_{s}") for s in (a, b)])
    known = lambda s: F.sum(F.when(F.col("value").isNotNull(), F.col(f"n_{s}")))
    totals = counts.groupBy("column").agg(
        *[known(s).alias(f"known_{s}") for s in (a, b)],
        *[safe_div(F.sum(F.when(F.col("value").isNull(), F.col(f"n_{s}")).otherwise(0)), F.sum(f"n_{s}")).alias(f"missing_{s}") for s in (a, b)],
        *[safe_div(F.sum(F.col("value") * F.col(f"n_{s}")), known(s)).alias(f"mean_{s}") for s in (a, b)])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    weighed = counts.filter("value IS NOT NULL").join(totals, "column").select(
        "column", "value", (whole(f"n_{a}") * whole(f"known_{b}") - whole(f"n_{b}") * whole(f"known_{a}")).alias("step"))
    gaps = prefix_counts(weighed, ["column"], "value", "step").groupBy("column").agg(
        F.max(F.abs(F.col("before") + F.col("step"))).cast("double").alias("gap"))
    return names.join(totals, "column", "left").join(gaps, "column", "left").select(
        "column", f"missing_{a}", f"missing_{b}", f"mean_{a}", f"mean_{b}",
        safe_div(F.col("gap"), F.col(f"known_{a}").cast("double") * F.col(f"known_{b}")).alias("distance"))
