import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tessera.operators import resampling as Rs
from tessera.operators import udfs as U
from tessera.operators.frames import sample_n, seeded_uniform
from tessera.operators.ordered import average_rank, exact_quantiles, prefix_counts
from tessera.operators.stats import rankings, spearman_pairs


def test_ranks_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, size=3000).astype(float)
    grp = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame(pd.DataFrame({"g": grp, "v": vals, "i": np.arange(3000)})).repartition(5)
    r = average_rank(df, ["g"], "v").toPandas()
    for g, part in r.groupby("g"):
        assert np.allclose(part.sort_values("i")["rank"].values,
                           pd.Series(part.sort_values("i")["v"].values).rank(method="average").values)
    q = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"]).toPandas()
    for _, row in q.iterrows():
        x = vals[grp == row.g]
        assert np.allclose([row.a, row.b, row.c], np.percentile(x, [10, 50, 90]))


def test_prefix_counts_global(spark):
    df = spark.createDataFrame([(float(v), 1) for v in range(100)], "o double, w int")
    out = {r.o: r.before for r in prefix_counts(df, [], "o", "w").collect()}
    assert all(out[float(v)] == v for v in range(100))


def test_udf_hooks_and_repeated_holdouts(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0)], "g int, x double")
    double = U.vectorised(lambda s: s * 2, "double")
    assert [r.y for r in df.select(double("x").alias("y")).orderBy("y").collect()] == [2.0, 6.0, 10.0]
    centred = U.per_group(df, ["g"], lambda p: p.assign(x=p.x - p.x.mean()), "g int, x double")
    assert sorted(r.x for r in centred.collect()) == [-1.0, 0.0, 1.0]
    mean = U.group_reduce(lambda s: float(s.mean()))
    assert {r.g: r.m for r in df.groupBy("g").agg(mean("x").alias("m")).collect()} == {1: 2.0, 2: 5.0}
    reps = Rs.shuffle_splits(spark.range(1000).withColumnRenamed("id", "k"), "k", [1, 2], 0.8)
    shares = {r.split: r.s for r in reps.groupBy("split").agg(F.avg(F.col("is_train").cast("double")).alias("s")).collect()}
    assert set(shares) == {0, 1} and all(0.7 < v < 0.9 for v in shares.values())


def test_two_way_anova_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.choice(["f", "m"], 400)
    b = rng.choice([1, 2, 3], 400, p=[0.2, 0.3, 0.5])
    y = 30 + 5 * (a == "m") + 3 * b + rng.normal(0, 4, 400)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "y": y}))
    from tessera.operators.stats import anova_two_way
    got = {r.term: r for r in anova_two_way(df, "y", "a", "b").collect()}

    def rss(X):
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        return ((y - X @ beta) ** 2).sum()

    one = np.ones((400, 1)); A = (a == "m").astype(float)[:, None]
    B = np.column_stack([(b == 2), (b == 3)]).astype(float)
    AB = A * B
    r0, r1, r2, r3 = rss(one), rss(np.hstack([one, A])), rss(np.hstack([one, A, B])), rss(np.hstack([one, A, B, AB]))
    assert math.isclose(got["a"].sum_sq, r0 - r1, rel_tol=1e-8)
    assert math.isclose(got["b"].sum_sq, r1 - r2, rel_tol=1e-8)
    assert math.isclose(got["a:b"].sum_sq, r2 - r3, rel_tol=1e-6)
    assert math.isclose(got["Residuals"].sum_sq, r3, rel_tol=1e-8) and got["Residuals"].df == 394
    assert got["a"].p_value < 1e-6 and got["a:b"].df == 2


def test_stratified_split_counts_missing_strata(spark):
    rows = [(i, None if i % 3 == 0 else "a") for i in range(90)]
    out = Rs.split_stratified(spark.createDataFrame(rows, "id long, s string"), "id", "s", 1, 0.5)
    assert {(r.s, r.n) for r in out.filter("is_train").groupBy("s").agg(F.count("id").alias("n")).collect()} == {
        (None, 15), ("a", 30)}


def test_rank_correlation_ranks_columns_without_gaps_once(spark):
    rows = [(1, 9, None), (2, 7, 1), (3, 8, 1), (4, 1, 5), (4, 1, 4)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    pairs = [("a", "b"), ("a", "c"), ("b", "c")]
    chosen = rankings(df, pairs)
    assert len(set(chosen.values())) == 5 and {n for _, _, n in chosen.values()} == {5, 4}
    expected = df.toPandas().corr("spearman")
    for r in spearman_pairs(df, pairs).collect():
        assert abs(r.r - expected.loc[r.x, r.y]) < 1e-12


def test_sample_is_the_smallest_hashes(spark):
    df = spark.range(30000)
    every = [r.id for r in df.orderBy(seeded_uniform(5, "id"), "id").collect()]
    for n in (0, 1, 700, 40000):
        assert sorted(r.id for r in sample_n(df, n, 5, "id").collect()) == sorted(every[:n])


def test_latest_row_per_key_moves_each_column_once(spark):
    from tessera.operators.ingest import latest_per_key
    rows = spark.createDataFrame([(1, 5, None), (1, 7, "a"), (1, 7, "b"), (1, None, "z"), (None, None, None), (None, 2, None)],
                                 "k int, t int, v string")
    latest = latest_per_key(rows, ["k"], "t")
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 7, "b"), (None, 2, None)]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("struct(") == 1
