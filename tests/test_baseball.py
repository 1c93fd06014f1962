import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import baseball as B
from tests.compare import assert_same, duck

ORACLE = [
    (B.park_dims_long, B.PARK_DIMS_LONG_SQL),
    (B.home_run_rate_by_park_bearing, B.HOME_RUN_RATE_BY_PARK_BEARING_SQL),
    (B.lefty_slope_contrast, B.LEFTY_SLOPE_CONTRAST_SQL),
    (B.launch_grid_home_run_rate, B.LAUNCH_GRID_HOME_RUN_RATE_SQL),
    (B.batted_ball_missing_patterns, B.BATTED_BALL_MISSING_PATTERNS_SQL),
    (B.pitcher_name_conflicts, B.PITCHER_NAME_CONFLICTS_SQL),
    (B.pitch_bb_type_crosstab, B.PITCH_BB_TYPE_CROSSTAB_SQL),
    (B.batted_ball_repeats, B.BATTED_BALL_REPEATS_SQL),
    (B.launch_missing_vs_home_run, B.LAUNCH_MISSING_VS_HOME_RUN_SQL),
    (B.batted_ball_ingest, B.BATTED_BALL_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def _labelled(root):
    return duck(root, "SELECT DISTINCT ON (bip_id) * FROM batted_balls WHERE is_home_run IS NOT NULL")


def test_chi_square_matches_numpy(spark, root):
    out = B.launch_missing_chi_square(spark, root).first()
    cols, rows = _labelled(root)
    i, j = cols.index("launch_speed"), cols.index("is_home_run")
    obs = np.zeros((2, 2))
    for r in rows:
        obs[int(r[i] is None), int(r[j] == 1)] += 1
    e = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    d = np.abs(obs - e)
    stat = (((d - np.minimum(0.5, d)) ** 2) / e).sum()
    assert math.isclose(out.statistic, stat, rel_tol=1e-9)
    # chi-square with 1 df: upper tail is erfc(sqrt(x / 2))
    assert math.isclose(out.p_value, math.erfc(math.sqrt(stat / 2)), rel_tol=1e-6, abs_tol=1e-12)


def test_welch_t_matches_numpy(spark, root):
    out = B.plate_z_welch_t(spark, root).first()
    cols, rows = _labelled(root)
    z, h = cols.index("plate_z"), cols.index("is_home_run")
    a = np.array([r[z] for r in rows if r[h] == 1 and r[z] is not None])
    b = np.array([r[z] for r in rows if r[h] == 0 and r[z] is not None])
    se2 = a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(se2)
    assert math.isclose(out.t, t, rel_tol=1e-9)
    assert 0 <= out.p_value <= 1


def test_anova_and_interval(spark, root):
    rows = {r.term: r for r in B.cover_anova(spark, root).collect()}
    assert set(rows) == {"Cover", "Residuals"}
    assert rows["Cover"].df == 2 and 0 <= rows["Cover"].p_value <= 1
    assert rows["Residuals"].f_value is None
    for r in B.pitch_home_run_interval(spark, root).collect():
        assert 0 <= r.lo <= r.rate <= r.hi <= 1


def test_jeffreys_bounds_hit_their_tail_probabilities(spark):
    from tessera.functions.distributions import beta_quantile, regularized_beta
    df = spark.createDataFrame([(3.5, 20.5), (0.5, 100.5), (50.5, 50.5)], "a double, b double")
    q = df.select("a", "b", beta_quantile(F.lit(0.025), F.col("a"), F.col("b")).alias("lo"))
    for r in q.select(regularized_beta(F.col("lo"), F.col("a"), F.col("b")).alias("p")).collect():
        assert abs(r.p - 0.025) < 1e-9


def test_logit_summary_has_all_terms(spark, root):
    rows = {r.term: r for r in B.home_run_logit_summary(spark, root).collect()}
    assert set(rows) == {"(Intercept)", "launch_speed", "launch_angle", "is_batter_lefty"}
    assert rows["launch_speed"].estimate > 0
    for r in rows.values():
        assert r.std_error > 0 and 0 <= r.p_value <= 1


def test_slopes_are_significant(spark, root):
    for r in B.pitch_speed_slopes(spark, root).collect():
        assert r.p_value <= 0.1 and r.conf_low <= r.estimate <= r.conf_high


def test_approx_cardinality_within_bounds(spark, root):
    exact = dict((r[0], r[1]) for r in duck(root, "SELECT 'bip_id', count(DISTINCT bip_id) FROM batted_balls "
                                                  "UNION ALL SELECT 'park', count(DISTINCT park) FROM batted_balls")[1])
    got = {r.column: r.approx_distinct for r in B.batted_ball_cardinality_approx(spark, root).collect()}
    assert got["park"] == exact["park"]
    assert abs(got["bip_id"] - exact["bip_id"]) <= 0.05 * exact["bip_id"]


def test_quantiles_within_rank_error(spark, root):
    out = B.launch_speed_quantiles_approx(spark, root).collect()
    cols, rows = duck(root, "SELECT DISTINCT ON (bip_id) bb_type, launch_speed FROM batted_balls "
                            "WHERE launch_speed IS NOT NULL")
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    for r in out:
        vals = np.sort(groups[r.bb_type])
        n = len(vals)
        lo, hi = np.searchsorted(vals, r.value, "left"), np.searchsorted(vals, r.value, "right")
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_valid_balls_move_only_in_the_merge(spark, root, monkeypatch):
    moves = []
    monkeypatch.setattr(B.I, "merge_by_key", lambda spark, incoming, *_: moves.append(_shuffles(incoming)))
    work = tempfile.mkdtemp(prefix="ingest-test-")
    B.ingest_batted_balls(spark, root, f"{work}/clean", f"{work}/invalid")
    assert moves == [0]


def test_ingest_of_copies_gaps_and_negative_zeros(spark, root):
    work = tempfile.mkdtemp(prefix="ingest-test-")  # the rows below are made up for the test
    one = B.batted_ball_ingest(spark, root).limit(1).drop("bip_id", "plate_x", "launch_speed", "bearing")
    odd = spark.createDataFrame([(1, -0.0, 90.0, "left"), (1, -0.0, 90.0, "left"), (2, 0.5, None, "left"),
                                 (3, 0.5, 90.0, "up"), (3, 0.5, 90.0, "up"), (4, 0.5, 200.0, "left")],
                                "bip_id bigint, plate_x double, launch_speed double, bearing string")
    odd.crossJoin(one).write.parquet(f"{work}/batted_balls.parquet")
    spark.read.parquet(f"{root}/parks.parquet").write.parquet(f"{work}/parks.parquet")
    for _ in range(2):
        B.ingest_batted_balls(spark, work, f"{work}/clean", f"{work}/invalid")
        kept = B.I.read_versioned(spark, f"{work}/clean", "game_date").orderBy("bip_id").collect()
        assert [(r.bip_id, str(r.plate_x), r.launch_speed) for r in kept] == [(1, "0.0", 90.0), (2, "0.5", None)]
    refused = spark.read.parquet(f"{work}/invalid/*").groupBy("bip_id", "reason").count().orderBy("bip_id").collect()
    assert list(map(tuple, refused)) == [(3, "bad bearing", 2), (4, "launch speed outside (0, 130]", 2)]  # one per run
