import functools
import math
import operator

import numpy as np
import pytest

from tessera.operators import timeseries as TS
from tessera.plans import sensors as Se
from tests.compare import assert_same, duck

ORACLE = [
    (Se.sensor_ingest_latest, Se.SENSOR_INGEST_LATEST_SQL),
    (Se.sensor_fill_gaps, Se.SENSOR_FILL_GAPS_SQL),
    (Se.sensor_cyclic_profile, Se.SENSOR_CYCLIC_PROFILE_SQL),
    (Se.sensor_moving_average, Se.SENSOR_MOVING_AVERAGE_SQL),
    (Se.sensor_decompose_many, Se.SENSOR_DECOMPOSE_MANY_SQL),
    (Se.sensor_seasonal_offsets, Se.SENSOR_SEASONAL_OFFSETS_SQL),
    (Se.sensor_corr_matrix, Se.SENSOR_CORR_MATRIX_SQL),
    (Se.station_active_count, Se.STATION_ACTIVE_COUNT_SQL),
    (Se.sensor_null_model_rmse, Se.SENSOR_NULL_MODEL_RMSE_SQL),
    (Se.sensor_holdout_drift, Se.SENSOR_HOLDOUT_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def _clean(root, cols):
    return duck(root, f"SELECT {', '.join(cols)} FROM {Se.LATEST_SQL} WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in cols))[1]


def test_pca_matches_numpy(spark, root):
    cols = Se.WEATHER + Se.SENSORS
    X = np.array(_clean(root, cols))
    eig = np.sort(np.linalg.eigvalsh(np.corrcoef(X.T)))[::-1]
    out = sorted(Se.sensor_pca(spark, root).collect(), key=lambda r: r.component)
    assert np.allclose([r.std_dev for r in out], np.sqrt(eig), rtol=1e-6)
    assert math.isclose(out[-1].cumulative_share, 1.0, rel_tol=1e-9)


def test_pls_matches_nipals(spark, root):
    cols = Se.WEATHER + Se.SENSORS
    rows = np.array(_clean(root, cols + ["target_carbon_monoxide"]))
    X = rows[:, :-1]
    X = (X - X.mean(0)) / X.std(0, ddof=1)
    y = np.log1p(rows[:, -1]); y = y - y.mean()
    tx, ty = (X ** 2).sum(), (y ** 2).sum()
    got = sorted(Se.sensor_pls(spark, root).collect(), key=lambda r: r.component)
    for r in got:
        w = X.T @ y; w /= np.linalg.norm(w)
        t = X @ w
        p = X.T @ t / (t @ t); q = y @ t / (t @ t)
        assert math.isclose(r.x_share, (t @ t) * (p @ p) / tx, rel_tol=1e-6)
        assert math.isclose(r.y_share, (t @ t) * q * q / ty, rel_tol=1e-6)
        X = X - np.outer(t, p); y = y - t * q


def test_deseasonalized_has_all_pairs(spark, root):
    rows = Se.sensor_corr_deseasonalized(spark, root).collect()
    assert len(rows) == 24
    assert all(r.corr_raw is None or -1 <= r.corr_raw <= 1 for r in rows)


def test_ingest_is_idempotent(spark, root):
    a = Se.sensor_ingest_latest(spark, root).count()
    b = Se.sensor_ingest_latest(spark, root).count()
    assert a == b


def _moves(df):
    """How often rows move between tasks, by the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), plan.count("Join")


def test_hours_count_from_the_first_time(spark):
    rows = spark.sql("SELECT 1 AS s, timestamp_ntz '2021-03-01 22:30:00' AS t, 5.0D AS v UNION ALL SELECT 1, timestamp_ntz '2021-03-02 01:30:00', 7.0D")
    out = TS.fill_gaps(rows, ["s"], "t", ["v"]).orderBy("t").collect()
    assert [(r.t.hour, r.t.minute, r.v, r.is_gap) for r in out] == [(22, 30, 5.0, False), (23, 30, 5.0, True), (0, 30, 5.0, True), (1, 30, 7.0, False)]


def test_offsets_are_learned_without_joining_readings(spark, root):
    clean = Se.latest_readings(spark, root, ["target_benzene"], by_station=True)
    assert _moves(Se.benzene_offsets(clean)) == (1, 0)


def test_daily_cycles_are_removed_in_one_pass(spark, root):
    assert _moves(Se.decomposed_measures(spark, root)) == (1, 0)
    assert _moves(Se.sensor_decompose_many(spark, root)) == (1, 0)


def test_trend_windows_only_add_up(spark):
    values = [None, *map(float, range(1, 31)), float("nan"), *[0.1] * 26, None, *[0.3] * 10]
    rows = spark.createDataFrame(list(enumerate(values)), "h int, v double").selectExpr(
        "1 AS s", "timestamp_ntz'2021-03-01 00:00:00' + make_dt_interval(0, h) AS t", "v")
    trends = TS._with_trends(rows, ["s"], "t", ["v"], 24)
    assert "avg(" not in trends._jdf.queryExecution().optimizedPlan().toString()
    for i, r in enumerate(trends.orderBy("t").collect()):
        around = values[i - 12:i + 13] if i >= 12 else []
        if len(around) < 25 or None in around:
            assert r.v_trend is None
        else:
            expected = (functools.reduce(operator.add, around[:-1]) / 24 + functools.reduce(operator.add, around[1:]) / 24) / 2
            assert r.v_trend == expected or (math.isnan(r.v_trend) and math.isnan(expected))
