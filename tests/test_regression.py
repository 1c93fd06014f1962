import math

import numpy as np

from tessera.operators.regression import ols_table
from tessera.plans import rentals as Re
from tessera.plans import sensors as Se
from tests.compare import assert_same, duck


def test_ols_matches_numpy_and_flags_aliasing(spark):
    rng = np.random.default_rng(0)
    x1 = rng.normal(size=200); x2 = rng.normal(size=200)
    y = 1 + 2 * x1 - x2 + rng.normal(scale=0.5, size=200)
    rows = [(float(a), float(b), float(2 * a), float(c)) for a, b, c in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double").repartition(3)
    out = {r.term: r for r in ols_table(df, ["x1", "x2", "x3"], "y").collect()}
    X = np.column_stack([np.ones(200), x1, x2])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    sigma2 = rss[0] / (200 - 4)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    assert out["x3"].estimate is None and out["x3"].p_value is None
    for i, t in enumerate(["(Intercept)", "x1", "x2"]):
        assert math.isclose(out[t].estimate, beta[i], rel_tol=1e-8)
        assert math.isclose(out[t].std_error, se[i], rel_tol=1e-8)
    assert out["x1"].p_value < 1e-10


def test_word_room_share_matches_sql(spark, root):
    assert_same(Re.listing_word_room_share(spark, root), root, Re.LISTING_WORD_ROOM_SHARE_SQL)


def test_word_price_effects_shape(spark, root):
    rows = Re.name_word_price_effects(spark, root).collect()
    assert rows[0].term == "(Intercept)" and 2 <= len(rows) <= 51
    assert any(r.estimate is not None for r in rows[1:])


def test_co_residuals_are_uncorrelated_with_nothing_fitted(spark, root):
    rows = {r.feature: r for r in Se.co_residual_correlations(spark, root).collect()}
    assert set(rows) == {"deg_C", "relative_humidity", "absolute_humidity", "hour"}
    assert all(r.n > 0 and (r.corr is None or -1 <= r.corr <= 1) for r in rows.values())
