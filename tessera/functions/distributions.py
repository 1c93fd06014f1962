"""Distribution functions as Spark expressions.

Spark ships Apache Commons Math; its special functions are reached with the
``reflect`` SQL function, so p-values and quantiles are computed on the
executors without Python. ``reflect`` fails on a NULL argument, so every
call is guarded and yields NULL instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    guard = None
    for a in args:
        ok = a.isNotNull() & ~F.isnan(a)
        guard = ok if guard is None else guard & ok
    value = F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return F.when(guard, value.cast("double"))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularized incomplete gamma Q(a, x)."""
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    return F.when(df > 0, regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of the F distribution."""
    return F.when((d1 > 0) & (d2 > 0) & (f >= 0),
                  regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def chi_square_upper_p(x: Column, df: Column) -> Column:
    return F.when((df > 0) & (x >= 0), regularized_gamma_q(df / 2.0, x / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return _call(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0)))


def beta_quantile(q: Column, a: Column, b: Column, iterations: int = 60) -> Column:
    """Quantile of Beta(a, b) by bisection on I_x(a, b), run as one
    higher-order expression per row (precision 2^-iterations)."""
    init = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"), mid, a.cast("double"),
                                b.cast("double")).cast("double") < q
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    result = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step)
    ok = a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0)
    return F.when(ok, (result["lo"] + result["hi"]) / 2.0)
