"""Numeric column expressions with the missing-value rules used throughout.

Division by zero gives NULL (``try_divide``) rather than an error; clamping
keeps NULL; binning floors, also for negative values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def floor_bin(c, width: float) -> Column:
    """Left edge of the fixed-width bin holding the value: ``w * floor(x / w)``."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("double")


def cyclic_shift(c, shift: int, period: int) -> Column:
    return F.pmod(_col(c) + F.lit(shift), F.lit(period))


def clamp(c, low=None, high=None) -> Column:
    """Bound a value to ``[low, high]``; NULL stays NULL."""
    col = _col(c)
    out = col
    if low is not None:
        out = F.when(col < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(col > F.lit(high), F.lit(high)).otherwise(out)
    return out


def hinge(c, shift: float) -> Column:
    """``max(0, x - shift)``, keeping NULL."""
    col = _col(c)
    return F.when(col <= F.lit(shift), F.lit(0.0)).otherwise(col - F.lit(shift))


def row_sum(cols: list[str]) -> Column:
    """Sum across columns, skipping missing values."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def null_flag(c) -> Column:
    return _col(c).isNull().cast("int")
