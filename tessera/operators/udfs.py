"""Extension points for a user's own code, on the vectorised paths.

Scalar functions run as Arrow-batched pandas UDFs; per-group functions run
through ``applyInPandas`` (each group must fit in one task's memory, so use
them for bounded groups only); table functions are plain
``DataFrame.transform`` calls that keep the whole plan visible to Catalyst.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorised(fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Wrap a Series-to-Series function as a pandas UDF."""
    return F.pandas_udf(fn, return_type)


def per_group(df: DataFrame, by: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a DataFrame-to-DataFrame function to each group."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def group_reduce(fn: Callable[[pd.Series], float], return_type: str = "double"):
    """Wrap a Series-to-scalar function as a grouped aggregate pandas UDF."""
    def reduce(s: pd.Series) -> float:
        return fn(s)

    return F.pandas_udf(reduce, return_type)


def table_function(df: DataFrame, fn: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    return df.transform(fn, *args, **kwargs)


def map_array(c, fn: Callable[[Column], Column]) -> Column:
    """Apply a column function to each element of an array, natively."""
    return F.transform(F.col(c) if isinstance(c, str) else c, fn)
