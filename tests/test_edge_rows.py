"""Operators on rows that used to give wrong answers or errors."""

from tessera.operators.distributions import smooth_linear
from tessera.operators.frames import cast_lenient
from tessera.operators.ordered import prefix_counts


def test_text_to_integer_truncates_towards_zero(spark):
    rows = spark.createDataFrame([("-1.5",), ("1.5",), ("-0.2",), ("x",), (None,)], "v string")
    assert [r[0] for r in rows.select(cast_lenient("v", "int")).collect()] == [-1, 1, 0, None, None]


def test_line_through_two_points_or_one_x(spark):
    two = smooth_linear(spark.createDataFrame([(0.0, 1.0), (1.0, 3.0)], "x double, y double"), "x", "y", 3)
    assert [round(r.fit, 9) for r in two.orderBy("point").collect()] == [1.0, 2.0, 3.0]
    assert smooth_linear(spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double"), "x", "y", 3).count() == 3


def test_null_group_has_running_counts(spark):
    rows = spark.createDataFrame([(None, i, 1) for i in range(9)] + [("a", i, 1) for i in range(4)], "g string, v int, n int")
    got = prefix_counts(rows, ["g"], "v", "n", "before", 3).collect()
    assert len(got) == 13 and all(r.before == r.v for r in got)
