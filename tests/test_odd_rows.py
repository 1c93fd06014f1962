"""Every SQL-checked job again, over the small tables with NULLs, repeated
rows and repeated keys."""

import os

import pytest

from tests import test_baseball, test_music_catalogue, test_people, test_sensors, test_votes
from tests.compare import assert_same

CASES = (test_baseball.ORACLE + test_votes.ORACLE + test_music_catalogue.ORACLE + test_people.ORACLE
         + test_sensors.ORACLE)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_odd_rows_match_sql(spark, fn, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, root), root, sql)
