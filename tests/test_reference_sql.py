"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from citysnap import jobs
from citysnap.sql import reference_sql
from tests.helpers import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), SQL[name])
