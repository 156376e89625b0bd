"""Whole scheduled runs against the brute-force reference plus DuckDB."""

import os

import duckdb
import pytest

from citysnap import jobs
from citysnap.feeds import FEEDS
from citysnap.sql import reference_sql
from tests import reference as ref
from tests.helpers import duck


def expected_counts(folder):
    """Rows of the nine histories after ingest, and of the four silver tables built on them."""
    con = duck(folder)
    merged = {f.table: ref.merged(con, f) for f in FEEDS}
    after = duckdb.connect()
    after.execute("SET TimeZone = 'UTC'")
    for f in FEEDS:
        cols = ", ".join(f'"{c}" {"TIMESTAMP" if c == "CreateAt" else "VARCHAR"}' for c in f.columns)
        after.execute(f"CREATE TABLE {f.table} ({cols})")
        rows = list(merged[f.table].elements())
        if rows:
            after.executemany(f"INSERT INTO {f.table} VALUES ({', '.join('?' for _ in f.columns)})", rows)
    silver = dict(after.execute(reference_sql()["refresh_silver"]).fetchall())
    return {**{f.table: sum(merged[f.table].values()) for f in FEEDS}, **silver}


@pytest.mark.parametrize("name", ["hourly_run", "stream_ingest"])
def test_run_counts(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["rows"] for r in getattr(jobs, name)(spark, folder).collect()}
    assert got == expected_counts(folder)
