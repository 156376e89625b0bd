"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citysnap.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written to a new folder of the shared folder and read back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs no more than the tasks it was running.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
