"""Complete versions of a folder, of which readers see exactly one.

A new version is written beside the old one, in ``<root>/_versions``.  It
becomes the current one by one small file in ``<root>/_published``, whose name
has a running number.  Whatever stops a run before that leaves the old version
in place for every reader, and a reader never sees parts of two versions.

Old versions stay, since queries may still read them.  Remove those that
``folders`` lists before the last one when nobody does.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def folders(spark: SparkSession, root: str) -> list[str]:
    """The folders of all published versions, the current one last; none when nothing was published."""
    try:
        files = spark.read.schema("id long").parquet(f"{root}/_published").inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    names = sorted({re.search(r"/version=(\d+-\w+)/", f)[1] for f in files})
    return [f"{root}/_versions/{name}" for name in names]


def current(spark: SparkSession, root: str) -> str | None:
    """The folder of the version that readers should use."""
    return (folders(spark, root) or [None])[-1]


def new_version(spark: SparkSession, root: str) -> str:
    """A folder for the next version; readers see it after ``publish``."""
    last = current(spark, root)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{root}/_versions/{number:010}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, folder: str) -> None:
    """Make a version that was written in full the current one."""
    root, name = folder.split("/_versions/")
    spark.range(1).coalesce(1).write.parquet(f"{root}/_published/version={name}")
