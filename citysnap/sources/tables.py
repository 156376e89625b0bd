"""Reading given tables and keeping hour-partitioned history tables.

A history table is a Parquet folder partitioned by ``poll_hour`` (whole
hours since the epoch, see ``citysnap.functions.time.poll_hour``).  It is
always read with its declared schema, so the partition column keeps its
type and missing columns read as NULL.  A load replaces the hours it touches
with dynamic partition overwrite: other hours are left alone, and a job that
fails before its commit leaves the old files in place.  The commit itself
swaps hour by hour: if it is cut off, the hour being swapped can be missing
and must be loaded again.  Replacing the whole table writes a new version
beside the old one and switches in one step (``citysnap.sources.versions``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysnap.feeds import Feed
from citysnap.functions.time import poll_hour
from citysnap.operators.dedup import HOUR_COLUMN
from citysnap.sources import versions


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>.parquet``.

    The file stream source reads folders and globs but refuses a path that
    names a single file; this glob names that one file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    A few large files (each a few row groups) would otherwise be parsed by
    a few tasks; a big input already has enough partitions and is left as
    it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def conform(df: DataFrame, columns: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Exactly ``columns`` in order; absent ones are NULL of the declared type.

    Names match case-insensitively, as the relational store did.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for c in columns:
        dtype = schema[c].dataType if schema is not None and c in schema.names else T.StringType()
        src = present.get(c.lower())
        out.append(
            (F.col(f"`{src}`").cast(dtype) if src is not None else F.lit(None).cast(dtype)).alias(c)
        )
    return df.select(*out)


def _write_options(df: DataFrame, mode: str):
    # Rebalancing on the hour lets AQE give each hour a few right-sized
    # files: small hours are coalesced and a large hour is split, instead
    # of every task writing a small file into every hour it holds.
    return (
        df.hint("rebalance", HOUR_COLUMN)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR_COLUMN)
    )


class HourTable:
    """One hour-partitioned history table at ``path`` with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = tuple(schema.names)

    @classmethod
    def for_feed(cls, spark: SparkSession, root: str, feed: Feed) -> "HourTable":
        return cls(spark, f"{root.rstrip('/')}/{feed.table}", feed.schema)

    @property
    def folder(self) -> str:
        """Where the hours are: the current version, or the table's own folder while it was never replaced."""
        return versions.current(self.spark, self.path) or self.path

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(HOUR_COLUMN, T.LongType())])

    def read(self, hours: Iterable[int] | None = None, with_hour: bool = False) -> DataFrame:
        """Rows of the table, optionally of some hours only; the folders of others are not even listed."""
        path = folder = self.folder
        if hours is not None:
            hours = list(hours)
            path = f"{folder}/{HOUR_COLUMN}={{{','.join(map(str, hours))}}}"
        try:
            df = self.spark.read.schema(self.stored_schema).option("basePath", folder).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            df = self.spark.createDataFrame([], self.stored_schema)
        if hours is not None:
            df = df.where(F.col(HOUR_COLUMN).isin(hours))
        return df if with_hour else df.drop(HOUR_COLUMN)

    def hours(self) -> list[int]:
        """Hours that hold files, taken from the file names; no file is opened."""
        found = (re.search(rf"/{HOUR_COLUMN}=(-?\d+)/", path) for path in self.read(with_hour=True).inputFiles())
        return sorted({int(hour[1]) for hour in found if hour})

    def _stamped(self, df: DataFrame) -> DataFrame:
        rows = conform(df, self.columns, self.schema)
        return rows.withColumn(HOUR_COLUMN, poll_hour("CreateAt"))

    def append(self, df: DataFrame) -> None:
        """Add rows (conformed to the table's columns) to their hours."""
        _write_options(self._stamped(df), "append").parquet(self.folder)

    def replace_hours(self, df: DataFrame) -> None:
        """Replace every hour that ``df`` has rows for with exactly those rows.

        Hours absent from ``df`` are not touched.  ``df`` may read this
        table: the new files are staged and moved in at job commit.
        """
        _write_options(self._stamped(df), "overwrite").parquet(self.folder)

    def replace_all(self, df: DataFrame) -> None:
        """Replace the whole table with exactly these rows, in one step.

        ``df`` may read this table.  Until the new version is complete,
        readers see the old one, also when the run fails.
        """
        folder = versions.new_version(self.spark, self.path)
        _write_options(self._stamped(df), "append").parquet(folder)
        versions.publish(self.spark, folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str) -> None:
    """Store a result table, replacing any previous one in full."""
    df.write.mode("overwrite").parquet(path)
