"""Exporting a table to a relational database and reading it back, over JDBC.

Plain ``DataFrameWriter.jdbc`` / ``DataFrameReader.jdbc``; the driver class
for the database must be on the classpath.  ``export_table`` replaces the
target table (truncating it when it exists, so column types chosen by the
database administrator survive), and ``read_table`` reads it with
``num_partitions`` parallel range reads when a numeric ``partition_column``
is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    props = dict(properties or {})
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=props)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
