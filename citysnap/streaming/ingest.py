"""Continuous ingest of landed responses.

The landing folder is read as a file stream in landing order.  Each
micro-batch is ingested into the history store (touched hours only) and the
four current-state tables are rebuilt from it.  Progress is checkpointed;
a batch re-run after a failure uses the same run folder and merges the same
rows again, which changes nothing, so restarts neither lose nor repeat
responses.  Any lateness is accepted: a late response merges into its own
hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citysnap.feeds import FEEDS
from citysnap.plans.ingest import ingest
from citysnap.plans.refresh import current_tables, refresh_store
from citysnap.plans.silver import SILVER_MODELS
from citysnap.sources.tables import HourTable

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("AREA_CD", T.StringType()),
        T.StructField("CreateAt", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetch_error", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def run_stream_ingest(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every response available at ``landing`` (a folder or glob), then stop.

    Uses ``trigger(availableNow=True)``, so a scheduler can run it hourly
    and each run continues where the checkpoint left off.  A run that finds
    nothing new still rebuilds the current-state tables, so they exist and
    agree with the histories after every run.
    """
    silver_root = f"{store_root}/silver"
    ingested: list[int] = []

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest(spark, batch, store_root, FEEDS, run_id=f"epoch-{epoch_id}", counts=False)
        refresh_store(spark, store_root, silver_root, SILVER_MODELS)
        ingested.append(epoch_id)

    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not ingested:
        refresh_store(spark, store_root, silver_root, SILVER_MODELS)


def table_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Rows of the nine history tables and the four current-state tables."""
    rows = [(f.table, HourTable.for_feed(spark, store_root, f).read().count()) for f in FEEDS]
    rows += [(name, table.count()) for name, table in current_tables(spark, f"{store_root}/silver").items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
