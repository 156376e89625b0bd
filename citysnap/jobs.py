"""Jobs over a folder of given tables, one function per job.

Each function takes a ``SparkSession`` and a folder holding the input tables
as ``<name>.parquet`` (``areas``, ``responses`` and the nine ``bronze_*``
history tables), runs the job over the whole tables and returns its result
as a DataFrame.  Jobs that store tables write them under a new folder inside
the cluster's shared folder (``spark.checkpoint.dir``) and return what they
read back, so the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.feeds import (
    BIKE, CHARGER, COMMERCE, EVENT, FEEDS, PARKING, POPULATION, ROAD, SUBWAY, WEATHER, Feed,
)
from citysnap.operators import envelope
from citysnap.plans import analysis, details, events, forecast, reports
from citysnap.plans.checks import check_histories as checked
from citysnap.plans.parallel import each
from citysnap.plans.compaction import compact_store, compact_table, load_compacted
from citysnap.plans.ingest import ingest, loads_frame
from citysnap.plans.refresh import current_changes, refresh_from_history, refresh_store
from citysnap.plans.silver import SILVER_MODELS, build_model, current_snapshot, model_by_name
from citysnap.plans.widening import filled_columns, load_all_fields
from citysnap.session import run_dir
from citysnap.sources import fetch
from citysnap.sources.tables import HourTable, read_table, spread, table_glob, write_table
from citysnap.streaming.first_hourly import run_first_hourly
from citysnap.streaming.hourly_outcomes import response_outcomes, run_hourly_outcomes
from citysnap.streaming.ingest import run_stream_ingest, table_counts


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- compaction


def compact_history(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Load a feed's history into an hour-partitioned table and compact it in place."""
    table = HourTable.for_feed(spark, run_dir(spark, f"compact-{feed.table}"), feed)
    table.append(read_table(spark, folder, feed.table))
    compact_table(table, feed)
    return table.read()


def dedup_charger(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, CHARGER)


def dedup_event(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, EVENT)


def dedup_commerce(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, COMMERCE)


def dedup_population(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, POPULATION)


def dedup_parking(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, PARKING)


def dedup_road(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, ROAD)


def dedup_bike(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, BIKE)


def dedup_subway(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, SUBWAY)


def dedup_weather(spark: SparkSession, folder: str) -> DataFrame:
    return compact_history(spark, folder, WEATHER)


# ----------------------------------------------------------- current state


def current_state(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Newest poll of a compacted feed, stored as a table replacing the previous one."""
    result = current_snapshot(read_table(spark, folder, feed.table), feed)
    return _stored(spark, result, f"{run_dir(spark, 'latest')}/latest_{feed.table}")


def latest_charger(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, CHARGER)


def latest_event(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, EVENT)


def latest_commerce(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, COMMERCE)


def latest_population(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, POPULATION)


def latest_parking(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, PARKING)


def latest_road(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, ROAD)


def latest_bike(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, BIKE)


def latest_subway(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, SUBWAY)


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(spark, folder, WEATHER)


# ------------------------------------------------------------ silver tables


def silver_table(spark: SparkSession, folder: str, name: str, per_area: bool = False) -> DataFrame:
    """One current-state table from the given histories, stored replacing the old one."""
    model = model_by_name(name)
    result = build_model(
        model,
        read_table(spark, folder, model.left.table),
        read_table(spark, folder, model.right.table),
        per_area=per_area,
    )
    suffix = "_per_area" if per_area else ""
    return _stored(spark, result, f"{run_dir(spark, 'silver')}/{model.name}{suffix}")


def silver_charger_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_CHARGER_TRAFFIC")


def silver_charger_traffic_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_CHARGER_TRAFFIC", per_area=True)


def silver_event_population(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_EVENT_POPULATION")


def silver_event_population_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_EVENT_POPULATION", per_area=True)


def silver_traffic_population(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_TRAFFIC_POPULATION")


def silver_traffic_population_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_TRAFFIC_POPULATION", per_area=True)


def silver_weather_event(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_WEATHER_EVENT")


def silver_weather_event_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "SILVER_WEATHER_EVENT", per_area=True)


# ---------------------------------------------------------------- responses


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed response; rejected ones are stored aside with their reason."""
    land = envelope.landed(_responses(spark, folder), feeds=())
    path = f"{run_dir(spark, 'classify')}/classified"
    write_table(land.select(*envelope.RESPONSE_ID, "status"), path)
    result = spark.read.parquet(path)
    result.where(F.col("status") != "ok").withColumnRenamed("status", "reason").write.mode(
        "overwrite"
    ).parquet(f"{path}_rejected")
    return result


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Area name, non-empty feed sections and unexpected keys of each accepted response."""
    return envelope.envelope_rows(envelope.landed(_responses(spark, folder)))


def section_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per accepted response and feed section (NULL for a rejected section)."""
    rows = envelope.section_rows(envelope.landed(_responses(spark, folder)))
    return rows.select(*envelope.RESPONSE_ID, "section", "records")


def quarantine_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Feed sections present but not turnable into rows, with the reason."""
    return envelope.rejected_sections(envelope.landed(_responses(spark, folder)))


# ------------------------------------------------------------------ ingest


def _seeded_store(spark: SparkSession, folder: str, job: str, feeds: Sequence[Feed]) -> str:
    """A new store holding the given histories of ``feeds`` as they are."""
    root = run_dir(spark, job)
    each(lambda f: HourTable.for_feed(spark, root, f).append(read_table(spark, folder, f.table)), feeds)
    return root


def ingest_history(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """The feed's history after ingesting all landed responses into it.

    The given history is uncompacted, so it is merged with the new rows
    and every hour is compacted in the same write.
    """
    root = run_dir(spark, f"ingest-{feed.table}")
    given = {feed.table: read_table(spark, folder, feed.table)}
    ingest(spark, read_table(spark, folder, "responses"), root, [feed], given=given, counts=False)
    return HourTable.for_feed(spark, root, feed).read()


def ingest_charger(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, CHARGER)


def ingest_event(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, EVENT)


def ingest_commerce(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, COMMERCE)


def ingest_population(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, POPULATION)


def ingest_parking(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, PARKING)


def ingest_road(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, ROAD)


def ingest_bike(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, BIKE)


def ingest_subway(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, SUBWAY)


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_history(spark, folder, WEATHER)


def ingest_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load of all landed responses into the nine histories; counts per section."""
    root = run_dir(spark, "ingest-poll")
    loads = ingest(spark, read_table(spark, folder, "responses"), root, FEEDS, given=_histories(spark, folder))
    return loads_frame(spark, loads)


def _compacted_store(spark: SparkSession, folder: str, job: str) -> str:
    """A new store holding the given histories compacted, so that a load rewrites only its own hours."""
    root = run_dir(spark, job)
    each(lambda f: load_compacted(HourTable.for_feed(spark, root, f), f, read_table(spark, folder, f.table)), FEEDS)
    return root


def ingest_keep_extra(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest keeping fields outside the fixed column lists as extra text columns.

    Returns, per history table, its columns after the run, the columns
    added and its row count.
    """
    root = _compacted_store(spark, folder, "ingest-keep-extra")
    wide = load_all_fields(spark, read_table(spark, folder, "responses"), root)
    rows = each(lambda f: HourTable.for_feed(spark, root, f).read().count(), wide)
    return spark.createDataFrame(
        [(f.table, list(w.columns), list(w.columns[len(f.columns) :]), n) for f, w, n in zip(FEEDS, wide, rows)],
        "table_name string, columns array<string>, added array<string>, rows bigint",
    )


def widen_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed responses poll after poll, keeping every field as a lasting column; how filled each column is."""
    root = _compacted_store(spark, folder, "widen-history")
    load_all_fields(spark, read_table(spark, folder, "responses"), root, poll_by_poll=True)
    return filled_columns(spark, root)


def rebuild_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine histories from the landed responses alone; rows per section."""
    root = run_dir(spark, "rebuild-bronze")
    loads = ingest(spark, read_table(spark, folder, "responses"), root, FEEDS, counts="after")
    return spark.createDataFrame(
        [(x.section, x.rows_after) for x in loads], "section string, rows bigint"
    )


def compact_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the nine given histories in place; rows before and after per table."""
    root = _seeded_store(spark, folder, "compact-bronze", FEEDS)
    return compact_store(spark, root, FEEDS)


def refresh_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four current-state tables from the given histories; rows per table."""
    histories = {f.table: read_table(spark, folder, f.table) for f in FEEDS}
    return refresh_from_history(spark, histories, run_dir(spark, "refresh-silver"), SILVER_MODELS)


def hourly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed responses, then refresh the current-state tables; rows per table."""
    root = run_dir(spark, "hourly-run")
    loads = ingest(
        spark, read_table(spark, folder, "responses"), root, FEEDS, given=_histories(spark, folder), counts="after"
    )
    silver = refresh_store(spark, root, f"{root}/silver", SILVER_MODELS)
    bronze = spark.createDataFrame([(x.table, x.rows_after) for x in loads], "table_name string, rows bigint")
    return bronze.unionByName(silver)


def current_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What loading all landed responses changes in the four current-state tables, row by row."""
    root = _compacted_store(spark, folder, "current-state-changes")
    refresh_store(spark, root, f"{root}/silver")
    ingest(spark, read_table(spark, folder, "responses"), root, counts=False)
    refresh_store(spark, root, f"{root}/silver", with_changes=True)
    return current_changes(spark, f"{root}/silver")


# ----------------------------------------------------------------- reports


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed responses, spread over the cores when the input has few partitions."""
    return spread(read_table(spark, folder, "responses"))


def _histories(spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS) -> dict[str, DataFrame]:
    return {f.table: read_table(spark, folder, f.table) for f in feeds}


def _staged_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses with their section values, parsed once and stored."""
    path = f"{run_dir(spark, 'sections')}/landed"
    envelope.landed(_responses(spark, folder), keep_sections=True).write.parquet(path)
    return spark.read.parquet(path)


def poll_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and areas per poll and status, to watch the source API."""
    return reports.poll_status_summary(
        envelope.landed(_responses(spark, folder), feeds=()).select(*envelope.RESPONSE_ID, "status")
    )


def field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths of all feed records, flagged when outside the fixed column lists."""
    return reports.field_inventory(spark, _staged_sections(spark, folder))


def type_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths whose JSON value type varies between records."""
    return reports.type_drift(_staged_sections(spark, folder))


def text_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Widest value of each text column of the nine histories."""
    return reports.text_width_profile(_histories(spark, folder))


def feed_coverage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted rows and areas per feed and hour."""
    return reports.feed_coverage_hourly(_histories(spark, folder))


def area_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """One current-status row per listed area."""
    return reports.area_current_status(read_table(spark, folder, "areas"), _histories(spark, folder))


def missing_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Listed areas missing from a per-area feed's newest poll."""
    return reports.missing_areas(read_table(spark, folder, "areas"), _histories(spark, folder))


def traffic_population_history(spark: SparkSession, folder: str) -> DataFrame:
    """Road speed per area and hour with the same hour's crowd level."""
    return reports.traffic_population_history(
        read_table(spark, folder, ROAD.table), read_table(spark, folder, POPULATION.table)
    )


def shared_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities one poll lists under two or more areas."""
    return reports.shared_entities(_histories(spark, folder))


# --------------------------------------------------------------- streaming


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into the histories, refreshing silver after each batch.

    The given histories are the starting state; they are stored compacted
    before the stream starts, so every batch rewrites only its own hours.
    """
    root = _compacted_store(spark, folder, "stream-ingest")
    run_stream_ingest(spark, table_glob(folder, "responses"), root, f"{root}/_checkpoint")
    return table_counts(spark, root)


def stream_first_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """First road row per area and closed clock hour, from the road history read as a stream."""
    root = run_dir(spark, "stream-first-hourly")
    return run_first_hourly(
        spark, table_glob(folder, ROAD.table), f"{root}/first_hourly", f"{root}/_checkpoint"
    )


def stream_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted response of the stream: the first of its area and hour, beaten, late, or in an hour still open."""
    root = run_dir(spark, "stream-hourly-outcomes")
    run_hourly_outcomes(spark, table_glob(folder, "responses"), f"{root}/outcomes", f"{root}/_checkpoint")
    return response_outcomes(spark, f"{root}/outcomes")


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that the newest poll must request again, because nothing usable has landed for them."""
    return fetch.pending_requests(read_table(spark, folder, "areas"), read_table(spark, folder, "responses"))


def check_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of the histories per rule and column; the failing rows are stored for repair."""
    return checked(spark, _histories(spark, folder), read_table(spark, folder, "areas"), run_dir(spark, "failing-rows"))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that landed after a newer poll of the same area."""
    return reports.late_landings(read_table(spark, folder, "responses"))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Polls landed more than once per area, with the number of distinct bodies."""
    return reports.duplicate_landings(read_table(spark, folder, "responses"))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours in which an area was not polled at all, as runs per area."""
    return reports.poll_gaps(read_table(spark, folder, "responses"), _histories(spark, folder))


def stale_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per current-state table, how far its newest poll lies behind the newest accepted response."""
    return reports.stale_current_state(read_table(spark, folder, "responses"), _histories(spark, folder))


# ---------------------------------------------------------------- analysis


def area_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of measures of all nine feeds per area and clock hour, stored replacing the old table."""
    return _stored(spark, analysis.area_hourly_facts(_histories(spark, folder)), f"{run_dir(spark, 'analysis')}/area_hourly_facts")


def charger_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged status per charger, to see outages and their length."""
    return analysis.charger_status_periods(read_table(spark, folder, CHARGER.table))


def population_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Crowd forecasts against later observations, per area and hours ahead."""
    return analysis.population_forecast_accuracy(read_table(spark, folder, POPULATION.table))


def detail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Child tables of the histories' list columns; per column, the number of lists and items and the fields."""
    return details.detail_tables(spark, _histories(spark, folder), run_dir(spark, "details"))


def event_nearest_parking(spark: SparkSession, folder: str) -> DataFrame:
    """For every current event, the nearest car park in the whole city that has free spaces now."""
    root = run_dir(spark, "nearest-parking")
    places = _stored(spark, analysis.free_parking(current_snapshot(read_table(spark, folder, PARKING.table), PARKING)), f"{root}/places")
    events = _stored(spark, current_snapshot(read_table(spark, folder, EVENT.table), EVENT), f"{root}/events")
    return analysis.event_nearest_parking(events, places)


def dock_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a shared-bike dock with the weather last reported for its area."""
    return analysis.dock_weather(read_table(spark, folder, BIKE.table), read_table(spark, folder, WEATHER.table))


def forecast_road_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the speed forecast for the 12 hours after the newest row; return a test of it on the last 12 known hours."""
    root = run_dir(spark, "road-speed")
    speeds = _stored(spark, forecast.road_speeds(read_table(spark, folder, ROAD.table)), f"{root}/speeds")
    write_table(forecast.next_hours(speeds, 12), f"{root}/forecast")
    return forecast.tested_forecast(speeds, 12)


def event_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event ever listed, whatever its spelling."""
    return events.event_register(read_table(spark, folder, EVENT.table))


def event_crowd_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Crowds where each event is on, against areas of the same kind without one."""
    return events.event_crowd_effect(
        read_table(spark, folder, EVENT.table), read_table(spark, folder, POPULATION.table), read_table(spark, folder, "areas")
    )
