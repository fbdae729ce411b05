"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder holds the input tables (see ``meterline.sources.tables``). Jobs that only
analyse declare the mart lazily and let Catalyst fuse the scan, the fact checks, the
broadcast zone joins and the aggregation into one plan. Jobs whose purpose is to write
(loads, builds, deletes) write under a new folder of the shared root and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.files import is_parquet_name, month_of_file
from meterline.operators import analytics, demand, dimensions, fares, integrity, lakeops, quality, sketches, travel
from meterline.plans import loads
from meterline.plans.mart import (
    DIMENSION_KEYS,
    QUARANTINE,
    Mart,
    MartBuild,
    MartValidationError,
    build_mart,
    catalog_tables,
    quarantine_of,
    read_mart,
    register_mart,
    table_path,
    write_mart,
)
from meterline.schemas import FACT_COLUMNS, WAREHOUSE_COLUMNS
from meterline.session import ensure_checkpoint_dir, run_folder
from meterline.sources import tables
from meterline.sources.lake import files_without_rows, lake_rows, read_lake
from meterline.sources.tables import read_table
from meterline.sources.warehouse import append_partitioned, overwrite_table, read_if_exists, replace_partitions
from meterline.sources.zones import clean_zone_lookup


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse: every trip row with lower-case columns and its file's month.

    Rows come from the ``trip_records`` table or, in a folder without it, from the trip files
    under ``tripdata``, whose column types may differ from month to month.
    """
    records = read_if_exists(spark, tables.table_path(data_dir, "trip_records"))
    if records is None:
        return read_lake(spark, f"{data_dir.rstrip('/')}/tripdata").select(*WAREHOUSE_COLUMNS)
    return lake_rows(records)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with unknown markers ('N/A', '') as NULL."""
    return clean_zone_lookup(read_table(spark, data_dir, "taxi_zones"))


def declared_mart(spark: SparkSession, data_dir: str) -> MartBuild:
    """The mart declared lazily over the folder's trip rows and zone lookup."""
    return build_mart(spark, warehouse_rows(spark, data_dir), zone_lookup(spark, data_dir))


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined analysis frame over the declared mart."""
    return declared_mart(spark, data_dir).star()


def fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of the declared mart."""
    return declared_mart(spark, data_dir).fact


# Dashboard analyses over the star frame.


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zone names (the dashboard's busiest-zones chart)."""
    return analytics.top_zones(star_rows(spark, data_dir), "zone_pickup")


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest drop-off zone names, ranked on their own."""
    return analytics.top_zones(star_rows(spark, data_dir), "zone_dropoff")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment method and its share of all trips, most frequent first."""
    return analytics.payment_mix(star_rows(spark, data_dir))


def vendor_trips(spark: SparkSession, data_dir: str, min_trips: int = analytics.DEFAULT_VENDOR_THRESHOLD) -> DataFrame:
    """Trips per vendor name, keeping vendors with at least ``min_trips`` trips."""
    return analytics.vendor_trips(star_rows(spark, data_dir), min_trips)


def vendor_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total per vendor name with its two-decimal text and dashboard label."""
    return analytics.vendor_mean_amount(star_rows(spark, data_dir))


def peak_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest value of each dashboard breakdown, used to scale its chart."""
    return analytics.peak_values(star_rows(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, zero-total trips and cancellation rate over all trips."""
    return analytics.dashboard_kpis(star_rows(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the total amount of all trips."""
    return analytics.total_revenue(star_rows(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-total trips as a percentage of all trips."""
    return analytics.cancellation_rate(star_rows(spark, data_dir))


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue as whole dollars and the cancellation rate as a percentage, as text."""
    return analytics.formatted_kpis(analytics.dashboard_kpis(star_rows(spark, data_dir)))


def cancelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips whose total amount is exactly zero."""
    return analytics.cancelled_trips(star_rows(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month of the year with month labels, in calendar order."""
    return analytics.trips_by_month(star_rows(spark, data_dir))


def trips_by_week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ISO week 1-7 under weekday labels, as the dashboard draws them."""
    return analytics.trips_by_week_label(star_rows(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day of the week, Monday to Sunday."""
    return analytics.trips_by_weekday(star_rows(spark, data_dir))


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day of the month."""
    return analytics.trips_by_day(star_rows(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of the day with hour labels, in clock order."""
    return analytics.trips_by_hour(star_rows(spark, data_dir))


def dashboard_time_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month, week-label, day and hour breakdowns in one result."""
    return analytics.dashboard_time_breakdowns(star_rows(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column analysis frame plus weekday, one row per fact row."""
    return star_rows(spark, data_dir)


def analysis_cap(spark: SparkSession, data_dir: str, n: int | None = 1_000_000) -> DataFrame:
    """The analysis frame capped at ``n`` rows in no particular order (None: all rows)."""
    return analytics.analysis_cap(star_rows(spark, data_dir), n)


# Analyses over the fact.


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup-zone to drop-off-zone pair."""
    return analytics.zone_flow_matrix(fact_of(spark, data_dir))


def hourly_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and pickup hour of day."""
    return analytics.hourly_demand_by_zone(fact_of(spark, data_dir))


def monthly_revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup year, month and vendor name."""
    return analytics.monthly_revenue_by_vendor(fact_of(spark, data_dir))


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-total trips and cancellation rate per file month."""
    return analytics.cancellation_rate_by_month(fact_of(spark, data_dir))


def payment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per file month and payment method with the method's share of the month."""
    build = declared_mart(spark, data_dir)
    return analytics.payment_share_by_month(build.fact, build.payment)


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip as a share of the mean fare per file month and payment method."""
    build = declared_mart(spark, data_dir)
    return analytics.tip_share_by_payment(build.fact, build.payment)


def vendor_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's share of the trips of each pickup zone."""
    return analytics.vendor_zone_share(fact_of(spark, data_dir))


def airport_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips and revenue with an airport fee per file month and pickup zone."""
    return analytics.airport_trip_share(fact_of(spark, data_dir))


def vendor_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes and drop-offs before pickups per vendor name."""
    return analytics.vendor_trip_duration(fact_of(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile seconds between each pair of zones."""
    return travel.zone_travel_times(fact_of(spark, data_dir))


def vendor_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's trip durations against the others' on the routes they share."""
    return travel.vendor_route_comparison(fact_of(spark, data_dir))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and mean trips under way at once, per date and hour."""
    return travel.fleet_in_use(fact_of(spark, data_dir))


def _demand_rollup(build: MartBuild) -> DataFrame:
    """The trips per file month, zone, date and hour, written once for the steps that read them."""
    path = f"{run_folder(build.spark, 'demand')}/hourly_trips"
    overwrite_table(demand.hourly_trips(build.fact), path)
    return build.spark.read.parquet(path)


def demand_spike_days(spark: SparkSession, data_dir: str, threshold: float = demand.DEFAULT_THRESHOLD) -> DataFrame:
    """Days on which a pickup zone had far more trips than usual for the weekday."""
    return demand.demand_spikes(_demand_rollup(declared_mart(spark, data_dir)), threshold)


def zone_demand_forecast(spark: SparkSession, data_dir: str, target_month: str | None = None) -> DataFrame:
    """Predicted beside actual trips for every pickup zone, date and hour of a month.

    ``target_month`` is a 'YYYY-MM-01' date, by default the latest file month with trips.
    """
    build = declared_mart(spark, data_dir)
    hourly = _demand_rollup(build)
    month = dt.date.fromisoformat(target_month) if target_month else hourly.agg(F.max("source_month")).first()[0]
    return demand.demand_forecast(hourly, build.zone, month or dt.date(1970, 1, 1))


def fact_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per file month whose times or amounts contradict each other; the trips themselves
    are written with all their problems."""
    checked = integrity.measure_problems(fact_of(spark, data_dir))
    replace_partitions(checked.where("size(problems) > 0"), f"{run_folder(spark, 'fact_measure_audit')}/flagged_trips")
    return integrity.fact_measure_audit(checked)


# Warehouse and lake.


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object-store listing of offered files."""
    return read_table(spark, data_dir, "landing_files")


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of files already loaded."""
    return read_table(spark, data_dir, "loaded_files")


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every Parquet trip file, with lower-case columns and the file's month."""
    rows = warehouse_rows(spark, data_dir)
    return rows.where(is_parquet_name(F.col("source_file")))


def fare_estimates(spark: SparkSession, data_dir: str, target_month: str | None = None) -> DataFrame:
    """Each trip of a month beside the fare that earlier months' trips like it had.

    ``target_month`` is a 'YYYY-MM-01' date, by default the latest file month.
    """
    rows = lake_scan(spark, data_dir)
    trips = fares.metered_trips(rows)
    path = f"{run_folder(spark, 'fares')}/fare_counts"
    overwrite_table(fares.fare_counts(trips), path)
    month = dt.date.fromisoformat(target_month) if target_month else rows.agg(F.max("source_month")).first()[0]
    return fares.fare_estimates(trips, spark.read.parquet(path), month or dt.date(1970, 1, 1))


def lake_files_without_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed Parquet trip objects that yield no rows (empty or unreadable)."""
    return files_without_rows(listing(spark, data_dir), warehouse_rows(spark, data_dir))


def zone_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup read under an explicit schema, unknown markers as NULL."""
    return zone_lookup(spark, data_dir)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed trip file with its month, offers, size, rows, readability and load state."""
    return lakeops.lake_inventory(listing(spark, data_dir), warehouse_rows(spark, data_dir), load_log(spark, data_dir))


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many days after its end its files were first offered."""
    return lakeops.file_arrivals(listing(spark, data_dir), warehouse_rows(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendor codes, pickup times and drop-off times of the warehouse."""
    return integrity.distinct_keys(warehouse_rows(spark, data_dir))


def amount_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount that is NaN or too large for the money type."""
    return integrity.amount_rejects(warehouse_rows(spark, data_dir))


def source_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per month pair."""
    return integrity.source_month_mismatch(warehouse_rows(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, repeated trip rows: distinct repeated rows and extra copies."""
    return integrity.duplicate_trip_rows(read_table(spark, data_dir, "trip_records"))


DEFAULT_INGEST_AS_OF = "2023-08-01 00:00:00"
DEFAULT_BACKFILL_AS_OF = "2023-12-31"
DEFAULT_LATEST_AS_OF = "2024-09-03"


def _load_into_new_warehouse(spark: SparkSession, data_dir: str, files: DataFrame, job: str) -> tuple[DataFrame, str]:
    folder = run_folder(spark, job)
    appended, unreadable = loads.append_files(
        spark, warehouse_rows(spark, data_dir), files, f"{folder}/warehouse", f"{folder}/load_log"
    )
    unreadable.write.mode("overwrite").parquet(f"{folder}/unreadable_files")
    return appended, folder


def monthly_trip_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_INGEST_AS_OF) -> DataFrame:
    """Append every newly offered trip file not loaded yet to a warehouse; return its rows."""
    files = lakeops.ingest_candidates(listing(spark, data_dir), load_log(spark, data_dir), as_of)
    appended, _ = _load_into_new_warehouse(spark, data_dir, files, "monthly_trip_ingest")
    return appended


def backfill_months(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_BACKFILL_AS_OF) -> DataFrame:
    """Load this year's published months not held yet; one summary row per loaded month."""
    ensure_checkpoint_dir(spark)
    lst, rows, log = listing(spark, data_dir), warehouse_rows(spark, data_dir), load_log(spark, data_dir)
    chosen = lakeops.backfill_months(lst, rows, log, as_of).checkpoint()
    files = lakeops.backfill_files(lst, rows, log, as_of)
    _load_into_new_warehouse(spark, data_dir, files, "backfill_months")
    return chosen


def latest_month_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_LATEST_AS_OF) -> DataFrame:
    """Load the not-yet-loaded files of the newest published month before as_of's month."""
    ensure_checkpoint_dir(spark)
    lst, rows, log = listing(spark, data_dir), warehouse_rows(spark, data_dir), load_log(spark, data_dir)
    chosen = lakeops.latest_month(lst, rows, log, as_of).checkpoint()
    files = lakeops.latest_month_files(lst, rows, log, as_of)
    _load_into_new_warehouse(spark, data_dir, files, "latest_month_load")
    return chosen


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every lake trip file into a new, empty warehouse table."""
    folder = run_folder(spark, "warehouse_full_load")
    return loads.full_load(spark, lake_scan(spark, data_dir), f"{folder}/warehouse")


def lake_publish(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Publish months into a lake that holds the loaded files; return the lake afterwards.

    ``months`` are 'YYYY-MM-01' dates; by default every month present in the trip rows.
    """
    rows = warehouse_rows(spark, data_dir)
    folder = run_folder(spark, "lake_publish")
    lake = f"{folder}/lake"
    before = lakeops.rows_of_files(rows, load_log(spark, data_dir))
    loads.publish_months(before, before.select("source_month"), lake)
    if months is None:
        chosen = rows.select("source_month").distinct()
    else:
        chosen = spark.createDataFrame([(m,) for m in months], "m string").select(F.to_date("m").alias("source_month"))
    loads.publish_months(rows, chosen, lake)
    return loads.read_warehouse(spark, lake)


# The mart.


def _write_dimension(spark: SparkSession, frame: DataFrame, table: str, key: str) -> DataFrame:
    folder = run_folder(spark, table)
    path = f"{folder}/{table}"
    fresh = dimensions.insert_if_absent(read_if_exists(spark, path), frame, key)
    append_partitioned(fresh, path, partition_by=None)
    return spark.read.parquet(path)


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension (absent keys only) and return it."""
    return _write_dimension(spark, dimensions.vendor_dimension(warehouse_rows(spark, data_dir)), "dimension_vendor", "id_vendor")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension and the report of excluded out-of-range seconds."""
    rows = warehouse_rows(spark, data_dir)
    out = _write_dimension(spark, dimensions.time_dimension(rows), "dimension_time", "id_time")
    dimensions.excluded_seconds(rows).write.mode("overwrite").parquet(run_folder(spark, "excluded_seconds"))
    return out


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every zone row, then write the zone dimension (all rows or none)."""
    zones = dimensions.zone_dimension(zone_lookup(spark, data_dir))
    if dimensions.zone_violations(zones).limit(1).count():
        raise MartValidationError("zone lookup breaks a constraint; nothing written")
    return _write_dimension(spark, zones, "dimension_zone", "id_zone")


def trip_fact_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the fact (months replaced) and the quarantine; return the fact as written."""
    build = declared_mart(spark, data_dir)
    if strict and build.rejected.limit(1).count():
        raise MartValidationError("trip rows would be rejected; strict mode writes nothing")
    folder = run_folder(spark, "trip_fact_load")
    replace_partitions(build.fact, loads.fact_path(folder))
    replace_partitions(build.rejected, table_path(folder, QUARANTINE))
    return spark.read.parquet(loads.fact_path(folder)).select(*FACT_COLUMNS)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the whole mart; one summary row per table."""
    return write_mart(spark, declared_mart(spark, data_dir), run_folder(spark, "mart"))


def written_mart(spark: SparkSession, data_dir: str) -> str:
    """Build the mart under a new folder and return the folder."""
    root = run_folder(spark, "mart")
    write_mart(spark, declared_mart(spark, data_dir), root)
    return root


def incremental_mart_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_INGEST_AS_OF) -> DataFrame:
    """Refresh a mart built from the loaded files with the files a monthly ingest adds."""
    folder = run_folder(spark, "incremental_mart_refresh")
    rows, log = warehouse_rows(spark, data_dir), load_log(spark, data_dir)
    lookup = zone_lookup(spark, data_dir)
    before = lakeops.rows_of_files(rows, log)
    write_mart(spark, build_mart(spark, before, lookup), f"{folder}/mart")
    files = lakeops.ingest_candidates(listing(spark, data_dir), log, as_of)
    new_rows, _ = loads.append_files(spark, rows, files, f"{folder}/warehouse", f"{folder}/load_log")
    new_names = read_table(spark, data_dir, "loaded_files").select("file_name").unionByName(
        loads.read_log(spark, f"{folder}/load_log").select("file_name")
    )
    loaded_rows = lakeops.rows_of_files(rows, new_names)
    return loads.refresh_mart(spark, loaded_rows, new_rows, lookup, f"{folder}/mart")


def dimension_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a time dimension built from the loaded files with the seconds of all trip rows;
    return the appended rows."""
    rows, log = warehouse_rows(spark, data_dir), load_log(spark, data_dir)
    path = f"{run_folder(spark, 'dimension_insert_if_absent')}/dimension_time"
    append_partitioned(dimensions.time_dimension(lakeops.rows_of_files(rows, log)), path, partition_by=None)
    fresh = dimensions.insert_if_absent(spark.read.parquet(path), dimensions.time_dimension(rows), "id_time")
    ensure_checkpoint_dir(spark)
    fresh = fresh.checkpoint()
    append_partitioned(fresh, path, partition_by=None)
    return fresh


def wide_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the joined analysis frame as a table (replaced whole on a rerun) and read it."""
    path = f"{run_folder(spark, 'wide_materialize')}/trips_wide"
    overwrite_table(star_rows(spark, data_dir), path)
    return spark.read.parquet(path)


def wide_table_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The joined frame of the loaded files, brought up to date with the files offered since.

    ``as_of`` is a time, by default that of the latest offer.
    """
    rows, log, offers, lookup = warehouse_rows(spark, data_dir), load_log(spark, data_dir), listing(spark, data_dir), zone_lookup(spark, data_dir)
    root = run_folder(spark, "wide_table_refresh")
    held = lakeops.loaded_names(log).withColumn("source_month", month_of_file("file_name"))
    loads.refresh_wide_table(spark, rows, held, lookup, root)
    as_of = as_of or str(offers.agg(F.max("offered_at")).first()[0])
    return loads.refresh_wide_table(spark, rows, lakeops.ingest_candidates(offers, log, as_of), lookup, root)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of the five mart tables."""
    return integrity.table_row_counts(_declared_tables(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, table: str = "fact_yellow_taxi", n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a mart table, in table order or by ``order_by``."""
    return analytics.table_preview(_declared_tables(spark, data_dir)[table], n, order_by)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and values per fact key, counted from the orphan rows as written."""
    build = declared_mart(spark, data_dir)
    orphans = integrity.orphan_rows(build.rows, None, build.zone, build.payment)
    path = run_folder(spark, "orphan_rows")
    overwrite_table(orphans, path)
    return integrity.foreign_key_check(spark.read.schema(orphans.schema).parquet(path))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each mart table's constraints reject, per table and reason.

    Writes the valid rows of every table, ready to load, and beside them the rejected trips,
    seconds and zones (``quarantine_<table>``) with their reason.
    """
    build = declared_mart(spark, data_dir)
    folder = run_folder(spark, "constraint_check")
    replace_partitions(build.fact, loads.fact_path(folder))
    replace_partitions(build.rejected, table_path(folder, QUARANTINE))
    zones = dimensions.checked_zones(build.zone)
    seconds = build.excluded_seconds.withColumn("reason", F.lit("key_out_of_range"))
    outputs = {
        "dimension_vendor": build.vendor,
        "dimension_payment": build.payment,
        "dimension_time": build.time,
        "dimension_zone": zones.where("reason is null").drop("reason"),
        "quarantine_dimension_time": seconds,
        "quarantine_dimension_zone": zones.where("reason is not null"),
    }
    for table, frame in outputs.items():
        overwrite_table(frame, table_path(folder, table))
    rejected = [spark.read.parquet(table_path(folder, f"quarantine_dimension_{name}")) for name in ("time", "zone")]
    return integrity.constraint_rejects(quarantine_of(spark, folder), *rejected)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse with the fact and quarantine as written by the fact load."""
    build = declared_mart(spark, data_dir)
    folder = run_folder(spark, "load_reconciliation")
    replace_partitions(build.fact, loads.fact_path(folder))
    replace_partitions(build.rejected, table_path(folder, QUARANTINE))
    fact = spark.read.parquet(loads.fact_path(folder))
    return integrity.load_reconciliation(build.rows, fact, quarantine_of(spark, folder))


def write_remaining_mart(mart: Mart, fact: DataFrame, gone: dict[str, DataFrame], root: str) -> None:
    """Write a whole mart under ``root``: ``fact`` by month, and the dimensions without the
    members whose keys ``gone`` lists by table."""
    replace_partitions(fact, loads.fact_path(root))
    for table, key in DIMENSION_KEYS.items():
        frame = mart.tables()[table]
        kept = integrity.remove_members(frame, key, gone[table]) if table in gone else frame
        overwrite_table(kept, table_path(root, table))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply vendor, zone and time deletions to a built mart; return the fact afterwards."""
    root = written_mart(spark, data_dir)
    mart = read_mart(spark, root)
    requests = read_table(spark, data_dir, "deletion_requests")
    out = run_folder(spark, "after_delete")
    gone = {f"dimension_{target}": integrity.requested_keys(requests, target) for target in ("vendor", "zone", "time")}
    write_remaining_mart(mart, integrity.cascade_delete(mart.fact, requests), gone, out)
    return spark.read.parquet(loads.fact_path(out)).select(*FACT_COLUMNS)


def set_null_delete(spark: SparkSession, data_dir: str, set_null: bool = False) -> DataFrame:
    """Handle payment-type deletions on a built mart: refuse used types, delete unused ones.

    With ``set_null`` (for marts whose fact allows a NULL payment key) every requested type
    is deleted instead, and the whole mart is written to a new location with those trips'
    payment key set to NULL; the outcome of a type trips used is then 'set_null'. Otherwise
    the fact stays where it is, and only the payment dimension is written anew.
    """
    root = written_mart(spark, data_dir)
    mart = read_mart(spark, root)
    requests = read_table(spark, data_dir, "deletion_requests")
    ensure_checkpoint_dir(spark)
    outcomes = integrity.payment_deletions(mart.fact, mart.payment, requests).checkpoint()
    out = run_folder(spark, "after_payment_delete")
    if set_null:
        gone = {"dimension_payment": integrity.requested_keys(requests, "payment")}
        write_remaining_mart(mart, integrity.null_deleted_payments(mart.fact, requests), gone, out)
        return outcomes.withColumn(
            "outcome", F.when(F.col("outcome") == "refused", F.lit("set_null")).otherwise(F.col("outcome"))
        )
    overwrite_table(integrity.blocking_trips(mart.fact, outcomes), f"{out}/blocking_trips")
    gone = outcomes.where(F.col("outcome") == "deleted").select(F.col("id_payment_type").cast("bigint").alias("key"))
    overwrite_table(integrity.remove_members(mart.payment, "id_payment_type", gone), table_path(out, "dimension_payment"))
    return outcomes


# Data quality.


def _declared_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    return declared_mart(spark, data_dir).mart.tables()


def _written_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    return read_mart(spark, written_mart(spark, data_dir)).tables()


@contextmanager
def registered_mart(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, dict[str, DataFrame | None]]]:
    """Build the mart under a new folder and register the tables found there in a new catalog
    database, which is dropped at the end; gives the folder and the catalog's tables."""
    root = written_mart(spark, data_dir)
    database = f"mart_{uuid.uuid4().hex}"
    register_mart(spark, root, database)
    try:
        yield root, catalog_tables(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the mart, run the 36-check suite on the catalog's tables (only
    when the table gate passes) and store the report as a table."""
    with registered_mart(spark, data_dir) as (root, mart_tables):
        report_path = f"{root}/quality_report"
        overwrite_table(quality.run_suite(spark, mart_tables), report_path)
    return spark.read.parquet(report_path)


def dq_table_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each mart table exists in the catalog, and whether the suite may run."""
    with registered_mart(spark, data_dir) as (_, mart_tables):
        return quality.table_gate(spark, mart_tables)


def code_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each coded trip column departs from the file month before."""
    return quality.code_drift(lake_scan(spark, data_dir))


def _suite_of(check_type: str) -> list:
    return [c for c in quality.default_suite() if c.check_type == check_type]


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and pass/fail of each mart table."""
    counts = integrity.table_row_counts(_declared_tables(spark, data_dir))
    return counts.select(
        "table_name", "rows", F.when(F.col("rows") > 0, F.lit("pass")).otherwise(F.lit("fail")).alias("outcome")
    )


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, in the mart as written, of each column the quality suite requires."""
    return quality.required_columns(spark, _written_tables(spark, data_dir))


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type family against the type of each typed column of the mart as written."""
    return quality.column_types(spark, _written_tables(spark, data_dir))


def dq_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the columns the suite checks for missing values."""
    report = quality.run_suite(spark, _declared_tables(spark, data_dir), _suite_of("missing_count"))
    return quality.metric_rows(report, "missing_count", "missing")


def dq_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-value counts of the columns the suite checks for duplicates."""
    report = quality.run_suite(spark, _declared_tables(spark, data_dir), _suite_of("duplicate_count"))
    return quality.metric_rows(report, "duplicate_count", "duplicates")


def dq_invalid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range month and day counts of the time dimension."""
    report = quality.run_suite(spark, _declared_tables(spark, data_dir), _suite_of("invalid_count"))
    return quality.metric_rows(report, "invalid_count", "invalid")


# Estimates.


def approx_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct seconds per file month (HyperLogLog++)."""
    return sketches.approx_distinct_seconds(warehouse_rows(spark, data_dir))


def distinct_instants_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct seconds of every span of months, from one stored sketch per month."""
    path = f"{run_folder(spark, 'distinct_instants')}/month_sketches"
    loads.store_month_sketches(lake_scan(spark, data_dir), path)
    return sketches.distinct_seconds_by_span(spark.read.parquet(path))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten busiest pickup zone names from a frequent-items sketch."""
    return sketches.approx_top_names(star_rows(spark, data_dir), "zone_pickup")
