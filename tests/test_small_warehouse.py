"""Jobs over a warehouse of six made-up trips, with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from meterline.functions.labels import decode_vendor
from meterline.plans import jobs
from meterline.plans.mart import read_mart
from meterline.schemas import TRIP_FILE_SCHEMA, ZONE_LOOKUP_SCHEMA
from meterline.session import run_folder

JAN, FEB = "yellow_tripdata_2023-01-p001.parquet", "yellow_tripdata_2023-02-p001.parquet"
JANUARY, FEBRUARY = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
# file, vendor, pickup, minutes, pickup zone, drop-off zone, payment, total
TRIPS = [
    (JAN, 1, "2023-01-02T08:00", 10, 1, 2, 1, 10.0),
    (JAN, 1, "2023-01-02T08:30", 20, 1, 2, 1, 0.0),
    (JAN, 2, "2023-01-03T09:00", -6, 2, 1, 2, 5.5),
    (FEB, 2, "2023-02-01T09:00", 30, 2, 2, 1, 7.0),
    (FEB, None, "2023-02-01T10:00", 5, 1, 1, 1, 9.0),
    (FEB, 1, "2023-02-01T10:00", 5, 9, 1, 8, 9.0),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = run_folder(spark, "small-warehouse")
    rows = []
    for file, vendor, start, minutes, pickup, dropoff, payment, total in TRIPS:
        start = dt.datetime.fromisoformat(start)
        row = dict.fromkeys(TRIP_FILE_SCHEMA.names) | {"source_file": file, "vendorid": vendor, "payment_type": payment, "total_amount": total}
        rows.append(row | {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes), "pulocationid": pickup, "dolocationid": dropoff})
    offered = dt.datetime(2023, 3, 1)
    tables = {
        "trip_records": (rows, T.StructType([T.StructField("source_file", T.StringType()), *TRIP_FILE_SCHEMA.fields])),
        "taxi_zones": ([(1, "Queens", "Alpha", None), (2, "Queens", "Beta", None)], ZONE_LOOKUP_SCHEMA),
        "landing_files": ([(f"tripdata/{f}", offered, 10) for f in (JAN, FEB)], "file_key string, offered_at timestamp_ntz, size_bytes long"),
        "loaded_files": ([(JAN, offered)], "file_name string, loaded_at timestamp_ntz"),
        "deletion_requests": ([("vendor", 2), ("payment", 1), ("payment", 3)], "target string, key_value long"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def vendors(spark):
    return [r[0] for r in spark.range(1, 3).select(decode_vendor("id")).collect()]


EXPECTED = {
    "zone_flow_matrix": {(1, 2, 2, Decimal("10.00")), (2, 1, 1, Decimal("5.50")), (2, 2, 1, Decimal("7.00"))},
    "peak_values": {("day", 2), ("hour", 2), ("month", 3), ("week", 3), ("pickup_zone", 2), ("dropoff_zone", 3), ("vendor_trips", 2), ("vendor_mean_amount", 6.25)},
    "foreign_key_check": {("id_vendor", 1, 0), ("id_time_pickup", 0, 0), ("id_time_dropoff", 0, 0), ("id_zone_pickup", 1, 1), ("id_zone_dropoff", 0, 0), ("id_payment_type", 1, 1)},
    "constraint_check": {("fact_yellow_taxi", "null_vendor", 1), ("fact_yellow_taxi", "unknown_pickup_zone", 1)},
    "backfill_months": {(FEBRUARY, 1, 3)},
    "incremental_mart_refresh": {(JANUARY, 3, 0), (FEBRUARY, 1, 2)},
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, folder, job):
    rows = [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()]
    assert set(rows) == EXPECTED[job] and len(rows) == len(EXPECTED[job])


def test_figures_by_vendor(spark, folder, vendors):
    revenue = {tuple(r) for r in jobs.monthly_revenue_by_vendor(spark, folder).collect()}
    assert revenue == {(2023, 1, vendors[0], 2, Decimal("10.00")), (2023, 1, vendors[1], 1, Decimal("5.50")), (2023, 2, vendors[1], 1, Decimal("7.00"))}
    minutes = {tuple(r) for r in jobs.vendor_trip_duration(spark, folder).collect()}
    assert minutes == {(vendors[0], 2, 15.0, 0), (vendors[1], 2, 12.0, 1)}


def test_payment_shares(spark, folder):
    shares = {(r.source_month, r.trips): r.share_pct for r in jobs.payment_share_by_month(spark, folder).collect()}
    assert shares == {(JANUARY, 2): pytest.approx(200 / 3), (JANUARY, 1): pytest.approx(100 / 3), (FEBRUARY, 1): 100.0}


def test_time_breakdowns(spark, folder):
    rows = {(r.breakdown, r.value, r.trips) for r in jobs.dashboard_time_breakdowns(spark, folder).collect()}
    by_day = {("day", 1, 1), ("day", 2, 2), ("day", 3, 1), ("hour", 8, 2), ("hour", 9, 2)}
    assert rows == by_day | {("month", 1, 3), ("month", 2, 1), ("week", 1, 3), ("week", 5, 1)}


def test_deletion_leaves_a_whole_mart_by_month(spark, folder, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "run_folder", lambda *args: made.append(run_folder(*args)) or made[-1])
    assert jobs.cascade_delete(spark, folder).count() == 2
    mart = read_mart(spark, made[-1])
    assert None not in mart.tables().values()
    assert [r.id_vendor for r in mart.vendor.collect()] == [1]
    assert "PartitionFilters: [isnotnull(source_month" in mart.fact.where("source_month = date'2023-01-01'")._jdf.queryExecution().toString()


def test_quality_jobs_check_written_tables_and_leave_no_database(spark, folder, monkeypatch):
    before = spark.sql("show databases").count()
    assert all(r.suite_runs for r in jobs.dq_table_gate(spark, folder).collect())
    assert spark.sql("show databases").count() == before
    assert all(r.present for r in jobs.dq_required_columns(spark, folder).collect())
    written = jobs.written_mart(spark, folder)
    spark.createDataFrame([("1",)], "id_vendor string").write.mode("overwrite").parquet(f"{written}/dimension_vendor")
    monkeypatch.setattr(jobs, "written_mart", lambda *args: written)
    assert [r.column_name for r in jobs.dq_required_columns(spark, folder).collect() if not r.present] == ["vendor_name"]
    assert [r.column_name for r in jobs.dq_column_types(spark, folder).collect() if not r.ok] == ["id_vendor"]


def test_jobs_run_on_trip_files_whose_types_drift(spark, folder, scratch):
    times = pa.array([dt.datetime(2023, 1, 2, 8)], pa.timestamp("us"))
    for name, total in ((JAN, pa.array([3], pa.int64())), (FEB, pa.array([1.5]))):
        os.makedirs(f"{scratch}/tripdata/{name[16:23]}")
        trip = {"VendorID": pa.array([1], pa.int64()), "tpep_pickup_datetime": times, "tpep_dropoff_datetime": times}
        places = {"PULocationID": pa.array([1], pa.int32()), "DOLocationID": pa.array([2], pa.int64()), "payment_type": total.cast(pa.int64(), safe=False), "total_amount": total}
        pq.write_table(pa.table(trip | places), f"{scratch}/tripdata/{name[16:23]}/{name}")
    spark.read.parquet(f"{folder}/taxi_zones.parquet").write.parquet(f"{scratch}/taxi_zones.parquet")
    assert jobs.total_revenue(spark, scratch).first()[0] == Decimal("4.50")
