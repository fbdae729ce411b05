"""Demand, travel times, arrivals and refreshes over made-up trips, with results worked out by hand."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from meterline.operators import demand, integrity, travel
from meterline.plans import jobs
from meterline.sources.warehouse import replace_months

JANUARY, FEBRUARY, MARCH = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
HOURLY = "source_month date, id_zone_pickup int, pickup_date date, hour int, trips long"


def day(month, number):
    return month.replace(day=number)


def test_spikes_count_days_without_trips(spark):
    # January 2024 has five Mondays: one with 9 trips, four without any.
    rows = [(JANUARY, 1, day(JANUARY, 8), 8, 4), (JANUARY, 1, day(JANUARY, 8), 9, 5), (JANUARY, 2, day(JANUARY, 2), 8, 1), (JANUARY, 1, day(FEBRUARY, 5), 8, 99)]
    hourly = spark.createDataFrame(rows, HOURLY)
    found = {(r.id_zone_pickup, r.pickup_date): r for r in demand.demand_spikes(hourly, threshold=1.9).collect()}
    assert set(found) == {(1, day(JANUARY, 8)), (2, day(JANUARY, 2))}
    busy = found[1, day(JANUARY, 8)]
    assert (busy.weekday, busy.trips, busy.usual_trips, busy.spread) == (1, 9, pytest.approx(1.8), pytest.approx(3.6))
    assert demand.demand_spikes(hourly, threshold=2).count() == 0  # 1.8 + 2 * 3.6 is exactly 9


def test_forecast_follows_growth_and_covers_every_slot(spark):
    rng, rows = random.Random(1), []
    for level, month in ((10, JANUARY), (20, FEBRUARY), (40, MARCH)):
        rows += [(month, 1, day(month, d), 8, level + rng.randrange(3)) for d in range(1, 30)]
    zones = spark.createDataFrame([(1,), (2,), (None,)], "id_zone int")
    hourly = spark.createDataFrame([*rows, (MARCH, 1, day(FEBRUARY, 3), 8, 1000)], HOURLY)
    got = {(r.id_zone_pickup, r.pickup_date, r.hour): r for r in demand.demand_forecast(hourly, zones, MARCH).collect()}
    assert len(got) == 2 * 31 * 24
    assert got[1, day(MARCH, 5), 8].actual_trips >= 40 and got[1, day(MARCH, 31), 8].actual_trips == 0
    # The mean of both months is about 15; the later one was busier, and growth was seen before.
    assert 14 < got[1, day(MARCH, 5), 8].predicted_trips < 25
    assert got[2, day(MARCH, 5), 8].predicted_trips == got[1, day(MARCH, 5), 9].predicted_trips == 0
    assert demand.demand_forecast(hourly, zones, JANUARY).count() == 0


def test_later_files_never_change_a_forecast(spark):
    zones = spark.createDataFrame([(1,)], "id_zone int")
    rows = [(m, 1, day(m, d), 8, d % 5 + 3 * i) for i, m in enumerate((JANUARY, FEBRUARY, MARCH)) for d in range(1, 29)]
    busier = [(*r[:4], 10 * r[4]) if r[0] == MARCH else r for r in rows]
    first, second = [{(r.pickup_date, r.hour): r.predicted_trips for r in demand.demand_forecast(spark.createDataFrame(t, HOURLY), zones, MARCH).collect()} for t in (rows, busier)]
    assert first == pytest.approx(second)


def test_percentiles_are_durations_that_occur(spark):
    trips = [(1, 2, s) for s in (60, 120, 180, 600)] + [(2, 1, 7)] * 3 + [(1, 1, 0), (1, 1, -5)]
    fact = spark.createDataFrame([(a, b, 100, 100 + s) for a, b, s in trips], "id_zone_pickup int, id_zone_dropoff int, id_time_pickup int, id_time_dropoff int")
    assert {tuple(r) for r in travel.zone_travel_times(fact).collect()} == {(1, 2, 4, 120, 600), (2, 1, 3, 7, 7)}


def test_a_trip_counts_under_each_problem(spark, small_dir):
    fact = jobs.fact_of(spark, small_dir).limit(1)
    amounts = {"fare_amount": "10", "tip_amount": "2"} | dict.fromkeys(("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"), "null")
    for total, end, want in (("12.00", 5, []), ("12.01", 5, ["total_mismatch"]), ("null", 4, ["dropoff_before_pickup", "missing_total"]), ("-12", 5, ["negative_total", "total_mismatch"])):
        values = amounts | {"total_amount": total}
        row = fact.withColumns({c: F.expr(f"cast({v} as decimal(10,2))") for c, v in values.items()} | {"id_time_pickup": F.lit(5), "id_time_dropoff": F.lit(end)})
        assert integrity.measure_problems(row).first().problems == want


def stored_files(folder):
    return {os.path.join(p, f): os.stat(os.path.join(p, f)).st_mtime_ns for p, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_month_that_becomes_empty_leaves_the_others(spark, scratch):
    table = spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2), (None, 3)], "source_month date, x int")
    replace_months(table, table, f"{scratch}/t")
    before = stored_files(f"{scratch}/t/source_month=2024-02-01")
    replace_months(table.limit(0), table.where("x <> 2"), f"{scratch}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("source_month", "x").collect()] == [(FEBRUARY, 2)]
    assert stored_files(f"{scratch}/t/source_month=2024-02-01") == before


def test_quality_checks_can_fail(spark, small_dir, monkeypatch):
    root = jobs.written_mart(spark, small_dir)
    spark.read.parquet(f"{root}/dimension_vendor").drop("vendor_name").write.parquet(f"{root}/half/dimension_vendor")
    for table in ("dimension_time", "dimension_zone", "dimension_payment", "fact_yellow_taxi"):
        frame = spark.read.parquet(f"{root}/{table}").limit(50)
        frame.write.parquet(f"{root}/half/{table}")
        frame.write.parquet(f"{root}/less/{table}")
    monkeypatch.setattr(jobs, "written_mart", lambda *args: f"{root}/half")
    failed = {(r.table_name, r.check_type, r.metric_value) for r in jobs.data_quality_run(spark, small_dir).collect() if r.outcome == "fail" and r.table_name == "dimension_vendor"}
    assert ("dimension_vendor", "schema", 1) in failed
    monkeypatch.setattr(jobs, "written_mart", lambda *args: f"{root}/less")
    assert {(r.table_name, r.present, r.suite_runs) for r in jobs.dq_table_gate(spark, small_dir).collect() if not r.present} == {("dimension_vendor", False, False)}
    report = jobs.data_quality_run(spark, small_dir).collect()
    assert len(report) == 5 and {r.table_name for r in report if r.metric_value == 1 and r.outcome == "fail"} == {"dimension_vendor"}
