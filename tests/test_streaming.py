"""Streaming ingest survives a restart: files seen before the stop are not loaded again."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.streaming import trips as streams


def write_trip_file(folder, name, vendor_ids):
    # made-up trip rows for the test
    n = len(vendor_ids)
    table = pa.table(
        {
            "VendorID": pa.array(vendor_ids, pa.int32()),
            "tpep_pickup_datetime": pa.array([dt.datetime(2024, 1, 2, 8, 0, i) for i in range(n)], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([dt.datetime(2024, 1, 2, 8, 30, i) for i in range(n)], pa.timestamp("us")),
            "PULocationID": pa.array([7] * n, pa.int32()),
            "DOLocationID": pa.array([7] * n, pa.int32()),
            "payment_type": pa.array([1] * n, pa.int64()),
            "total_amount": pa.array([10.0] * n),
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_restart_neither_loses_nor_repeats_files(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    loaded = spark.createDataFrame([("yellow_tripdata_2024-01-c.parquet",)], "file_name string")
    write_trip_file(os.path.join(landing, "2024", "01"), "yellow_tripdata_2024-01-a.parquet", [1, 2, 2])
    write_trip_file(os.path.join(landing, "2024", "01"), "yellow_tripdata_2024-01-c.parquet", [1])

    def run():
        streams.run_to_end(
            streams.start_trip_ingest(spark, landing, f"{out}/warehouse", f"{out}/log", f"{out}/checkpoint", loaded)
        )

    run()
    write_trip_file(os.path.join(landing, "2024", "01", "late"), "yellow_tripdata_2024-01-b.PARQUET", [2, 2])
    run()
    run()
    rows = spark.read.parquet(f"{out}/warehouse")
    per_file = {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()}
    assert per_file == {"yellow_tripdata_2024-01-a.parquet": 3, "yellow_tripdata_2024-01-b.PARQUET": 2}
    logged = sorted(r.file_name for r in spark.read.parquet(f"{out}/log").collect())
    assert logged == ["yellow_tripdata_2024-01-a.parquet", "yellow_tripdata_2024-01-b.PARQUET"]


def test_time_dimension_stream_inserts_each_second_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    write_trip_file(landing, "yellow_tripdata_2024-01-a.parquet", [1, 2])
    streams.run_to_end(streams.start_dim_time_append(spark, landing, f"{out}/dim", f"{out}/cp"))
    write_trip_file(landing, "yellow_tripdata_2024-01-b.parquet", [1, 2, 2])
    streams.run_to_end(streams.start_dim_time_append(spark, landing, f"{out}/dim", f"{out}/cp"))
    dim = spark.read.parquet(f"{out}/dim")
    assert dim.count() == dim.select("id_time").distinct().count() == 6


@pytest.fixture()
def small_files(scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(120):
        write_trip_file(landing, f"yellow_tripdata_2024-01-{i}.parquet", [1, 2])
    return landing


def batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_many_small_files_arrive_in_one_batch(spark, scratch, small_files):
    streams.run_to_end(streams.start_dim_time_append(spark, small_files, f"{scratch}/dim", f"{scratch}/cp"))
    assert batches(f"{scratch}/cp") == 1
    assert spark.read.parquet(f"{scratch}/dim").count() == 4


def test_zone_counts_take_many_small_files_at_once(spark, scratch, small_files):
    zones = spark.createDataFrame([(7,)], "id_zone int")
    streams.run_to_end(streams.start_zone_hour_counts(spark, small_files, zones, f"{scratch}/result", f"{scratch}/cp"))
    assert batches(f"{scratch}/cp") == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/result").collect()] == [(7, 8, 240)]


def test_monthly_kpis_take_many_small_files_at_once(spark, scratch, small_files):
    zones = spark.createDataFrame([(7,)], "id_zone int")
    streams.run_to_end(streams.start_monthly_kpis(spark, small_files, zones, f"{scratch}/result", f"{scratch}/cp"))
    assert batches(f"{scratch}/cp") == 1
    assert [(r.trips, r.total_revenue) for r in streams.monthly_kpis_result(spark, f"{scratch}/result").collect()] == [(240, 2400)]


def test_trip_ingest_takes_many_small_files_at_once(spark, scratch, small_files):
    streams.run_to_end(streams.start_trip_ingest(spark, small_files, f"{scratch}/warehouse", f"{scratch}/log", f"{scratch}/cp"))
    assert batches(f"{scratch}/cp/rows") == batches(f"{scratch}/cp/log") == 1
    assert spark.read.parquet(f"{scratch}/warehouse").count() == 240


def test_small_files_are_listed_in_few_tasks(spark, scratch, small_files):
    zones = spark.createDataFrame([(7,)], "id_zone int")
    queries = streams.start_fact_load(spark, small_files, zones, f"{scratch}/mart", f"{scratch}/cp")
    streams.run_to_end(queries)
    status = spark.sparkContext.statusTracker()
    for query in queries:
        stages = [stage for job in status.getJobIdsForGroup(query.runId) for stage in status.getJobInfo(job).stageIds]
        tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
        assert tasks and max(tasks) <= 32
    assert spark.read.parquet(f"{scratch}/mart/fact_yellow_taxi").count() == 240


def test_trip_ingest_writes_few_files_from_many_small_ones(spark, scratch, small_files):
    size = 64 << 20
    streams.run_to_end(
        streams.start_trip_ingest(spark, small_files, f"{scratch}/warehouse", f"{scratch}/log", f"{scratch}/cp", bytes_per_batch=size)
    )
    rows = spark.read.parquet(f"{scratch}/warehouse")
    assert len(rows.inputFiles()) <= 2 and rows.count() == 240


def test_streams_read_only_the_columns_they_use(spark, scratch, small_files, capsys):
    zones = spark.createDataFrame([(7,)], "id_zone int")
    _, log = streams.start_trip_ingest(spark, small_files, f"{scratch}/warehouse", f"{scratch}/log", f"{scratch}/cp")
    *_, dims = streams.start_fact_load(spark, small_files, zones, f"{scratch}/mart", f"{scratch}/cp-fact")
    times = streams.start_dim_time_append(spark, small_files, f"{scratch}/dim", f"{scratch}/cp-time")
    streams.run_to_end([log, dims, times])
    for query in (log, dims, times):
        query.explain()
        plan = capsys.readouterr().out
        assert "ReadSchema" in plan and "total_amount" not in plan
    assert spark.read.parquet(f"{scratch}/log").count() == 120
