"""Loads and rebuilds that follow an interrupted run or a corrected lookup."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from meterline.operators import integrity
from meterline.plans import jobs
from meterline.plans.mart import build_mart, quarantine_of, read_mart, write_mart


def test_rebuild_with_a_corrected_lookup_leaves_no_stale_rows(spark, small_dir, scratch):
    zones = jobs.zone_lookup(spark, small_dir)
    all_rows = jobs.warehouse_rows(spark, small_dir)
    months = [r[0] for r in all_rows.select("source_month").distinct().orderBy("source_month").limit(2).collect()]
    busy = all_rows.where((F.col("source_month") == months[0]) & F.col("vendorid").isNotNull()).groupBy("pulocationid").count().orderBy(F.desc("count")).first()[0]
    sound = all_rows.where(F.col("source_month") == months[0]).where((F.col("pulocationid") == busy) & (F.col("dolocationid") == busy) & F.col("payment_type").between(0, 5))
    rows = all_rows.where(F.col("source_month") == months[1]).unionByName(sound.limit(5)).cache()
    id_column = zones.columns[0]
    for lookup in (zones.where(F.col(id_column) != busy), zones):
        write_mart(spark, build_mart(spark, rows, lookup), scratch)
        assert read_mart(spark, scratch).fact.count() + quarantine_of(spark, scratch).count() == rows.count()


def test_copies_take_one_scan(spark, small_dir):
    plan = integrity.duplicate_trip_rows(jobs.warehouse_rows(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_distinct_keys_of_an_empty_warehouse(spark):
    empty = spark.createDataFrame([], "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert [r.distinct_values for r in integrity.distinct_keys(empty).collect()] == [0, 0, 0]


def test_launcher_settings_survive():
    code = "from meterline.session import build_session; s = build_session(); print('KEPT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.sql.shuffle.partitions=37 pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "KEPT local[3] 37" in done.stdout
