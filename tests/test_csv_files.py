"""Converting CSV trip files: typed values, text as it was, and damaged records set aside."""

import datetime
import math
import os

import pytest

from meterline.schemas import WAREHOUSE_SCHEMA
from meterline.sources.csv_files import convert_csv_files, damaged_records

# Made up for the test: trips with awkward text, and records that are damaged on purpose.
FIRST = '''VendorID,tpep_pickup_datetime,store_and_fwd_flag,total_amount,Colour
1,2022-01-05 10:00:00.123456,"a, ""b""
c ",0.1,red
2,unknown,N,5.0,blue
2,2022-03-13 02:30:00,"",NaN,
,2022-01-06 00:00:00,,1e-7,""
1,2022-01-07 00:00:00
x,2022-01-08 00:00:00,N,1.0,red
'''
SECOND = '''﻿total_amount,STORE_AND_FWD_FLAG,vendorid\r
100000000.005, N ,2\r
'''


@pytest.fixture()
def delivered(scratch):
    os.makedirs(f"{scratch}/in/2022")
    for name, text in {"yellow_tripdata_2022-01.csv": FIRST, "2022/yellow_tripdata_2022-02.PARQUET.CSV": SECOND, "empty.csv": "", "notes.txt": "x"}.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return f"{scratch}/in", f"{scratch}/out"


def test_values_and_damaged_records(spark, delivered):
    root, target = delivered
    rows = convert_csv_files(spark, root, target)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in WAREHOUSE_SCHEMA]
    got = {r.tpep_pickup_datetime: r for r in rows.collect()}
    assert len(got) == rows.count() == 4
    first = got[datetime.datetime(2022, 1, 5, 10, 0, 0, 123456)]
    assert (first.vendorid, first.store_and_fwd_flag, first.total_amount, first.source_file) == (1, 'a, "b"\nc ', 0.1, "yellow_tripdata_2022-01.parquet")
    gap = got[datetime.datetime(2022, 3, 13, 2, 30)]
    assert gap.store_and_fwd_flag == "" and math.isnan(gap.total_amount) and gap.source_month == datetime.date(2022, 1, 1)
    bare = got[datetime.datetime(2022, 1, 6)]
    assert (bare.vendorid, bare.store_and_fwd_flag, bare.total_amount) == (None, None, 1e-7)
    other = got[None]
    assert (other.vendorid, other.store_and_fwd_flag, other.total_amount, other.source_file) == (2, " N ", 100000000.005, "yellow_tripdata_2022-02.PARQUET")
    aside = damaged_records(spark, target).collect()
    assert {r.source_file for r in aside} == {"yellow_tripdata_2022-01.parquet"}
    assert {r.damaged_record for r in aside} == {"2,unknown,N,5.0,blue", "1,2022-01-07 00:00:00", "x,2022-01-08 00:00:00,N,1.0,red"}


def test_no_files_give_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert convert_csv_files(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
    assert damaged_records(spark, f"{scratch}/out").count() == 0


def test_long_file_lists_are_read_in_few_tasks(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i in range(120):  # made up for the test
        with open(f"{scratch}/in/yellow_tripdata_2022-01-{i}.csv", "w", encoding="utf-8") as file:
            file.write("vendorid\n1\n")
    spark.sparkContext.setJobGroup(scratch, "conversion")
    rows = convert_csv_files(spark, f"{scratch}/in", f"{scratch}/out")
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(scratch) for stage in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(info.numTasks for info in map(status.getStageInfo, stages) if info) <= 32
    assert rows.count() == 120
