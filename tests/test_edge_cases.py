"""Hand-built rows for the rules the jobs depend on."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from meterline.functions.money import money_problem, to_money
from meterline.functions.timekeys import epoch_second
from meterline.operators import analytics, dimensions, integrity, quality
from meterline.operators.fact import classify_trips, fact_rows
from meterline.operators.star import star_join
from meterline.schemas import WAREHOUSE_SCHEMA
from meterline.sources.lake import read_lake
from meterline.sources.zones import clean_zone_lookup


def trip(**kw):
    row = {f.name: None for f in WAREHOUSE_SCHEMA.fields}
    row.update(
        source_file="yellow_tripdata_2024-03-p000.parquet",
        vendorid=2,
        tpep_pickup_datetime=dt.datetime(2024, 3, 5, 10, 0, 0),
        tpep_dropoff_datetime=dt.datetime(2024, 3, 5, 10, 20, 0),
        pulocationid=1,
        dolocationid=2,
        payment_type=1,
        total_amount=10.0,
        source_month=dt.date(2024, 3, 1),
    )
    row.update(kw)
    return row


def trips_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in WAREHOUSE_SCHEMA.fields) for r in rows], WAREHOUSE_SCHEMA)


def zones_df(spark, names=None):
    names = names or {1: "Alpha", 2: "Beta", 3: "Gamma"}
    lookup = spark.createDataFrame(
        [(k, "Borough", v, "Core") for k, v in names.items()], "locationid int, borough string, zone string, service_zone string"
    )
    return dimensions.zone_dimension(clean_zone_lookup(lookup))


def test_money_rounds_half_away_from_zero_and_flags_problems(spark):
    df = spark.createDataFrame([(1.005,), (-0.125,), (float("nan"),), (1e8,), (99999999.995,), (None,)], "x double")
    got = df.select(to_money("x").alias("m"), money_problem("x").alias("p")).collect()
    assert [r.m for r in got] == [Decimal("1.01"), Decimal("-0.13"), None, None, None, None]
    assert [r.p for r in got] == [None, None, "nan", "overflow", "overflow", None]


def test_time_keys_are_zone_free_and_floored(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30, 0),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)],
            "ts timestamp_ntz",
        )
        keys = [r.k for r in df.select(epoch_second("ts").alias("k")).collect()]
        assert keys == [1710037800, -1]
        rows = trips_df(spark, [trip(tpep_pickup_datetime=dt.datetime(2024, 3, 10, 2, 30, 0), tpep_dropoff_datetime=None)])
        t = dimensions.time_dimension(rows).collect()
        assert [(r.id_time, r.hour) for r in t] == [(1710037800, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_dimension_truncates_and_deduplicates(spark):
    rows = trips_df(
        spark,
        [
            trip(tpep_pickup_datetime=dt.datetime(2024, 1, 1, 0, 0, 59, 200000), tpep_dropoff_datetime=dt.datetime(2024, 12, 30, 8, 0, 0)),
            trip(tpep_pickup_datetime=dt.datetime(2024, 1, 1, 0, 0, 59, 600000), tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 8, 0, 0)),
            trip(tpep_pickup_datetime=dt.datetime(2040, 1, 1, 0, 0, 0), tpep_dropoff_datetime=None),
        ],
    )
    t = {r.id_time: r for r in dimensions.time_dimension(rows).collect()}
    assert len(t) == 3
    first = t[1704067259]
    assert (first.seconde, first.minute, first.year) == (59, 0, 2024)
    late_december = [r for r in t.values() if r.month == 12][0]
    assert (late_december.week, late_december.year) == (1, 2024)
    new_year = [r for r in t.values() if r.year == 2023][0]
    assert new_year.week == 52
    assert dimensions.excluded_seconds(rows).count() == 1


def test_fact_rejects_with_first_reason_and_keeps_repeats(spark):
    rows = trips_df(
        spark,
        [
            trip(),
            trip(),
            trip(vendorid=None, payment_type=9),
            trip(payment_type=9),
            trip(pulocationid=999),
            trip(tpep_pickup_datetime=dt.datetime(2040, 1, 1)),
            trip(total_amount=1e8),
            trip(tpep_dropoff_datetime=dt.datetime(2024, 3, 5, 9, 0, 0), total_amount=-4.0),
        ],
    )
    classified = classify_trips(rows, zones_df(spark))
    reasons = sorted((r.reason or "") for r in classified.collect())
    assert reasons == ["", "", "", "amount_overflow", "bad_pickup_time", "null_vendor", "unknown_payment", "unknown_pickup_zone"]
    assert fact_rows(classified).count() == 3


def test_kpis_count_nulls_and_negatives_as_the_dashboard_does(spark):
    rows = trips_df(spark, [trip(total_amount=10.0), trip(total_amount=0.0), trip(total_amount=-4.0), trip(total_amount=None)])
    zones = zones_df(spark)
    star = star_join(fact_rows(classify_trips(rows, zones)), zones)
    k = analytics.dashboard_kpis(star).collect()[0]
    assert (k.trips, k.total_revenue, k.zero_total_trips, k.cancellation_rate) == (4, Decimal("6.00"), 1, 25.0)
    mean = analytics.vendor_mean_amount(star).collect()[0]
    assert (mean.mean_text, mean.label) == ("2.00", "VeriFone Inc.: 2.00")
    f = analytics.formatted_kpis(analytics.dashboard_kpis(star)).collect()[0]
    assert (f.revenue_text, f.rate_text) == ("6$", "25.00%")


def test_top_zones_break_ties_by_name_and_merge_shared_names(spark):
    zones = zones_df(spark, {1: "Beta", 2: "Alpha", 3: "Beta", 4: "Café", 5: "Café"})
    rows = trips_df(spark, [trip(pulocationid=z) for z in (1, 2, 2, 3, 4, 5)])
    star = star_join(fact_rows(classify_trips(rows, zones)), zones)
    got = [(r.rank, r.zone_name, r.trips) for r in analytics.top_zones(star, "zone_pickup", k=3).collect()]
    assert got == [(1, "Alpha", 2), (2, "Beta", 2), (3, "Café", 1)]


def test_vendor_threshold_keeps_groups_at_the_threshold(spark):
    star = spark.createDataFrame([("A",)] * 3 + [("B",)] * 2, "vendor_name string")
    assert [r.vendor_name for r in analytics.vendor_trips(star, min_trips=3).collect()] == ["A"]


def test_week_label_drops_weeks_after_seven(spark):
    star = spark.createDataFrame([(7, 1), (8, 2)], "week int, weekday int")
    assert [(r.week, r.week_label) for r in analytics.trips_by_week_label(star).collect()] == [(7, "Dim")]
    assert analytics.trips_by_weekday(star).count() == 2


def test_quality_metrics_on_dirty_columns(spark):
    keys = spark.createDataFrame([(1, 0), (1, 1), (1, 12), (None, 13), (None, None)], "id_time int, month int")
    checks = [
        quality.Check("dimension_time", "duplicate_count", "id_time"),
        quality.Check("dimension_time", "missing_count", "id_time"),
        quality.Check("dimension_time", "invalid_count", "month", "fail", 1, 12),
    ]
    got = {(r.check_type, r.column_name): r.metric_value for r in quality.table_metrics(keys, "dimension_time", checks).collect()}
    assert got[("duplicate_count", "id_time")] == 1
    assert got[("missing_count", "id_time")] == 2
    assert got[("invalid_count", "month")] == 2
    assert got[("row_count", None)] == 5


def test_gate_skips_the_suite_when_a_table_is_missing(spark):
    tables = {"dimension_vendor": spark.createDataFrame([(1, "x")], "id_vendor int, vendor_name string")}
    report = quality.run_suite(spark, tables).collect()
    assert {r.check_type for r in report} == {"table_gate"}
    assert {r.table_name for r in report if r.metric_value == 0} == {"dimension_vendor"} and len(report) == 5


def test_zone_lookup_unknown_markers_become_null(spark):
    lookup = spark.createDataFrame(
        [(1, "N/A", "", " Spaced "), (2, "B", "N/A", "Core")], "LocationID int, Borough string, Zone string, service_zone string"
    )
    got = clean_zone_lookup(lookup).orderBy("locationid").collect()
    assert (got[0].borough, got[0].zone, got[0].service_zone) == (None, None, " Spaced ")
    assert got[1].zone is None


def test_insert_if_absent_never_updates(spark):
    existing = spark.createDataFrame([(1, "old")], "id_vendor int, vendor_name string")
    candidates = spark.createDataFrame([(1, "new"), (2, "two"), (None, "none")], "id_vendor int, vendor_name string")
    assert [tuple(r) for r in dimensions.insert_if_absent(existing, candidates, "id_vendor").collect()] == [(2, "two")]


def test_cascade_delete_removes_trips_in_either_zone_role(spark):
    fact = spark.createDataFrame(
        [(2, 10, 20, 1, 3, 1), (2, 10, 20, 3, 1, 1), (2, 10, 20, 1, 1, 1)],
        "id_vendor int, id_time_pickup int, id_time_dropoff int, id_zone_pickup int, id_zone_dropoff int, id_payment_type int",
    )
    requests = spark.createDataFrame(
        [(1, "zone", 3, None), (2, "zone", 3, None), (3, "payment", 1, None)],
        "request_id bigint, target string, key_value bigint, requested_at timestamp_ntz",
    )
    assert integrity.cascade_delete(fact, requests).count() == 1
    payments = spark.createDataFrame([(1, "Credit card"), (3, "No charge")], "id_payment_type int, payment_method string")
    more = requests.unionByName(spark.createDataFrame([(4, "payment", 3, None), (5, "payment", 8, None)], requests.schema))
    outcomes = {r.id_payment_type: r.outcome for r in integrity.payment_deletions(fact, payments, more).collect()}
    assert outcomes == {1: "refused", 3: "deleted", 8: "absent"}


def test_lake_reader_handles_case_drift_nesting_and_stray_objects(spark, scratch):
    root = os.path.join(scratch, "tripdata")
    os.makedirs(os.path.join(root, "2024", "01"))
    os.makedirs(os.path.join(root, "2024", "02", "redelivery"))
    ts = pa.array([dt.datetime(2024, 1, 3, 8, 0)], pa.timestamp("us"))
    first = pa.table({"VendorID": pa.array([1], pa.int32()), "tpep_pickup_datetime": ts, "Airport_fee": [1.25]})
    second = pa.table({"vendorid": pa.array([2], pa.int64()), "tpep_pickup_datetime": ts, "airport_fee": [0.5]})
    pq.write_table(first, os.path.join(root, "2024", "01", "yellow_tripdata_2024-01.parquet"))
    pq.write_table(second, os.path.join(root, "2024", "02", "redelivery", "yellow_tripdata_2024-02.PARQUET"))
    with open(os.path.join(root, "2024", "01", "README.txt"), "w") as fh:
        fh.write("not a trip file")
    got = read_lake(spark, root).orderBy("source_file").collect()
    assert [(r.source_file, r.vendorid, r.airport_fee, str(r.source_month)) for r in got] == [
        ("yellow_tripdata_2024-01.parquet", 1, 1.25, "2024-01-01"),
        ("yellow_tripdata_2024-02.PARQUET", 2, 0.5, "2024-02-01"),
    ]
    assert got[0].total_amount is None


def test_distinct_keys_count_null_once(spark):
    rows = trips_df(spark, [trip(vendorid=1), trip(vendorid=None), trip(vendorid=None)])
    got = {r.key_column: r.distinct_values for r in integrity.distinct_keys(rows).collect()}
    assert got["vendorid"] == 2
    assert got["tpep_pickup_datetime"] == 1


def test_copies_compare_nan_and_signed_zero_as_equal(spark):
    rows = trips_df(
        spark,
        [
            trip(fare_amount=float("nan"), tip_amount=0.0),
            trip(fare_amount=float("nan"), tip_amount=-0.0),
            trip(fare_amount=1.0),
        ],
    ).drop("source_month")
    got = [(r.distinct_repeated, r.extra_rows) for r in integrity.duplicate_trip_rows(rows).collect()]
    assert got == [(1, 1)]


def test_zone_csv_reads_unknown_markers_as_null(spark, scratch):
    from meterline.sources.zones import read_zone_csv

    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n2,N/A,"",N/A\n3,Queens, Trailing ,Boro Zone\n')
    got = read_zone_csv(spark, path).orderBy("locationid").collect()
    assert (got[1].borough, got[1].zone, got[1].service_zone) == (None, None, None)
    assert got[2].zone == " Trailing "


def test_monthly_frames_with_drifting_types_union_by_name(spark, scratch):
    from meterline.sources.lake import union_months

    ts = pa.array([dt.datetime(2024, 1, 3, 8, 0)], pa.timestamp("us"))
    old = os.path.join(scratch, "yellow_tripdata_2023-12.parquet")
    new = os.path.join(scratch, "yellow_tripdata_2024-01.parquet")
    pq.write_table(pa.table({"VendorID": pa.array([1], pa.int64()), "tpep_pickup_datetime": ts, "passenger_count": pa.array([2], pa.int64())}), old)
    pq.write_table(pa.table({"vendorid": pa.array([2], pa.int32()), "tpep_pickup_datetime": ts, "passenger_count": [1.0], "Airport_fee": [1.75]}), new)
    frames = [spark.read.parquet(p).withColumn("source_file", F.col("_metadata.file_name")) for p in (old, new)]
    got = union_months(frames).orderBy("source_file").collect()
    assert [(r.vendorid, r.passenger_count, r.airport_fee, str(r.source_month)) for r in got] == [
        (1, 2.0, None, "2023-12-01"),
        (2, 1.0, 1.75, "2024-01-01"),
    ]


def test_mart_tables_are_created_and_registered(spark, scratch):
    from meterline.plans.mart import catalog_tables, create_mart

    create_mart(spark, os.path.join(scratch, "mart"), database="mart_case")
    tables = catalog_tables(spark, "mart_case")
    assert all(df is not None and df.count() == 0 for df in tables.values())
    assert [f.dataType.simpleString() for f in tables["fact_yellow_taxi"].schema.fields][-2:] == ["decimal(10,2)", "date"]
    report = quality.run_suite(spark, tables)
    assert report.where("check_type = 'row_count' AND outcome = 'fail'").count() == 5


def test_set_null_option_clears_the_payment_key(spark):
    fact = spark.createDataFrame([(1, 5), (2, 1)], "id_vendor int, id_payment_type int")
    requests = spark.createDataFrame([(1, "payment", 5, None)], "request_id bigint, target string, key_value bigint, requested_at timestamp_ntz")
    got = sorted((r.id_vendor, r.id_payment_type) for r in integrity.null_deleted_payments(fact, requests).collect())
    assert got == [(1, None), (2, 1)]


def test_text_numbers_coerce_to_null(spark):
    from meterline.functions.numbers import to_number

    df = spark.createDataFrame([("1.5",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(to_number("v")).collect()] == [1.5, None, None]


def test_empty_input_gives_zero_counts_and_a_null_rate(spark):
    star = spark.createDataFrame([], "total_amount decimal(10,2), vendor_name string")
    k = analytics.dashboard_kpis(star).collect()[0]
    assert (k.trips, k.total_revenue, k.zero_total_trips, k.cancellation_rate) == (0, Decimal("0.00"), 0, None)
    f = analytics.formatted_kpis(analytics.dashboard_kpis(star)).collect()[0]
    assert (f.revenue_text, f.rate_text) == ("0$", None)


def test_unreadable_lake_files_fail_by_default_and_can_be_skipped(spark, scratch):
    import pytest

    root = os.path.join(scratch, "lake")
    os.makedirs(root)
    ts = pa.array([dt.datetime(2024, 1, 3, 8, 0)], pa.timestamp("us"))
    pq.write_table(pa.table({"vendorid": pa.array([1], pa.int32()), "tpep_pickup_datetime": ts}), os.path.join(root, "yellow_tripdata_2024-01.parquet"))
    with open(os.path.join(root, "yellow_tripdata_2024-02.parquet"), "wb") as fh:
        fh.write(b"made-up bytes for the test, not a parquet file")
    with pytest.raises(Exception):
        read_lake(spark, root).count()
    assert read_lake(spark, root, skip_unreadable=True).count() == 1


def test_schema_check_fails_on_a_dropped_and_a_retyped_column(spark):
    vendor = spark.createDataFrame([(1, "x")], "id_vendor int, vendor_name string")
    payment = spark.createDataFrame([(1, "Cash")], "id_payment_type int, payment_method string")
    zone = spark.createDataFrame([(1, "B", "Z", "Core")], "id_zone int, borough string, name_zone string, service_zone string")
    time = spark.createDataFrame([(1, 2024, 1, 1, 0, 0, 0, 1, 1)], "id_time int, year int, month int, day int, hour int, minute int, seconde int, week int, trimester int")
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1)], "id_vendor int, id_time_pickup bigint, id_time_dropoff int, id_zone_pickup int, id_zone_dropoff int, id_payment_type int"
    )
    tables = {
        "dimension_vendor": vendor,
        "dimension_payment": payment.drop("payment_method"),
        "dimension_zone": zone,
        "dimension_time": time,
        "fact_yellow_taxi": fact,
    }
    report = {(r.table_name, r.check_type): r for r in quality.run_suite(spark, tables).collect()}
    assert report[("dimension_payment", "schema")].outcome == "fail"
    assert report[("dimension_vendor", "schema")].outcome == "pass"
    # nine amounts missing and one key retyped to bigint
    assert report[("fact_yellow_taxi", "schema")].metric_value == 10
