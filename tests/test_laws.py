"""Invariants of the jobs over the smallest data folder, and the shape of their plans."""

import contextlib
import datetime as dt
import io
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions.money import to_money
from meterline.functions.timekeys import epoch_second
from meterline.plans import jobs
from meterline.plans.mart import read_mart, write_mart
from meterline.session import run_folder


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_accepted_plus_rejected_rows_equal_input_rows(spark, small_dir):
    build = jobs.declared_mart(spark, small_dir)
    assert build.fact.count() + build.rejected.count() == build.rows.count()


def test_lake_scan_is_the_trip_table_plus_its_month(spark, small_dir):
    scanned = jobs.lake_scan(spark, small_dir).drop("source_month")
    raw = jobs.read_table(spark, small_dir, "trip_records").select(*scanned.columns)
    assert scanned.exceptAll(raw).count() == 0 and raw.exceptAll(scanned).count() == 0


def test_star_join_keeps_every_fact_row_and_the_revenue(spark, small_dir):
    fact = jobs.fact_of(spark, small_dir)
    star = jobs.star_join(spark, small_dir)
    assert star.count() == fact.count()
    assert star.agg(F.sum("total_amount")).first()[0] == fact.agg(F.sum("total_amount")).first()[0]


def test_breakdowns_sum_to_the_trip_count(spark, small_dir):
    trips = jobs.star_join(spark, small_dir).count()
    for job in (jobs.trips_by_month, jobs.trips_by_day, jobs.trips_by_hour, jobs.trips_by_weekday):
        assert job(spark, small_dir).agg(F.sum("trips")).first()[0] == trips
    shares = jobs.payment_mix(spark, small_dir).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9


def test_monthly_figures_add_up_to_the_headline_ones(spark, small_dir):
    monthly = jobs.cancellation_rate_by_month(spark, small_dir).agg(F.sum("trips"), F.sum("zero_total_trips")).first()
    kpis = jobs.dashboard_kpis(spark, small_dir).first()
    assert (monthly[0], monthly[1]) == (kpis.trips, kpis.zero_total_trips)


def test_every_month_reconciles(spark, small_dir):
    assert jobs.load_reconciliation(spark, small_dir).where(~F.col("balanced")).count() == 0


def test_rebuilding_the_mart_leaves_the_same_tables(spark, small_dir):
    root = run_folder(spark, "rebuild")
    first = {r.table_name: r.rows for r in write_mart(spark, jobs.declared_mart(spark, small_dir), root).collect()}
    second = {r.table_name: r.rows for r in write_mart(spark, jobs.declared_mart(spark, small_dir), root).collect()}
    assert first == second
    assert read_mart(spark, root).fact.count() == first["fact_yellow_taxi"]


def test_analysis_plans_broadcast_the_zones_and_stay_in_the_jvm(spark, small_dir):
    plan = plan_text(jobs.top_pickup_zones(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_filters_prune_fact_partitions(spark, small_dir):
    root = run_folder(spark, "prune")
    write_mart(spark, jobs.declared_mart(spark, small_dir), root)
    fact = read_mart(spark, root).fact.where(F.col("source_month") == dt.date(2023, 1, 1))
    plan = plan_text(fact)
    assert "PartitionFilters: [isnotnull(source_month" in plan
    assert fact.count() > 0


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.source_month_mismatch(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,tpep_pickup_datetime:timestamp_ntz>" in plan


@settings(max_examples=40, deadline=None)
@given(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False))
def test_money_matches_decimal_rounding_of_the_shortest_text(spark, value):
    got = spark.createDataFrame([(value,)], "x double").select(to_money("x")).first()[0]
    exact = Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    want = exact if abs(exact) < Decimal("100000000") else None
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1901, 1, 1), max_value=dt.datetime(2200, 1, 1)))
def test_epoch_second_is_the_floor_of_the_utc_reading(spark, value):
    got = spark.createDataFrame([(value,)], "ts timestamp_ntz").select(epoch_second("ts")).first()[0]
    delta = value - dt.datetime(1970, 1, 1)
    assert got == delta.days * 86400 + delta.seconds


@settings(max_examples=60, deadline=None)
@given(st.one_of(st.floats(min_value=99999999.9, max_value=100000000.1), st.floats(min_value=-1e12, max_value=1e12)))
def test_magnitude_overflow_test_agrees_with_the_decimal_cast(spark, value):
    from meterline.functions.money import overflows

    row = spark.createDataFrame([(value,)], "x double").select(overflows("x").alias("o"), to_money("x").alias("m")).first()
    assert row.o == (row.m is None)


def test_distinct_second_estimates_stay_within_five_percent(spark, small_dir):
    est = {r.source_month: r.distinct_seconds_estimate for r in jobs.approx_distinct_instants(spark, small_dir).collect()}
    exact = (
        jobs.warehouse_rows(spark, small_dir)
        .select("source_month", F.explode(F.array("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("ts"))
        .where(F.col("ts").isNotNull())
        .select("source_month", epoch_second("ts").alias("k"))
        .where(F.col("k").between(-2147483648, 2147483647))
        .groupBy("source_month")
        .agg(F.count_distinct("k").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[r.source_month] - r.n) <= 0.05 * r.n


def test_top_zone_estimates_respect_their_bounds(spark, small_dir):
    star = jobs.star_join(spark, small_dir).where(F.col("zone_pickup").isNotNull())
    n = star.count()
    exact = {r.zone_pickup: r["count"] for r in star.groupBy("zone_pickup").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = jobs.approx_top_pickup_zones(spark, small_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    listed = {r.zone_name for r in got}
    for r in got:
        assert abs(r.trips_estimate - exact[r.zone_name]) <= 0.005 * n
        assert exact[r.zone_name] >= tenth - 0.01 * n
    assert all(name in listed for name, c in exact.items() if c > tenth + 0.01 * n)


def test_joined_dimensions_give_the_same_fact_and_star(spark, small_dir):
    from meterline.operators.fact import classify_trips, fact_rows
    from meterline.operators.star import star_join

    build = jobs.declared_mart(spark, small_dir)
    joined = classify_trips(build.rows, build.zone, vendors=build.vendor, times=build.time, payments=build.payment)
    derived = build.classified
    cols = ["source_file", "tpep_pickup_datetime", "reason"]
    assert joined.select(*cols).exceptAll(derived.select(*cols)).count() == 0
    assert derived.select(*cols).exceptAll(joined.select(*cols)).count() == 0

    fact = fact_rows(joined)
    by_join = star_join(fact, build.zone, vendors=build.vendor, payments=build.payment, times=build.time)
    by_rule = star_join(fact, build.zone)
    assert by_join.exceptAll(by_rule).count() == 0 and by_rule.exceptAll(by_join).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=-2147483648, max_value=2147483647))
def test_key_arithmetic_parts_equal_timestamp_parts(spark, key):
    from meterline.functions.timekeys import calendar_parts_sql, iso_weekday_sql, key_parts_sql, second_start_sql

    ts = second_start_sql("k")
    slow = {**calendar_parts_sql(ts), "weekday": iso_weekday_sql(ts)}
    fast = key_parts_sql("k")
    df = spark.createDataFrame([(key,)], "k bigint")
    got = df.selectExpr(*[f"{fast[c]} AS f_{c}" for c in slow], *[f"{slow[c]} AS s_{c}" for c in slow]).first()
    for c in slow:
        assert got[f"f_{c}"] == got[f"s_{c}"], c


def test_materializing_again_replaces_the_table(spark, small_dir):
    from meterline.sources.warehouse import overwrite_table

    star = jobs.star_join(spark, small_dir)
    path = f"{run_folder(spark, 'wide_twice')}/trips_wide"
    overwrite_table(star, path)
    overwrite_table(star, path)
    saved = spark.read.parquet(path)
    assert saved.count() == star.count()
    assert saved.exceptAll(star).count() == 0


def test_payment_deletion_outcomes_in_both_modes(spark, small_dir):
    refuse = {r.id_payment_type: (r.trips_using, r.outcome) for r in jobs.set_null_delete(spark, small_dir).collect()}
    nulls = {r.id_payment_type: (r.trips_using, r.outcome) for r in jobs.set_null_delete(spark, small_dir, set_null=True).collect()}
    assert refuse.keys() == nulls.keys()
    for key, (trips, outcome) in refuse.items():
        assert outcome == ("refused" if trips > 0 else outcome)
        assert nulls[key] == (trips, "set_null" if trips > 0 else outcome)


def test_inventory_offers_add_up_to_the_listing(spark, small_dir):
    listing = jobs.listing(spark, small_dir)
    trip_offers = listing.where(F.lower(F.regexp_extract("file_key", r"([^/]*)$", 1)).endswith(".parquet")).count()
    inventory = jobs.lake_inventory(spark, small_dir)
    assert inventory.agg(F.sum("offers")).first()[0] == trip_offers
    assert inventory.select("file_key").distinct().count() == inventory.count()


def test_mismatched_and_matching_rows_cover_the_warehouse(spark, small_dir):
    rows = jobs.warehouse_rows(spark, small_dir)
    mismatched = jobs.source_month_mismatch(spark, small_dir).agg(F.sum("rows")).first()[0] or 0
    matching = rows.where(F.col("source_month") == F.trunc(F.to_date("tpep_pickup_datetime"), "MM")).count()
    assert mismatched + matching == rows.count()
