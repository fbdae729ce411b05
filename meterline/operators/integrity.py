"""Integrity checks and deletes on the warehouse and the mart.

Parquet tables have no constraints, so the mart enforces them as jobs: rows are checked
before they are written, orphans and rejects are counted and listed, and deletes write the
surviving rows to a new location instead of mutating the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.money import money_problem, money_problem_sql
from meterline.functions.timekeys import epoch_second, in_key_range, month_start
from meterline.operators.fact import key_membership
from meterline.operators.sizing import broadcast_if_small, hint, is_small
from meterline.schemas import AMOUNT_COLUMNS, TRIP_FILE_COLUMNS

FACT_KEY_ROLES = [
    ("id_vendor", "vendorid"),
    ("id_time_pickup", "tpep_pickup_datetime"),
    ("id_time_dropoff", "tpep_dropoff_datetime"),
    ("id_zone_pickup", "pulocationid"),
    ("id_zone_dropoff", "dolocationid"),
    ("id_payment_type", "payment_type"),
]


def amount_rejects(rows: DataFrame) -> DataFrame:
    """One row per amount that is NaN (stored as NULL) or overflows the money type.

    Columns: source_file, column_name, raw_value, problem ('nan' or 'overflow'). Rows are
    filtered on a cheap predicate before the nine amounts are unpivoted, so only offending
    rows are expanded.
    """
    bad = reduce(lambda a, b: a | b, [F.expr(f"({money_problem_sql(c)}) IS NOT NULL") for c in AMOUNT_COLUMNS])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in AMOUNT_COLUMNS]
    )
    exploded = rows.where(bad).select("source_file", F.explode(pairs).alias("a"))
    flat = exploded.select("source_file", "a.column_name", "a.raw_value")
    return flat.select("*", money_problem("raw_value").alias("problem")).where(F.col("problem").isNotNull())


def orphan_rows(rows: DataFrame, vendors: DataFrame | None, zones: DataFrame, payments: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Candidate fact rows whose key is NULL or missing from its dimension, one row per role.

    Columns: source_file, key_column, value. Membership is flagged per row with left joins
    (vendor, zone and payment keys broadcast after a size check, time keys joined against
    ``times``). Where ``vendors`` or ``times`` is None, that dimension is the one built from
    these same rows, whose members are all non-NULL vendors and all in-range seconds. Only
    the roles a row fails are unpivoted, so clean rows never multiply.
    """
    t = rows.select(
        "source_file",
        F.col("vendorid").cast("bigint").alias("v_vendor"),
        epoch_second("tpep_pickup_datetime").alias("v_tp"),
        epoch_second("tpep_dropoff_datetime").alias("v_td"),
        F.col("pulocationid").cast("bigint").alias("v_pu"),
        F.col("dolocationid").cast("bigint").alias("v_do"),
        F.col("payment_type").cast("bigint").alias("v_pay"),
    )
    zones_small = is_small(zones)
    if vendors is None:
        vendor_bad = F.col("v_vendor").isNull()
    else:
        t = key_membership(t, vendors, "id_vendor", F.col("v_vendor"), "_vendor_ok", small=is_small(vendors))
        vendor_bad = F.col("_vendor_ok").isNull()
    t = key_membership(t, zones, "id_zone", F.col("v_pu"), "_pu_ok", small=zones_small)
    t = key_membership(t, zones, "id_zone", F.col("v_do"), "_do_ok", small=zones_small)
    t = key_membership(t, payments, "id_payment_type", F.col("v_pay"), "_pay_ok", small=is_small(payments))
    if times is None:
        tp_bad = F.col("v_tp").isNull() | ~in_key_range("v_tp")
        td_bad = F.col("v_td").isNull() | ~in_key_range("v_td")
    else:
        t = key_membership(t, times, "id_time", F.col("v_tp"), "_tp_ok", small=False)
        t = key_membership(t, times, "id_time", F.col("v_td"), "_td_ok", small=False)
        tp_bad, td_bad = F.col("_tp_ok").isNull(), F.col("_td_ok").isNull()
    roles = [
        ("id_vendor", "v_vendor", vendor_bad),
        ("id_time_pickup", "v_tp", tp_bad),
        ("id_time_dropoff", "v_td", td_bad),
        ("id_zone_pickup", "v_pu", F.col("_pu_ok").isNull()),
        ("id_zone_dropoff", "v_do", F.col("_do_ok").isNull()),
        ("id_payment_type", "v_pay", F.col("_pay_ok").isNull()),
    ]
    failed = F.filter(
        F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(v).alias("value"), bad.alias("bad")) for k, v, bad in roles]),
        lambda r: r["bad"],
    )
    any_bad = reduce(lambda a, b: a | b, [bad for _, _, bad in roles])
    return (
        t.where(any_bad)
        .select("source_file", F.explode(failed).alias("r"))
        .select("source_file", F.col("r.key_column").alias("key_column"), F.col("r.value").alias("value"))
    )


def foreign_key_check(orphans: DataFrame) -> DataFrame:
    """Per fact key: orphan_rows (rows NULL or absent, repeats counted) and orphan_values
    (distinct non-NULL absent values). All six keys are listed, zeros included."""
    per_value = orphans.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_role = per_value.groupBy("key_column").agg(
        F.sum("n").alias("orphan_rows"), F.count("value").alias("orphan_values")
    )
    roles = orphans.sparkSession.createDataFrame([(r,) for r, _ in FACT_KEY_ROLES], "key_column string")
    # per_role has at most one row per fact key role (six)
    return roles.join(F.broadcast(per_role), "key_column", "left").select(
        "key_column",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def constraint_rejects(rejected: DataFrame, excluded: DataFrame, zone_violations: DataFrame) -> DataFrame:
    """Rows each mart table's constraints reject, by reason: table_name, reason,
    rejected_rows. Only reasons with at least one rejected row appear."""
    fact = rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    ).select(F.lit("fact_yellow_taxi").alias("table_name"), "reason", "rejected_rows")
    time = excluded.agg(F.count(F.lit(1)).alias("rejected_rows")).select(
        F.lit("dimension_time").alias("table_name"), F.lit("key_out_of_range").alias("reason"), "rejected_rows"
    )
    zone = zone_violations.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows")).select(
        F.lit("dimension_zone").alias("table_name"), "reason", "rejected_rows"
    )
    return fact.unionByName(time).unionByName(zone).where(F.col("rejected_rows") > 0)


def load_reconciliation(warehouse: DataFrame, fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per file month: warehouse_rows, fact_rows, rejected_rows and whether they balance."""
    w = warehouse.groupBy("source_month").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    f = fact.groupBy("source_month").agg(F.count(F.lit(1)).alias("fact_rows"))
    r = rejected.groupBy("source_month").agg(F.count(F.lit(1)).alias("rejected_rows"))
    out = w.join(f, "source_month", "left").join(r, "source_month", "left")
    fr = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    rr = F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "source_month",
        "warehouse_rows",
        fr.alias("fact_rows"),
        rr.alias("rejected_rows"),
        (F.col("warehouse_rows") == fr + rr).alias("balanced"),
    )


def source_month_mismatch(rows: DataFrame) -> DataFrame:
    """Per (file month, pickup month) pair that differ: rows, earliest and latest pickup."""
    pickup_month = month_start("tpep_pickup_datetime")
    return (
        rows.select("source_month", pickup_month.alias("pickup_month"), "tpep_pickup_datetime")
        .where(~F.col("source_month").eqNullSafe(F.col("pickup_month")))
        .groupBy("source_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("tpep_pickup_datetime").alias("earliest_pickup"),
            F.max("tpep_pickup_datetime").alias("latest_pickup"),
        )
    )


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Per file with copies: distinct_repeated (distinct rows occurring more than once) and
    extra_rows (rows beyond the first of each group). Copies are equal on every column, NULL
    equal to NULL and NaN to NaN; nothing is removed.

    One scan and one grouping on all columns. Identical rows combine before the shuffle, so a
    group of copies that holds a large share of the rows moves as one row per task.
    """
    groups = trips.groupBy("source_file", *TRIP_FILE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_repeated"), F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows")
    )


def distinct_keys(rows: DataFrame) -> DataFrame:
    """Distinct raw values of vendorid, pickup and drop-off time; a NULL counts as one value."""
    parts = []
    for c in ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime"):
        parts.append(
            (F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))).cast("bigint").alias(c)
        )
    agg = rows.agg(*parts)
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("key_column"), F.col(c).alias("distinct_values"))
                    for c in ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime")
                ]
            )
        ).alias("k")
    ).select("k.key_column", "k.distinct_values")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of each table: table_name, rows."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def requested_keys(requests: DataFrame, target: str) -> DataFrame:
    """Distinct key values requested for deletion for one target ('zone', 'time', ...)."""
    return requests.where(F.col("target") == target).select(F.col("key_value").alias("key")).distinct()


def _not_deleted(fact: DataFrame, column: str, keys: DataFrame, small: bool) -> DataFrame:
    k = keys.select(F.col("key").alias(f"_del_{column}"))
    return fact.join(hint(k, small), F.col(column).cast("bigint") == F.col(f"_del_{column}"), "left_anti")


def cascade_delete(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact after deleting requested vendors, zones and times, in every role they play.

    Requested key sets are de-duplicated and, after a size check, broadcast; each role is a
    left anti join, so the fact is scanned once and never shuffled.
    """
    vendors = requested_keys(requests, "vendor")
    zones = requested_keys(requests, "zone")
    times = requested_keys(requests, "time")
    out = fact
    for column, keys in (
        ("id_vendor", vendors),
        ("id_zone_pickup", zones),
        ("id_zone_dropoff", zones),
        ("id_time_pickup", times),
        ("id_time_dropoff", times),
    ):
        out = _not_deleted(out, column, keys, is_small(keys))
    return out.select(*fact.columns)


def remove_members(dimension: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Dimension rows whose key is not in ``keys``."""
    k = broadcast_if_small(keys.select(F.col("key").alias("_gone")))
    return dimension.join(k, F.col(key).cast("bigint") == F.col("_gone"), "left_anti")


def payment_deletions(fact: DataFrame, payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome of each requested payment-type deletion.

    The fact's payment key may not be NULL, so a type still used by trips is 'refused'; an
    unused type of the dimension is 'deleted'; a type not in the dimension is 'absent'.
    Columns: id_payment_type, trips_using, outcome.
    """
    keys = requested_keys(requests, "payment")
    keys_small = is_small(keys)
    using = (
        fact.join(hint(keys.select(F.col("key").alias("_k")), keys_small), F.col("id_payment_type").cast("bigint") == F.col("_k"), "left_semi")
        .groupBy(F.col("id_payment_type").cast("bigint").alias("key"))
        .agg(F.count(F.lit(1)).alias("trips_using"))
    )
    present = payments.select(F.col("id_payment_type").cast("bigint").alias("key"), F.lit(True).alias("_present")).distinct()
    out = keys.join(using, "key", "left").join(present, "key", "left")
    trips = F.coalesce(F.col("trips_using"), F.lit(0)).cast("bigint")
    outcome = F.when(trips > 0, F.lit("refused")).when(F.col("_present"), F.lit("deleted")).otherwise(F.lit("absent"))
    return out.select(F.col("key").cast("int").alias("id_payment_type"), trips.alias("trips_using"), outcome.alias("outcome"))


def blocking_trips(fact: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fact rows that block a refused payment-type deletion."""
    refused = outcomes.where(F.col("outcome") == "refused").select(F.col("id_payment_type").alias("_r"))
    return fact.join(broadcast_if_small(refused), F.col("id_payment_type") == F.col("_r"), "left_semi")


def null_deleted_payments(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact with the payment key set to NULL where its type is requested for deletion.

    This is the set-NULL form of a payment deletion, for marts that allow a NULL payment
    key; the star join's inner payment join then leaves those trips out. The default
    ``payment_deletions`` refuses instead.
    """
    keys = requested_keys(requests, "payment")
    k = broadcast_if_small(keys.select(F.col("key").alias("_gone"), F.lit(True).alias("_hit")))
    joined = fact.join(k, F.col("id_payment_type").cast("bigint") == F.col("_gone"), "left")
    cols = [
        F.when(F.col("_hit"), F.lit(None).cast("int")).otherwise(F.col(c)).alias(c) if c == "id_payment_type" else F.col(c)
        for c in fact.columns
    ]
    return joined.select(*cols)


def measure_problems(fact: DataFrame) -> DataFrame:
    """Fact rows with ``problems``: which of their times and amounts contradict each other.

    Amounts are exact decimals, so a cent of difference between the total and the sum of the other
    amounts (NULL counts as 0) is a mismatch. A trip without problems has an empty array.
    """
    parts = " + ".join(f"coalesce({c}, 0)" for c in AMOUNT_COLUMNS if c != "total_amount")
    rules = {
        "dropoff_before_pickup": "id_time_dropoff < id_time_pickup",
        "missing_total": "total_amount IS NULL",
        "negative_total": "total_amount < 0",
        "total_mismatch": f"total_amount <> {parts}",
    }
    flags = ", ".join(f"CASE WHEN {rule} THEN '{name}' END" for name, rule in rules.items())
    return fact.selectExpr("*", f"array_compact(array({flags})) AS problems")


def fact_measure_audit(checked: DataFrame) -> DataFrame:
    """Trips per file month and problem, and their share of all trips of the month.

    A trip counts under each of its problems. Trips with equal problems combine first, so the
    month's total comes from the same pass.
    """
    kinds = checked.groupBy("source_month", "problems").agg(F.count(F.lit(1)).alias("trips"))
    kinds = kinds.withColumn("all", F.sum("trips").over(Window.partitionBy("source_month")))
    counts = kinds.select("source_month", F.explode("problems").alias("problem"), "trips", "all").groupBy("source_month", "problem", "all").agg(F.sum("trips").alias("trips"))
    return counts.selectExpr("source_month", "problem", "trips", "trips / all * 100 AS share_pct")
