"""The trip fact: warehouse rows checked against the dimensions, with dimension keys and money.

Every warehouse row gets the first reason it cannot enter the fact, or none:

====================  =============================================================
null_vendor           vendorid is NULL
unknown_vendor        vendorid is not in the vendor dimension (only when one is given)
bad_pickup_time       pickup is NULL or its second has no time key
bad_dropoff_time      drop-off is NULL or its second has no time key
unknown_pickup_zone   pickup zone is NULL or not in the zone dimension
unknown_dropoff_zone  drop-off zone is NULL or not in the zone dimension
unknown_payment       payment type is NULL or not in the payment dimension
amount_overflow       an amount rounds to 100000000 or more in magnitude
====================  =============================================================

Accepted rows keep repeats, negative and zero amounts and drop-offs before pickups.

When the vendor, time and payment dimensions are built from the same warehouse rows (the
usual build), membership follows from the row itself: a non-NULL vendor code is in the
vendor dimension, an in-range second is in the time dimension and the payment dimension is
the fixed codes 0-5. Passing those dimensions checks membership by join instead. The zone
dimension comes from a separate lookup and is always joined (broadcast after a size check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.labels import PAYMENT_METHODS
from meterline.functions.money import overflows_sql, to_money_sql
from meterline.functions.timekeys import epoch_second_sql, in_key_range_sql
from meterline.operators.sizing import hint, is_small
from meterline.schemas import AMOUNT_COLUMNS, WAREHOUSE_COLUMNS

REJECT_REASONS = [
    "null_vendor",
    "unknown_vendor",
    "bad_pickup_time",
    "bad_dropoff_time",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "unknown_payment",
    "amount_overflow",
]


def key_membership(rows: DataFrame, dim: DataFrame, dim_key: str, row_key: Column, flag: str, small: bool) -> DataFrame:
    """Left-join a flag column that is true when ``row_key`` is a key of ``dim``.

    The dimension's keys are de-duplicated first, so the join never multiplies rows; with
    ``small`` (a size check already passed) they are broadcast.
    """
    keys = (
        dim.where(F.col(dim_key).isNotNull())
        .select(F.col(dim_key).alias(f"{flag}_key"))
        .distinct()
        .select(f"{flag}_key", F.lit(True).alias(flag))
    )
    return rows.join(hint(keys, small), row_key == F.col(f"{flag}_key"), "left").drop(f"{flag}_key")


def classify_trips(
    rows: DataFrame,
    zones: DataFrame,
    vendors: DataFrame | None = None,
    times: DataFrame | None = None,
    payments: DataFrame | None = None,
    zones_small: bool | None = None,
) -> DataFrame:
    """Warehouse rows with their fact keys, money amounts and ``reason`` (NULL when accepted).

    Adds ``pickup_key`` and ``dropoff_key`` (bigint epoch seconds) and ``m_<amount>`` money
    columns. ``zones`` is the zone dimension (``id_zone`` ...); ``zones_small`` is the result
    of a size check already made on it (checked here when None).
    """
    if zones_small is None:
        zones_small = is_small(zones)
    t = rows.selectExpr(
        "*",
        f"{epoch_second_sql('tpep_pickup_datetime')} AS pickup_key",
        f"{epoch_second_sql('tpep_dropoff_datetime')} AS dropoff_key",
    )
    t = key_membership(t, zones, "id_zone", F.col("pulocationid"), "_pu_ok", small=zones_small)
    t = key_membership(t, zones, "id_zone", F.col("dolocationid"), "_do_ok", small=zones_small)

    if vendors is not None:
        t = key_membership(t, vendors, "id_vendor", F.col("vendorid"), "_vendor_ok", small=is_small(vendors))
        vendor_missing = "_vendor_ok IS NULL"
    else:
        vendor_missing = "false"

    if times is not None:
        t = key_membership(t, times, "id_time", F.col("pickup_key"), "_pt_ok", small=False)
        t = key_membership(t, times, "id_time", F.col("dropoff_key"), "_dt_ok", small=False)
        pickup_bad = "_pt_ok IS NULL"
        dropoff_bad = "_dt_ok IS NULL"
    else:
        pickup_bad = f"pickup_key IS NULL OR NOT {in_key_range_sql('pickup_key')}"
        dropoff_bad = f"dropoff_key IS NULL OR NOT {in_key_range_sql('dropoff_key')}"

    if payments is not None:
        t = key_membership(t, payments, "id_payment_type", F.col("payment_type"), "_pay_ok", small=is_small(payments))
        payment_bad = "_pay_ok IS NULL"
    else:
        codes = ", ".join(str(code) for code, _ in PAYMENT_METHODS)
        payment_bad = f"payment_type IS NULL OR payment_type NOT IN ({codes})"

    any_overflow = " OR ".join(overflows_sql(c) for c in AMOUNT_COLUMNS)
    reason = (
        "CASE WHEN vendorid IS NULL THEN 'null_vendor'"
        f" WHEN {vendor_missing} THEN 'unknown_vendor'"
        f" WHEN {pickup_bad} THEN 'bad_pickup_time'"
        f" WHEN {dropoff_bad} THEN 'bad_dropoff_time'"
        " WHEN _pu_ok IS NULL THEN 'unknown_pickup_zone'"
        " WHEN _do_ok IS NULL THEN 'unknown_dropoff_zone'"
        f" WHEN {payment_bad} THEN 'unknown_payment'"
        f" WHEN {any_overflow} THEN 'amount_overflow' END"
    )
    keep = [f"`{c}`" for c in t.columns if not (c.startswith("_") and c.endswith("_ok"))]
    return t.selectExpr(
        *keep, f"{reason} AS reason", *[f"{to_money_sql(c)} AS m_{c}" for c in AMOUNT_COLUMNS]
    )


def fact_rows(classified: DataFrame) -> DataFrame:
    """Accepted rows in the fact layout."""
    keys = [
        ("vendorid", "id_vendor"),
        ("pickup_key", "id_time_pickup"),
        ("dropoff_key", "id_time_dropoff"),
        ("pulocationid", "id_zone_pickup"),
        ("dolocationid", "id_zone_dropoff"),
        ("payment_type", "id_payment_type"),
    ]
    return classified.where("reason IS NULL").selectExpr(
        *[f"try_cast({src} AS INT) AS {dst}" for src, dst in keys],
        *[f"m_{c} AS {c}" for c in AMOUNT_COLUMNS],
        "source_month",
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows as they were in the warehouse, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*WAREHOUSE_COLUMNS, "reason")
