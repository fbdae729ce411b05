"""The star join: the fact with names and calendar parts, the frame every analysis reads.

One row per fact row: vendor_name, month, week, day, hour (of the pickup second),
zone_pickup, zone_dropoff, total_amount, payment_method and weekday (Monday 1).

The time dimension has one row per observed second and grows with the data, so it is never
broadcast. On a validated fact every time key is a dimension member and the dimension's parts
are a function of the key, so the parts are computed from ``id_time_pickup`` and both time
joins are skipped; passing ``times`` makes them real joins instead. Vendor and payment names
likewise come from the decoding rules unless their dimension frames are passed. Zones are
joined in both roles, broadcast after a size check. All joins are inner joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.labels import PAYMENT_METHODS, decode_payment, decode_vendor
from meterline.functions.timekeys import iso_weekday_sql, key_parts_sql
from meterline.operators.sizing import broadcast_if_small, hint, is_small
from meterline.schemas import STAR_COLUMNS


def star_join(
    fact: DataFrame,
    zones: DataFrame,
    vendors: DataFrame | None = None,
    payments: DataFrame | None = None,
    times: DataFrame | None = None,
    extra_columns: list[str] | None = None,
    zones_small: bool | None = None,
) -> DataFrame:
    """Join the fact to its dimensions. ``extra_columns`` keeps further fact columns;
    ``zones_small`` is the result of a size check already made on ``zones``."""
    extra = list(extra_columns or [])
    f = fact

    if times is None:
        parts = key_parts_sql("id_time_pickup")
        f = f.selectExpr("*", *[f"{parts[c]} AS {c}" for c in ("month", "week", "day", "hour", "weekday")])
    else:
        tp = times.select(
            F.col("id_time").alias("_tp_key"),
            F.col("year").alias("_tp_year"),
            *[F.col(c).alias(f"_tp_{c}") for c in ("month", "week", "day", "hour")],
        )
        td = times.select(
            F.col("id_time").alias("_td_key"),
            *[F.col(c).alias(f"_td_{c}") for c in ("month", "week", "day", "hour")],
        )
        f = f.join(tp, F.col("id_time_pickup") == F.col("_tp_key"), "inner")
        f = f.join(td, F.col("id_time_dropoff") == F.col("_td_key"), "inner")
        parts = {c: F.coalesce(F.col(f"_tp_{c}"), F.col(f"_td_{c}")) for c in ("month", "week", "day", "hour")}
        weekday = F.expr(iso_weekday_sql("make_date(_tp_year, coalesce(_tp_month, _td_month), coalesce(_tp_day, _td_day))"))
        f = f.select("*", *[v.alias(c) for c, v in parts.items()], weekday.alias("weekday"))

    if vendors is None:
        f = f.select("*", decode_vendor("id_vendor").alias("vendor_name"))
    else:
        v = broadcast_if_small(vendors.select(F.col("id_vendor").alias("_v_key"), "vendor_name"))
        f = f.join(v, F.col("id_vendor") == F.col("_v_key"), "inner")

    if payments is None:
        codes = [code for code, _ in PAYMENT_METHODS]
        f = f.where(F.col("id_payment_type").isin(*codes))
        f = f.select("*", decode_payment("id_payment_type").alias("payment_method"))
    else:
        p = broadcast_if_small(payments.select(F.col("id_payment_type").alias("_p_key"), "payment_method"))
        f = f.join(p, F.col("id_payment_type") == F.col("_p_key"), "inner")

    if zones_small is None:
        zones_small = is_small(zones)
    pu = hint(zones.select(F.col("id_zone").alias("_pu_key"), F.col("name_zone").alias("zone_pickup")), zones_small)
    do = hint(zones.select(F.col("id_zone").alias("_do_key"), F.col("name_zone").alias("zone_dropoff")), zones_small)
    f = f.join(pu, F.col("id_zone_pickup") == F.col("_pu_key"), "inner")
    f = f.join(do, F.col("id_zone_dropoff") == F.col("_do_key"), "inner")

    cols = [
        F.col("vendor_name"),
        F.col("month").cast("int"),
        F.col("week").cast("int"),
        F.col("day").cast("int"),
        F.col("hour").cast("int"),
        F.col("zone_pickup"),
        F.col("zone_dropoff"),
        F.col("total_amount"),
        F.col("payment_method"),
        F.col("weekday").cast("int"),
    ]
    return f.select(*[c.alias(n) for c, n in zip(cols, STAR_COLUMNS)], *extra)
