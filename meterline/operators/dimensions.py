"""The four dimensions of the trip mart and the append-only insert.

- payment: six fixed members.
- vendor: every distinct non-NULL vendor code of the warehouse, decoded to a name.
- time: one row per observed wall-clock second (pickups and non-NULL drop-offs), keyed by
  epoch seconds; seconds outside the 32-bit key range are excluded and reported.
- zone: the cleaned zone lookup under the mart's column names.

Dimensions only grow: ``insert_if_absent`` keeps the candidates whose key is not present yet
and never rewrites a stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.labels import PAYMENT_METHODS, decode_vendor
from meterline.functions.timekeys import epoch_second, in_key_range, key_parts_sql, second_start
from meterline.schemas import PAYMENT_SCHEMA, TIME_COLUMNS, ZONE_COLUMNS

MAX_TEXT_LENGTH = 255


def payment_dimension(spark: SparkSession, methods: list[tuple[int, str]] | None = None) -> DataFrame:
    return spark.createDataFrame(methods or PAYMENT_METHODS, PAYMENT_SCHEMA)


def vendor_dimension(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL vendor codes with their names."""
    return (
        rows.select(F.col("vendorid").cast("int").alias("id_vendor"))
        .where(F.col("id_vendor").isNotNull())
        .distinct()
        .withColumn("vendor_name", decode_vendor("id_vendor"))
    )


def observed_seconds(rows: DataFrame) -> DataFrame:
    """``second_key`` (bigint) of every pickup and non-NULL drop-off, one row per value."""
    instants = rows.select(
        F.explode(F.array(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))).alias("ts")
    ).where(F.col("ts").isNotNull())
    return instants.select(epoch_second("ts").alias("second_key"))


def time_rows(keys: DataFrame, key: str = "second_key") -> DataFrame:
    """Time-dimension rows of distinct in-range keys."""
    parts = key_parts_sql(key)
    return keys.selectExpr(f"CAST({key} AS INT) AS id_time", *[f"{parts[c]} AS {c}" for c in TIME_COLUMNS[1:]])


def time_dimension(rows: DataFrame) -> DataFrame:
    """One row per distinct in-range second of the rows' pickups and drop-offs.

    Keys are filtered before the de-duplicating shuffle, which moves one bigint per value
    after map-side partial aggregation; parts are computed after it.
    """
    keys = observed_seconds(rows).where(in_key_range("second_key")).distinct()
    return time_rows(keys)


def excluded_seconds(rows: DataFrame) -> DataFrame:
    """Distinct observed seconds whose key does not fit the 32-bit key: second_key, instant."""
    keys = observed_seconds(rows).where(~in_key_range("second_key")).distinct()
    return keys.withColumn("instant", second_start("second_key"))


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """The cleaned zone lookup under the mart's column names, text kept as it is."""
    return lookup.select(
        F.col("locationid").cast("int").alias("id_zone"),
        F.col("borough"),
        F.col("zone").alias("name_zone"),
        F.col("service_zone"),
    ).select(*ZONE_COLUMNS)


def checked_zones(zones: DataFrame) -> DataFrame:
    """Zone rows with the ``reason`` for which a column constraint rejects them (NULL: valid).

    Reasons, first failing wins: 'null_key', 'duplicate_key' (every row of a repeated id),
    'too_long' (a text over 255 characters).
    """
    counted = zones.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("id_zone")))
    too_long = None
    for c in ("borough", "name_zone", "service_zone"):
        cond = F.coalesce(F.length(F.col(c)) > MAX_TEXT_LENGTH, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    reason = (
        F.when(F.col("id_zone").isNull(), F.lit("null_key"))
        .when(F.col("_copies") > 1, F.lit("duplicate_key"))
        .when(too_long, F.lit("too_long"))
    )
    return counted.select(*ZONE_COLUMNS, reason.alias("reason"))


def zone_violations(zones: DataFrame) -> DataFrame:
    """Zone rows that break a column constraint: id_zone, reason."""
    return checked_zones(zones).select("id_zone", "reason").where(F.col("reason").isNotNull())


def insert_if_absent(existing: DataFrame | None, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose non-NULL key is absent from ``existing``: the rows to append."""
    fresh = candidates.where(F.col(key).isNotNull())
    if existing is None:
        return fresh
    return fresh.join(existing.select(key).distinct(), key, "left_anti")
