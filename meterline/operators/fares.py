"""Estimate what a trip's fare should have been, from the fares of earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.timekeys import epoch_second_sql
from meterline.operators.sizing import broadcast_if_small
from meterline.operators.travel import counted_percentiles

CELL = ["miles", "slot"]


def metered_trips(rows: DataFrame) -> DataFrame:
    """Trips with a fare, a distance and a drop-off, in cells of whole miles and five minutes."""
    seconds = f"{epoch_second_sql('tpep_dropoff_datetime')} - {epoch_second_sql('tpep_pickup_datetime')}"
    sound = "fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND tpep_dropoff_datetime IS NOT NULL"
    return rows.where(sound).withColumns({"miles": F.expr("floor(trip_distance)"), "slot": F.expr(f"floor(({seconds}) / 300)")})


def fare_counts(trips: DataFrame) -> DataFrame:
    """How often each fare occurs per file month and cell; equal fares combine before the shuffle."""
    return trips.groupBy("source_month", *CELL, "fare_amount").agg(F.count(F.lit(1)).alias("n"))


def fare_estimates(trips: DataFrame, counts: DataFrame, month: dt.date) -> DataFrame:
    """Each metered trip of ``month`` with the median fare of earlier months' trips like it.

    Like it are trips of the same whole miles and five minutes; where there are none, those of the
    same miles, and then all. Without an earlier month no rows return.
    """
    earlier = counts.where(F.col("source_month") < F.lit(month))

    def medians(keys: list[str], name: str) -> DataFrame:
        merged = earlier.groupBy(*keys, "fare_amount").agg(F.sum("n").alias("n"))
        return counted_percentiles(merged, keys, "fare_amount", "n", {name: 50}).select(*keys, name)

    overall = medians([], "median").first()
    known = overall is not None and overall[0] is not None
    found = trips.where((F.col("source_month") == F.lit(month)) & F.lit(known))
    found = found.join(broadcast_if_small(medians(CELL, "like")), CELL, "left").join(broadcast_if_small(medians(["miles"], "as_far")), "miles", "left")
    estimate = F.coalesce("like", "as_far", F.lit(overall[0] if known else 0.0)).alias("estimated_fare")
    return found.select("source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "trip_distance", "fare_amount", estimate)
