"""Demand of pickup zones over time: unusual days and forecasts.

Both read a rollup of the trips per file month, zone, date and hour, which has at most one row for
each slot and file month however many trips there are. Dates without trips are not stored; they
count through the calendar, which holds every date of the file months in the rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timekeys import iso_weekday_sql, key_date_sql, key_parts_sql

DEFAULT_THRESHOLD = 3.0


def hourly_trips(fact: DataFrame) -> DataFrame:
    """Trips per file month, pickup zone, pickup date and hour of day."""
    slots = fact.selectExpr(
        "source_month", "id_zone_pickup", f"{key_date_sql('id_time_pickup')} AS pickup_date", f"{key_parts_sql('id_time_pickup')['hour']} AS hour"
    )
    return slots.groupBy(*slots.columns).agg(F.count(F.lit(1)).alias("trips"))


def calendar(hourly: DataFrame) -> DataFrame:
    """Every date of every file month that has trips: pickup_date, weekday (Monday 1)."""
    months = hourly.select("source_month").distinct()
    dates = months.select(F.explode(F.expr("sequence(source_month, last_day(source_month))")).alias("pickup_date"))
    return dates.selectExpr("pickup_date", f"{iso_weekday_sql('pickup_date')} AS weekday")


def demand_spikes(hourly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Dates on which a zone had more trips than its mean for that weekday plus ``threshold``
    standard deviations (of all calendar dates of the weekday, dates without trips included).

    Mean and deviation come from sums and the number of dates, so days without trips are never
    filled in. Trips picked up on dates outside the calendar are left out.
    """
    days = calendar(hourly)
    per_day = hourly.groupBy("id_zone_pickup", "pickup_date").agg(F.sum("trips").alias("trips")).join(days, "pickup_date")
    sums = per_day.groupBy("id_zone_pickup", "weekday").agg(F.sum("trips").alias("s"), F.expr("sum(trips * trips)").alias("q"))
    usual = sums.join(days.groupBy("weekday").agg(F.count(F.lit(1)).alias("n")), "weekday").selectExpr(
        "id_zone_pickup", "weekday", "s / n AS usual_trips", "sqrt(n * q - s * s) / n AS spread"
    )
    busy = per_day.join(usual, ["id_zone_pickup", "weekday"]).where(F.col("trips") > F.col("usual_trips") + F.lit(threshold) * F.col("spread"))
    return busy.select("id_zone_pickup", "pickup_date", "weekday", "trips", "usual_trips", "spread")


def month_slots(zones: DataFrame, month: dt.date) -> DataFrame:
    """Every zone, date of the month and hour of day, with the date's weekday."""
    first = F.lit(month).cast("date")
    slots = zones.where("id_zone IS NOT NULL").select(F.col("id_zone").alias("id_zone_pickup")).distinct()
    slots = slots.withColumn("pickup_date", F.explode(F.sequence(first, F.last_day(first))))
    slots = slots.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return slots.withColumn("weekday", F.expr(iso_weekday_sql("pickup_date")))


def expected_trips(hourly: DataFrame, slots: DataFrame, before: dt.date) -> DataFrame:
    """``slots`` with two expectations from the files of months before ``before``.

    ``usual`` is the mean trips per date of the slot's zone and hour. ``current`` scales it by the
    weekday's share of trips and by how busy the latest of these months was, over all zones. There
    are no rows when there is no such month.
    """
    known = hourly.where(F.col("source_month") < F.lit(before))
    days = calendar(known)
    known = known.join(days, "pickup_date")
    usual = known.groupBy("id_zone_pickup", "hour").agg(F.sum("trips").alias("sum"))
    totals = days.join(known.groupBy("pickup_date").agg(F.sum("trips").alias("trips")), "pickup_date", "left").fillna(0, ["trips"])
    # one row per date of the calendar reaches this window, so a single partition is bounded
    every, month = Window.partitionBy(F.lit(1)), F.trunc("pickup_date", "month")
    totals = totals.withColumn("latest", F.max(month).over(every) == month)
    totals = totals.withColumns({"dates": F.count(F.lit(1)).over(every), "mean": F.avg("trips").over(every), "recent": F.avg(F.when(F.col("latest"), F.col("trips"))).over(every)})
    weekdays = totals.groupBy("weekday", "dates", "mean", "recent").agg(F.avg("trips").alias("on_weekday"))
    found = slots.join(weekdays, "weekday").join(usual, ["id_zone_pickup", "hour"], "left")
    found = found.withColumn("usual", F.expr("coalesce(sum, 0) / dates"))
    current = F.expr("coalesce(usual * try_divide(on_weekday * recent, mean * mean), 0D)")
    return found.select(*slots.columns, "usual", current.alias("current"))


def _with_actual(slots: DataFrame, hourly: DataFrame) -> DataFrame:
    keys = ["id_zone_pickup", "pickup_date", "hour"]
    return slots.join(hourly.groupBy(*keys).agg(F.sum("trips").alias("actual_trips")), keys, "left").fillna(0, ["actual_trips"])


def trust_in_current(hourly: DataFrame, zones: DataFrame, before: dt.date) -> float:
    """How far, from 0 to 1, forecasts should follow ``current`` instead of ``usual``.

    The latest month before ``before`` is forecast from the months before it, and the least squared
    error there decides. Without enough months the answer is 0.
    """
    month = hourly.where(F.col("source_month") < F.lit(before)).agg(F.max("source_month")).first()[0]
    if month is None:
        return 0.0
    tried = _with_actual(expected_trips(hourly, month_slots(zones, month), month), hourly.where(F.col("source_month") < F.lit(before)))
    gain = tried.agg(F.expr("try_divide(sum((actual_trips - usual) * (current - usual)), sum((current - usual) * (current - usual)))")).first()[0]
    return min(1.0, max(0.0, gain or 0.0))


def demand_forecast(hourly: DataFrame, zones: DataFrame, month: dt.date) -> DataFrame:
    """Predicted and actual trips of every zone, date and hour of ``month``.

    Predictions rest on the files of earlier months alone; there are no rows without one.
    """
    trust = trust_in_current(hourly, zones, month)
    found = _with_actual(expected_trips(hourly, month_slots(zones, month), month), hourly)
    predicted = F.col("usual") + F.lit(trust) * (F.col("current") - F.col("usual"))
    return found.select("id_zone_pickup", "pickup_date", "hour", predicted.alias("predicted_trips"), "actual_trips")
