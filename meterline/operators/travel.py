"""Travel times between zones and by vendor, and how many taxis are under way at once.

Percentiles and peaks are exact and need no group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.labels import decode_vendor


def counted_percentiles(counts: DataFrame, keys: list[str], value: str, count: str, percents: dict[str, int]) -> DataFrame:
    """Per group its total count and, for each named percentage, the smallest value that at least
    that share of the counted items does not exceed.

    ``counts`` has one row for each group and value. A running count over the sorted values finds
    the percentiles; the window spills to disk, so a group may have any number of values.
    """
    group = Window.partitionBy(*keys)
    ordered = counts.withColumn("_upto", F.sum(count).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    ordered = ordered.withColumn("_all", F.sum(count).over(group))
    picks = [F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value))).alias(name) for name, percent in percents.items()]
    return ordered.groupBy(*keys).agg(F.sum(count).alias(count), *picks)


def zone_travel_times(fact: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile seconds for each pair of pickup and drop-off zone.

    Only trips that end after they start are timed. Equal durations combine before the shuffle.
    """
    keys = ["id_zone_pickup", "id_zone_dropoff"]
    timed = fact.selectExpr(*keys, "bigint(id_time_dropoff) - id_time_pickup AS seconds").where("seconds > 0")
    counts = timed.groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("timed_trips"))
    return counted_percentiles(counts, keys, "seconds", "timed_trips", {"median_seconds": 50, "p90_seconds": 90})


def vendor_route_comparison(fact: DataFrame) -> DataFrame:
    """Per vendor name, its mean trip duration against that of the other vendors' trips on the same
    routes, so that where a vendor drives does not matter. Below an index of 100 it is faster.

    Routes that only one vendor serves, and trips that do not end after they start, are left out.
    """
    route = ["id_zone_pickup", "id_zone_dropoff"]
    timed = fact.select(*route, decode_vendor("id_vendor").alias("vendor_name"), F.expr("bigint(id_time_dropoff) - id_time_pickup AS seconds")).where("seconds > 0")
    sums = timed.groupBy(*route, "vendor_name").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("s"))
    every = Window.partitionBy(*route)
    sums = sums.withColumns({"others": F.sum("n").over(every) - F.col("n"), "theirs": F.sum("s").over(every) - F.col("s")}).where("others > 0")
    found = sums.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("n").alias("trips"), F.expr("sum(s) / sum(n)").alias("mean_seconds"), F.expr("sum(n * (theirs / others)) / sum(n)").alias("expected_seconds")
    )
    return found.withColumn("duration_index", F.col("mean_seconds") / F.col("expected_seconds") * 100)


def fleet_in_use(fact: DataFrame) -> DataFrame:
    """Most and mean trips under way per date and clock hour; hours without any are absent.

    Starts and ends are counted per second and then per hour. A running sum over the hours, whose
    number is bounded by the calendar, gives the trips under way when an hour begins; a running sum
    within each hour does the rest, so hours are worked out side by side.
    """
    timed = fact.where("id_time_dropoff > id_time_pickup")
    changes = timed.select(F.explode(F.expr("array(struct(bigint(id_time_pickup) AS second, 1 AS change), struct(bigint(id_time_dropoff) AS second, -1 AS change))")).alias("c"))
    seconds = changes.groupBy("c.second").agg(F.sum("c.change").alias("change")).selectExpr("floor(second / 3600) AS slot", "pmod(second, 3600) AS at", "change")
    inside = F.sum("change").over(Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    slots = seconds.withColumn("level", inside).groupBy("slot").agg(
        F.sum("change").alias("change"), F.expr("sum(change * (3600 - at)) / 3600").alias("mean"), F.expr("greatest(max(level), if(min(at) > 0, 0, NULL))").alias("peak")
    )
    by_hour = Window.partitionBy(F.lit(1)).orderBy("slot")
    slots = slots.withColumns({"after": F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("slot").over(by_hour)}).withColumn("before", F.expr("after - change"))
    quiet = slots.where("after > 0 AND next > slot + 1").selectExpr("explode(sequence(slot + 1, next - 1)) AS slot", "after AS peak_trips", "double(after) AS mean_trips")
    found = slots.selectExpr("slot", "before + peak AS peak_trips", "before + mean AS mean_trips").where("peak_trips > 0").unionByName(quiet)
    return found.selectExpr("date_from_unix_date(int(floor(slot / 24))) AS day", "int(pmod(slot, 24)) AS hour", "peak_trips", "mean_trips")
