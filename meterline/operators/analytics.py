"""Dashboard analyses over the star frame (``star_join``) or the fact.

Every analysis is one aggregation: partial aggregation runs before the shuffle, so a hot
group (a zone holding a tenth of all trips, a vendor holding most of them) is combined
map-side and only one row per group and task crosses the network. Groups without trips are
absent, never zero. NULL group keys are left out where the dashboard leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.formatting import percent_text, two_decimals_half_up, whole_dollars
from meterline.functions.labels import decode_vendor, hour_label, month_label, weekday_label
from meterline.functions.timekeys import key_parts_sql
from meterline.operators.sizing import broadcast_if_small

REVENUE = "decimal(20,2)"
DEFAULT_VENDOR_THRESHOLD = 200_000


def _revenue(col: str = "total_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE)


def _rate(part, whole):
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def top_zones(star: DataFrame, zone_column: str, k: int = 10) -> DataFrame:
    """The k zone names with the most trips: rank, zone_name, trips.

    Names compare as exact strings; ties go to the name first in code-point order. The
    grouping has one row per name, so the final ordering is a bounded top-k.
    """
    counts = (
        star.where(F.col(zone_column).isNotNull())
        .groupBy(F.col(zone_column).alias("zone_name"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = counts.orderBy(F.desc("trips"), F.asc("zone_name")).limit(k)
    # ranks the k rows left after the top-k, in one task by design
    w = Window.orderBy(F.desc("trips"), F.asc("zone_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "zone_name", "trips")


def payment_mix(star: DataFrame) -> DataFrame:
    """Trips per payment method and its share of all trips, most frequent first."""
    counts = star.groupBy("payment_method").agg(F.count(F.lit(1)).alias("trips"))
    # one row per payment method reaches this window, so a single partition is bounded
    total = F.sum("trips").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "payment_method", "trips", (F.col("trips").cast("double") / total * F.lit(100.0)).alias("share_pct")
    ).orderBy(F.desc("trips"), F.asc("payment_method"))


def vendor_trips(star: DataFrame, min_trips: int = DEFAULT_VENDOR_THRESHOLD) -> DataFrame:
    """Trips per vendor name, keeping vendors with at least ``min_trips`` trips."""
    counts = star.groupBy("vendor_name").agg(F.count(F.lit(1)).alias("trips"))
    return counts.where(F.col("trips") >= min_trips)


def vendor_mean_amount(star: DataFrame) -> DataFrame:
    """Mean total per vendor name, its two-decimal text and the dashboard label.

    The mean is the exact decimal quotient of the sum and count of non-NULL totals, rounded
    half away from zero for the text; NULL when a vendor has no non-NULL total.
    """
    agg = star.groupBy("vendor_name").agg(
        F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")
    )
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n").cast("decimal(20,0)"))
    text = two_decimals_half_up(mean)
    return agg.select(
        "vendor_name",
        mean.cast("double").alias("mean_total"),
        text.alias("mean_text"),
        F.concat(F.col("vendor_name"), F.lit(": "), text).alias("label"),
    )


def dashboard_kpis(star: DataFrame) -> DataFrame:
    """trips, total_revenue, zero_total_trips, cancellation_rate over all rows."""
    agg = star.agg(
        F.count(F.lit(1)).alias("trips"),
        _revenue().alias("total_revenue"),
        F.count_if(F.col("total_amount") == 0).alias("zero_total_trips"),
    )
    return agg.withColumn("cancellation_rate", _rate(F.col("zero_total_trips"), F.col("trips")))


def total_revenue(star: DataFrame) -> DataFrame:
    return star.agg(_revenue().alias("total_revenue"))


def cancellation_rate(star: DataFrame) -> DataFrame:
    return dashboard_kpis(star).select("zero_total_trips", "trips", "cancellation_rate")


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """Revenue as whole dollars ('4,755,436$') and the rate as a percentage ('0.42%')."""
    return kpis.select(
        whole_dollars(F.col("total_revenue")).alias("revenue_text"),
        percent_text(F.col("cancellation_rate")).alias("rate_text"),
    )


def cancelled_trips(star: DataFrame) -> DataFrame:
    """Star rows whose total is exactly zero, repeats kept."""
    return star.where(F.col("total_amount") == 0)


def trips_by_month(star: DataFrame) -> DataFrame:
    counts = star.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("month", month_label("month").alias("month_label"), "trips").orderBy("month")


def trips_by_week_label(star: DataFrame) -> DataFrame:
    """Trips per ISO week number 1-7 under weekday names; later weeks are dropped."""
    counts = star.where(F.col("week").between(1, 7)).groupBy("week").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("week", weekday_label("week").alias("week_label"), "trips").orderBy("week")


def trips_by_weekday(star: DataFrame) -> DataFrame:
    counts = star.where(F.col("weekday").isNotNull()).groupBy("weekday").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("weekday", weekday_label("weekday").alias("weekday_label"), "trips").orderBy(
        "weekday"
    )


def trips_by_day(star: DataFrame) -> DataFrame:
    return star.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("trips")).orderBy("day")


def trips_by_hour(star: DataFrame) -> DataFrame:
    counts = star.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("hour", hour_label("hour").alias("hour_label"), "trips").orderBy("hour")


def _breakdown_counts(star: DataFrame, keys: dict[str, object]) -> DataFrame:
    """Counts of several one-key breakdowns in one pass (grouping sets): breakdown, value,
    trips, and the sum and count of non-NULL totals.

    One scan, one partially aggregated shuffle and one projection serve every breakdown:
    each grouped row is labelled by its grouping id instead of filtering the result once
    per breakdown.
    """
    names = list(keys)
    n = len(names)
    keyed = star.select(
        *[F.col(c).alias(k) if isinstance(c, str) else c.alias(k) for k, c in keys.items()], "total_amount"
    )
    grouped = keyed.groupingSets([[k] for k in names], *names).agg(
        F.count(F.lit(1)).alias("trips"),
        F.grouping_id().alias("_gid"),
        F.sum("total_amount").alias("total_sum"),
        F.count("total_amount").alias("total_n"),
    )
    gid = {k: (1 << n) - 1 - (1 << (n - 1 - i)) for i, k in enumerate(names)}
    breakdown = None
    value = None
    for k in names:
        hit = F.col("_gid") == gid[k]
        breakdown = F.when(hit, F.lit(k)) if breakdown is None else breakdown.when(hit, F.lit(k))
        value = F.when(hit, F.col(k).cast("string")) if value is None else value.when(hit, F.col(k).cast("string"))
    return grouped.select(
        breakdown.alias("breakdown"), value.alias("value"), "trips", "total_sum", "total_n"
    ).where(F.col("value").isNotNull())


def dashboard_time_breakdowns(star: DataFrame) -> DataFrame:
    """The month, week-label, day and hour breakdowns as breakdown, value, label, trips.

    Trips are first counted by all four together, which leaves a few rows for each hour
    of a year; only those rows are then spread over the breakdowns.
    """
    keys = {
        "month": F.col("month"),
        "week": F.when(F.col("week").between(1, 7), F.col("week")),
        "day": F.col("day"),
        "hour": F.col("hour"),
    }
    by_hour = star.groupBy(*[c.cast("int").alias(k) for k, c in keys.items()]).agg(F.count(F.lit(1)).alias("trips"))
    spread = by_hour.unpivot("trips", list(keys), "breakdown", "value").where(F.col("value").isNotNull())
    counts = spread.groupBy("breakdown", "value").agg(F.sum("trips").alias("trips"))
    label = (
        F.when(F.col("breakdown") == "month", month_label("value"))
        .when(F.col("breakdown") == "week", weekday_label("value"))
        .when(F.col("breakdown") == "day", F.col("value").cast("string"))
        .otherwise(hour_label("value"))
    )
    return counts.select("breakdown", "value", label.alias("label"), "trips")


def peak_values(star: DataFrame) -> DataFrame:
    """The largest value of each dashboard breakdown (NULL when it has no rows).

    month, week (1-7), day, hour: the largest trip count; pickup_zone, dropoff_zone: trips of
    the busiest name; vendor_trips: the largest trips per vendor name before any threshold;
    vendor_mean_amount: the largest two-decimal mean text read as a number.
    """
    keys = {
        "month": F.col("month"),
        "week": F.when(F.col("week").between(1, 7), F.col("week")),
        "day": F.col("day"),
        "hour": F.col("hour"),
        "pickup_zone": F.col("zone_pickup"),
        "dropoff_zone": F.col("zone_dropoff"),
        "vendor_trips": F.col("vendor_name"),
    }
    counts = _breakdown_counts(star, keys)
    mean = F.round(F.col("total_sum") / F.col("total_n").cast("decimal(20,0)"), 2)
    vendor_mean = F.when((F.col("breakdown") == "vendor_trips") & (F.col("total_n") > 0), mean)
    per = counts.groupBy("breakdown").agg(
        F.max("trips").cast("double").alias("count_peak"), F.max(vendor_mean).cast("double").alias("mean_peak")
    )
    # one aggregation gives both peaks; the vendor breakdown's row also carries the mean peak
    pairs = F.array(
        F.struct(F.col("breakdown"), F.col("count_peak").alias("peak")),
        F.struct(F.lit("vendor_mean_amount").alias("breakdown"), F.col("mean_peak").alias("peak")),
    )
    found = per.select(F.explode(pairs).alias("p")).select("p.breakdown", "p.peak").where(
        (F.col("breakdown") != "vendor_mean_amount") | F.col("peak").isNotNull()
    )
    spark = star.sparkSession
    expected = spark.createDataFrame([(k,) for k in list(keys) + ["vendor_mean_amount"]], "breakdown string")
    # found has at most one row per breakdown name, a fixed bound
    return expected.join(F.broadcast(found), "breakdown", "left")


def zone_flow_matrix(fact: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup zone id, drop-off zone id) pair."""
    return fact.groupBy("id_zone_pickup", "id_zone_dropoff").agg(
        F.count(F.lit(1)).alias("trips"), _revenue().alias("total_revenue")
    )


def hourly_demand_by_zone(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone id and pickup hour of day."""
    hour = F.expr(key_parts_sql("id_time_pickup")["hour"])
    return fact.groupBy("id_zone_pickup", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def monthly_revenue_by_vendor(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year, month and vendor name."""
    parts = key_parts_sql("id_time_pickup")
    return fact.groupBy(
        F.expr(parts["year"]).alias("year"),
        F.expr(parts["month"]).alias("month"),
        decode_vendor("id_vendor").alias("vendor_name"),
    ).agg(F.count(F.lit(1)).alias("trips"), _revenue().alias("total_revenue"))


def cancellation_rate_by_month(fact: DataFrame) -> DataFrame:
    """Zero-total trips and cancellation rate per file month."""
    agg = fact.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("total_amount") == 0).alias("zero_total_trips")
    )
    return agg.withColumn("cancellation_rate", _rate(F.col("zero_total_trips"), F.col("trips")))


def tip_share_by_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean tip, mean fare and their ratio per file month and payment method.

    Only trips with both amounts enter the means; ``trips`` counts all.
    """
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    sums = fact.groupBy("source_month", "id_payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(both).alias("n"), F.sum(F.when(both, F.col("tip_amount"))).alias("tips"), F.sum(F.when(both, F.col("fare_amount"))).alias("fares")
    )
    names = broadcast_if_small(payments.select("id_payment_type", "payment_method"))
    means = sums.join(names, "id_payment_type").groupBy("source_month", "payment_method").agg(
        F.sum("trips").alias("trips"), F.expr("try_divide(double(sum(tips)), sum(n))").alias("mean_tip"), F.expr("try_divide(double(sum(fares)), sum(n))").alias("mean_fare")
    )
    return means.withColumn("tip_share_pct", _rate(F.col("mean_tip"), F.col("mean_fare")))


def vendor_zone_share(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone and vendor name with the vendor's share of the zone."""
    counts = fact.groupBy("id_zone_pickup", decode_vendor("id_vendor").alias("vendor_name")).agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share_pct", _rate(F.col("trips"), F.sum("trips").over(Window.partitionBy("id_zone_pickup"))))


def airport_trip_share(fact: DataFrame) -> DataFrame:
    """Share of trips and of revenue that carry an airport fee, per file month and pickup zone.

    Trips without a recorded fee are counted apart: the first months have none at all.
    """
    charged = F.col("airport_fee") != 0
    sums = fact.groupBy("source_month", "id_zone_pickup").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(charged).alias("airport_trips"), F.count_if(F.col("airport_fee").isNull()).alias("missing_fee_trips"),
        _revenue().alias("revenue"), F.coalesce(F.sum(F.when(charged, F.col("total_amount"))), F.lit(0)).alias("airport_revenue"),
    )
    shares = {"trip_share_pct": _rate(F.col("airport_trips"), F.col("trips")), "revenue_share_pct": _rate(F.col("airport_revenue"), F.col("revenue"))}
    return sums.withColumns(shares).drop("revenue", "airport_revenue")


def payment_share_by_month(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips per file month and payment method, with the method's share of the month.

    The grouped result has one row per month and method, so the per-month total is a
    window over a small frame.
    """
    names = broadcast_if_small(payments.select("id_payment_type", "payment_method"))
    counts = (
        fact.groupBy("source_month", "id_payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .join(names, "id_payment_type", "inner")
        .groupBy("source_month", "payment_method")
        .agg(F.sum("trips").alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("source_month"))
    return counts.select(
        "source_month",
        "payment_method",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips").cast("double") / month_total * F.lit(100.0)).alias("share_pct"),
    )


def vendor_trip_duration(fact: DataFrame) -> DataFrame:
    """Per vendor name: trips, mean minutes from pickup to drop-off, drop-offs before pickups."""
    seconds = F.col("id_time_dropoff").cast("bigint") - F.col("id_time_pickup").cast("bigint")
    agg = fact.groupBy(decode_vendor("id_vendor").alias("vendor_name")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(seconds).alias("_seconds"),
        F.count_if(seconds < 0).alias("negative_duration_trips"),
    )
    return agg.select(
        "vendor_name",
        "trips",
        (F.col("_seconds").cast("double") / F.col("trips").cast("double") / F.lit(60.0)).alias("mean_duration_min"),
        "negative_duration_trips",
    )


def table_preview(table: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows of a table (1 <= n <= 10000), in table order or by ``order_by``."""
    if not 1 <= n <= 10_000:
        raise ValueError("n must be between 1 and 10000")
    return (table.orderBy(*order_by) if order_by else table).limit(n)


def analysis_cap(star: DataFrame, n: int | None = 1_000_000) -> DataFrame:
    """Cap the analysis frame at n rows in no particular order; no cap when n is None."""
    return star if n is None else star.limit(n)
