"""Bounded-memory estimates over the trip rows.

- Distinct seconds per file month: HyperLogLog++ (``approx_count_distinct``) with a 1%
  target relative standard deviation, comfortably inside a 5% error bound.
- Distinct seconds of any span of months: one stored HyperLogLog sketch per month. Sketches of
  several months merge into that of their span, so a second in two months counts once. With
  2^14 registers the standard error is below 1%.
- Busiest pickup zone names: a frequent-items sketch (``approx_top_k``) tracking up to
  ``max_items`` names per task; sketches merge across tasks, so memory stays bounded however
  many rows or distinct names there are. With 4096 tracked items a count is off by at most
  a small fraction of a percent of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timekeys import epoch_second, in_key_range


LOG2_REGISTERS = 14


def _seconds(rows: DataFrame) -> DataFrame:
    """In-range whole seconds of pickups and drop-offs: source_month, k."""
    instants = rows.select(
        "source_month",
        F.explode(F.array(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))).alias("ts"),
    ).where(F.col("ts").isNotNull())
    return instants.select("source_month", epoch_second("ts").alias("k")).where(in_key_range("k"))


def approx_distinct_seconds(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct in-range whole seconds of pickups and drop-offs per file month."""
    return _seconds(rows).groupBy("source_month").agg(
        F.approx_count_distinct("k", rsd).cast("bigint").alias("distinct_seconds_estimate")
    )


def month_sketches(rows: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct seconds of each file month with rows: source_month,
    sketch. A month whose times are all out of range has a NULL sketch."""
    seconds = _seconds(rows).groupBy("source_month").agg(F.hll_sketch_agg("k", LOG2_REGISTERS).alias("sketch"))
    return rows.select("source_month").where("source_month IS NOT NULL").distinct().join(seconds, "source_month", "left")


def distinct_seconds_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct seconds from each month to each later one, both included.

    Sketches merge month by month for each first month, from one row per month.
    """
    months = F.collect_set("source_month").over(Window.partitionBy(F.lit(1)))
    starts = sketches.withColumn("months", months).withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("source_month"))))
    span = Window.partitionBy("first_month").orderBy("source_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.select("first_month", F.col("source_month").alias("last_month"), F.hll_union_agg("sketch").over(span).alias("merged"))
    return merged.select("first_month", "last_month", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).alias("distinct_seconds_estimate"))


def approx_top_names(star: DataFrame, column: str, k: int = 10, max_items: int = 4096) -> DataFrame:
    """Estimated k busiest values of ``column`` (NULLs left out): rank, zone_name, trips_estimate.

    The sketch is asked for twice as many items as needed, then ranked by estimate with
    ties broken by name, so near-ties at the cut are settled by name.
    """
    top = star.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(2 * k), F.lit(max_items)).alias("top")
    )
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("zone_name"), F.col("t.count").cast("bigint").alias("trips_estimate")
    )
    # ranks the 2k items the sketch returns, in one task by design
    w = Window.orderBy(F.desc("trips_estimate"), F.asc("zone_name"))
    ranked = items.select(F.row_number().over(w).cast("int").alias("rank"), "zone_name", "trips_estimate")
    return ranked.where(F.col("rank") <= k)
