"""Building, writing and reading the trip mart.

``build_mart`` declares the four dimensions and the fact over warehouse rows and the zone
lookup as lazy DataFrames. ``write_mart`` validates and then writes them: dimensions first
(only absent keys are appended), then the fact (only the months present in the input are
replaced) and the quarantined rows with their reason. ``read_mart`` opens a written mart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.dimensions import (
    excluded_seconds,
    insert_if_absent,
    payment_dimension,
    time_dimension,
    vendor_dimension,
    zone_dimension,
    zone_violations,
)
from meterline.operators.fact import classify_trips, fact_rows, rejected_rows
from meterline.operators.sizing import is_small
from meterline.operators.star import star_join
from meterline.schemas import (
    FACT_SCHEMA,
    PAYMENT_SCHEMA,
    QUARANTINE_SCHEMA,
    TIME_SCHEMA,
    VENDOR_SCHEMA,
    ZONE_SCHEMA,
)
from meterline.session import ensure_checkpoint_dir
from meterline.sources.warehouse import append_partitioned, read_if_exists, read_or_empty, replace_months

TABLE_SCHEMAS = {
    "dimension_vendor": VENDOR_SCHEMA,
    "dimension_time": TIME_SCHEMA,
    "dimension_zone": ZONE_SCHEMA,
    "dimension_payment": PAYMENT_SCHEMA,
    "fact_yellow_taxi": FACT_SCHEMA,
}
DIMENSION_KEYS = {
    "dimension_vendor": "id_vendor",
    "dimension_time": "id_time",
    "dimension_zone": "id_zone",
    "dimension_payment": "id_payment_type",
}
QUARANTINE = "quarantine_fact_yellow_taxi"


class MartValidationError(RuntimeError):
    """Raised before any write when an input breaks a constraint."""


@dataclass
class Mart:
    """The five mart tables; a table that does not exist is None."""

    vendor: DataFrame | None
    time: DataFrame | None
    zone: DataFrame | None
    payment: DataFrame | None
    fact: DataFrame | None

    def tables(self) -> dict[str, DataFrame | None]:
        return {
            "dimension_vendor": self.vendor,
            "dimension_time": self.time,
            "dimension_zone": self.zone,
            "dimension_payment": self.payment,
            "fact_yellow_taxi": self.fact,
        }


class MartBuild:
    """A declared (not yet written) mart over warehouse rows and the cleaned zone lookup.

    Every part is a lazy DataFrame built on first use, so a job pays analysis only for the
    parts it reads. The zone dimension's size is checked once and the result reused by
    every join against it.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, zone_lookup: DataFrame):
        self.spark = spark
        self.rows = rows
        self.zone_lookup = zone_lookup

    @cached_property
    def zone(self) -> DataFrame:
        return zone_dimension(self.zone_lookup)

    @cached_property
    def zones_small(self) -> bool:
        return is_small(self.zone)

    @cached_property
    def vendor(self) -> DataFrame:
        return vendor_dimension(self.rows)

    @cached_property
    def time(self) -> DataFrame:
        return time_dimension(self.rows)

    @cached_property
    def payment(self) -> DataFrame:
        return payment_dimension(self.spark)

    @cached_property
    def classified(self) -> DataFrame:
        return classify_trips(self.rows, self.zone, zones_small=self.zones_small)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_rows(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_rows(self.classified)

    @cached_property
    def excluded_seconds(self) -> DataFrame:
        return excluded_seconds(self.rows)

    @cached_property
    def zone_violations(self) -> DataFrame:
        return zone_violations(self.zone)

    @property
    def mart(self) -> Mart:
        return Mart(vendor=self.vendor, time=self.time, zone=self.zone, payment=self.payment, fact=self.fact)

    def star(self) -> DataFrame:
        """The joined analysis frame over this mart."""
        return star_join(self.fact, self.zone, zones_small=self.zones_small)


def build_mart(spark: SparkSession, rows: DataFrame, zone_lookup: DataFrame) -> MartBuild:
    """Declare the mart over warehouse rows and the cleaned zone lookup."""
    return MartBuild(spark, rows, zone_lookup)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_mart(spark: SparkSession, root: str) -> Mart:
    """Open the mart tables under ``root``; absent tables are None."""
    got = {t: read_if_exists(spark, table_path(root, t)) for t in TABLE_SCHEMAS}
    return Mart(
        vendor=got["dimension_vendor"],
        time=got["dimension_time"],
        zone=got["dimension_zone"],
        payment=got["dimension_payment"],
        fact=got["fact_yellow_taxi"],
    )


def create_mart(spark: SparkSession, root: str, database: str | None = None) -> None:
    """Create the five typed mart tables under ``root`` where absent (the fact partitioned
    by file month). With ``database``, also create the database and register each table in
    the session catalog, if absent, so ``spark.table`` and catalog checks see them."""
    for table, schema in TABLE_SCHEMAS.items():
        path = table_path(root, table)
        if read_if_exists(spark, path) is None:
            empty = spark.createDataFrame([], schema)
            if table == "fact_yellow_taxi":
                empty.write.mode("append").partitionBy("source_month").parquet(path)
            else:
                empty.write.mode("append").parquet(path)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_catalog'")
        for table, schema in TABLE_SCHEMAS.items():
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            partitioned = " PARTITIONED BY (source_month)" if table == "fact_yellow_taxi" else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet{partitioned} "
                f"LOCATION '{table_path(root, table)}'"
            )
            if partitioned:
                spark.catalog.recoverPartitions(f"{database}.{table}")


def register_mart(spark: SparkSession, root: str, database: str) -> None:
    """Register the mart tables that exist under ``root`` in a new catalog database, with the
    columns and types that their files have. Nothing is created where a table is missing."""
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root.rstrip('/')}/_catalog'")
    for table, frame in read_mart(spark, root).tables().items():
        if frame is not None:
            spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{table_path(root, table)}'")
            if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
                spark.catalog.recoverPartitions(f"{database}.{table}")


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame | None]:
    """The mart tables registered in ``database``; a table missing from the catalog is None."""
    return {
        t: (spark.table(f"{database}.{t}") if spark.catalog.tableExists(f"{database}.{t}") else None) for t in TABLE_SCHEMAS
    }


def write_mart(spark: SparkSession, build: MartBuild, root: str, strict: bool = False) -> DataFrame:
    """Validate, then write the dimensions and the fact under ``root``.

    Validation runs before any write: a zone row breaking a constraint fails the job, and in
    strict mode so does any rejected trip row. Dimensions take only absent keys; the fact
    and the quarantine of rejected rows both replace every month of the input, so a rebuild
    leaves accepted plus rejected rows equal to the input.

    Returns one row per table: table_name, rows (after the build), rejected.
    """
    bad_zones = build.zone_violations.limit(1).count()
    if bad_zones:
        raise MartValidationError("zone lookup breaks a constraint (NULL or repeated id, or text over 255)")
    if strict and build.rejected.limit(1).count():
        raise MartValidationError("trip rows would be rejected; strict mode writes nothing")

    m = build.mart
    dims = {
        "dimension_payment": m.payment,
        "dimension_vendor": m.vendor,
        "dimension_time": m.time,
        "dimension_zone": m.zone,
    }
    def write_dimension(table: str) -> None:
        path = table_path(root, table)
        fresh = insert_if_absent(read_if_exists(spark, path), dims[table], DIMENSION_KEYS[table])
        append_partitioned(fresh, path, partition_by=None)

    # Independent writes run as concurrent Spark jobs; every dimension is written before
    # the fact starts.
    run_concurrently([lambda t=t: write_dimension(t) for t in dims])
    ensure_checkpoint_dir(spark)
    months = build.rows.select("source_month").distinct()
    run_concurrently(
        [
            lambda: replace_months(m.fact, months, table_path(root, "fact_yellow_taxi")),
            lambda: replace_months(build.rejected, months, table_path(root, QUARANTINE)),
        ]
    )
    return build_summary(spark, root, build)


def run_concurrently(actions: list) -> None:
    """Run Spark actions from parallel driver threads and wait for all; re-raise a failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def build_summary(spark: SparkSession, root: str, build: MartBuild) -> DataFrame:
    """Row counts of the written tables and the rejects of this build, as one lazy union of
    aggregates (a single job when it is read)."""
    written = read_mart(spark, root)
    rejected = {
        "dimension_time": build.excluded_seconds,
        "fact_yellow_taxi": quarantine_of(spark, root),
    }
    parts = []
    for table, frame in written.tables().items():
        if frame is not None:
            parts.append(frame.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "rows", F.lit(0).cast("bigint").alias("rejected")
            ))
        else:
            parts.append(spark.createDataFrame([(table, 0, 0)], "table_name string, rows bigint, rejected bigint"))
        gone = rejected.get(table)
        if gone is not None:
            parts.append(gone.agg(F.count(F.lit(1)).alias("rejected")).select(
                F.lit(table).alias("table_name"), F.lit(0).cast("bigint").alias("rows"), "rejected"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("rejected").cast("bigint").alias("rejected")
    )


def quarantine_of(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, table_path(root, QUARANTINE), QUARANTINE_SCHEMA)
