"""Merge a lake's many small trip files into few large ones per month.

The new files of a month are first written beside the lake and compared with the old ones. Only
then is the month replaced. The copies are listed in a journal until the lake has taken them in,
so when a run stops in the middle, the next one completes the replacement before anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.sizing import broadcast_if_small
from meterline.session import ensure_checkpoint_dir
from meterline.sources.lake import PARQUET_GLOB
from meterline.sources.warehouse import append_partitioned, read_or_empty, replace_partitions

DEFAULT_TARGET_ROWS = 1_000_000
JOURNAL = "copy string, files int"


def files_per_month(spark: SparkSession, lake: str) -> DataFrame:
    """source_month and its number of data files, in a lake with a folder for each month."""
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", PARQUET_GLOB).load(lake)
    month = F.to_date(F.regexp_extract("path", "source_month=([0-9-]+)/", 1)).alias("source_month")
    return paths.select(month).groupBy("source_month").agg(F.count(F.lit(1)).alias("files"))


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Per month its number of rows and a checksum in which their order does not matter."""
    columns = sorted(c for c in rows.columns if c not in ("source_month", "file_number"))
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum"))


def _file_numbers(rows: DataFrame, months: DataFrame, target_rows: int) -> DataFrame:
    """One row for each file to be merged: where its rows start within the month, and the number of
    the month's first new file."""
    files = rows.groupBy("source_month", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    sizes = files.groupBy("source_month").agg(F.sum("n").alias("trips")).join(months, "source_month")
    sizes = sizes.withColumn("wanted", F.ceil(F.col("trips") / target_rows)).where("files > wanted")
    upto = Window.partitionBy(F.lit(1)).orderBy("source_month").rowsBetween(Window.unboundedPreceding, 0)  # a row a month
    sizes = sizes.withColumn("first", F.sum("wanted").over(upto) - F.col("wanted"))
    inside = Window.partitionBy("source_month").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    return files.withColumn("start", F.sum("n").over(inside) - F.col("n")).join(F.broadcast(sizes), "source_month").drop("n", "files")


def finish_replacements(spark: SparkSession, lake: str, journal: str) -> None:
    """Replace months whose checked copies the lake has not taken in yet."""
    ready, done = (read_or_empty(spark, f"{journal}/{name}", JOURNAL) for name in ("ready", "done"))
    for copy, files in ready.join(done, "copy", "left_anti").collect():  # one, unless runs were stopped
        rows = spark.read.parquet(f"{journal}/{copy}")
        replace_partitions(rows.repartitionById(files, "file_number").drop("file_number"), lake)
        append_partitioned(spark.createDataFrame([(copy, files)], JOURNAL), f"{journal}/done", None)


def compact_lake(spark: SparkSession, lake: str, journal: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Give every month of the lake rows / ``target_rows`` files, rounded up, where it has more.

    ``journal`` is a folder outside the lake, the same in every run. Rows are dealt to the new files
    by their position, so these are equally long. Other months are not touched.

    Returns per month: source_month, files_before, files_after and trip_rows.
    """
    ensure_checkpoint_dir(spark)
    finish_replacements(spark, lake, journal)
    before = files_per_month(spark, lake).checkpoint()
    rows = spark.read.parquet(lake)
    merged = _file_numbers(rows, before, target_rows).checkpoint()
    files = merged.select("source_month", "wanted").distinct().agg(F.sum("wanted")).first()[0]
    if files:
        copy = f"copy-{uuid.uuid4().hex}"
        placed = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        placed = placed.join(broadcast_if_small(merged), ["source_month", "file"])
        number = F.expr("int(first + (start + row) * wanted div trips)").alias("file_number")
        placed.select(*rows.columns, number).repartitionById(files, "file_number").write.parquet(f"{journal}/{copy}")
        old = rows.join(F.broadcast(merged.select("source_month").distinct()), "source_month", "left_semi")
        if not _fingerprints(old).exceptAll(_fingerprints(spark.read.parquet(f"{journal}/{copy}"))).isEmpty():
            raise RuntimeError(f"the merged rows in {journal}/{copy} differ from the lake's; the lake was left as it is")
        append_partitioned(spark.createDataFrame([(copy, files)], JOURNAL), f"{journal}/ready", None)
        finish_replacements(spark, lake, journal)
    after = files_per_month(spark, lake).withColumnRenamed("files", "files_after")
    trips = spark.read.parquet(lake).groupBy("source_month").agg(F.count(F.lit(1)).alias("trip_rows"))
    return before.withColumnRenamed("files", "files_before").join(after, "source_month").join(trips, "source_month")
