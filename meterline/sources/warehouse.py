"""Writing partitioned Parquet tables: the warehouse, the lake, the mart and the load log.

Tables are partitioned by ``source_month`` (the file's month) where they carry it, so month
filters prune partitions and a month can be replaced without touching the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_partitioned(df: DataFrame, path: str, partition_by: str | None = "source_month") -> None:
    """Append rows to a Parquet table, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str = "source_month") -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def replace_months(df: DataFrame, months: DataFrame, path: str) -> None:
    """Make ``df`` the table's only rows of ``months`` (source_month); other months stay.

    A month that has rows in the table but none in ``df`` is overwritten with an empty file, so a
    stop in the middle leaves every other month whole, and a rerun completes the work.
    """
    existing = read_if_exists(df.sparkSession, path)
    if existing is not None:
        key = F.coalesce(F.col("source_month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("month")
        stale = existing.select(key).distinct().join(months.select(key).distinct(), "month", "left_semi").join(df.select(key).distinct(), "month", "left_anti")
        for month, in stale.collect():  # at most one row per calendar month
            existing.drop("source_month").limit(0).write.mode("overwrite").parquet(f"{path}/source_month={month}")
    replace_partitions(df, path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Write a whole unpartitioned table, replacing it."""
    df.write.mode("overwrite").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None when it does not exist yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path is reported here
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    df = read_if_exists(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)
