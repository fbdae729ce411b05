"""Input tables stored as one Parquet dataset per table in a data folder.

The folder holds ``trip_records`` (rows of the monthly trip files, with the file name),
``taxi_zones`` (the zone lookup), ``landing_files`` (the object-store listing),
``loaded_files`` (the load log) and ``deletion_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
