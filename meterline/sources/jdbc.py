"""Warehouse rows in a relational database over JDBC.

``jdbc_append`` appends rows to a table, which Spark creates when absent; the table has no
key, so appending the same rows twice doubles them. A failed partition write fails the job.
``jdbc_distinct`` reads the distinct values of one column with the DISTINCT run by the
database (as a subquery), under a declared column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_distinct(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    column_type: str = "INT",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    query = f"(SELECT DISTINCT {column} FROM {table}) AS distinct_{column}"
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query)
        .option("customSchema", f"{column} {column_type}")
        .options(**(properties or {}))
        .load()
    )
