"""Reading trip files from the lake into warehouse rows.

A lake is a folder tree of monthly trip files (``tripdata/YYYY/MM/[sub/]NAME``). Only objects
whose name ends in '.parquet' in any case are trip files; listings also carry README, _SUCCESS,
CSV and checksum objects. Files drift over time: column names change case, a column is
missing from early files, and numbers change their type. Files are therefore grouped by the
schema in their footers; each group is read under its own schema, cast and put together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.files import base_name, is_parquet_name, month_of_file, month_of_file_sql
from meterline.schemas import TRIP_FILE_SCHEMA, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from meterline.session import list_in_few_tasks

PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"

# Files are read with integer columns widened to bigint (Parquet readers widen int to long
# but never narrow), then cast to the warehouse types.
READ_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType, True)
        for f in TRIP_FILE_SCHEMA.fields
    ]
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case name."""
    return df.toDF(*[c.lower() for c in df.columns])


def to_warehouse_rows(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Align trip rows that carry ``source_file`` to the warehouse layout.

    Column names are lower-cased, missing trip columns become NULL, every column takes its
    warehouse type and ``source_month`` is derived from the file name. Values are not changed
    and no row is dropped. Columns named in ``keep`` stay as they are.
    """
    trips = lowercase_columns(trips)
    present = set(trips.columns)
    exprs = []
    for field in WAREHOUSE_SCHEMA.fields:
        if field.name == "source_month":
            continue
        source = f"`{field.name}`" if field.name in present else "NULL"
        exprs.append(f"CAST({source} AS {field.dataType.simpleString()}) AS {field.name}")
    exprs.append(f"{month_of_file_sql('source_file')} AS source_month")
    return trips.selectExpr(*exprs, *keep)


def union_months(frames: list[DataFrame]) -> DataFrame:
    """Bag union of trip frames read separately (one per file or per schema group).

    Each frame is aligned first (lower-case names, warehouse types, missing columns NULL),
    so frames whose files drifted in name case, column set or numeric type (a long where a
    double is stored) still union by name. Repeated rows stay repeated.
    """
    aligned = [to_warehouse_rows(f) for f in frames]
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out


def _footer_schemas(skip_unreadable: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    try:
                        found.append(pq.read_schema(file).remove_metadata().to_string())
                    except pa.ArrowInvalid as error:
                        if not skip_unreadable:
                            raise ValueError(f"{path} is no Parquet file") from error
                        found.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], names=["path", "columns"])

    return run


def read_lake(spark: SparkSession, root: str, skip_unreadable: bool = False) -> DataFrame:
    """Read every Parquet trip file under ``root`` (recursively) as warehouse rows.

    ``source_file`` is the base name of the file each row came from. Tasks read the footers;
    only file paths, which Spark's reader needs there anyway, come to the Spark driver. By
    default an unreadable file fails the read; with ``skip_unreadable`` it is skipped. A
    folder without trip files gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", PARQUET_GLOB)
    footers = files.load(root).select("path").mapInArrow(_footer_schemas(skip_unreadable), "path string, columns string")
    groups = footers.where("columns is not null").groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    list_in_few_tasks(spark)
    reader = spark.read.option("ignoreCorruptFiles", "true" if skip_unreadable else "false")
    frames = [reader.parquet(*g.paths).withColumn("source_file", F.col("_metadata.file_name")) for g in groups]
    return union_months(frames) if frames else spark.createDataFrame([], WAREHOUSE_SCHEMA)


def listed_trip_files(listing: DataFrame) -> DataFrame:
    """Distinct trip-file objects of a listing: file_key, file_name, source_month."""
    return (
        listing.select("file_key")
        .withColumn("file_name", base_name(F.col("file_key")))
        .where(is_parquet_name(F.col("file_name")))
        .distinct()
        .withColumn("source_month", month_of_file("file_name"))
    )


def files_without_rows(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed trip files that yield no warehouse rows (empty or unreadable objects)."""
    seen = rows.select(F.col("source_file").alias("file_name")).distinct()
    return listed_trip_files(listing).join(seen, "file_name", "left_anti")


def lake_rows(trip_rows: DataFrame) -> DataFrame:
    """Warehouse rows of trip rows that already carry their file name, in warehouse order."""
    return to_warehouse_rows(trip_rows).select(*WAREHOUSE_COLUMNS)
