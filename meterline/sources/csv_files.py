"""Converting trip files delivered as CSV text into the Parquet tables of the warehouse.

Files differ in the order and letter case of their columns, so they are grouped by their header
and each group is read under its own schema. An unquoted empty value is NULL, a quoted one the
empty text. Text may hold commas, quotes (doubled) and line breaks; Spark therefore gives each
file to one task as a whole.

Records that don't fit their columns are set aside with their file and text. One scan writes both
kinds: sound rows lie under ``damaged=false``, a table of its own with a folder for each month,
and the others under ``damaged=true``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import TRIP_FILE_SCHEMA, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from meterline.session import list_in_few_tasks
from meterline.sources.lake import to_warehouse_rows
from meterline.sources.warehouse import read_or_empty

CSV_GLOB = "*.[cC][sS][vV]"
RECORD = "damaged_record"
DAMAGED_SCHEMA = f"source_file string, {RECORD} string"

#: Stands for a quoted empty value while Spark reads it; it would take it for NULL otherwise.
_EMPTY = "\x00empty\x00"


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as file:
                names = next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")), None)
            found.append(names and [name.strip().lower() for name in names])
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.list_(pa.string()))], names=["path", "columns"])


def _read_layout(spark: SparkSession, columns: list[str], paths: list[str]) -> DataFrame:
    """Warehouse rows and ``damaged_record`` of files that share a header."""
    types = {field.name: field.dataType for field in TRIP_FILE_SCHEMA.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in [*columns, RECORD]])
    reader = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue=_EMPTY)
    rows = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RECORD).csv(paths)
    texts = {c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in columns if c in types and types[c] == T.StringType()}
    stem = F.expr("left(_metadata.file_name, length(_metadata.file_name) - length('.csv'))")
    name = F.when(F.lower(stem).endswith(".parquet"), stem).otherwise(F.concat(stem, F.lit(".parquet")))
    rows = rows.select("*", name.alias("source_file")).withColumns(texts)
    return to_warehouse_rows(rows, keep=[RECORD])


def convert_csv_files(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Convert every CSV trip file under ``root`` (recursively) and return the rows written.

    ``target`` is a new folder. ``source_file`` is the name of the Parquet trip file that a CSV
    file stands for: ``NAME.csv`` and ``NAME.parquet.csv`` both stand for ``NAME.parquet``. Columns
    that a file lacks are NULL, others than those of trips are left out. Files without a header,
    and folders without files, give no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", CSV_GLOB)
    headers = files.load(root).select("path").mapInArrow(_headers, "path string, columns array<string>")
    layouts = headers.where("columns is not null").groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    list_in_few_tasks(spark)
    rows = None
    for layout in layouts:  # paths only, which Spark's reader needs on the driver anyway
        part = _read_layout(spark, layout["columns"], layout["paths"])
        rows = part if rows is None else rows.unionByName(part)
    if rows is not None:
        rows.withColumn("damaged", F.col(RECORD).isNotNull()).write.partitionBy("damaged", "source_month").parquet(target)
    return read_or_empty(spark, f"{target}/damaged=false", WAREHOUSE_SCHEMA).select(*WAREHOUSE_COLUMNS)


def damaged_records(spark: SparkSession, target: str) -> DataFrame:
    """source_file and text of the records that a conversion to ``target`` set aside."""
    return read_or_empty(spark, f"{target}/damaged=true", DAMAGED_SCHEMA).select("source_file", RECORD)
