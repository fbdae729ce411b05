"""Streaming loads and running figures over trip files landing in a folder.

Trip files land whole under a landing folder (any depth); each becomes part of one
micro-batch, so all rows of a file arrive together. Every query keeps a checkpoint, so a
stopped job restarts where it left off:

- rows go to Parquet file sinks, which commit each batch exactly once through their log;
- dimension growth runs in ``foreachBatch`` as an insert of absent keys, which a replayed
  batch repeats harmlessly;
- running aggregates keep their state in the checkpoint and rewrite their small result
  table whole after every batch.

Queries are started with ``trigger(availableNow=True)`` by default: they process what has
landed and stop, which suits scheduled runs; pass ``continuous=True`` for a long-running
query that polls the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.timekeys import key_parts_sql
from meterline.operators.dimensions import insert_if_absent, time_dimension, vendor_dimension
from meterline.operators.fact import classify_trips, fact_rows, rejected_rows
from meterline.operators.sizing import broadcast_if_small
from meterline.schemas import WAREHOUSE_COLUMNS
from meterline.session import list_in_few_tasks
from meterline.sources.lake import PARQUET_GLOB, READ_SCHEMA, to_warehouse_rows
from meterline.sources.warehouse import append_partitioned, read_if_exists

REVENUE = "decimal(20,2)"
BYTES_PER_BATCH = 1 << 30
BYTES_PER_TASK = 32 << 20


def trip_file_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Warehouse rows of Parquet trip files landing under ``landing``.

    A trip file is an object of that name, or a folder ``source_file=NAME`` that a Spark job
    wrote partitioned by file. A batch takes files up to ``bytes_per_batch`` bytes, however many they
    are: each batch has a fixed cost, which would add up over many small files. For the same reason a
    task reads many of them, about ``BYTES_PER_TASK`` bytes in a full batch; Spark alone would give it a
    few dozen, and a partitioned sink writes a file for each task and month.
    """
    list_in_few_tasks(spark)
    raw = (
        spark.readStream.schema(READ_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", PARQUET_GLOB)
        .option("maxBytesPerTrigger", str(bytes_per_batch))
        .parquet(landing)
    )
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    name = F.when(folder.startswith("source_file="), F.substring_index(folder, "=", -1)).otherwise(F.col("_metadata.file_name"))
    rows = to_warehouse_rows(raw.withColumn("source_file", name)).select(*WAREHOUSE_COLUMNS)
    return rows.coalesce(max(1, bytes_per_batch // BYTES_PER_TASK))


def _start(writer, continuous: bool) -> StreamingQuery:
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = "source_month"):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.outputMode("append")


def start_trip_ingest(
    spark: SparkSession,
    landing: str,
    warehouse_path: str,
    log_path: str,
    checkpoint: str,
    loaded: DataFrame | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Append landing trip files to the warehouse exactly once and log each loaded file.

    Files whose name is in ``loaded`` (file_name) are skipped. Returns the row query and the
    log query; each has its own checkpoint under ``checkpoint``.
    """
    rows = trip_file_stream(spark, landing, bytes_per_batch)
    if loaded is not None:
        # the load log grows with the number of files, so its size is checked first
        names = broadcast_if_small(loaded.select(F.col("file_name").alias("_loaded")).distinct())
        rows = rows.join(names, F.col("source_file") == F.col("_loaded"), "left_anti")
    row_query = _start(_file_sink(rows, warehouse_path, f"{checkpoint}/rows"), continuous)

    def log_batch(names: DataFrame, batch_id: int) -> None:
        files = names.distinct().withColumn("loaded_at", F.localtimestamp())
        files.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    # a batch function gets every column of its stream, so the log's stream has the name alone
    file_names = rows.select(F.col("source_file").alias("file_name"))
    log_writer = file_names.writeStream.foreachBatch(log_batch).option("checkpointLocation", f"{checkpoint}/log")
    return [row_query, _start(log_writer, continuous)]


def _grow_dimension(path: str, key: str, build):
    """Append absent keys. Of the existing dimension only the batch's key range is read: files
    hold the keys of one batch each, so Parquet's statistics skip the others."""

    def grow(batch: DataFrame, batch_id: int) -> None:
        existing = read_if_exists(batch.sparkSession, path)
        members = build(batch).persist()
        if existing is not None:
            low, high = members.agg(F.min(key), F.max(key)).first()
            existing = existing.where(F.col(key).between(low, high))
        append_partitioned(insert_if_absent(existing, members, key), path, partition_by=None)
        members.unpersist()

    return grow


def start_dim_time_append(
    spark: SparkSession, landing: str, dim_path: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH, continuous: bool = False
) -> StreamingQuery:
    """Grow the time dimension with each new in-range second of arriving files, once."""
    times = trip_file_stream(spark, landing, bytes_per_batch).select("tpep_pickup_datetime", "tpep_dropoff_datetime")
    writer = times.writeStream.foreachBatch(_grow_dimension(dim_path, "id_time", time_dimension))
    return _start(writer.option("checkpointLocation", checkpoint), continuous)


def start_fact_load(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    root: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Load the fact from arriving files, quarantine rejects and grow the dimensions.

    A row's acceptance depends only on the row and the zone lookup: the vendor and time
    dimensions grow from the same rows, so a row is never rejected because its member
    arrives in a later file. Writes ``fact_yellow_taxi`` and ``quarantine_fact_yellow_taxi``
    (file sinks) and ``dimension_vendor`` and ``dimension_time`` (absent keys only).
    """
    rows = trip_file_stream(spark, landing, bytes_per_batch)
    classified = classify_trips(rows, zones)
    fact_q = _start(_file_sink(fact_rows(classified), f"{root}/fact_yellow_taxi", f"{checkpoint}/fact"), continuous)
    rej_q = _start(
        _file_sink(rejected_rows(classified), f"{root}/quarantine_fact_yellow_taxi", f"{checkpoint}/quarantine"),
        continuous,
    )

    vendor_grow = _grow_dimension(f"{root}/dimension_vendor", "id_vendor", vendor_dimension)
    time_grow = _grow_dimension(f"{root}/dimension_time", "id_time", time_dimension)

    def grow(batch: DataFrame, batch_id: int) -> None:
        vendor_grow(batch, batch_id)
        time_grow(batch, batch_id)

    keys = rows.select("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    dims_q = _start(keys.writeStream.foreachBatch(grow).option("checkpointLocation", f"{checkpoint}/dims"), continuous)
    return [fact_q, rej_q, dims_q]


def _rewrite_result(path: str):
    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return rewrite


def start_monthly_kpis(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    result_path: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    continuous: bool = False,
) -> StreamingQuery:
    """Running trips, revenue and zero-total trips per file month of accepted rows.

    The aggregate's state lives in the checkpoint; after every batch the whole result
    (one row per month) replaces ``result_path``. Read it with ``monthly_kpis_result``.
    """
    fact = fact_rows(classify_trips(trip_file_stream(spark, landing, bytes_per_batch), zones))
    agg = fact.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue_sum"),
        F.count_if(F.col("total_amount") == 0).alias("zero_total_trips"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(_rewrite_result(result_path))
    return _start(writer.option("checkpointLocation", checkpoint), continuous)


def monthly_kpis_result(spark: SparkSession, result_path: str) -> DataFrame:
    df = spark.read.parquet(result_path)
    return df.select(
        "source_month",
        "trips",
        F.coalesce(F.col("revenue_sum"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        "zero_total_trips",
        (F.try_divide(F.col("zero_total_trips").cast("double"), F.col("trips").cast("double")) * F.lit(100.0)).alias(
            "cancellation_rate"
        ),
    )


def start_zone_hour_counts(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    result_path: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    continuous: bool = False,
) -> StreamingQuery:
    """Running trips per pickup zone id and pickup hour of accepted rows."""
    fact = fact_rows(classify_trips(trip_file_stream(spark, landing, bytes_per_batch), zones))
    hour = F.expr(key_parts_sql("id_time_pickup")["hour"])
    agg = fact.groupBy("id_zone_pickup", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_rewrite_result(result_path))
    return _start(writer.option("checkpointLocation", checkpoint), continuous)


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to drain; raise the first query failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
