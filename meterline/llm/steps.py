"""Shared helpers: steps kept in the shared folder, and streams of whole groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.session import run_folder


class Steps:
    """Intermediate tables of one run, written as Parquet under ``spark.checkpoint.dir``.

    A kept step cuts the lineage, so a lost executor costs no earlier work. It is also read
    back without a known partitioning, so a join with it shuffles both sides and adaptive
    execution can split a key that holds a large share of the rows.
    """

    def __init__(self, frame: DataFrame, job: str):
        self.spark = frame.sparkSession
        self.folder = run_folder(self.spark, job)

    def keep(self, name: str, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def keep_by(self, name: str, frame: DataFrame, key: str) -> DataFrame:
        """A kept step whose rows lie in buckets of ``key``, so that joins on it, however many,
        read them in place and shuffle only the other side."""
        buckets, table = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"step_{uuid.uuid4().hex}"
        frame.repartition(buckets, key).write.bucketBy(buckets, key).option("path", f"{self.folder}/{name}").saveAsTable(table)
        kept = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # the entry only; the files stay, and the frame knows them
        return kept


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` from batches sorted by them.

    Only the rows of one batch and of one unfinished group are in memory.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rows = list(zip(*(table.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held)
                held, start, last = [], i, key
        if len(rows) > start:
            held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)
