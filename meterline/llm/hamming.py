"""Exact nearest binary codes by multi-index hashing with growing radii.

A code is cut into segments of 16 bits, and each segment has an index of its values. A search
looks up all values within a radius of the query's segments, one segment after another, and
compares the codes it meets in full. Once segments 0 to j are searched with radius r and the
others with r - 1, every code within a distance of r * segments + j has been met. The search
ends when the k-th best distance is within that bound, so its result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.steps import Steps, whole_groups

BITS = 16
BLOCK = 100_000

_BY_WEIGHT = [np.flatnonzero(np.bitwise_count(np.arange(1 << BITS)) == r) for r in range(BITS + 1)]


class SegmentIndex:
    """Codes as rows of unsigned 16-bit segments, found by the value of any segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(s, kind="stable") for s in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(s, minlength=1 << BITS))]) for s in codes.T]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes up to the distance of the k-th nearest, ties included."""
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        segments = self.codes.shape[1]
        for radius in range(BITS + 1):
            for j in range(segments):
                values = _BY_WEIGHT[radius] ^ int(query[j])
                first, last = self.starts[j][values], self.starts[j][values + 1]
                sizes = last - first
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                met = self.order[j][np.repeat(first, sizes) + within]
                met = met[~seen[met]]
                seen[met] = True
                rows = np.concatenate([rows, met])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[met] ^ query).sum(axis=1, dtype=np.int64)])
                if len(rows) >= k and (kth := np.partition(distances, k - 1)[k - 1]) <= radius * segments + j:
                    return rows[distances <= kth], distances[distances <= kth]
        return rows, distances


def _segments(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint16).reshape(len(codes), -1)


def _best(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["size", "block", "turn"]):
            ids, asks, codes = group.column("id").to_numpy(), group.column("asks").to_numpy(), _segments(group.column("code"))
            if asks.all():
                continue
            index, known, found = SegmentIndex(codes[~asks]), ids[~asks], []
            for i in np.flatnonzero(asks).tolist():
                rows, distances = index.nearest(codes[i], k + 1)
                other = known[rows] != ids[i]
                rows, distances = rows[other], distances[other]
                best = np.lexsort((known[rows], distances))[:k]
                found.append((np.full(len(best), ids[i]), known[rows[best]], distances[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "distance"])

    return run


def sign_codes(vector: str) -> str:
    """SQL for a vector's code: one bit for each component, set if it is positive.

    Codes fill whole segments; a vector that is null or holds a null has none.
    """
    bits = f"array_join(transform({vector}, x -> if(x > 0, '1', '0')), '')"
    padded = f"rpad({bits}, cast(ceil(size({vector}) / {BITS}) * {BITS} as int), '0')"
    digits = f"array_join(transform(sequence(1, cast(length({padded}) / {BITS} as int)), i -> lpad(conv(substring({padded}, (i - 1) * {BITS} + 1, {BITS}), 2, 16), {BITS // 4}, '0')), '')"
    return f"if(size({vector}) > 0 and forall({vector}, x -> x is not null), unhex({digits}), null)"


def nearest_codes(table: DataFrame, queries: str, k: int = 10, id_column: str = "vec_id", code_column: str = "code", block: int = BLOCK) -> DataFrame:
    """The ``k`` codes with the fewest differing bits for each row that ``queries`` selects.

    Codes are binary, of whole 16-bit segments; those of another length never meet. Returns
    query_id, rank from 1, the id and the distance, ties by smaller id; a row never finds its
    own id. Rows with a null id or a null or empty code take no part, and rows that repeat both
    id and code count once. Of equal codes only the ``k`` + 1 smallest ids are candidates,
    since no others can be among the nearest. Codes and queries meet in blocks of bounded
    size. Other columns are ignored.
    """
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(code_column).alias("code"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and length(code) > 0").withColumn("size", F.length("code"))
    rows = rows.groupBy("id", "code", "size").agg(F.max("asks").alias("asks"))
    copies = Window.partitionBy("code").orderBy("id")
    known = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").withColumn("asks", F.lit(False))
    both = Steps(table, "codes").keep("codes", known.unionByName(rows.where("asks")))
    n = both.agg(*[F.greatest(F.lit(1), F.ceil(F.count_if(c) / block)) for c in (~F.col("asks"), F.col("asks"))]).first()
    sides = [F.array(F.pmod(F.xxhash64("id"), F.lit(x))) for x in n], [F.sequence(F.lit(0).cast("bigint"), F.lit(x - 1)) for x in n]
    dealt = both.withColumn("block", F.explode(F.when(F.col("asks"), sides[1][0]).otherwise(sides[0][0])))
    dealt = dealt.withColumn("turn", F.explode(F.when(F.col("asks"), sides[0][1]).otherwise(sides[1][1])))
    keys = ["size", "block", "turn"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_best(k), "query_id bigint, id bigint, distance bigint")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "distance")
