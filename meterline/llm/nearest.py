"""Approximate nearest neighbours by learned partitions of the vectors.

A bounded random sample is joined into a neighbour graph, the graph is cut into parts of equal
size that keep neighbours together, and a small network learns to tell a vector's part. Every
vector is then filed under its most probable part, and a query visits the most probable parts
until they hold ``COVERED`` of its probability. What it finds there is ranked by the exact
inner product on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.steps import Steps, whole_groups

SAMPLE = 8_000
NEIGHBOURS = 10
PART_ROWS = 2_000
MAX_PARTS = 128
HIDDEN = 128
COVERED = 0.93
BLOCK = 20_000


def neighbour_graph(vectors: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """For each vector the rows of its ``k`` nearest others, in blocks of rows."""
    k, found = min(k, len(vectors) - 1), []
    for i in range(0, len(vectors), 1_000):
        near = vectors[i : i + 1_000] @ vectors.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(near), 0), int))
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """A part for every node, none above its share by more than a tenth, cutting few edges.

    Parts grow one after another from the node with the most links into the part; then nodes
    move to the part that most of their neighbours are in, while there is room.
    """
    n = len(graph)
    links = [set(g) for g in graph.tolist()]
    for i, near in enumerate(graph.tolist()):
        for j in near:
            links[j].add(i)
    part = np.full(n, -1)
    free = iter(range(n))
    for p in range(parts):
        size, pulls, queue = (n * (p + 1)) // parts - (n * p) // parts, {}, []
        while size:
            node = heappop(queue)[1] if queue else next(i for i in free if part[i] < 0)
            if part[node] >= 0:
                continue
            part[node], size = p, size - 1
            for j in links[node]:
                if part[j] < 0:
                    pulls[j] = pulls.get(j, 0) + 1
                    heappush(queue, (-pulls[j], j))
    sizes, most = np.bincount(part, minlength=parts), int(1.1 * n / parts) + 1
    for _ in range(rounds):
        moved = 0
        for i, near in enumerate(links):
            votes = np.bincount(part[list(near)], minlength=parts) if near else np.zeros(parts)
            best = int(votes.argmax())
            if votes[best] > votes[part[i]] and sizes[best] < most:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i], moved = best, moved + 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    weights: list[np.ndarray]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        out = np.maximum(vectors @ a + b, 0) @ c + d
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, part: np.ndarray, graph: np.ndarray, parts: int, steps: int = 1_500, seed: int = 7) -> Router:
    """Learn the mix of parts that a vector and its neighbours lie in (Adam, small batches)."""
    rng = np.random.default_rng(seed)
    near = np.concatenate([np.arange(len(part))[:, None], graph], axis=1)
    target = np.zeros((len(part), parts), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(part)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    size = vectors.shape[1]
    scale = np.sqrt(2 / size) / max(np.sqrt((vectors**2).mean()), 1e-9)
    router = Router([rng.normal(0, scale, (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)])
    first, second = [[np.zeros_like(w) for w in router.weights] for _ in range(2)]
    for t in range(1, steps + 1):
        rows = rng.integers(0, len(part), 256)
        x = vectors[rows]
        hidden = np.maximum(x @ router.weights[0] + router.weights[1], 0)
        error = (router.probabilities(x) - target[rows]) / len(rows)
        back = error @ router.weights[2].T * (hidden > 0)
        for k, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.001 * (slope**2 - second[k])
            rate = (scale if k == 0 else 1) * 0.003 * (1 - t / (steps + 1))
            router.weights[k] -= rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-12)
    return router


def learn_router(vectors: np.ndarray, parts: int) -> Router:
    graph = neighbour_graph(vectors)
    return train_router(vectors, balanced_parts(graph, parts), graph, parts)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _filed(router: Router, covered: float):
    """Rows with their part; queries again for every further part that they visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chances = router.probabilities(_matrix(batch.column("vector")))
            order = np.argsort(-chances, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chances, order, 1), axis=1) - np.take_along_axis(chances, order, 1)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            visits = np.where(asks, (before < covered).sum(axis=1), 1)
            row = np.repeat(np.arange(len(order)), visits)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(visits) - visits, visits)
            yield batch.take(pa.array(row)).append_column("part", pa.array(order[row, turn].astype(np.int32)))

    return run


def _best(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["part", "block", "turn"]):
            ids, asks = group.column("id").to_numpy(), group.column("asks").to_numpy()
            vectors = _matrix(group.column("vector").combine_chunks())
            known, found = ids[~asks], []
            if not len(known):
                continue
            for i in np.flatnonzero(asks).tolist():
                near = np.einsum("ij,j->i", vectors[~asks], vectors[i])
                near[known == ids[i]] = -np.inf
                least = np.partition(near, -min(k, len(near)))[-min(k, len(near))]
                rows = np.flatnonzero((near >= least) & (near > -np.inf))
                rows = rows[np.lexsort((known[rows], -near[rows]))][:k]
                found.append((np.full(len(rows), ids[i]), known[rows], near[rows]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    return run


def nearest_vectors(table: DataFrame, queries: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", covered: float = COVERED, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each row that ``queries`` selects.

    ``queries`` is a condition on the id column. Returns query_id, rank from 1, the id and the
    score; ties go to the smaller id, and a row never finds its own id. Rows with a null id,
    and vectors that are null, zero, of another length than the most frequent one, or hold a
    null or a value that is not finite, take no part. Rows that repeat both id and vector
    count once. Of equal vectors only the ``k`` + 1 smallest ids are candidates, since no
    others can be among the nearest. Other columns are ignored.
    """
    steps = Steps(table, "nearest")
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks"))
    sound = "id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    rows = steps.keep("rows", rows.where(sound).groupBy("id", "vector").agg(F.max("asks").alias("asks")))
    rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    if not lengths:
        return table.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_column} bigint, score double")
    size, count = lengths[0]
    rows = rows.where(F.size("vector") == size)
    drawn = rows.where(F.rand(7) < sample / count).select("vector").toArrow().column("vector").combine_chunks()
    parts = max(1, min(MAX_PARTS, round(count / PART_ROWS), len(drawn) // (3 * NEIGHBOURS)))
    router = learn_router(_matrix(drawn), parts) if parts > 1 else Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])

    copies = Window.partitionBy("vector").orderBy("id")
    known = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").withColumn("asks", F.lit(False))
    filed = known.unionByName(rows.where("asks")).mapInArrow(_filed(router, covered), "id bigint, vector array<double>, asks boolean, part int")
    filed = steps.keep("filed", filed)
    blocks = filed.groupBy("part").agg(*[F.greatest(F.lit(1), F.ceil(F.count_if(c) / BLOCK)).alias(n) for c, n in ((~F.col("asks"), "blocks"), (F.col("asks"), "turns"))])
    dealt = filed.join(F.broadcast(blocks), "part")
    own, every = [lambda n: F.array(F.pmod(F.xxhash64("id"), n)), lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)]
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("asks"), every("blocks")).otherwise(own("blocks"))))
    dealt = dealt.withColumn("turn", F.explode(F.when(F.col("asks"), own("turns")).otherwise(every("turns"))))
    keys = ["part", "block", "turn"]
    found = dealt.select(*keys, "id", "asks", "vector").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_best(k), "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
