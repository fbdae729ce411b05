"""Hard negatives for contrastive training: unlike rows that score almost as high as a positive.

Vectors are compared by BOND, a branch-and-bound scan of vertically stored vectors. The rows of a
block lie in columns, one for each dimension. Every anchor reads the columns in descending order of
its own components. What the unread columns can still add to a score lies between their smallest and
largest contributions, so each row has a lower and an upper bound, and rows that can't be among the
best of any window of scores leave the candidates. When all columns are read, the bounds are the
scores themselves.

Rows are dealt out over blocks, and each anchor visits all blocks that may hold an answer: those of
its own label for positives, and all for negatives. Blocks return their own best rows, so no task
holds more than one block and no pair of rows is shuffled that isn't among the best of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.steps import Steps, whole_groups

BLOCK = 8_192
ANCHORS = 4_096
SCALE = 256
_READ = 8
_POSITIVES = "array<struct<id:bigint,score:bigint>>"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


class Columns:
    """The vectors of one block, stored by dimension."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def best(self, rows: np.ndarray, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that are among the ``k`` best, ties included, of some window from a
        low to a high score, and the exact scores of these rows."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
        scores = np.zeros(len(rows), self.values.dtype)
        for at in range(0, len(order), _READ):
            read = order[at : at + _READ]
            scores = scores + anchor[read] @ self.values[read[:, None], rows]
            low, high = rest[:, min(at + _READ, len(order))]
            alive = np.zeros(len(rows), bool)
            for least, most in zip(lows, highs):
                sure = scores[(scores >= least - low) & (scores <= most - high)]
                if len(sure) >= k:
                    least = np.partition(sure, len(sure) - k)[len(sure) - k] + low
                alive |= (scores >= least - high) & (scores <= most - low)
            rows, scores = rows[alive], scores[alive]
        return rows, scores


def _scanned(k: int, keys: list[str], percents: tuple[int, int]):
    """The best rows of each block for all anchors that visit it.

    Anchors without positives look for other rows. Those with positives look for rows of other
    labels that score between two percentages of a positive's score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            asks = group.column("asks").to_numpy()
            vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
            if float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**52:
                vectors = vectors.astype(np.float64)
            known, ids, labels = np.flatnonzero(~asks), group.column("id").to_numpy(), group.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
            if not len(known):
                continue
            columns, found = Columns(vectors[known]), []
            for i in np.flatnonzero(asks).tolist():
                positives = group.column("positives")[i].as_py()
                if positives is None:
                    rows, windows = np.flatnonzero(ids[known] != ids[i]), [(None, None, -(2**62), 2**62)]
                else:
                    rows = np.flatnonzero(labels[known] != labels[i])
                    windows = [(p["id"], p["score"], -(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100) for p in positives]
                lows, highs = [np.array([w[end] for w in windows], vectors.dtype) for end in (2, 3)]
                rows, scores = columns.best(rows, vectors[i], lows, highs, k)
                rows = ids[known[rows]]
                for (positive, score, _, _), low, high in zip(windows, lows, highs):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    inside = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
                    found += [(int(ids[i]), positive, score, int(rows[j]), int(scores[j])) for j in inside]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _sized(rows: Column, per_task: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(rows / per_task))


def _best(dealt: DataFrame, k: int, percents: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``k`` best known rows for the rows that ask, or for each of their positives.

    ``dealt`` tells how many ``blocks`` of known rows and ``turns`` of asking rows a group has.
    """
    own, every = [lambda n: F.array(F.pmod(F.xxhash64("id"), n)), lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)]
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("asks"), every("blocks")).otherwise(own("blocks"))))
    dealt = dealt.withColumn("turn", F.explode(F.when(F.col("asks"), own("turns")).otherwise(every("turns"))))
    keys = ["group", "block", "turn"]
    found = dealt.select(*keys, "id", "label", "vector", "asks", "positives").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_scanned(k, keys, percents), _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding", scale: int = SCALE, block: int = BLOCK,
) -> DataFrame:
    """The best negatives for each of the best positives of every row that ``anchors`` selects.

    ``anchors`` is a condition on the id column. Components x count as floor(``scale`` * x), so
    scores, the inner products with the anchor, are whole numbers; they are exact up to 64 bits.
    The positives of an anchor are the ``positives`` other rows of its label with the highest
    scores. The negatives of a positive are the ``negatives`` rows of other labels with the highest
    scores between ``least_percent`` and ``most_percent`` of the positive's score, both included.
    Ties go to the smaller id, and fewer rows are returned where there are fewer.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.
    Rows with a null id or label, and vectors that are null, empty, of another length than the most
    frequent one, or hold a null or a value that is not finite, take no part. Of rows that share an
    id, the one with the smallest label and vector counts. Other columns are ignored.
    """
    steps = Steps(table, "negatives")
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.bool_or("anchor").alias("anchor"))
    rows = steps.keep("rows", rows.select("id", "row.label", F.expr(f"transform(row.vector, x -> floor(double(x) * {scale}))").alias("vector"), "anchor"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*"), F.count_if("anchor")).orderBy(F.desc("count(1)"), "size").head(1)
    size, count, asking = sizes[0] if sizes else (0, 0, 0)
    rows = rows.where(F.size("vector") == size)
    known, anchors = [r.drop("anchor").withColumn("asks", F.lit(asks)) for r, asks in ((rows, False), (rows.where("anchor"), True))]

    labels = rows.groupBy("label").agg(_sized(F.count("*"), block).alias("blocks"), _sized(F.count_if("anchor"), ANCHORS).alias("turns"), F.bool_or("anchor").alias("asked"))
    own = known.unionByName(anchors).join(labels.where("asked"), "label").withColumns({"group": F.col("label"), "positives": F.lit(None).cast(_POSITIVES)})
    near = _best(own, positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).cast(_POSITIVES).alias("positives"))
    near = steps.keep("positives", near)

    every = known.withColumn("positives", F.lit(None).cast(_POSITIVES)).unionByName(anchors.join(near, "id"))
    found = _best(every.withColumns({"group": F.lit(0), "blocks": _sized(F.lit(count), block), "turns": _sized(F.lit(asking), ANCHORS)}), negatives, (least_percent, most_percent))
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
