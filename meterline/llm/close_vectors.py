"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart, in any rotation. Split
into blocks of dimensions, they are close in at least one: the squared distance there is at most the
block's share of the whole. So each block is joined by itself, for pairs within that small range.

The rotation is the one to principal axes, learned from a bounded sample; axes are dealt out over
the blocks, and the first axis of each block, its widest, cuts the rows of a label into cells. Cells
are several ranges wide, rows near the upper border also visit the next cell, and cells with many
rows are dealt out over pairs of chunks. A first pass ships only one block's few coordinates of each
row and tells which rows have a partner in range. Only these are compared as whole vectors.

Whole-number coordinates make the range test the same in every task. A pair can therefore be counted
where it is first in range, in the one cell that both rows belong to, and links need no comparison
with each other afterwards: a task returns one count and one connection for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.steps import Steps, whole_groups

LEAST_COSINE = 0.98
SAMPLE = 8_000
BLOCKS = 4
CHUNK = 8_192
_UNIT = 1 << 14
_TILE = 512
_KEYS = ["label", "part", "cell", "low", "high"]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; dividing by the largest component first keeps huge ones finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray, blocks: int) -> np.ndarray:
    """A rotation to principal axes, widest first, dealt out over ``blocks`` in turn."""
    units = _units(vectors)
    _, axes = np.linalg.eigh(np.cov(units.T, bias=True).reshape(units.shape[1], -1))
    return np.concatenate([axes[:, ::-1][:, b::blocks] for b in range(blocks)], axis=1)


class Subspaces:
    """The blocks of dimensions and how far apart, in whole units, close vectors are there."""

    def __init__(self, size: int, blocks: int, least_cosine: float):
        blocks = min(blocks, size)
        widths = np.array([len(range(b, size, blocks)) for b in range(blocks)])
        self.edges = np.concatenate([[0], np.cumsum(widths)]).tolist()
        rounding = np.sqrt(widths) + 1
        self.reaches = np.sqrt((2 - 2 * least_cosine) * widths / size) * _UNIT + rounding

    def of(self, turned: np.ndarray, part: int) -> np.ndarray:
        return turned[:, self.edges[part] : self.edges[part + 1]]

    def in_range(self, a: np.ndarray, b: np.ndarray, part: int) -> np.ndarray:
        """Which rows of ``a`` are in range of which rows of ``b``, given their coordinates in a block."""
        return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T) <= self.reaches[part] ** 2


def _turned(axes: np.ndarray):
    """Whole-number coordinates along the principal axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = np.rint(_units(_matrix(batch.column("vector"))) @ axes * _UNIT).astype(np.int16)
                yield batch.append_column("turned", pa.ListArray.from_arrays(pa.array(np.arange(len(turned) + 1, dtype=np.int32) * turned.shape[1]), pa.array(turned.ravel())))

    return run


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a group's two chunks, which are the same where a chunk meets itself."""
    chunk, low, high = [group.column(c).to_numpy() for c in ("chunk", "low", "high")]
    return np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)


def _partners(spaces: Subspaces):
    """The rows of each group that have another row in range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, _KEYS):
            turned, part = _matrix(group.column("turned")), group.column("part")[0].as_py()
            ours, theirs = _sides(group)
            has = np.zeros(len(turned), bool)
            for rows in np.split(ours, range(_TILE, len(ours), _TILE)):
                near = spaces.in_range(turned[rows], turned[theirs], part) & (rows[:, None] != theirs)
                has[rows] |= near.any(axis=1)
                has[theirs] |= near.any(axis=0)
            yield from group.filter(pa.array(has)).drop(["turned"]).combine_chunks().to_batches()

    return run


def _close(spaces: Subspaces, least_cosine: float):
    """For each row of a group how many vectors it links to, and one row that links lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, _KEYS):
            turned, units = _matrix(group.column("turned")), _units(_matrix(group.column("vector")))
            part, cell = group.column("part")[0].as_py(), group.column("cell")[0].as_py()
            own, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
            ours, theirs = _sides(group)
            links, roots = np.zeros(len(own), np.int64), np.arange(len(own))
            for rows in np.split(ours, range(_TILE, len(ours), _TILE)):
                near = spaces.in_range(spaces.of(turned[rows], part), spaces.of(turned[theirs], part), part)
                near &= np.maximum(own[rows][:, None], own[theirs]) == cell
                if np.array_equal(ours, theirs):
                    near &= rows[:, None] < theirs
                others = theirs[near.any(axis=0)]
                near = near[:, near.any(axis=0)] & (units[rows] @ units[others].T >= least_cosine)
                for earlier in range(part):
                    near &= ~spaces.in_range(spaces.of(turned[rows], earlier), spaces.of(turned[others], earlier), earlier)
                links[rows] += near @ copies[others]
                links[others] += copies[rows] @ near
                for i in np.flatnonzero(near.any(axis=1)):
                    joined = np.unique(roots[np.append(others[near[i]], rows[i])])
                    if len(joined) > 1:
                        roots[np.isin(roots, joined)] = joined[0]
            linked = np.flatnonzero(links)
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), pa.array(links[linked]), ids.take(pa.array(roots[linked]))], names=["id", "links", "root"])

    return run


def _dealt(rows: DataFrame, chunk: int) -> DataFrame:
    """``rows`` once for each pair of chunks of their cell that they take part in."""
    keys = ["label", "part", "cell"]
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / chunk).alias("chunks"))
    dealt = rows.join(sizes, keys).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1))).drop("chunks")
    return dealt.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("other")


def close_vectors(
    table: DataFrame, least_cosine: float = LEAST_COSINE, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    blocks: int = BLOCKS, sample: int = SAMPLE, chunk: int = CHUNK,
) -> DataFrame:
    """One row per vector: its id, n_links, component_id and whether it is kept.

    Vectors of one label are linked when their cosine is at least ``least_cosine``. ``n_links`` counts the other vectors that a vector is linked with, ``component_id`` is the
    smallest id that links reach, and the vector with that id is kept. Vectors with a null id or
    label, and those that are null, zero, of another length than the most frequent one, or hold a
    null or a value that is not finite, are linked with nothing. Rows that share an id give one
    row, for which one of their sound vectors counts. Other columns are ignored.
    """
    steps = Steps(table, "close")
    rows = table.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    sound = "id is not null and label is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    sizes = rows.where(sound).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    size, count = sizes[0] if sizes else (0, 1)
    sound = F.expr(sound) & (F.size("vector") == size)
    mark = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", F.lit(1), "label").alias("b"))
    members = steps.keep("members", rows.groupBy("id").agg(F.min(F.when(sound, mark)).alias("mark")))
    if not sizes:
        return members.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    drawn = rows.where(sound).where(F.rand(7) < sample / count).select("vector").toArrow().column("vector")
    axes = principal_axes(_matrix(drawn), blocks) if len(drawn) else np.eye(size)
    spaces = Subspaces(size, blocks, least_cosine)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    firsts = members.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    vectors = rows.where(sound).groupBy(mark.alias("mark")).agg(F.any_value(F.struct("label", "vector")).alias("row"))
    first = vectors.join(firsts, "mark").select("id", "row.*", "copies", "mark")
    kept = f"id {kinds['id']}, label {kinds['label']}, vector {kinds['vector']}, copies bigint, mark struct<a:bigint,b:bigint>, turned array<smallint>"
    classes = steps.keep("classes", first.mapInArrow(_turned(axes), kept))

    parts = F.array(*[
        F.struct(F.lit(b).alias("part"), F.slice("turned", a + 1, z - a).alias("turned"), F.lit(4 * float(reach)).alias("width"), F.lit(float(reach)).alias("reach"))
        for b, (a, z, reach) in enumerate(zip(spaces.edges, spaces.edges[1:], spaces.reaches))
    ])
    entries = classes.select("id", "label", F.inline(parts)).withColumn("own", F.expr("floor(turned[0] / width)"))
    entries = entries.withColumn("cell", F.explode(F.expr("if(turned[0] + reach >= (own + 1) * width, array(own, own + 1), array(own))")))
    entries = _dealt(entries.drop("width", "reach"), chunk).repartition(*_KEYS).sortWithinPartitions(*_KEYS)
    kept = f"id {kinds['id']}, label {kinds['label']}, part int, own bigint, cell bigint, chunk bigint, low bigint, high bigint"
    near = entries.select("id", "label", "part", "turned", "own", "cell", "chunk", "low", "high").mapInArrow(_partners(spaces), kept)
    near = steps.keep("near", near)
    whole = near.join(classes.drop("label", "mark"), "id").repartition(*_KEYS).sortWithinPartitions(*_KEYS)
    links = steps.keep("links", whole.mapInArrow(_close(spaces, least_cosine), f"id {kinds['id']}, links bigint, root {kinds['id']}"))

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), steps)
    reached = classes.select("id", "mark", "copies").join(counts, "id", "left").join(found, F.col("id") == F.col("node"), "left")
    reached = reached.select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = members.join(steps.keep("reached", reached), "mark", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
