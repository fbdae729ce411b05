"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Documents with equal shingle sets are one class from the start, so copies never meet in
pairs. Classes that share a band key form a bucket; of buckets with the same members one is
kept. The members of a bucket are compared on their full sets, first all with one pivot, then
only those that the pivot did not link, so a large group of near copies costs about one
comparison for each member and yields one link for each. A bucket whose sets exceed
``BLOCK_SHINGLES`` is dealt out over several blocks that all hold the pivot; members that no
pivot linked then visit the other blocks. No pair that shares a bucket is skipped unless its
documents are connected already.

With 32 bands of 4 coordinates, a pair at the threshold of 0.75 shares no bucket with a
probability of 5 in a million, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.components import components
from meterline.llm.shingles import CirculantMinHash, shingle_set
from meterline.llm.steps import Steps, whole_groups

PERCENT = 75
BLOCK_SHINGLES = 4_000_000


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash()
    for batch in batches:
        sizes, prints, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(minhash.band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "fingerprint", "band_keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("entries"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "entries", "shingles"])


def link_roots(shingles: pa.ListArray, percent: int, probes: list[int] | None = None) -> np.ndarray:
    """For every set the row of its group's root, groups being joined by similar pairs.

    Without ``probes``, row 0 is compared with all rows, then each row that is not in its
    group yet; with ``probes``, those rows are compared with all.
    """
    sizes = shingles.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, places = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(places) + 1, np.int64)
    roots = np.arange(len(sizes))
    for i in range(len(sizes)) if probes is None else probes:
        if probes is None and i and roots[i] == roots[0]:
            continue
        own = places[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[places], starts)
        marked[own] = 0
        linked = np.unique(roots[100 * shared >= percent * (sizes + sizes[i] - shared)])
        roots[np.isin(roots, linked)] = linked[0]
    return roots


def _links(percent: int, keys: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            group = group.combine_chunks()
            ids, probe = group.column("doc_id").combine_chunks(), group.column("probe").to_pylist()
            probes = [i for i, p in enumerate(probe) if p] if "chunk" in keys else None
            roots = link_roots(group.column("shingles").combine_chunks(), percent, probes)
            yield pa.RecordBatch.from_arrays(
                [group.column("bucket").combine_chunks(), group.column("blocks").combine_chunks(), ids, ids.take(pa.array(roots)), pa.array(roots != roots[0])],
                names=["bucket", "blocks", "a", "b", "stray"],
            )

    return run


def _grouped_links(rows: DataFrame, members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links within each group of ``members``, whose sets are computed from their texts once.

    Members grow with the documents, so they are never broadcast.
    """
    entries = members.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "blocks", "pivot", "probe", *keys[1:])).alias("entries"))
    kinds = {f.name: f.dataType.simpleString() for f in [*rows.schema, *entries.schema]}
    sets = rows.join(entries.hint("shuffle_hash"), "doc_id").mapInArrow(_sets, f"doc_id {kinds['doc_id']}, entries {kinds['entries']}, shingles array<bigint>")
    ordered = sets.select("doc_id", "shingles", F.inline("entries")).repartition(*keys).sortWithinPartitions(*keys, F.desc("pivot"), "doc_id")
    return ordered.mapInArrow(_links(percent, keys), f"bucket bigint, blocks bigint, a {kinds['doc_id']}, b {kinds['doc_id']}, stray boolean")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and whether it is kept.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of either.
    ``component_id`` is the smallest id that links reach, and the document with that id is
    the kept one. Null and empty texts, and texts of white space alone, have no shingles and
    are linked with nothing. Rows that share an id count as one document. A row without an
    id takes the component of its copies; without copies it is kept, with a null component.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    steps = Steps(docs, "near-duplicates")
    kind = rows.schema["doc_id"].dataType.simpleString()
    features = steps.keep("features", rows.mapInArrow(_features, f"doc_id {kind}, n_shingles bigint, fingerprint binary, band_keys array<bigint>"))

    first = F.min(F.struct("doc_id", "n_shingles", "band_keys")).alias("first")
    classes = steps.keep("classes", features.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint").agg(first).select("fingerprint", "first.*"))
    entries = classes.select("doc_id", "n_shingles", F.explode("band_keys").alias("bucket"))
    same = [F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("mark2")]
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("doc_id").alias("first"), *same)
    buckets = buckets.where("n > 1").groupBy("n", "mark", "mark2", "shingles", "first").agg(F.min("bucket").alias("bucket"))
    buckets = steps.keep("buckets", buckets.select("bucket", "first", F.ceil(F.col("shingles") / block_shingles).alias("blocks")))

    # Buckets grow with the documents, so they are not broadcast however few they are.
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    every_block = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    members = entries.drop("n_shingles").join(buckets.hint("merge"), "bucket").withColumn("pivot", F.expr("doc_id = first"))
    members = steps.keep("members", members.withColumn("block", F.explode(F.when(F.col("pivot"), every_block).otherwise(own_block))).drop("first"))
    links = steps.keep("pairs", _grouped_links(rows, members.withColumn("probe", F.lit(False)), ["bucket", "block"], percent))
    strays = links.where("blocks > 1 and stray").select("bucket", F.col("a").alias("doc_id")).distinct()
    if not strays.isEmpty():
        sizes = classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
        links = links.unionByName(_grouped_links(rows, _visits(members, strays.join(sizes, "doc_id"), block_shingles), ["bucket", "block", "chunk"], percent))
    found = components(links.select("a", "b"), steps)

    reached = classes.join(found, F.col("doc_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    reached = steps.keep("reached", reached)
    result = features.join(reached, "fingerprint", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _visits(members: DataFrame, strays: DataFrame, block_shingles: int) -> DataFrame:
    """Members that no pivot linked (probes), beside each block of their bucket in turn."""
    chunks = strays.groupBy("bucket").agg(F.ceil(F.sum("n") / block_shingles).alias("chunks"))
    dealt = members.join(chunks, "bucket")
    every = [F.sequence(F.lit(0).cast("bigint"), F.col(c) - 1) for c in ("chunks", "blocks")]
    hosts = dealt.withColumn("chunk", F.explode(every[0])).withColumn("probe", F.lit(False))
    guests = dealt.join(strays.select("bucket", "doc_id").distinct(), ["bucket", "doc_id"]).drop("block")
    guests = guests.withColumn("block", F.explode(every[1])).withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks")).withColumn("probe", F.lit(True))
    return hosts.unionByName(guests)
