"""Pack tokenized documents into few training sequences of a fixed length.

Only documents longer than a sequence are cut. Pieces are dealt out evenly over as many tasks as
their number needs, placed best fit, longest first, and then a local search empties sequences: it
moves pieces into gaps of fuller sequences, or swaps one or two of them for a shorter piece. Every
step makes the sum of squared fills grow, so the search ends, at the latest when no step is left.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.steps import Steps

LENGTH = 2048
SEPARATOR = 0
#: Pieces packed together in one task.
BLOCK = 1 << 18
_CACHED_WORDS = 800_000
#: The Unicode blocks of Latin letters end before this code point.
_LATIN_END = 0x250


class _WordIds(dict):
    """Token ids of words; those of a new word are found when they are first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.find(word)
        return found


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that ignore case and white space and part letters from punctuation:
    each distinct word is encoded once and remembered. Most words are Latin letters, with or without
    punctuation behind them. Their normal form comes letter by letter from a table that the
    tokenizer itself fills, and goes straight to its model. Letters whose normal form is longer than
    one letter are not in the table; words with them, and all others, are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.known = self.tokenizer.model, _WordIds(self._ids)
        normal = {c: self.tokenizer.normalizer.normalize_str(c) for c in map(chr, range(_LATIN_END)) if c.isalpha()}
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(n)[0][0] for c, n in normal.items() if len(n) == 1 and n.isalpha()}
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{re.escape(punctuation)}]*)")

    def _ids(self, word: str) -> bytes:
        plain = self.plain.fullmatch(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            return self.known[plain[1]] + self.known[plain[2]]
        elif word != word.lower():
            return self.known[word.lower()]
        else:
            ids = [token.id for token in self.model.tokenize(word.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        if len(self.known) > _CACHED_WORDS:
            self.known = _WordIds(self._ids)
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def _pieces(tokenizer: str, length: int, with_ids: bool):
    end = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows, source = [], []
            for i, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<u4").astype(np.int32) if with_ids else None))
                    source.append(i)
            piece, start, size, crc, values = zip(*rows) if rows else [()] * 5
            columns = [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(values, pa.list_(pa.int32()))] * with_ids, names=names + ["ids"] * with_ids)

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Every document as pieces of at most ``length`` tokens, the last ending in id 0."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(_pieces(tokenizer, length, with_ids), schema + ", ids array<int>" * with_ids)


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each size, longest first into the fullest bin that has room."""
    bins, room, free, n = np.empty(len(sizes), np.int64), [[] for _ in range(length + 1)], 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = free >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = room[gap].pop()
            if not room[gap]:
                free &= ~(1 << gap)
        else:
            gap, at, n = length, n, n + 1
        bins[i] = at
        room[gap - size].append(at)
        free |= 1 << gap - size
    return bins


def _removals(sizes: np.ndarray, pieces: set[int]) -> dict[int, tuple[int, ...]]:
    """Each total of one or two of the pieces, with pieces that have it."""
    by_size = {int(sizes[i]): i for i in pieces}
    twins = {2 * int(sizes[i]): (i, by_size[int(sizes[i])]) for i in pieces if by_size[int(sizes[i])] != i}
    pairs = {a + b: (by_size[a], by_size[b]) for a, b in combinations(by_size, 2)}
    return twins | pairs | {size: (i,) for size, i in by_size.items()}


def empty_bins(sizes: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Bins after the local search; never more than before, none above ``length``.

    Each pass goes from the fullest bin to the emptiest. For every piece size, 0 standing for no
    piece, it knows the widest gap among the bins seen so far that hold such a piece, so one look
    finds what a bin can hand over. The search ends at the least possible number of bins, or after
    a pass without a step.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    held: dict[int, set[int]] = {int(b): set() for b in np.flatnonzero((fill > 0) & (fill < length))}
    for i in np.flatnonzero(fill[bins] < length).tolist():
        held[int(bins[i])].add(i)
    spare = int((fill > 0).sum()) + int(-sizes.sum() // length)
    lengths = np.arange(length + 1)
    stepped = True
    while spare > 0 and stepped:
        stepped = False
        gaps, holders = np.full(length + 1, -1), np.full(length + 1, -1)
        for donor in sorted((b for b in held if 0 < fill[b] < length), key=lambda b: (-fill[b], b)):
            while held[donor] and (step := _step(_removals(sizes, held[donor]), gaps, lengths, length - int(fill[donor]))):
                leaving, size, total = step
                target = int(holders[size])
                entering = {next(i for i in held[target] if sizes[i] == size)} if size else set()
                held[donor] = held[donor].difference(leaving) | entering
                held[target] = (held[target] - entering).union(leaving)
                fill[donor] -= total - size
                fill[target] += total - size
                gaps[holders == target] = -1
                _note(target, sizes, held[target], length - int(fill[target]), gaps, holders)
                stepped = True
            if held[donor]:
                _note(donor, sizes, held[donor], length - int(fill[donor]), gaps, holders)
            else:
                spare -= 1
                if not spare:
                    break
    for b, pieces in held.items():
        bins[list(pieces)] = b
    return bins


def _note(at: int, sizes: np.ndarray, pieces: set[int], gap: int, gaps: np.ndarray, holders: np.ndarray) -> None:
    own = np.array([0, *{int(sizes[i]) for i in pieces}])
    own = own[gaps[own] < gap]
    gaps[own], holders[own] = gap, at


def _step(removals: dict[int, tuple[int, ...]], gaps: np.ndarray, lengths: np.ndarray, gap: int) -> tuple[tuple[int, ...], int, int] | None:
    """The pieces to hand over, the size of the piece to take for them, and what they measure: the
    step that moves most tokens. A bin with a wider gap gets only more than the gaps differ by."""
    best, found = 0, None
    for total, pieces in removals.items():
        if total > best:
            moved = total - lengths[:total]
            fits = (gaps[:total] >= moved) & (moved > gaps[:total] - gap)
            size = int(fits.argmax())
            if fits[size] and total - size > best:
                best, found = total - size, (pieces, size, total)
    return found


def _packed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column("length").to_numpy()
        bins = empty_bins(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        _, first, numbers = np.unique(bins[order], return_index=True, return_inverse=True)
        done = table.take(pa.array(order)).append_column("sequence_id", pa.array((TaskContext.get().partitionId() << 40) + numbers))
        yield from done.append_column("offset", pa.array(before - before[first][numbers])).combine_chunks().to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Null and empty texts are the separator alone. Repeated rows are packed each for itself.
    Up to ``block`` pieces are packed together, whatever the number of shuffle partitions.
    Other columns are ignored, and an empty table gives no sequence.
    """
    pieces = Steps(docs, "packing").keep("pieces", tokenized_pieces(docs, tokenizer, id_column, text_column, length))
    dealt = pieces.repartition(1 + pieces.count() // block).sortWithinPartitions("doc_id", "piece", "length", "ids_crc32")
    return dealt.mapInArrow(_packed(length), dealt.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, placements: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """The sequences themselves: sequence_id and its ids in order, for unique document ids."""
    pieces = tokenized_pieces(docs, tokenizer, id_column, text_column, length, with_ids=True).select("doc_id", "piece", "ids")
    parts = placements.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
