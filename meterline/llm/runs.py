"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a smallest period: words one period apart are equal. It counts
from ``LEAST_WORDS`` words and ``LEAST_TURNS`` periods on, and is as long as it can be.

Runs are found from minimizers at several scales. A scale looks for the periods above ``low`` and
up to ``high`` words. Grams of ``high`` words are hashed, and of every window of grams the smallest
is marked. Inside a run, windows one period apart hold the same grams, so their marks lie one
period apart as well, and no equal gram lies between them. Neighbouring marks with equal grams are
therefore the seeds of all runs of the scale, which a comparison of the words then extends. Periods
of at most ``SHORT`` words are read off direct comparisons of the text with itself.

Texts are joined into arrays of bounded size, with a word of its own after each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.shingles import mix

LEAST_WORDS, LEAST_TURNS = 24, 3
SHORT = 8
SLICE_BYTES = 4 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    cells = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    cells[: len(values)] = values
    cells = cells.reshape(rows, width)
    after = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(cells, axis=1).ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def _minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the grams that are the smallest of some window of ``width`` grams."""
    least = np.zeros(len(grams) + width - 1, grams.dtype)
    least[width - 1 : len(grams)] = _window_min(grams, width)
    return np.flatnonzero(~_window_min(~least, width) == grams)


def _seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(place, period) of candidates for runs with periods above ``SHORT``, by scale."""
    grams, length, low = mix(words.view(np.uint64) + _SPREAD), 1, SHORT
    while LEAST_TURNS * (low + 1) <= longest:
        high = low * 3 // 2
        while length < high:
            longer = min(2 * length, high)
            grams = mix(grams[: len(words) - longer + 1] * _SPREAD + grams[longer - length :])
            length = longer
        places = _minimizers(grams, 2 * (low + 1) - high + 1)
        places = places[np.argsort(grams[places], kind="stable")]
        apart = np.diff(places)
        pairs = np.flatnonzero((grams[places[1:]] == grams[places[:-1]]) & (apart > low) & (apart <= high))
        order = pairs[np.lexsort((places[pairs], apart[pairs]))]
        yield from zip(places[order].tolist(), apart[order].tolist())
        low = high


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their start on."""
    end, at, size = min(len(a), len(b)), 0, 64
    while at < end:
        stop = min(at + size, end)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, size = stop, 2 * size
    return end


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of ``period`` is a period of the run as well."""
    parts = (period // f for f in range(2, period + 1) if period % f == 0)
    return not any(np.array_equal(words[start : start + period], words[start + p : start + p + period]) for p in parts)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then by period.

    Equal words are equal numbers; ``longest`` is the length of the longest text among them.
    """
    found = []
    for period in range(1, min(SHORT, longest // LEAST_TURNS) + 1):
        breaks = np.flatnonzero(np.concatenate([[True], words[period:] != words[:-period], [True]]))
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_TURNS * period)).tolist():
            found.append((int(breaks[i]), int(lengths[i]), period))
    last, seen = 0, 0
    for place, period in _seeds(words, longest):
        if period == last and place < seen:
            continue
        before = _common(words[:place][::-1], words[: place + period][::-1])
        after = _common(words[place:], words[place + period :])
        last, seen = period, place + after
        if before + after + period >= max(LEAST_WORDS, LEAST_TURNS * period):
            found.append((place - before, before + after + period, period))
    return sorted(run for run in set(found) if _is_smallest(words, run[0], run[2]))


def _repeats(runs: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that some run contains after its first period."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def text_runs(texts: list[bytes]) -> pa.StructArray:
    """The runs of every text, and its other words joined by single spaces."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    numbers: dict = {}
    joined = [w for i, words in enumerate(split) for w in chain(words, (i,))]
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in joined), np.int64, len(joined))
    runs = np.array(find_runs(words, int(sizes.max()) - 1), np.int64).reshape(-1, 3)
    starts = np.cumsum(sizes) - sizes
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    kept, repeating = ~_repeats(runs, len(words)), set(text.tolist())
    collapsed = [b" ".join(compress(ws, kept[a : a + len(ws)]) if i in repeating else ws) for i, (a, ws) in enumerate(zip(starts.tolist(), split))]
    parts = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), parts), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def _slices(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``SLICE_BYTES``; null texts are empty."""
    held, size = [], 0
    for text in column.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def periodic_runs(docs: DataFrame, text_column: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with ``into``: the runs of every whole text, and the text without their repeats.

    ``runs`` holds start (word number from 0), length and period, by start and then by period.
    ``collapsed`` joins by single spaces the words that no run contains after its first period.
    Words are separated by ASCII white space. Null and empty texts, and texts of white space
    alone, have no runs and an empty ``collapsed``. Other columns pass through, repeated rows
    stay, and a column named like ``into`` is replaced.
    """

    @F.arrow_udf(RUNS)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [text_runs(texts) for texts in _slices(column)] or [text_runs([b""])[:0]]
            yield pa.concat_arrays(parts)

    return docs.withColumn(into, runs(text_column))
