"""Language identification by Bloom filters that answer for all languages at once.

The filter is a table of bit masks with one bit for each language. An n-gram of letters picks
one row for each hash function; the AND of their masks names every language that holds the n-gram. For a
whole text the masks are counted by value, which gives each language's number of known
n-grams, and each count is corrected for the filter's false positives in that language. The
language that knows the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.letters import gram_hashes, letters

GRAM = 4
#: One odd multiplier for each hash function of the filter.
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
SLOTS = 1 << 20
SAMPLE = 2_000
MIN_SHARE = 0.01
UNDETERMINED = "und"


@dataclass
class LanguageFilter:
    """Masks by slot and group of eight languages, and each language's false-positive rate."""

    names: list[str]
    masks: np.ndarray
    noise: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray], slots: int = SLOTS) -> LanguageFilter:
        names = sorted(grams)
        masks = np.zeros((-(-len(names) // 8), slots), np.uint8)
        filled = np.zeros(len(names))
        for i, name in enumerate(names):
            rows = np.unique(np.concatenate(_rows(grams[name], slots)))
            masks[i // 8, rows] |= np.uint8(1 << i % 8)
            filled[i] = len(rows) / slots
        return cls(names, masks, filled ** len(_MULTIPLIERS))

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        """For each language the share of the n-grams that it knows, 0 to 1."""
        rows = _rows(hashes, self.masks.shape[1])
        counts = []
        for group in self.masks:
            found = group[rows[0]]
            for more in rows[1:]:
                found = found & group[more]
            values = np.bincount(found, minlength=256)
            counts += [values[_HAS_BIT[b]].sum() for b in range(8)]
        raw = np.array(counts[: len(self.names)]) / max(len(hashes), 1)
        return np.clip((raw - self.noise) / np.maximum(1 - self.noise, 1e-9), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        hashes = text_grams(text)
        if not len(hashes) or not self.names:
            return UNDETERMINED, 0.0
        shares = self.shares(hashes)
        best = int(shares.argmax())
        return self.names[best], float(shares[best])


_HAS_BIT = [np.flatnonzero(np.arange(256) >> b & 1) for b in range(8)]


def _rows(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    return [(hashes * m >> np.uint32(8)) % np.uint32(slots) for m in _MULTIPLIERS]


def text_grams(text: str | None) -> np.ndarray:
    """Hashes of a whole text's n-grams of letters and word gaps; none without a letter."""
    codes = letters(text)
    if 0 < len(codes) < GRAM:
        codes = np.pad(codes, (0, GRAM - len(codes)))
    return gram_hashes(codes, GRAM)[GRAM]


def _counted_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[str, list[np.ndarray]] = {}
        for text, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
            seen.setdefault(name, []).append(np.unique(text_grams(text.as_py())))
        for name, sets in seen.items():
            grams, texts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(texts)], names=["lang", "gram", "texts"])


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE) -> LanguageFilter:
    """Fit the filter on about ``sample`` random texts of each language.

    A language holds the n-grams found in at least ``MIN_SHARE`` of its sampled texts. Rows
    with a null text or language teach nothing; without any others no language is known.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageFilter.of({})
    rate = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, sample / n))])
    sampled = rows.where(F.rand(7) < rate[F.col("lang")])
    counted = sampled.mapInArrow(_counted_grams, "lang string, gram bigint, texts bigint").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    least = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, MIN_SHARE * min(n, sample))])
    found = counted.where(F.col("texts") >= least[F.col("lang")]).select("lang", "gram").toArrow()
    names, grams = np.array(found.column("lang").to_pylist(), object), found.column("gram").to_numpy().astype(np.uint32)
    return LanguageFilter.of({name: grams[names == name] for name in totals})


def identify_languages(docs: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the share of its n-grams that the language knows.

    Whole texts count. Null texts and texts without a letter are ``und`` with score 0; equal
    shares go to the language first in the alphabet. Other columns pass through; those named
    lang_pred or score are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([known.value.predict(t if isinstance(t, str) else None) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("lang_pred", predicted(text_column)).withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
