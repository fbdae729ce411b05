"""Toxicity scores from subword embeddings and a linear softmax, trained jointly in numpy.

A word is the bag of its character n-grams, so an unseen spelling or ending shares vectors
with the words it resembles. The vectors of ``WINDOW`` neighbouring words are averaged and
scored by the softmax; a text is as toxic as its most toxic window, which keeps one insult
visible in a text of any length. Since the softmax is linear, a trained model folds into one
number for each n-gram bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.letters import gram_hashes, letters

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
_SPREAD = np.uint32(0x9E3779B1)
WIDTH = 8
WINDOW = 2
SAMPLE = 2_000
EPOCHS = 40
PRIOR = 3
RATE = (8.0, 1.0, 0.3)
THRESHOLD = 0.3


def word_grams(codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each letter or gap, by length of n-gram; the
    n-grams that fit into each word with its two gaps; and where each word begins.

    An n-gram that would reach past its word's end gets bucket ``BUCKETS``, which weighs 0.
    """
    gaps = np.flatnonzero(codes == 0)
    starts, sizes = gaps[:-1], np.diff(gaps)
    left = np.repeat(gaps[1:], sizes) - np.arange(len(codes) - 1)
    buckets = []
    for n, hashes in gram_hashes(codes, GRAMS[-1], GRAMS[0]).items():
        own = np.full(len(left), BUCKETS, np.uint32)
        np.copyto(own[: len(hashes)], hashes * _SPREAD >> np.uint32(32 - BUCKET_BITS), where=left[: len(hashes)] >= n - 1)
        buckets.append(own)
    return buckets, sum(np.maximum(sizes - n + 2, 0) for n in GRAMS), starts


def _window_means(scores: np.ndarray) -> np.ndarray:
    """Mean score of each ``WINDOW`` words from every word on; past the end words count 0."""
    total = np.zeros(len(scores) + WINDOW)
    np.cumsum(scores, out=total[1 : len(scores) + 1])
    total[len(scores) + 1 :] = total[len(scores)]
    return (total[WINDOW:] - total[:-WINDOW]) / WINDOW


@dataclass
class ToxicityModel:
    """The folded softmax: a weight for each n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        codes = letters(text)
        if not len(codes):
            return float(1 / (1 + np.exp(-self.bias)))
        buckets, grams, starts = word_grams(codes)
        scores = np.add.reduceat(sum(self.weights[b] for b in buckets), starts) / grams
        return float(1 / (1 + np.exp(-self.bias - max(_window_means(scores).max(), 0))))


def _first_evidence(docs, first, toxic, words, buckets, n) -> np.ndarray:
    """Where training starts: each bucket's log-odds of toxicity by the texts that hold it.

    ``PRIOR`` texts of the usual mix are added to each bucket, which mutes rare n-grams.
    """
    order = np.argsort(words, kind="stable").astype(np.int32)
    spans = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=docs.max() + 1))])
    bad, good = np.zeros(n), np.zeros(n)
    for text, label in zip(np.split(docs, first[1:]), toxic):
        own = [order[spans[w] : spans[w + 1]] for w in np.unique(text).tolist()]
        (bad if label else good)[np.unique(buckets[np.concatenate(own)])] += 1
    usual = np.clip(toxic.mean(), 0.001, 0.999)
    odds = (bad + PRIOR * usual) / (good + PRIOR * (1 - usual))
    return np.log(odds) - np.log(usual / (1 - usual))


def fit(texts: list[str], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax on whole texts by gradient steps on their top windows.

    Both classes weigh the same in the first half of the epochs, and as in the sample later.
    Without texts every score is even.
    """
    if not len(texts):
        return ToxicityModel(np.zeros(BUCKETS + 1), 0.0)
    vocabulary: dict[bytes, int] = {b"": 0}
    docs = []
    for codes in map(letters, texts):
        gaps = np.flatnonzero(codes == 0)
        own = (vocabulary.setdefault(codes[a + 1 : b].tobytes(), len(vocabulary)) for a, b in zip(gaps[:-1].tolist(), gaps[1:].tolist()))
        docs.append(np.array([0, *own, *[0] * WINDOW], np.int32))
    first = np.concatenate([[0], np.cumsum([len(d) for d in docs])])[:-1]
    docs = np.concatenate(docs)
    gap = np.zeros(1, np.uint32)
    buckets, grams, starts = word_grams(np.concatenate([gap, *[x for w in vocabulary for x in (np.frombuffer(w, np.uint32), gap)]]))
    n = len(grams)
    words = np.tile(np.repeat(np.arange(n), np.diff(np.append(starts, len(buckets[0])))), len(GRAMS))
    buckets = np.concatenate(buckets)
    words, buckets = words[buckets < BUCKETS], buckets[buckets < BUCKETS]
    share = 1 / grams[words]
    used, buckets = np.unique(buckets, return_inverse=True)

    toxic = np.asarray(toxic, float)
    rng = np.random.default_rng(seed)
    softmax, bias = np.outer(np.ones(WIDTH), [-0.5, 0.5]) + rng.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    vectors = np.outer(_first_evidence(docs, first, toxic, words, buckets, len(used)), np.full(WIDTH, 1 / WIDTH)) + rng.normal(0, 0.01, (len(used), WIDTH))
    memory = [1e-8] * 3
    even = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    for epoch in range(epochs):
        slope = softmax[:, 1] - softmax[:, 0]
        scores = np.bincount(words, (vectors @ slope)[buckets] * share, n)
        means = _window_means(scores[docs])
        best = np.maximum.reduceat(means, first)
        at = np.flatnonzero(means == np.repeat(best, np.diff(np.append(first, len(docs)))))
        at = at[np.searchsorted(at, first)]
        p = 1 / (1 + np.exp(-(best + bias[1] - bias[0])))
        error = (p - toxic) * (even if epoch < epochs // 2 else 1)
        tops = docs[np.minimum(at[:, None] + np.arange(WINDOW), len(docs) - 1)]
        pull = np.bincount(tops.ravel(), np.repeat(error, WINDOW) / WINDOW, n)
        pull[0] = 0
        by_bucket = np.bincount(buckets, pull[words] * share, len(used))
        step = vectors.T @ by_bucket
        both = np.array([-1.0, 1.0])
        slopes = (by_bucket[:, None] * slope, step[:, None] * both, error.sum() * both)
        for k, (value, by) in enumerate(zip((vectors, softmax, bias), slopes)):
            memory[k] += (by**2).sum()
            value -= RATE[k] * by / np.sqrt(memory[k])
    weights = np.zeros(BUCKETS + 1)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on about ``sample`` random labelled documents of each class.

    Rows of ``labels`` with a null id or label teach nothing. The ids of the sample are the
    only thing broadcast, and their texts all that reaches the Spark driver.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, min(1.0, sample / totals.get(1, 1))).otherwise(min(1.0, sample / totals.get(0, 1)))
    chosen = F.broadcast(known.where(F.rand(7) < rate))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id").select("text", "toxic").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on) for every whole text.

    Null, empty and letterless texts get the score of the bias alone. Other columns pass
    through; those named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        return pd.Series([shared.value.score(t if isinstance(t, str) else None) for t in texts], dtype="float64")

    return docs.withColumn("score", scored(text_column)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
