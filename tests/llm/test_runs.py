import random

import pytest

from meterline.llm.jobs import repeated_words
from meterline.llm.runs import periodic_runs, text_runs
from tests.llm.conftest import prose


def brute_force(words):
    """Every run by comparing the text with itself at every lag."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(24, 3 * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs)


def repeating(seed):
    """Made-up text of random words and of phrases that repeat two to six times."""
    r, words = random.Random(seed), []
    for _ in range(r.randrange(1, 5)):
        phrase = [str(r.randrange(r.choice([1, 2, 4, 30]))) for _ in range(r.choice([1, 2, 5, 8, 9, 12, 13, 18, 19, 27, 41]))]
        words += (phrase * 6)[: r.randrange(2 * len(phrase), 6 * len(phrase) + 1)] + [str(r.randrange(50)) for _ in range(r.randrange(5))]
    return words


def test_runs_match_brute_force():
    texts = [repeating(seed) for seed in range(60)]
    found = text_runs([" ".join(t).encode() for t in texts]).to_pylist()
    total = 0
    for words, got in zip(texts, found):
        runs = brute_force(words)
        assert [tuple(r.values()) for r in got["runs"]] == runs
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert got["collapsed"].split() == [w for i, w in enumerate(words) if i not in repeats]
        total += len(runs)
    assert total > 50


def test_long_periods():
    phrase = prose(1, 5_000)
    assert text_runs([f"{prose(2, 10)} {phrase} {phrase} {phrase} end".encode()]).to_pylist()[0]["runs"] == [{"start": 10, "length": 15_000, "period": 5_000}]


def test_odd_documents(odd_documents):
    docs = odd_documents.withColumnRenamed("host", "repetition")
    got = periodic_runs(docs)
    assert got.count() == 12 and set(got.columns) == set(docs.columns)
    rows = {r.doc_id: r.repetition for r in got.collect()}
    assert all(rows[i].runs == [] and rows[i].collapsed == "" for i in (4, 5, 6))
    assert [tuple(r) for r in rows[9].runs] == [(0, 27, 9)] and rows[9].collapsed == prose(4, 9)
    assert periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "shown"), [
    ("a b " * 15 + "x " + "c " * 24, (31, 24, 1, 24_000)),
    ("a " * 24 + "x " + "c " * 24, (0, 24, 1, 24_000)),
    ("no repeats", (None,) * 4),
])
def test_shows_the_run_that_repeats_most(spark, text, shown):
    row = repeated_words(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == shown
