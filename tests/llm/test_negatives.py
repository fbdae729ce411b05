import numpy as np
import pytest

from meterline.llm.negatives import hard_negatives


@pytest.fixture(scope="module")
def rows():
    """Made-up clusters whose members carry unlike labels, equal vectors included."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 900)] + 0.3 * rng.normal(size=(900, 12))) / 4
    vectors[100:140] = vectors[0]
    return [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(2_000, None, [1.0] * 12), (2_010, 1, None), (2_020, 1, [float("nan")] * 12), (2_030, 1, [None] * 12), (2_040, 1, [1.0]), (None, 1, [1.0] * 12), (2_050, 1, [])]
    return spark.createDataFrame([(*r, 1, 2) for r in rows + odd + rows[:50]], "vec_id long, label int, embedding array<double>, rank int, `group` int")


def brute_force(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    values, found = np.floor(256 * np.array([r[2] for r in rows])).astype(int), set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = values @ values[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(inside[:3], 1)}
    return found


def test_negatives_match_brute_force(table, rows):
    want = brute_force(rows)
    for block in (8_192, 60):
        got = hard_negatives(table, "vec_id % 10 = 0", block=block).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)


def test_few_and_no_rows(spark, table):
    few = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.7, 9.0]), (3, 2, [0.99, 0.0])], "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives(few, "vec_id = 0").collect()] == [(0, 1, 1, 2, 65536, 45824)]
    assert hard_negatives(table.limit(0), "vec_id = 0").count() == 0
    assert hard_negatives(table, "vec_id < 0").count() == 0


def test_large_components_stay_exact(spark):
    big = [(0, 1, [2.0**21, 1.0]), (1, 1, [2.0**21, 3.0]), (2, 2, [2.0**20, 4.0])]
    row = hard_negatives(spark.createDataFrame(big, "vec_id long, label int, embedding array<double>"), "vec_id = 0").first()
    assert (row.positive_score, row.negative_score) == (2**58 + 3 * 2**16, 2**57 + 2**18)
