import numpy as np
import pytest

from meterline.llm.close_vectors import close_vectors


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters near the threshold, one large, copies, and scaled copies."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(120, 16))
    place = np.where(rng.random(1_200) < 0.3, 0, rng.integers(0, 120, 1_200))
    vectors = centres[place] + 0.1 * rng.normal(size=(1_200, 16))
    vectors[50:90], vectors[90:100] = vectors[0], 3 * vectors[0]
    return [(i, int(p % 3), v.tolist()) for i, (p, v) in enumerate(zip(place, vectors))]


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(2_000, None, [1.0] * 16), (2_001, None, [1.0] * 16), (2_010, 1, None), (2_020, 1, [float("nan")] * 16), (2_030, 1, [None] * 16), (2_040, 1, [1.0]), (None, 1, [1.0] * 16), (2_050, 1, [0.0] * 16)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows + odd + rows[:50]], "vec_id long, label int, embedding array<double>, part int, mark int")


def brute_force(rows):
    units = np.array([r[2] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[1] for r in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
    return {i: (int(near[i].sum()), int(root[i])) for i in range(len(rows))}


def test_links_match_brute_force(table, rows):
    want = brute_force(rows) | {i: (0, i) for i in (2_000, 2_001, 2_010, 2_020, 2_030, 2_040, None, 2_050)}
    assert len({c for _, c in want.values()}) < len(rows) and max(n for n, _ in want.values()) > 100
    for blocks, chunk in ((4, 8_192), (3, 70)):
        got = close_vectors(table, blocks=blocks, chunk=chunk).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_few_and_no_rows(spark, table):
    assert close_vectors(table.limit(0)).count() == 0
    assert [tuple(r) for r in close_vectors(table.where("vec_id = 5")).collect()] == [(5, 0, 5, True)]
    huge = spark.createDataFrame([(1, 1, [1e300, 1e300]), (2, 1, [1e-300, 1e-300])], "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, close_vectors(huge).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
