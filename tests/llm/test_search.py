import numpy as np
import pytest

from meterline.llm.hamming import nearest_codes, sign_codes
from meterline.llm.nearest import balanced_parts, nearest_vectors, neighbour_graph


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    return centres[rng.integers(0, 12, 3_000)] + 0.4 * rng.normal(size=(3_000, 20))


@pytest.fixture(scope="module")
def table(spark, vectors):
    """Made-up vectors: a cloud, many equal ones, and some that take no part."""
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5_000 + i, vectors[0].tolist()) for i in range(100)]
    rows += [(9_000, None), (9_020, [0.0] * 20), (9_040, [float("nan")] * 20), (9_060, [1.0, None] * 10), (9_080, [1.0]), (None, [1.0] * 20), (9_100, [])]
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, part int, score int")


def sound(table):
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id is not None and r.vec_id < 9_000]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_learned_partitions_find_the_nearest(table):
    ids, values = sound(table)
    got = {}
    for r in sorted(nearest_vectors(table, "vec_id % 20 = 0", k=20).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in ids.tolist() if i % 20 == 0]
    assert sorted(got) == sorted(queries)
    hits = 0
    for q in queries:
        near = values @ values[np.flatnonzero(ids == q)[0]]
        best = [i for i in np.lexsort((ids, -near)) if ids[i] != q][:20]
        found = [i for i, _ in got[q]]
        assert len(found) == len(set(found)) == 20 and q not in found
        assert all(np.isclose(s, near[np.flatnonzero(ids == i)[0]]) for i, s in got[q])
        hits += len(set(found) & set(ids[best].tolist()))
    assert hits / (20 * len(queries)) >= 0.9


def test_few_and_no_vectors(table):
    few = table.where("vec_id in (0, 20, 21)")
    assert nearest_vectors(few, "vec_id % 20 = 0").count() == 4
    assert nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_parts_are_balanced_and_keep_neighbours(vectors):
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, 8)
    assert np.bincount(part, minlength=8).max() <= 1.1 * len(part) / 8 + 1
    assert (part[graph] == part[:, None]).mean() > 0.6


def test_codes_match_brute_force(table):
    codes = table.selectExpr("*", f"{sign_codes('embedding')} as code")
    ids, values = sound(table)
    extra = {9_020: np.zeros(20), 9_040: np.ones(20)}  # an all-zero code; NaN compares as positive
    ids, bits = np.append(ids, list(extra)), np.concatenate([values > 0, np.array(list(extra.values())) > 0])
    got = {}
    for block in (100_000, 700):
        for r in sorted(nearest_codes(codes.where("vec_id not in (9080)"), "vec_id % 50 = 0", block=block).collect(), key=lambda r: (r.query_id, r.rank)):
            got.setdefault((block, r.query_id), []).append((r.vec_id, r.distance))
        for q in (i for i in ids.tolist() if i % 50 == 0):
            far = (bits != bits[np.flatnonzero(ids == q)[0]]).sum(axis=1)
            best = [i for i in np.lexsort((ids, far)) if ids[i] != q][:10]
            assert got[block, q] == [(int(ids[i]), int(far[i])) for i in best]
    assert nearest_codes(codes.limit(0), "vec_id % 50 = 0").count() == 0


def test_repeated_codes_count_once(table):
    codes = table.where("vec_id < 600 or vec_id between 5000 and 5100").selectExpr("vec_id", f"{sign_codes('embedding')} as code")
    once, twice = [sorted(nearest_codes(t, "vec_id % 50 = 0").collect()) for t in (codes, codes.unionByName(codes))]
    assert len(once) == 10 * 14 and twice == once


def test_repeated_vectors_count_once(table):
    few = table.where("vec_id < 600 or vec_id between 5000 and 5100")
    once, twice = [{(r.query_id, r.rank): r.vec_id for r in nearest_vectors(t, "vec_id % 20 = 0").collect()} for t in (few, few.unionByName(few))]
    assert len(once) == 20 * 35 and twice == once
